SELECT * EXCLUDE (copy_no, previous_source_row) FROM ${numbered_copies} WHERE copy_no = copies
