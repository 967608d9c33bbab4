SELECT source_row, column_name[3:] AS column_name, itemno, file_name, price
FROM ${parsed_feed}
UNPIVOT (price FOR column_name IN (n_state_bottle_cost, n_state_bottle_retail))
WHERE abs(round_even(price * 100, 0) / 100) > 99999999.99
