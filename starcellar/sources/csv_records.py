"""Distributed detection of CSV record boundaries, with support for quoted fields that contain line breaks.

The first scan reduces each block of lines to its shape, a string of one type code per line, and quote state is
propagated through each file using only the shapes. The second scan looks up each line's role and record number in the
resulting block index. Only the text of multiline records is therefore shuffled.

Input lines have ``path``, ``split_start``, ``block``, ``value`` and a ``line_id`` that is consecutive within a split.
The caller must add ``file_name`` to the block index between the scans.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcellar.functions.csv_text import (
    closes_quotes_mid_field,
    ends_inside_quotes,
    is_blank,
)
from starcellar.operators.joins import skew_join

_BLOCK_KEY = ("path", "split_start", "block")

# Quote state transitions: a line always ends outside quotes (c), keeps the state (k), flips it (f), or always ends
# inside quotes (o). Uppercase marks lines that can't continue a quoted field, and b is a blank line.
_LINE_TYPE_CODES = "ckfoCKFOb"
_LINE_RUN_PATTERN = "(?i)[of][bko]*+[cf]?|[ck]++|b"

# Line roles: single-line record, start of a multiline record, continuation line, blank line.
_WHOLE, _START, _MORE, _BLANK = "rsmb"


def index_blocks(lines: DataFrame) -> DataFrame:
    """Build an index with one row per block, holding its line ``roles`` and the range of records that start in it.

    The ``header`` is a file's first line and counts as record 0. A file is ``broken`` if a quoted field is never
    closed, or extends into a line that is not a valid continuation.
    """
    file_window = Window.partitionBy("path").orderBy("split_start", "block")
    blocks = _compute_block_shapes(lines).withColumns(
        {
            "if_outside": _parse_shape(F.col("shape"), 0),
            "if_inside": _parse_shape(F.concat(F.lit("o"), "shape"), 1),
        }
    )
    blocks = _propagate_quote_state(blocks.drop("shape"), file_window)
    blocks = blocks.withColumn(
        "as_read",
        F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside")),
    )

    header = F.first("first_line").over(file_window)
    parsed = F.col("as_read")
    last_record = F.sum(parsed.records).over(file_window) - F.when(
        is_blank(header), 0
    ).otherwise(1)
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.select(
        *(*_BLOCK_KEY, "first_id", "lines"),
        F.when(F.row_number().over(file_window) == 1, header).alias("header"),
        F.when(parsed.open, F.rpad(parsed.roles, F.col("lines"), _MORE))
        .otherwise(parsed.roles)
        .alias("roles"),
        (last_record - parsed.records).alias("record_before"),
        last_record.alias("last_record"),
        (
            F.bool_or(parsed.broken).over(full_file_window)
            | F.last(parsed.open).over(full_file_window)
        ).alias("broken"),
    )


def describe_files(blocks: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``record_count`` and ``broken`` flag."""
    return blocks.groupBy("file_name").agg(
        F.max("header").alias("header"),
        F.max("last_record").alias("record_count"),
        F.max("broken").alias("broken"),
    )


def assemble_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assemble lines into records (``record_no``, ``csv_text``), skipping headers, blank records and broken files."""
    position = F.col("line_id") - F.col("first_id") + 1
    mismatch_error = F.raise_error(
        F.concat("path", F.lit(" changed, or was split anew, while it was being read"))
    )
    role = F.when(
        position.between(1, F.col("lines")), F.substr("roles", position, F.lit(1))
    ).otherwise(mismatch_error)
    role_prefix = F.left("roles", position)
    record_starts = F.replace(F.replace(role_prefix, F.lit(_MORE)), F.lit(_BLANK))
    record_no = (
        F.col("record_before")
        + position
        - F.octet_length(role_prefix)
        + F.octet_length(record_starts)
    )

    def filter_lines_by_role(
        roles: list[str], block_index: DataFrame, how: str
    ) -> DataFrame:
        condition = F.when(F.col("broken"), False).otherwise(role.isin(roles))
        return (
            skew_join(lines, block_index, _BLOCK_KEY, how)
            .filter(condition)
            .withColumn("record_no", record_no)
        )

    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "line_id", "value"))
    )["value"]
    multiline_records = (
        filter_lines_by_role(
            [_START, _MORE],
            blocks.filter(F.col("roles").rlike(f"[{_START}{_MORE}]")),
            "inner",
        )
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("value"))
    )
    records = (
        filter_lines_by_role([_WHOLE, ""], blocks, "left")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    data_records = records.filter(~F.col("record_no").eqNullSafe(0))
    return data_records.select(
        "file_name",
        "record_no",
        _strip_carriage_return(F.col("value")).alias("csv_text"),
    )


def _compute_block_shapes(lines: DataFrame) -> DataFrame:
    text = _strip_carriage_return(F.col("value"))
    flags = (
        ends_inside_quotes(text, True),
        ends_inside_quotes(text, False),
        closes_quotes_mid_field(text),
    )
    type_index = F.when(is_blank(text), 8).otherwise(
        sum(flag.cast("int") * 2**bit for bit, flag in enumerate(flags))
    )
    sorted_keys = F.sort_array(
        F.collect_list(F.col("line_id") * len(_LINE_TYPE_CODES) + type_index)
    )
    type_codes = F.transform(
        sorted_keys,
        lambda key: F.lit(list(_LINE_TYPE_CODES))[key % len(_LINE_TYPE_CODES)],
    )
    return lines.groupBy(*_BLOCK_KEY).agg(
        F.min("line_id").alias("first_id"),
        F.count("*").cast("int").alias("lines"),
        F.min_by(F.when(F.col("split_start") == 0, text), "line_id").alias(
            "first_line"
        ),
        F.array_join(type_codes, "").alias("shape"),
    )


def _parse_shape(shape: Column, skip_lines: int) -> Column:
    """Parse a shape that starts outside quotes into line roles, a record count and ``open`` and ``broken`` flags.

    The roles and the count exclude the first ``skip_lines`` lines. The trailing run of identical roles is trimmed,
    so that a block of only single-line records stores an empty string.
    """

    def get_run_roles(run: Column) -> Column:
        multiline_roles = F.rpad(F.lit(_START), F.length(run), _MORE)
        single_line_roles = F.repeat(F.lit(_WHOLE), F.length(run))
        return (
            F.when(run == "b", _BLANK)
            .when(run.rlike("^[ofOF]"), multiline_roles)
            .otherwise(single_line_roles)
        )

    def parse_runs(runs: Column) -> Column:
        roles = F.substr(
            F.array_join(F.transform(runs, get_run_roles), ""), F.lit(skip_lines + 1)
        )
        is_open = F.element_at(runs, -1).rlike("(?i)^[of][bko]*$")
        return F.struct(
            F.rtrim(roles, F.when(is_open, _MORE).otherwise(_WHOLE)).alias("roles"),
            F.length(F.translate(roles, _MORE + _BLANK, "")).alias("records"),
            is_open.alias("open"),
            F.exists(runs, lambda run: run.rlike("^[ofOF].*[A-Z]")).alias("broken"),
        )

    return F.transform(
        F.array(F.regexp_extract_all(shape, F.lit(_LINE_RUN_PATTERN), 0)), parse_runs
    )[0]


def _propagate_quote_state(blocks: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add an ``inside`` flag that marks the blocks starting inside a quoted field.

    A block either keeps the quote state, flips it, or resets it to a fixed value. The state at the start of a block
    is the value of the last reset, toggled once for each flip since.
    """
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("if_outside.open")
    from_inside = F.col("if_inside.open")
    flipped = F.col("flipped")
    blocks = blocks.withColumn(
        "flipped",
        F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(preceding_window)
    return blocks.withColumn("inside", F.coalesce(last_reset, F.lit(False)) != flipped)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
