"""Readers for a landing folder of CSV files with headers.

Quoted fields may contain line breaks, and column order may differ between files. Spark's CSV source supports
multiline records only by reading each file in a single task, and doesn't support varying column order. Files are
therefore scanned as splittable text, ``csv_records`` finds the record boundaries, and ``from_csv`` parses the records.
This lets many tasks read a large file in parallel.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple
from uuid import uuid4

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.csv_text import field_count, parse_fields, null_if_missing
from starcellar.operators.joins import skew_join
from starcellar.session import setting, run_concurrently
from starcellar.sources.csv_records import (
    index_blocks,
    describe_files,
    assemble_records,
)
from starcellar.sources.folders import Folder, escape_glob
from starcellar.sources.scratch import checkpoint

_LINES_PER_BLOCK = 1024
_HEAD_BYTES_PER_RECORD = 2048
_SCHEME_AND_HOST = r"\A[^:/]+:(?://[^/]*)?"
# Spark's readers skip a file whose name starts with . or _, and can't open one with a colon in its path.
_NEEDS_ALIAS = re.compile(r"(?:\A|/)[._][^/]*\Z|:")
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

Materializer = Callable[[DataFrame], DataFrame]


class CsvFiles(NamedTuple):
    """CSV files as two DataFrames: ``files`` (file_name, header) and ``records`` (file_name, record_no, csv_text)."""

    files: DataFrame
    records: DataFrame


def create_string_dataframe(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame from lists of strings, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pyarrow.table(columns, pyarrow.schema(dict.fromkeys(columns, pyarrow.string())))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative path of every file under ``folder`` as ``file_name``, including empty and hidden files."""
    return create_string_dataframe(
        spark, file_name=[name for name, _ in Folder(spark, folder).files()]
    )


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI to a path relative to ``folder``."""
    prefix = re.sub(_SCHEME_AND_HOST, "", Folder(spark, folder) / "")
    # A plus sign is literal in a URI path, but url_decode would decode it as a space.
    path = F.url_decode(
        F.replace(F.regexp_replace(uri, _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(prefix) + 1))


def is_csv(file_name_column: str = "file_name") -> Column:
    """Check whether a file name has the feed's ``.csv`` extension (case-sensitive)."""
    return F.col(file_name_column).endswith(".csv")


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits stable even if executors are added or removed."""
    return setting(
        spark,
        _SPLITS_SETTING,
        spark.conf.get(_SPLITS_SETTING, str(spark.sparkContext.defaultParallelism)),
    )


def read_csv_files(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    hold: Materializer = checkpoint,
) -> CsvFiles:
    """Read the headers and non-blank records of the given files in ``folder``.

    ``record_no`` numbers each file's records from 1, and ``files`` has the total as ``record_count``. A file with
    an unclosed quote is marked as ``broken`` and yields no records. Empty files appear in neither DataFrame.

    The files are scanned once up front to build a block index, which ``hold`` materializes, and again when the records
    are read. The second scan fails if the files or their splits have changed, so run both under ``pin_file_splits``.
    """
    lines, file_name = _scan_lines(spark, Folder(spark, folder), file_names)
    blocks = hold(index_blocks(lines).withColumn("file_name", file_name))
    return CsvFiles(describe_files(blocks), assemble_records(lines, blocks))


def read_csv_heads(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    hold: Materializer,
    records: int,
) -> CsvFiles:
    """Read files like ``read_csv_files``, but guarantee only the first ``records`` records of each.

    Only the first few kilobytes of each file are fetched, with a full scan as the fallback if they contain too few
    complete records.
    """
    source = Folder(spark, folder)
    max_bytes = (records + 1) * _HEAD_BYTES_PER_RECORD
    names, texts, truncated_names = [], [], []
    for name, head in run_concurrently(
        spark, lambda name: (name, source.head(name, max_bytes)), file_names
    ):
        if len(head) == max_bytes:
            head = head.rpartition(b"\n")[0]
            truncated_names.append(name)
        if head or name in truncated_names:
            names.append(name)
            texts.append(head.decode("utf-8-sig", "replace"))
    lines = create_string_dataframe(spark, path=names, head=texts).selectExpr(
        "path",
        "0 AS split_start",
        "0 AS block",
        r"posexplode(split(head, '\n')) AS (line_id, value)",
    )
    blocks = hold(index_blocks(lines).withColumn("file_name", F.col("path")))
    needs_full_scan = F.col("file_name").isin(*truncated_names) & (
        F.col("broken") | (F.col("record_count") < records)
    )
    full_scan_names = [
        file.file_name
        for file in describe_files(blocks).filter(needs_full_scan).collect()
    ]
    use_head = ~F.col("file_name").isin(*full_scan_names)
    heads = describe_files(blocks).filter(use_head), assemble_records(
        lines, blocks
    ).filter(use_head)
    return CsvFiles(
        *(
            map(
                DataFrame.union,
                heads,
                read_csv_files(spark, folder, full_scan_names, hold),
            )
            if full_scan_names
            else heads
        )
    )


def parse_records(csv: CsvFiles, columns: Sequence[str]) -> DataFrame:
    """Parse records into the given string columns, resolved by name against each file's header.

    Columns absent from the header or the record become null, as do missing-value markers. All other columns of
    ``files`` and ``records`` are preserved.
    """
    width = get_max_header_width(csv.files)
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("fields", name).cast("int")
    )
    layouts = with_csv_fields(csv.files, F.col("header"), width, "fields").withColumn(
        "positions", positions
    )
    records = skew_join(
        csv.records, layouts.drop("header", "fields"), ["file_name"], "inner"
    )
    values = F.transform(
        "positions", lambda position: null_if_missing(F.get("fields", position - 1))
    )
    return (
        with_csv_fields(records, F.col("csv_text"), width, "fields")
        .withColumn("values", values)
        .withColumns(
            {name: F.get("values", index) for index, name in enumerate(columns)}
        )
        .drop("csv_text", "positions", "fields", "values")
    )


def get_max_header_width(files: DataFrame) -> int:
    """Return the number of schema fields needed to parse the widest header."""
    return files.agg(F.max(field_count(F.col("header")))).first()[0] or 1


def with_csv_fields(
    df: DataFrame, record: Column, width: int, output_column: str
) -> DataFrame:
    """Add the first ``width`` fields of a CSV record as an array column."""
    return df.withColumn(output_column, parse_fields(record, width)).withColumn(
        output_column, F.array(f"{output_column}.*")
    )


def _scan_lines(
    spark: SparkSession, folder: Folder, file_names: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the files' lines with their positions, and an expression that maps ``path`` to the file name.

    A file that Spark can't read by its own name is mounted under a ViewFs alias, which copies no data.
    """
    mount_table = uuid4().hex
    paths = []
    mount_options = {}
    for name in file_names:
        if _NEEDS_ALIAS.search(name):
            paths.append(f"viewfs://{mount_table}/{name.encode().hex()}")
            mount_options[
                f"fs.viewfs.mounttable.{mount_table}.link./{name.encode().hex()}"
            ] = folder.uri(name)
            mount_options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
            mount_options["fs.file.impl.disable.cache"] = "true"
        else:
            paths.append(escape_glob(folder / name))
    lines = (
        spark.read.options(**mount_options)
        .text(paths, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("line_id"),
            "value",
        )
    )
    path = F.col("path")
    decoded_alias = F.when(
        path.startswith(f"viewfs://{mount_table}/"),
        F.unhex(F.substring_index(path, "/", -1)).cast("string"),
    )
    file_name = decoded_alias.otherwise(relative_path(spark, folder.path, path))
    return (
        lines.withColumn("block", F.expr(f"line_id DIV {_LINES_PER_BLOCK}")),
        file_name,
    )
