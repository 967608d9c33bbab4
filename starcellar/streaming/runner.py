"""Helpers for running streaming queries whose micro-batches write to warehouse tables."""

from collections.abc import Callable
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import any_of
from starcellar.schemas import Table
from starcellar.sources.scratch import make_temp_path
from starcellar.sources.warehouse import Warehouse

MAX_FILES_PER_BATCH = 10_000
MAX_KEY_RANGES = 64

WriteBatch = Callable[[DataFrame, int], object]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def open_stream_output(spark: SparkSession, target: str | None) -> Warehouse:
    """Open a stream's output warehouse. Reusing the same ``target`` resumes the stream from its checkpoint."""
    return Warehouse(spark, target or make_temp_path(spark, "stream"))


def stream_paths(
    spark: SparkSession, pattern: str, files_per_batch: int, **options: str | bool
) -> DataFrame:
    """Stream the URIs of existing and new files matching ``pattern`` as a ``path`` column, without opening them."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    # Uploads may preserve an old modification time, so raise maxFileAge to avoid skipping them.
    files_df = reader.load(
        pattern, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **options
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def stream_table(
    source: Warehouse,
    table: Table,
    name: str,
    output: Warehouse,
    write_batch: WriteBatch,
    every: str | None,
) -> None:
    """Run a streaming query over the rows of an append-only table.

    The stream tracks the table's commits, so uncommitted data files are never read.
    """

    def process_commits(commits_df: DataFrame, batch_id: int) -> None:
        write_batch(
            source.read_commits(
                table, [unquote(uri) for (uri,) in commits_df.collect()]
            ),
            batch_id,
        )

    commits_df = stream_paths(
        source.spark, source.commit_pattern(table), MAX_FILES_PER_BATCH
    )
    run_stream(commits_df, name, output, process_commits, every)


def run_stream(
    stream_df: DataFrame,
    name: str,
    output: Warehouse,
    write_batch: WriteBatch,
    every: str | None,
) -> None:
    """Process the available data and return, or run until stopped if given a trigger interval such as '5 seconds'.

    The checkpoint is stored with the output tables so that batch IDs stay in sync with the data. Spark replays
    the last batch after a failure, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", output.folder / f"checkpoints/{name}"
    ).start().awaitTermination()


def read_key_ranges(
    warehouse: Warehouse, log_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Read a log table, filtered to a few ranges of its first clustering key that cover the batch's keys.

    Keys are grouped into ranges by prefix. A late-arriving row therefore adds its own narrow range instead of
    pulling in all subsequent history, and the scan skips the row groups between ranges.
    """
    key = log_table.clustering[0]
    log_df = warehouse.read(log_table)
    if not warehouse.writes(log_table):
        return log_df
    key_str = F.col(key).cast("string")
    for exponent in count():
        ranges_df = batch_df.groupBy(
            F.left(key_str, F.length(key_str) - 3 - 2**exponent)
        ).agg(F.min(key), F.max(key))
        ranges = ranges_df.take(MAX_KEY_RANGES + 1)
        if len(ranges) <= MAX_KEY_RANGES:
            return log_df.filter(
                any_of(
                    [
                        F.lit(False),
                        *(F.col(key).between(low, high) for _, low, high in ranges),
                    ]
                )
            )
