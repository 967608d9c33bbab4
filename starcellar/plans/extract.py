"""Extract: ingest new CSV files into staging as raw text, and record them in the processed-files ledger."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.functions.dates import timestamp_ntz_literal
from starcellar.plans.progress import get_high_water_mark
from starcellar.schemas import FEED_COLUMNS, PROCESSED_FILES, STAGING_SALES, Table
from starcellar.sources.landing import (
    CsvFiles,
    parse_records,
    is_csv,
    list_files,
    read_csv_files,
    pin_file_splits,
    create_string_dataframe,
)
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, run_time_to_batch

logger = logging.getLogger(__name__)

REFUSED_FILES = Table(
    "refused_files",
    {"file_name": "string", "reason": "string", "refused_at": "timestamp_ntz"},
)

FileValidator = Callable[[DataFrame], Mapping[str, str]]
"""Validates rows before staging and returns a mapping of rejected file names to rejection reasons."""


def discover_new_files(listing: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the listed CSV files whose relative path is not in ``processed_files``."""
    return listing.filter(is_csv()).join(processed_files, "file_name", "left_anti")


def extract(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    listing: DataFrame | None = None,
    screen: FileValidator | None = None,
) -> list[str]:
    """Stage new files from the landing folder, or from ``listing`` if given, and return the newly recorded file names.

    Staging is written before the ledger. If a previous run failed between the two writes, its files are recorded
    without being staged again. Rows staged with a run time that the warehouse has already passed would never be
    loaded, so in that case the files are deferred to a later run.

    A file that has an unclosed quote or fails the ``screen`` validator is rejected entirely; the others are still staged.
    It is logged as an error, listed in ``refused_files`` and left out of the ledger, so that it can be resubmitted.
    """
    batch = run_time_to_batch(run_time)
    last_recorded_batch = warehouse.last_batch(PROCESSED_FILES)
    unrecorded_writes = [
        write
        for write in warehouse.writes(STAGING_SALES)
        if write.batch > last_recorded_batch
    ]
    listing = list_files(warehouse.spark, landing) if listing is None else listing
    candidates = listing.select("file_name", F.lit(False).alias("staged")).unionByName(
        warehouse.read(STAGING_SALES, unrecorded_writes)
        .select("file_name", F.lit(True).alias("staged"))
        .distinct()
    )
    # Spark's readers need a list of paths, so only the file names are collected to the driver.
    new_files = discover_new_files(
        candidates, warehouse.read(PROCESSED_FILES)
    ).collect()
    file_names = {file.file_name for file in new_files}
    if not file_names:
        return []
    last_processed_batch = max(
        last_recorded_batch, run_time_to_batch(get_high_water_mark(warehouse))
    )
    if batch <= last_processed_batch or any(
        batch < write.batch for write in unrecorded_writes
    ):
        logger.warning(
            "%d new files wait for a run time later than %s", len(file_names), run_time
        )
        return []

    unstaged_files = sorted(
        file_names - {file.file_name for file in new_files if file.staged}
    )
    rejected_files = (
        _stage_files(warehouse, landing, unstaged_files, run_time, screen)
        if unstaged_files
        else {}
    )
    if rejected_files:
        _log_refused_files(warehouse, rejected_files, run_time)
    accepted_files = sorted(file_names - rejected_files.keys())
    if accepted_files:
        entries = create_string_dataframe(warehouse.spark, file_name=accepted_files)
        warehouse.append_small(
            PROCESSED_FILES,
            entries.withColumn("processed_timestamp", timestamp_ntz_literal(run_time)),
            batch,
        )
    logger.info("Staged %d files from %s", len(accepted_files), landing)
    return accepted_files


def _stage_files(
    warehouse: Warehouse,
    landing: str,
    file_names: Sequence[str],
    run_time: datetime,
    screen: FileValidator | None,
) -> dict[str, str]:
    """Stage the files' rows with their file name, row number and run time, and return the rejected files."""
    spark = warehouse.spark
    with Scratch() as scratch, pin_file_splits(spark):
        files, records = read_csv_files(spark, landing, file_names, scratch.table)
        files = files.toArrow().sort_by("file_name")
        rejected_files = dict.fromkeys(
            files.filter(files["broken"])["file_name"].to_pylist(), "unclosed_quote"
        )
        files = files.append_column(
            "rows_through", pyarrow.compute.cumulative_sum(files["record_count"])
        )
        row_offset = (
            _get_max_source_row(warehouse)
            + F.col("rows_through")
            - F.col("record_count")
        )
        df = parse_records(
            CsvFiles(spark.createDataFrame(files), records), FEED_COLUMNS
        ).withColumns(
            {
                "source_row": row_offset + F.col("record_no"),
                "row_in_file": F.col("record_no"),
                "processed_timestamp": timestamp_ntz_literal(run_time),
            }
        )
        if screen:
            df = scratch.table(df)
            rejected_files |= screen(df)
            df = df.filter(~F.col("file_name").isin(*rejected_files))
        if len(rejected_files) < len(file_names):
            warehouse.append(STAGING_SALES, df, run_time_to_batch(run_time))
    return rejected_files


def _log_refused_files(
    warehouse: Warehouse, rejected_files: Mapping[str, str], run_time: datetime
) -> None:
    for file_name, reason in rejected_files.items():
        logger.error(
            "%s is refused and stays in the landing folder: %s", file_name, reason
        )
    entries = create_string_dataframe(
        warehouse.spark,
        file_name=list(rejected_files),
        reason=list(rejected_files.values()),
    )
    new_entries = entries.join(
        warehouse.read(REFUSED_FILES), entries.columns, "left_anti"
    )
    if not new_entries.isEmpty():
        warehouse.append_small(
            REFUSED_FILES,
            new_entries.withColumn("refused_at", timestamp_ntz_literal(run_time)),
        )


def _get_max_source_row(warehouse: Warehouse) -> int:
    """Return the maximum staged row id. Ids increase monotonically, so it is in the latest non-empty write."""
    for write in reversed(warehouse.writes(STAGING_SALES)):
        max_source_row = (
            warehouse.read(STAGING_SALES, [write]).agg(F.max("source_row")).first()[0]
        )
        if max_source_row is not None:
            return max_source_row
    return 0
