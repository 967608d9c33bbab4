"""Pre-load validation of landing files and post-load reconciliation of the processed-files ledger.

The file checks read the ``landing`` directory if one is given. Otherwise they read the snapshot stored in the
``landing_files`` and ``landing_records`` tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.csv_text import field_count, is_blank, null_if_missing
from starcellar.functions.logic import all_matching_labels, first_matching_label
from starcellar.operators.joins import skew_join
from starcellar.operators.windows import top_per_group
from starcellar.schemas import (
    FEED_COLUMNS,
    IDENTIFYING_COLUMNS,
    LANDING_FILES,
    LANDING_RECORDS,
    PROCESSED_FILES,
    STAGING_SALES,
)
from starcellar.sources.landing import (
    CsvFiles,
    is_csv,
    list_files,
    read_csv_files,
    read_csv_heads,
    pin_file_splits,
    get_max_header_width,
    with_csv_fields,
)
from starcellar.sources.scratch import Scratch, checkpoint
from starcellar.sources.warehouse import Warehouse, open_warehouse


def landing_file_check(
    spark: SparkSession, location: str, landing: str | None = None
) -> DataFrame:
    """Report each landing file's status, missing required columns and records with the wrong field count."""
    warehouse = open_warehouse(spark, location)
    return _inspect_landing_files(
        warehouse, landing, read_csv_files, partial(_check_files, warehouse)
    )


def _check_files(
    warehouse: Warehouse, files: DataFrame, records: DataFrame
) -> DataFrame:
    width_counts = records.groupBy(
        "file_name", field_count(F.col("csv_text")).alias("width")
    ).count()
    csv_files = files.filter(is_csv())
    headers = with_csv_fields(
        csv_files, F.col("header"), get_max_header_width(csv_files), "names"
    ).select(
        "file_name",
        all_matching_labels(
            {
                name: ~F.array_contains("names", name).eqNullSafe(True)
                for name in IDENTIFYING_COLUMNS
            }
        ).alias("missing_required"),
        F.coalesce(field_count(F.col("header")), F.lit(0)).alias("header_fields"),
    )
    width_diff = F.col("width") - F.col("header_fields")
    conditions = {
        "records": width_diff.isNotNull(),
        "short_records": width_diff < 0,
        "long_records": width_diff > 0,
    }
    metrics = (
        skew_join(
            headers, width_counts, ["file_name"], where=F.col("header_fields") > 0
        )
        .groupBy(*headers.columns)
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    processed_files = (
        warehouse.read(PROCESSED_FILES)
        .select("file_name", F.lit(True).alias("recorded"))
        .distinct()
    )
    status = first_matching_label(
        {"not_csv": ~is_csv(), "processed": F.col("recorded")}, "new"
    )
    statuses = files.join(processed_files, "file_name", "left").select(
        "file_name", status.alias("status")
    )
    return statuses.join(metrics, "file_name", "left")


def preview_landing_files(
    spark: SparkSession,
    location: str,
    landing: str | None = None,
    rows: int = 5,
    columns: int = len(FEED_COLUMNS),
) -> DataFrame:
    """Preview the first ``columns`` fields of the first ``rows`` records in each CSV file, with their header names."""
    read_heads = partial(read_csv_heads, records=rows)
    return _inspect_landing_files(
        open_warehouse(spark, location),
        landing,
        read_heads,
        partial(_preview, rows, columns),
    )


def _preview(
    rows: int, columns: int, files: DataFrame, records: DataFrame
) -> DataFrame:
    headers = with_csv_fields(files.filter(is_csv()), F.col("header"), columns, "names")
    first_records = top_per_group(
        records, ["file_name"], ["record_no"], rows, "row_in_file"
    )
    return (
        with_csv_fields(first_records, F.col("csv_text"), columns, "values")
        .join(headers.withColumn("width", field_count(F.col("header"))), "file_name")
        .select(
            "file_name",
            "row_in_file",
            "width",
            F.posexplode(F.arrays_zip("names", "values")),
        )
        .filter("pos < width")
        .select(
            "file_name",
            "row_in_file",
            (F.col("pos") + 1).cast("bigint").alias("position"),
            F.col("col.names").alias("column_name"),
            null_if_missing(F.col("col.values")).alias("field_value"),
        )
    )


def ledger_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile staging with the ledger, flagging files that are unrecorded, staged or recorded twice, or have no rows."""
    warehouse = open_warehouse(spark, location)
    staged_counts = (
        warehouse.read(STAGING_SALES)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct(F.col("processed_timestamp").cast("date")).alias(
                "staging_days"
            ),
        )
    )
    ledger_counts = (
        warehouse.read(PROCESSED_FILES)
        .groupBy("file_name")
        .agg(F.count("*").alias("ledger_entries"))
    )
    conditions = {
        "unrecorded": F.col("ledger_entries") == 0,
        "staged_twice": F.col("staging_days") > 1,
        "recorded_twice": F.col("ledger_entries") > 1,
        "no_rows": F.col("staged_rows") == 0,
    }
    return (
        staged_counts.join(ledger_counts, "file_name", "full")
        .fillna(0)
        .withColumn("status", first_matching_label(conditions, "ok"))
    )


def _inspect_landing_files(
    warehouse: Warehouse,
    landing: str | None,
    read_csv: Callable[..., CsvFiles],
    build_report: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``build_report`` to the landing file listing and the non-blank CSV records."""
    if landing is None:
        records = warehouse.read(LANDING_RECORDS).filter(
            is_csv() & ~is_blank(F.col("csv_text"))
        )
        return build_report(warehouse.read(LANDING_FILES), records)
    listing = list_files(warehouse.spark, landing)
    with Scratch() as scratch, pin_file_splits(warehouse.spark):
        csv = read_csv(
            warehouse.spark,
            landing,
            [name for (name,) in listing.filter(is_csv()).collect()],
            scratch.table,
        )
        return checkpoint(
            build_report(listing.join(csv.files, "file_name", "left"), csv.records)
        )
