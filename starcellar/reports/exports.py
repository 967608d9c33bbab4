"""File exports for downstream systems. Each export writes to a new directory, by default under the shared directory."""

import math
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.csv_text import CSV_OPTIONS
from starcellar.functions.dates import month_label
from starcellar.operators.batches import split_batches
from starcellar.plans.star import with_attributes
from starcellar.schemas import (
    ARRIVAL_ORDER,
    FEED_COLUMNS,
    ITEM,
    LINE_KEY,
    MEASURES,
    SALES_FACT,
    STAGING_SALES,
    STORE,
    UNKNOWN,
    VENDOR,
)
from starcellar.sources.folders import escape_glob
from starcellar.sources.scratch import make_temp_path
from starcellar.sources.warehouse import open_warehouse

BACKFILL_COLUMN = "total_sale"
WIDE_ATTRIBUTES = {
    STORE: ("address", "city", "zipcode", "county"),
    ITEM: ("itemno", "im_desc", "category_name", "bottle_volume_ml"),
    VENDOR: ("vendor_no", "vendor_name"),
}


def export_csv_batches(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    chunk_rows: int = 100_000,
    backfill_chunks: int = 10,
    increments: int = 4,
) -> DataFrame:
    """Export the staged feed as a backfill CSV and equal-sized incremental CSVs, and return the row-to-file mapping.

    The first ``backfill_chunks`` chunks form the backfill, and each later chunk gets its own file. The chunk size
    is reduced for small feeds to still produce about ``increments`` incremental files. Each file is written by a
    single task under ``export_name=<name>/``, and none is larger than the backfill.
    """
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .select(*ARRIVAL_ORDER, *FEED_COLUMNS)
    )
    chunk_size = max(
        1, min(chunk_rows, math.ceil(staged.count() / (backfill_chunks + increments)))
    )
    batch = F.col("batch")
    export_name = F.when(batch == 0, BACKFILL_COLUMN).otherwise(
        F.concat_ws("_", F.lit("chunk"), batch + backfill_chunks)
    )
    batched = split_batches(
        staged, ARRIVAL_ORDER, backfill_chunks * chunk_size, chunk_size
    ).withColumns({"export_name": export_name, "row_in_export": F.col("row_in_batch")})
    (
        batched.repartition("export_name")
        .sortWithinPartitions("export_name", "row_in_export")
        .select("export_name", *FEED_COLUMNS)
        .write.partitionBy("export_name")
        .options(header=True, **CSV_OPTIONS)
        .csv(target or make_temp_path(spark, "csv-batches"))
    )
    return batched.select("source_row", "export_name", "row_in_export")


def export_wide_sales(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Denormalise the star schema into a wide Parquet table for dashboards, partitioned by month, and return it."""
    warehouse = open_warehouse(spark, location)
    facts = with_attributes(warehouse.read(SALES_FACT), warehouse, WIDE_ATTRIBUTES)
    month = F.coalesce(month_label(F.col("sale_date")), F.lit(UNKNOWN)).alias(
        "sale_month"
    )
    wide_sales = facts.select(
        "sales_key",
        *LINE_KEY,
        "sale_date",
        month,
        *chain(*WIDE_ATTRIBUTES.values()),
        *MEASURES,
    )
    path = target or make_temp_path(spark, "wide-sales")
    # The rebalance hint co-locates each month's rows while splitting skewed months across multiple tasks.
    wide_sales.hint("rebalance", "sale_month").write.partitionBy("sale_month").parquet(
        path
    )
    return (
        spark.read.schema(wide_sales.schema)
        .parquet(escape_glob(path))
        .select(*wide_sales.columns)
    )
