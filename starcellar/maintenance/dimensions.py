"""Repair jobs for the dimension tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import date_attributes, parse_date_key
from starcellar.functions.money import sum_money
from starcellar.functions.parsing import store_id
from starcellar.operators.cleaning import fill_unknown, select_once
from starcellar.operators.dedup import (
    dedup_drop_first,
    dedup_keep_first,
    dedup_keep_last,
)
from starcellar.operators.history import repair_history, collapse_to_periods
from starcellar.operators.joins import skew_join
from starcellar.operators.keys import add_surrogate_keys
from starcellar.operators.scd2 import scd2_open_versions, with_new_keys
from starcellar.plans.progress import read_progress
from starcellar.plans.rules import default_run_time
from starcellar.plans.transform import get_latest_attributes, parse_lines, to_sales
from starcellar.quality.dimensions import union_dimension_reports
from starcellar.schemas import (
    ADDRESS_COLUMNS,
    ARRIVAL_ORDER,
    DATE,
    DATE_DIM,
    DIMENSIONS,
    ITEM,
    ITEM_DIM,
    LINE_KEY,
    MISSING,
    SALES_FACT,
    STAGING_SALES,
    STORE,
    STORE_DIM,
    Dimension,
)
from starcellar.session import run_concurrently
from starcellar.sources.scratch import Scratch, checkpoint, make_temp_path
from starcellar.sources.warehouse import Warehouse, open_for_writing, open_warehouse


def drop_duplicate_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate active rows by natural key, keeping the lowest surrogate key. Closed versions are all preserved.

    ``copies`` is the number of input rows that each output row represents.
    """
    keys = [dimension.natural_key]
    order_by = [dimension.surrogate_key]
    if dimension is DATE:
        return dedup_keep_first(df, keys, order_by)
    history = df.filter("is_active IS NOT TRUE").withColumn("copies", F.lit(1))
    return dedup_keep_first(df.filter("is_active"), keys, order_by).unionByName(history)


def repair_duplicates(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Deduplicate and overwrite the given dimensions, and return the remaining rows of each."""

    def deduplicate(dimension: Dimension) -> DataFrame:
        deduplicated = drop_duplicate_rows(warehouse.read(dimension.table), dimension)
        warehouse.replace(dimension.table, deduplicated)
        return deduplicated

    return dict(
        zip(
            dimensions,
            run_concurrently(warehouse.spark, deduplicate, dimensions),
            strict=True,
        )
    )


def repair_dimension_duplicates(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dates and active versions, and return each remaining row with its count of removed duplicates."""
    deduplicated = repair_duplicates(
        open_for_writing(spark, location, target), DIMENSIONS
    )

    def build_summary(dimension: Dimension) -> DataFrame:
        key = F.col(dimension.surrogate_key).alias("surrogate_key")
        return deduplicated[dimension].select(
            dimension.natural_key, key, (F.col("copies") - 1).alias("removed_rows")
        )

    return union_dimension_reports(DIMENSIONS, build_summary).select(
        "dimension", "surrogate_key", "natural_key", "removed_rows"
    )


def repair_item_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Fix validity gaps and overlaps in the item dimension, reopen closed items and restore missing descriptions."""
    warehouse = open_for_writing(spark, location, target)
    repaired = checkpoint(repair_history(warehouse.read(ITEM_DIM), ITEM))
    warehouse.replace(ITEM_DIM, repaired)
    return repaired.select(
        "item_key",
        "itemno",
        "im_desc",
        "start_date",
        "end_date",
        "is_active",
        "repaired",
    )


def replay_store_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Rebuild the store dimension in a single pass, as if one load had run per staging day.

    The surrogate keys are regenerated and won't match existing facts, so the target's fact table must be empty.
    """
    target_warehouse = Warehouse(spark, target or make_temp_path(spark, "warehouse"))
    if not target_warehouse.read(SALES_FACT).isEmpty():
        raise ValueError(
            f"The facts at {target} depend on the store dimension that is there now"
        )
    staged = open_warehouse(spark, location).read(STAGING_SALES)
    staged = staged.withColumn("load_day", F.col("processed_timestamp").cast("date"))
    lines = (
        to_sales(
            parse_lines(
                dedup_drop_first(staged, [*LINE_KEY, "load_day"], ARRIVAL_ORDER)
            )
        )
        .select("store_id", "load_day", *ADDRESS_COLUMNS, *ARRIVAL_ORDER)
        .filter(F.isnotnull("store_id"))
    )
    daily_snapshots = dedup_keep_last(lines, ["store_id", "load_day"], ARRIVAL_ORDER)
    versions = collapse_to_periods(
        daily_snapshots, "store_id", "load_day", ADDRESS_COLUMNS
    )
    keyed = add_surrogate_keys(
        versions, "store_key", ["store_id", "start_date"], above=0
    )
    return target_warehouse.replace(STORE_DIM, keyed).select(
        "store_id", "start_date", *ADDRESS_COLUMNS, "end_date", "is_active"
    )


def add_missing_dates(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Insert dates that facts reference but the date dimension lacks, so date-based reports include those facts.

    Returns the inserted dates with the fact count and revenue recovered for each. Invalid date keys are skipped.
    """
    warehouse = open_for_writing(spark, location, target)
    new_dates = checkpoint(
        warehouse.read(SALES_FACT)
        .groupBy("date_key")
        .agg(
            F.count("*").alias("recovered_facts"),
            sum_money("revenue").alias("recovered_revenue"),
        )
        .join(warehouse.read(DATE_DIM), "date_key", "left_anti")
        .transform(
            select_once,
            "date_key",
            "recovered_facts",
            "recovered_revenue",
            parse_date_key().alias("date"),
        )
        .filter(F.isnotnull("date"))
        .withColumns(date_attributes("date"))
    )
    if not new_dates.isEmpty():
        warehouse.append_small(DATE_DIM, new_dates)
    return new_dates.select(*DATE_DIM.columns, "recovered_facts", "recovered_revenue")


def add_missing_stores(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert stores that facts reference but the dimension lacks, rekey those facts, and return the new rows.

    A store's address comes from its latest staged row, if there is one.
    """
    warehouse = open_for_writing(spark, location, target)
    run_time = run_time or default_run_time(target)
    facts = warehouse.read(SALES_FACT)
    versions = warehouse.read(STORE_DIM)
    missing_stores = (
        facts.filter(F.col("store") != MISSING)
        .groupBy(F.col("store").alias("store_id"))
        .agg(F.count("*").alias("rekeyed_facts"))
        .join(versions, "store_id", "left_anti")
    )
    addresses = get_latest_attributes(
        warehouse.read(STAGING_SALES).withColumn("store_id", store_id()), STORE
    )
    stores = fill_unknown(
        missing_stores.join(addresses, "store_id", "left"), ADDRESS_COLUMNS
    )
    max_store_key = read_progress(warehouse, ["store_key"]).greatest_keys["store_key"]
    new_stores = checkpoint(
        scd2_open_versions(
            with_new_keys(stores, versions, STORE, max_store_key), run_time.date()
        )
    )
    if not new_stores.isEmpty():
        # Write the facts first: the stores remain missing until the dimension is written, so a retry still finds them.
        _update_fact_store_keys(warehouse, new_stores)
        warehouse.append(STORE_DIM, new_stores)
    validity_columns = ("start_date", "end_date", "is_active")
    return new_stores.select(
        "store_id", "store_key", *ADDRESS_COLUMNS, *validity_columns, "rekeyed_facts"
    )


def _update_fact_store_keys(warehouse: Warehouse, stores: DataFrame) -> None:
    with Scratch() as scratch:
        new_keys = scratch.table(
            stores.selectExpr("store_id AS store", "store_key AS new_key")
        )

        def rekey(facts: DataFrame) -> DataFrame:
            return skew_join(facts, new_keys, ["store"]).withColumn(
                "store_key", F.coalesce("new_key", "store_key")
            )

        warehouse.rewrite(SALES_FACT, new_keys.select("store"), rekey)
