"""Data quality checks for the fact table and control totals for the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import timestamp_ntz_literal
from starcellar.functions.money import sum_money
from starcellar.operators.checks import find_value
from starcellar.operators.joins import skew_join, prevent_broadcast, union_all
from starcellar.plans.progress import get_high_water_mark
from starcellar.plans.rules import DEFAULT_RULES, LoadRules
from starcellar.plans.transform import transform
from starcellar.schemas import (
    DIMENSION_KEYS,
    DIMENSIONS,
    LINE_KEY,
    MISSING,
    MONEY_TOTAL,
    REJECTS,
    SALES_FACT,
    STAGING_SALES,
    UNKNOWN,
    WAREHOUSE_TABLES,
    Table,
)
from starcellar.sources.warehouse import Warehouse, open_warehouse


def warehouse_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return control totals for reconciling the tables after a load, restart or copy."""
    return compute_table_totals(open_warehouse(spark, location))


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each table's row count and, where applicable, active row count and total revenue."""

    def aggregate_table(table: Table) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                F.count_if("is_active") if "is_active" in table.columns else F.lit(None)
            ).alias("active_rows"),
            (sum_money("revenue") if "revenue" in table.columns else F.lit(None)).alias(
                "revenue"
            ),
        )

    return union_all(aggregate_table(table) for table in (*WAREHOUSE_TABLES, REJECTS))


def find_skipped_sales(
    warehouse: Warehouse, high_water_mark: datetime, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Find dated sales staged up to ``high_water_mark`` with no matching fact. ``store`` uses the fact table's format."""
    sales = transform(
        warehouse.read(STAGING_SALES).filter(
            F.col("processed_timestamp") <= timestamp_ntz_literal(high_water_mark)
        ),
        rules,
    )
    dated_sales = sales.filter(F.isnotnull("date")).withColumn(
        "store", F.coalesce("store_id", F.lit(MISSING))
    )
    return skew_join(
        dated_sales,
        prevent_broadcast(warehouse.read(SALES_FACT).select(*LINE_KEY).distinct()),
        LINE_KEY,
        "left_anti",
    )


def find_skipped_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find loadable sales staged at or before the current high-water mark that are missing from the fact table."""
    warehouse = open_warehouse(spark, location)
    skipped = find_skipped_sales(warehouse, get_high_water_mark(warehouse))
    return skipped.select(
        "source_row",
        "file_name",
        *LINE_KEY,
        F.col("date").alias("sale_date"),
        "revenue",
    )


def duplicate_fact_lines(spark: SparkSession, location: str) -> DataFrame:
    """Find invoice lines with multiple facts, and the excess revenue that their superseded facts add to reports.

    A load deduplicates only its own increment, so a correction in a later increment becomes a second fact.
    """
    latest = F.max(F.struct("processed_timestamp", "sales_key", "revenue"))
    line_totals = (
        open_warehouse(spark, location)
        .read(SALES_FACT)
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("facts"),
            latest.alias("latest"),
            sum_money("revenue").alias("revenue"),
        )
    )
    superseded_revenue = F.col("revenue") - F.coalesce("latest.revenue", F.lit(0))
    return line_totals.filter("facts > 1").select(
        *LINE_KEY,
        "facts",
        F.col("latest.sales_key").alias("latest_sales_key"),
        superseded_revenue.cast(MONEY_TOTAL).alias("superseded_revenue"),
    )


def find_value_in_facts(
    spark: SparkSession, location: str, text: str = "4849"
) -> DataFrame:
    """Search dimension keys, store numbers and bottle counts for the substring ``text`` to trace an unexpected value."""
    facts = open_warehouse(spark, location).read(SALES_FACT)
    matches = find_value(
        facts,
        ["sales_key", "invoice_line_no"],
        ["store", *DIMENSION_KEYS, "total_bottles_sold"],
        text,
    )
    return matches.select("sales_key", "column_name", "found_value", "invoice_line_no")


def fact_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report fact counts and revenue for missing (-1) or orphaned foreign keys, per load day and dimension."""
    warehouse = open_warehouse(spark, location)
    foreign_keys = (
        F.col(dimension.surrogate_key).alias(dimension.name) for dimension in DIMENSIONS
    )
    key_totals = (
        warehouse.read(SALES_FACT)
        .select(
            F.col("processed_timestamp").cast("date").alias("day"),
            "revenue",
            *foreign_keys,
        )
        .unpivot(["day", "revenue"], None, "dimension", "key")
        .groupBy("day", "dimension", "key")
        .agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    )
    existing_keys = union_all(
        warehouse.read(dim.table).select(
            F.lit(dim.name).alias("dimension"), F.col(dim.surrogate_key).alias("key")
        )
        for dim in DIMENSIONS
    )
    is_missing = F.col("key") == MISSING
    is_orphaned = ~is_missing & F.isnull("stored")
    return (
        skew_join(
            key_totals,
            existing_keys.distinct().withColumn("stored", F.lit(True)),
            ["dimension", "key"],
        )
        .groupBy(
            F.coalesce(F.col("day").cast("string"), F.lit(UNKNOWN)).alias("load_day"),
            "dimension",
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.sum(F.when(is_missing, F.col("facts")).otherwise(0)).alias("missed"),
            F.sum(F.when(is_orphaned, F.col("facts")).otherwise(0)).alias("dangling"),
            sum_money(F.when(is_missing | is_orphaned, F.col("revenue"))).alias(
                "affected_revenue"
            ),
        )
    )
