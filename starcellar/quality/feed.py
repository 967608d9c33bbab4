"""Profiling and data quality checks for the staged feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import (
    all_matching_labels,
    any_null,
    any_of,
    first_matching_label,
)
from starcellar.functions.parsing import parse_date, is_plain_id, is_plain_price, number
from starcellar.operators.checks import (
    check_decimal_range,
    find_flagged_values,
    require_empty,
)
from starcellar.operators.cleaning import coerce_numeric
from starcellar.operators.dedup import find_first_duplicate_ids
from starcellar.operators.profiling import (
    count_nulls,
    estimate_cardinality,
    estimate_frequent_values,
)
from starcellar.plans.progress import get_high_water_mark
from starcellar.plans.transform import incremental_scan
from starcellar.schemas import (
    ARRIVAL_ORDER,
    ESSENTIAL_COLUMNS,
    FEED_COLUMNS,
    LINE_KEY,
    PRICE_COLUMNS,
    SALE_COLUMNS,
    STAGING_SALES,
)
from starcellar.sources.warehouse import open_warehouse

ID_COLUMNS = ("store", "itemno", "vendor_no")


def null_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls in each feed column, overall and among incomplete rows."""
    return count_nulls(
        open_warehouse(spark, location).read(STAGING_SALES), FEED_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the cardinality of each feed column, for sizing dimensions and detecting drift."""
    return estimate_cardinality(
        open_warehouse(spark, location).read(STAGING_SALES), FEED_COLUMNS
    )


def approx_heavy_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys: stores, items and vendors that account for roughly ``share`` or more of the staged rows."""
    return estimate_frequent_values(
        open_warehouse(spark, location).read(STAGING_SALES), ID_COLUMNS, share
    )


def invalid_numeric_report(spark: SparkSession, location: str) -> DataFrame:
    """Report staged prices and IDs that are missing or not in plain numeric format.

    This is stricter than the load, which still parses ``12.0`` or `` 12`` as an ID, so it detects declining
    source quality before any data is lost.
    """
    predicates = {
        **dict.fromkeys(PRICE_COLUMNS, lambda column: ~is_plain_price(column)),
        **dict.fromkeys(ID_COLUMNS, lambda column: ~is_plain_id(column)),
    }
    staged = open_warehouse(spark, location).read(STAGING_SALES)
    violations = find_flagged_values(
        staged, ["source_row", "file_name"], predicates, "raw_value"
    )
    return violations.select("source_row", "column_name", "file_name", "raw_value")


def price_range_check(
    spark: SparkSession, location: str, fail: bool = False
) -> DataFrame:
    """Find staged prices that overflow the item dimension's decimal type. If ``fail`` is set, raise on any violation."""
    prices = coerce_numeric(
        open_warehouse(spark, location).read(STAGING_SALES), PRICE_COLUMNS
    )
    violations = check_decimal_range(
        prices, ["source_row", "itemno", "file_name"], PRICE_COLUMNS
    )
    if fail:
        require_empty(violations, "Staged prices are too large to store")
    return violations.select(
        "source_row", "column_name", "itemno", "file_name", "price"
    )


def sale_arithmetic_check(
    spark: SparkSession, location: str, tolerance: float = 0.015
) -> DataFrame:
    """Find staged lines whose dollar or liter totals are inconsistent with their bottle count."""
    input_columns = (
        "state_bottle_retail",
        "bottle_volume_ml",
        "sale_bottles",
        "sale_dollars",
        "sale_liters",
    )
    lines = coerce_numeric(
        open_warehouse(spark, location).read(STAGING_SALES), input_columns
    )
    expected = {
        "sale_dollars": F.col("state_bottle_retail") * F.col("sale_bottles"),
        "sale_liters": F.col("bottle_volume_ml") * F.col("sale_bottles") / 1000,
    }
    checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("stated"),
            expr.alias("expected"),
        )
        for name, expr in expected.items()
    )
    return (
        lines.select("source_row", *LINE_KEY, F.inline(F.array(*checks)))
        .filter(F.abs(F.col("stated") - F.col("expected")) > tolerance)
        .select("source_row", "column_name", *LINE_KEY, "stated", "expected")
    )


def dropped_backlog_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged rows that the next load will drop without quarantining, with the ``reason``.

    A 'duplicate' is the first occurrence of a duplicated line. An 'incomplete' row has nulls in ``missing_columns``.
    """
    warehouse = open_warehouse(spark, location)
    missing_columns = all_matching_labels(
        {name: F.isnull(name) for name in ESSENTIAL_COLUMNS}
    )
    backlog = incremental_scan(warehouse, get_high_water_mark(warehouse)).withColumn(
        "missing_columns", missing_columns
    )
    superseded_ids = find_first_duplicate_ids(
        backlog, LINE_KEY, ARRIVAL_ORDER
    ).withColumn("superseded", F.lit(True))
    reason = first_matching_label(
        {"duplicate": F.col("superseded"), "incomplete": F.col("missing_columns") != ""}
    )
    return (
        backlog.join(superseded_ids, "source_row", "left")
        .select(
            "source_row",
            reason.alias("reason"),
            "missing_columns",
            "file_name",
            *LINE_KEY,
            "sale_dollars"
        )
        .filter(F.isnotnull("reason"))
    )


def file_quality_scorecard(
    spark: SparkSession, location: str, late_after_days: int = 45
) -> DataFrame:
    """Report each staged file's duplicate, incomplete, unparseable and late-arriving row counts and sale date range."""
    staged = open_warehouse(spark, location).read(STAGING_SALES)
    has_invalid_number = any_of(
        F.isnotnull(name) & number(name).isNull()
        for name in PRICE_COLUMNS + SALE_COLUMNS
    )
    metrics = (
        staged.withColumn("day", parse_date("date"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(any_null(ESSENTIAL_COLUMNS)).alias("incomplete_rows"),
            F.count_if(F.isnull("day")).alias("undated_rows"),
            F.count_if(has_invalid_number).alias("junk_number_rows"),
            F.count_if(
                F.datediff("processed_timestamp", "day") > late_after_days
            ).alias("late_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    # Every row after a line's first occurrence is a duplicate, so counting first occurrences per file is enough.
    first_occurrences = (
        staged.groupBy(*LINE_KEY)
        .agg(
            F.min(F.struct("processed_timestamp", "file_name"))["file_name"].alias(
                "file_name"
            )
        )
        .groupBy("file_name")
        .count()
    )
    duplicate_count = (F.col("row_count") - F.coalesce("count", F.lit(0))).alias(
        "repeated_rows"
    )
    return metrics.join(first_occurrences, "file_name", "left").select(
        *metrics.columns[:2], duplicate_count, *metrics.columns[2:]
    )
