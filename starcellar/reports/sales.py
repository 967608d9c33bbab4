"""Sales totals by category, geography, vendor and weekday.

Facts are aggregated as stored, including duplicate lines, returns and the -1 placeholder. Null measures count as 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcellar.functions.dates import WEEKDAYS, year_quarter_label
from starcellar.functions.logic import first_matching_label
from starcellar.functions.money import sum_money
from starcellar.operators.windows import top_per_group
from starcellar.plans.star import with_labels, with_sale_date, with_version_attributes
from starcellar.schemas import ITEM, SALES_FACT, STORE, VENDOR, VENDOR_DIM
from starcellar.sources.warehouse import Warehouse, open_warehouse


def monthly_category_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue, profit and bottles per category, with year-over-year revenue growth."""
    warehouse = open_warehouse(spark, location)
    totals = (
        with_labels(_read_dated_facts(warehouse), warehouse, ITEM, "category_name")
        .groupBy(
            "category_name", "year", F.month("sale_date").cast("bigint").alias("month")
        )
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_money("profit").alias("profit"),
            _sum_bottles(),
        )
    )
    prior_year_window = (
        Window.partitionBy("category_name", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return totals.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    ).withColumn(
        "growth",
        _safe_ratio(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")),
    )


def geography_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by store, city and county, with a grand total. ``grain`` gives each row's aggregation level."""
    warehouse = open_warehouse(spark, location)
    version_totals = (
        warehouse.read(SALES_FACT)
        .groupBy("store_key", "store")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.sum("total_volume_sold_in_liters").alias("liters"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero-count placeholder row.
    placeholder_row = spark.range(1, numPartitions=1).select(
        F.lit(0).alias("line_count")
    )
    rollup_columns = {"total": "county", "county": "city", "city": "store"}
    grain = first_matching_label(
        {name: F.grouping(column) == 1 for name, column in rollup_columns.items()},
        "store",
    )
    totals = (
        with_labels(version_totals, warehouse, STORE, "county", "city")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("county", "city", "store")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            *(sum_money(name).alias(name) for name in ("revenue", "profit", "liters")),
        )
    )
    margin = F.coalesce(
        _safe_ratio(F.col("profit"), F.col("revenue")) * 100, F.lit(0.0)
    )
    return totals.filter("line_count > 0 OR grain = 'total'").select(
        "grain",
        "county",
        "city",
        "store",
        "line_count",
        "revenue",
        "profit",
        "liters",
        margin.alias("margin"),
    )


def top_items_per_county(
    spark: SparkSession, location: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` items by revenue for each county and year."""
    warehouse = open_warehouse(spark, location)
    facts = with_version_attributes(
        _read_dated_facts(warehouse), warehouse, ITEM, "itemno", how="inner"
    )
    totals = (
        with_labels(facts, warehouse, STORE, "county")
        .groupBy("year", "county", "itemno")
        .agg(sum_money("revenue").alias("revenue"), _sum_bottles())
    )
    top_items = top_per_group(
        totals, ["year", "county"], [F.desc("revenue"), "itemno"], places, "place"
    )
    return top_items.select("year", "county", "place", "itemno", "revenue", "bottles")


def vendor_share_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return each vendor's yearly revenue, profit, market share and rank, labelled with its current name."""
    warehouse = open_warehouse(spark, location)
    agg_exprs = [sum_money(name).alias(name) for name in ("revenue", "profit")]
    version_totals = (
        _read_dated_facts(warehouse).groupBy("year", "vendor_key").agg(*agg_exprs)
    )
    totals = (
        with_labels(version_totals, warehouse, VENDOR, "vendor_no")
        .groupBy("year", "vendor_no")
        .agg(*agg_exprs)
    )
    current_names = (
        warehouse.read(VENDOR_DIM)
        .filter("is_active")
        .groupBy("vendor_no")
        .agg(F.max_by("vendor_name", "vendor_key").alias("vendor_name"))
    )
    # Each window partition has one row per vendor, so its size doesn't grow with sales volume.
    year_window = Window.partitionBy("year")
    return totals.join(current_names, "vendor_no", "left").select(
        *("year", "vendor_no", "vendor_name", "revenue", "profit"),
        _safe_ratio(F.col("revenue"), F.sum("revenue").over(year_window)).alias(
            "share"
        ),
        F.rank()
        .over(year_window.orderBy(F.desc("revenue")))
        .cast("bigint")
        .alias("place"),
    )


def weekday_sales_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Pivot liters sold by weekday for each county and quarter, for delivery planning."""
    warehouse = open_warehouse(spark, location)
    weekday = F.weekday("sale_date")
    liters = F.col("total_volume_sold_in_liters")
    day_columns = [name.lower() for name in WEEKDAYS]
    return (
        with_labels(_read_dated_facts(warehouse), warehouse, STORE, "county")
        .groupBy("county", "year", F.quarter("sale_date").alias("quarter"))
        .agg(
            *(
                sum_money(F.when(weekday == index, liters)).alias(day)
                for index, day in enumerate(day_columns)
            )
        )
        .select(
            "county",
            year_quarter_label(F.col("year"), F.col("quarter")).alias("year_quarter"),
            *day_columns,
        )
    )


def _read_dated_facts(warehouse: Warehouse) -> DataFrame:
    return with_sale_date(warehouse.read(SALES_FACT), warehouse).withColumn(
        "year", F.year("sale_date").cast("bigint")
    )


def _sum_bottles() -> Column:
    return F.coalesce(F.sum("total_bottles_sold"), F.lit(0)).alias("bottles")


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio of two amounts, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
