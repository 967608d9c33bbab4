"""Item-level reports: price history, ABC classification and quantity outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import first_matching_label
from starcellar.functions.money import sum_money
from starcellar.functions.parsing import parse_date, number, normalise_id
from starcellar.operators.cleaning import select_once
from starcellar.operators.dedup import dedup_keep_last
from starcellar.operators.history import collapse_to_periods
from starcellar.operators.joins import skew_join
from starcellar.operators.windows import (
    with_running_columns,
    exact_median,
    lag_struct,
    running_count,
    running_sum,
)
from starcellar.plans.star import with_sale_date, with_version_attributes
from starcellar.schemas import (
    ARRIVAL_ORDER,
    ITEM,
    ITEM_DIM,
    LINE_KEY,
    MONEY_TOTAL,
    SALES_FACT,
    STAGING_SALES,
)
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

# Cumulative profit cutoff for each class, as a percentage of total profit. The remaining items are class C.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def item_price_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's retail price history by sale date, including changes a load collapses into one version."""
    prices = select_once(
        open_warehouse(spark, location).read(STAGING_SALES),
        normalise_id("itemno").alias("itemno"),
        parse_date("date").alias("day"),
        number("state_bottle_retail").alias("price"),
        *ARRIVAL_ORDER,
    ).filter("itemno IS NOT NULL AND day IS NOT NULL AND price > 0")
    closing_prices = dedup_keep_last(prices, ["itemno", "day"], ARRIVAL_ORDER)
    return collapse_to_periods(closing_prices, "itemno", "day", ["price"]).select(
        "itemno",
        F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        "price",
        F.col("days").alias("sale_days"),
    )


def item_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank profitable items by descending profit and classify them as A, B or C by cumulative profit share."""
    warehouse = open_warehouse(spark, location)
    version_totals = (
        warehouse.read(SALES_FACT)
        .groupBy("item_key")
        .agg(F.sum("profit").alias("profit"))
    )
    items = checkpoint(
        with_version_attributes(version_totals, warehouse, ITEM, "itemno", how="inner")
        .groupBy("itemno")
        .agg(sum_money("profit").alias("profit"))
        .filter("profit > 0")
    )
    profit = F.col("profit")
    cumulative = F.col("cumulative")
    total = F.col("total")
    ranked = with_running_columns(
        items.withColumn("loss", -profit),
        [],
        ["loss", "itemno"],
        place=running_count(),
        cumulative=running_sum(profit),
    ).withColumn("total", items.agg(F.sum(profit)).scalar())
    class_rules = {
        name: (cumulative - profit) * 100 < total * percent
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        *("itemno", "place", "profit"),
        cumulative.cast(MONEY_TOTAL).alias("cumulative_profit"),
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        first_matching_label(class_rules, "C").alias("abc_class"),
    )


def price_change_effect(
    spark: SparkSession, location: str, days: int = 56
) -> DataFrame:
    """Sum the bottles sold in the ``days`` before and after each retail price change in the item dimension."""
    warehouse = open_warehouse(spark, location)
    versions = warehouse.read(ITEM_DIM).select(
        "item_key",
        "itemno",
        F.col("start_date").alias("change_date"),
        F.col("state_bottle_retail").alias("new_price"),
    )
    changes = checkpoint(
        with_running_columns(
            versions,
            ["itemno"],
            ["change_date", "item_key"],
            before=lag_struct("new_price"),
        )
        .select(
            "item_key",
            "itemno",
            "change_date",
            F.col("before.new_price").alias("old_price"),
            "new_price",
        )
        .filter("old_price > 0 AND new_price > 0 AND old_price != new_price")
    )
    # Reduce both sides of the range join to one row per item and day, however often the item sold or changed.
    facts = with_version_attributes(
        with_sale_date(warehouse.read(SALES_FACT), warehouse),
        warehouse,
        ITEM,
        "itemno",
        how="inner",
    )
    daily_sales = facts.groupBy("itemno", "sale_date").agg(
        F.sum("total_bottles_sold").alias("bottles")
    )
    day_offset = F.datediff("sale_date", "change_date")
    change_dates = changes.select("itemno", "change_date").distinct()
    effects = (
        skew_join(
            daily_sales,
            change_dates,
            ["itemno"],
            "inner",
            where=day_offset.between(-days, days - 1),
        )
        .groupBy("itemno", "change_date")
        .agg(
            F.sum(F.when(day_offset < 0, F.col("bottles"))).alias("bottles_before"),
            F.sum(F.when(day_offset >= 0, F.col("bottles"))).alias("bottles_after"),
        )
    )
    return skew_join(changes, effects, ["itemno", "change_date"]).fillna(
        0, ["bottles_before", "bottles_after"]
    )


def unusual_quantities(
    spark: SparkSession, location: str, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Find likely data entry errors: facts with more than ``factor`` times their item's median bottle count."""
    warehouse = open_warehouse(spark, location)
    sales = warehouse.read(SALES_FACT).filter("total_bottles_sold > 0")
    version_histogram = sales.groupBy("item_key", "total_bottles_sold").agg(
        F.count("*").alias("item_lines")
    )
    item_histogram = with_version_attributes(
        version_histogram, warehouse, ITEM, "itemno", how="inner"
    )
    item_medians = exact_median(
        item_histogram, ["itemno"], "total_bottles_sold", "item_lines"
    )
    # Every median is at least one bottle, so predicate pushdown can filter out most facts in the scan.
    bottles = F.col("total_bottles_sold")
    median = F.col("median")
    candidates = with_version_attributes(
        sales.filter(bottles > factor), warehouse, ITEM, "itemno", how="inner"
    )
    return (
        skew_join(candidates, item_medians, ["itemno"], "inner")
        .filter((F.col("item_lines") >= min_lines) & (bottles > factor * median))
        .select(
            "sales_key",
            *LINE_KEY,
            "itemno",
            bottles,
            "item_lines",
            median.alias("median_bottles"),
        )
    )
