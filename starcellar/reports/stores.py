"""Store-level ordering trends. Facts are reduced to one row per store and day before window functions are applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcellar.functions.money import sum_money
from starcellar.plans.star import read_known_store_facts, with_sale_date
from starcellar.schemas import MONEY_TOTAL
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

TRAILING_DAYS = 28


def store_rolling_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's daily revenue, with a trailing 28-day total and a year-to-date total."""
    warehouse = open_warehouse(spark, location)
    daily_revenue = (
        with_sale_date(read_known_store_facts(warehouse), warehouse)
        .groupBy("store", "sale_date")
        .agg(sum_money("revenue").alias("revenue"))
    )
    trailing_window = (
        Window.partitionBy("store")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy("store", F.year("sale_date")).orderBy("sale_date")
    return daily_revenue.withColumns(
        {
            "revenue_28_days": F.sum("revenue").over(trailing_window).cast(MONEY_TOTAL),
            "revenue_year_to_date": F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL),
        }
    )


def store_order_cadence(
    spark: SparkSession, location: str, quiet_days: int = 90, quiet_gaps: int = 3
) -> DataFrame:
    """Compute each store's order frequency and flag lapsed stores.

    A store has lapsed if its days of inactivity exceed both ``quiet_days`` and ``quiet_gaps`` times its median gap
    between orders. Inactivity is measured as of the latest order date across all stores.
    """
    warehouse = open_warehouse(spark, location)
    orders = with_sale_date(
        read_known_store_facts(warehouse).filter("total_bottles_sold > 0"), warehouse
    )
    gap_days = F.datediff(
        "sale_date",
        F.lag("sale_date").over(Window.partitionBy("store").orderBy("sale_date")),
    )
    store_stats = checkpoint(
        orders.select("store", "sale_date")
        .distinct()
        .withColumn("gap", gap_days.cast("bigint"))
        .groupBy("store")
        .agg(
            F.count("*").alias("order_days"),
            F.min("sale_date").alias("first_order"),
            F.max("sale_date").alias("last_order"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
        )
    )
    days_inactive = F.datediff(
        store_stats.agg(F.max("last_order")).scalar(), "last_order"
    ).cast("bigint")
    lapse_threshold = F.greatest(F.lit(quiet_days), quiet_gaps * F.col("median_gap"))
    return store_stats.withColumn("days_silent", days_inactive).withColumn(
        "lapsed", F.col("days_silent") > lapse_threshold
    )
