"""Invoice-level reports: value quantiles, category reach and market basket analysis."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import month_label, year_quarter_label
from starcellar.functions.money import sum_money
from starcellar.functions.parsing import extract_invoice_no
from starcellar.functions.sketches import distinct_sketch
from starcellar.operators.itemsets import count_items, find_frequent_itemsets
from starcellar.operators.joins import skew_join
from starcellar.plans.star import (
    read_known_store_facts,
    read_purchases,
    with_labels,
    with_sale_date,
)
from starcellar.schemas import ITEM
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import Warehouse, open_warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def approx_category_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each category's distinct store and invoice counts per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    warehouse = open_warehouse(spark, location)
    facts = with_labels(
        with_sale_date(read_known_store_facts(warehouse), warehouse),
        warehouse,
        ITEM,
        "category_name",
    )
    monthly_sketches = (
        facts.withColumn("invoice", extract_invoice_no())
        .groupBy("category_name", F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            distinct_sketch("store").alias("stores"),
            distinct_sketch("store", "invoice").alias("invoices"),
        )
    )
    month = month_label(F.col("month"))
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(month, F.substring_index(month, "-", 1), F.lit("all"))),
        )
        .groupBy("category_name", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("stores_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias(
                "invoices_estimate"
            ),
        )
    )


def approx_invoice_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice values per quarter. An invoice is dated by its earliest line."""
    warehouse = open_warehouse(spark, location)
    invoices = (
        with_sale_date(read_known_store_facts(warehouse), warehouse)
        .groupBy("store", extract_invoice_no())
        .agg(sum_money("revenue").alias("value"), F.min("sale_date").alias("day"))
    )
    quarterly_stats = invoices.groupBy(
        year_quarter_label(F.year("day"), F.quarter("day")).alias("year_quarter")
    ).agg(
        F.count("*").alias("invoices"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return quarterly_stats.select("year_quarter", "invoices", *quantile_columns)


def items_bought_together(
    spark: SparkSession, location: str, min_baskets: int = 3
) -> DataFrame:
    """Return the item pairs that co-occur on at least ``min_baskets`` invoices.

    A lift above 1 means that the pair occurs more often than expected by chance.
    """
    basket_items, total_baskets = _build_baskets(open_warehouse(spark, location))
    pairs = find_frequent_itemsets(basket_items, min_baskets, max_size=2).select(
        F.get("items", 0).alias("item_a"), F.get("items", 1).alias("item_b"), "baskets"
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            count_items(basket_items).toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("baskets").cast("double") * total_baskets / count_product
    )


def frequent_item_sets(
    spark: SparkSession,
    location: str,
    min_baskets: int = 5,
    one_in: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles.

    An itemset must appear on at least ``min_baskets`` invoices and have a support of at least ``1 / one_in``.
    """
    basket_items, total_baskets = _build_baskets(open_warehouse(spark, location))
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(total_baskets / one_in)), max_size
    ).select(
        F.array_join("items", "|").alias("item_set"),
        F.size("items").cast("bigint").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _build_baskets(warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) pairs and the basket count, treating each invoice as a basket."""
    basket_id = F.concat_ws(":", F.col("store").cast("string"), extract_invoice_no())
    basket_items = checkpoint(
        read_purchases(warehouse)
        .select(basket_id.alias("basket"), F.col("itemno").alias("item"))
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()
