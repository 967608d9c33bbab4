"""Item recommendations for stores.

An item's score for a store is its popularity (the number of stores that buy it) times the store's affinity for the
item's category. The ranking within a category is therefore the same for every store, so only the top-ranked items
that a store hasn't purchased are candidates. This gives the exact top N without a cross join of stores and items:
the cost scales with the number of purchases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import last_not_null
from starcellar.functions.parsing import store_id, normalise_id
from starcellar.operators.joins import skew_join
from starcellar.operators.windows import (
    with_running_columns,
    number_rows,
    running_count,
    top_per_group,
)
from starcellar.plans.star import read_purchases
from starcellar.schemas import ITEM_DIM, STAGING_SALES
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

PRIOR_ITEMS = 100
"""Smoothing prior: pseudo-purchases added to each store in the overall category mix, to stabilise small stores."""

_STORE_ITEM_KEY = ["store", "itemno"]
_RANKS_PER_RUN = 10_000


def recommend_store_items(
    spark: SparkSession, location: str, places: int = 5
) -> DataFrame:
    """Recommend each store's top ``places`` unpurchased items. ``ordered_later`` flags those it ordered in staging."""
    warehouse = open_warehouse(spark, location)
    latest_category = last_not_null("category_name", ["start_date", "item_key"])
    categories = (
        warehouse.read(ITEM_DIM)
        .groupBy("itemno")
        .agg(latest_category.alias("category"))
    )
    recommendations = recommend(
        checkpoint(read_purchases(warehouse).select(*_STORE_ITEM_KEY).distinct()),
        categories,
        places,
    )
    staged_orders = warehouse.read(STAGING_SALES).select(
        store_id().alias("store"),
        normalise_id("itemno").alias("itemno"),
        F.lit(True).alias("ordered_later"),
    )
    evaluated = recommendations.join(
        staged_orders.distinct(), _STORE_ITEM_KEY, "left"
    ).fillna(False, ["ordered_later"])
    return evaluated.select("store", "place", "itemno", "score", "ordered_later")


def recommend(purchases: DataFrame, categories: DataFrame, places: int) -> DataFrame:
    """Return each store's top ``places`` unpurchased items.

    ``purchases`` holds distinct (``store``, ``itemno``) rows and ``categories`` holds (``itemno``, ``category``) rows.
    """
    items = checkpoint(
        purchases.groupBy("itemno")
        .agg(F.count("*").alias("buyers"), (-F.count("*")).alias("rarity"))
        .join(categories, "itemno", "left")
    )
    store_category_counts = checkpoint(
        skew_join(purchases, items, ["itemno"])
        .groupBy("store", "category")
        .agg(F.count("*").alias("owned"))
    )
    store_totals = store_category_counts.groupBy("store").agg(
        F.sum("owned").alias("owned")
    )

    by_popularity = ["rarity", "itemno"]
    ranked_in_category = with_running_columns(
        items, ["category"], by_popularity, rank=running_count()
    )
    candidates = (
        _select_top_candidates(
            store_category_counts, ranked_in_category, ["category"], places
        )
        # Categories that a store has never purchased from have equal affinity, so one global ranking covers them all.
        .unionByName(
            _select_top_candidates(
                store_totals, number_rows(items, by_popularity, "rank"), [], places
            )
        )
        .join(purchases, _STORE_ITEM_KEY, "left_anti")
        .distinct()
    )

    category_mix = items.groupBy("category").agg(F.sum("buyers").alias("category_buys"))
    category_mix = category_mix.select(
        "category",
        (F.col("category_buys") / items.agg(F.sum("buyers")).scalar()).alias(
            "usual_share"
        ),
    )
    affinity = (F.coalesce("owned", F.lit(0)) / F.col("usual_share") + PRIOR_ITEMS) / (
        F.col("all_owned") + PRIOR_ITEMS
    )
    scored = skew_join(
        skew_join(candidates, store_category_counts, ["store", "category"]),
        category_mix,
        ["category"],
    )
    scored = skew_join(
        scored, store_totals.withColumnRenamed("owned", "all_owned"), ["store"]
    )
    scored = scored.select(
        *_STORE_ITEM_KEY, (F.col("buyers") * affinity).alias("score")
    )
    return top_per_group(
        scored, ["store"], [F.desc("score"), "itemno"], places, "place"
    )


def _select_top_candidates(
    store_counts: DataFrame, ranked_items: DataFrame, keys: Sequence[str], places: int
) -> DataFrame:
    """Select enough top-ranked items per store that ``places`` remain after excluding its purchases."""
    start_rank = F.col("first")
    max_rank = F.col("owned") + places
    # A store may have purchased most of the catalogue, so repartition its ranks in chunks before exploding to avoid skew.
    chunks = store_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_RUN)))
    )
    chunks = chunks.repartition(
        int(store_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "store",
        *keys,
        start_rank,
    )
    end_rank = F.least(start_rank + _RANKS_PER_RUN - 1, max_rank)
    ranks = chunks.select(
        "store", *keys, F.explode(F.sequence(start_rank, end_rank)).alias("rank")
    )
    return skew_join(ranks, ranked_items, [*keys, "rank"], "inner").select(
        *_STORE_ITEM_KEY, "category", "buyers"
    )
