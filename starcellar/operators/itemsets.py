"""Exact frequent itemset mining with a maximum itemset size, using level-wise Apriori (Agrawal and Srikant, 1994).

Spark ML's FP-growth has no limit on itemset size, so a few large, similar baskets produce exponentially many
itemsets. It also needs each basket in a single row. This module keeps baskets as (``basket``, ``item``) rows throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join, union_all
from starcellar.operators.windows import top_per_group
from starcellar.sources.scratch import checkpoint

LARGE_BASKET_THRESHOLD = 500
_DEFERRED_PER_ITEM = 4
_ITEM_PAIR_KEY = ["item_a", "item_b"]


def count_items(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each item."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return every itemset of 2 to ``max_size`` sorted ``items`` that occurs in at least ``min_baskets`` ``baskets``.

    ``basket_items`` must be deduplicated. It is scanned several times.
    """
    pairs, pair_occurrences = _frequent_pairs(
        _prune_infrequent_items(basket_items, min_baskets),
        min_baskets,
        large_basket_threshold,
    )
    pairs = checkpoint(pairs)
    levels = [pairs.select(F.array(*_ITEM_PAIR_KEY).alias("items"), "baskets")]
    occurrences = pair_occurrences.select(
        "basket", F.array(*_ITEM_PAIR_KEY).alias("items")
    )
    for size in range(2, max_size):
        occurrences = _extend(
            checkpoint(skew_join(occurrences, levels[-1], ["items"], "left_semi")),
            size,
            pairs,
            large_basket_threshold,
        )
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(checkpoint(counts.filter(F.col("baskets") >= min_baskets)))
    return union_all(levels)


def _prune_infrequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Keep frequent items in baskets that have at least two of them, adding the per-basket count as ``size``."""
    frequent_items = skew_join(
        basket_items,
        count_items(basket_items).filter(F.col("baskets") >= min_baskets),
        ["item"],
        "left_semi",
    )
    basket_sizes = (
        frequent_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return checkpoint(skew_join(frequent_items, basket_sizes, ["basket"], "inner"))


def _frequent_pairs(
    basket_items: DataFrame, min_baskets: int, large_basket_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs and a superset of their occurrences as (``basket``, pair) rows.

    Pair generation is quadratic in basket size, so each item is deferred in a few of its largest baskets
    (prefix filtering; Bayardo et al., 2007). A pair loses at most that many occurrences, so lowering the support
    threshold accordingly keeps every frequent pair as a candidate. Candidates are then looked up in the deferred baskets.
    """
    max_deferred = min(_DEFERRED_PER_ITEM, min_baskets - 1)
    large_baskets = basket_items.filter(F.col("size") > large_basket_threshold)
    deferred = checkpoint(
        top_per_group(
            large_baskets, ["item"], [F.desc("size"), "basket"], max_deferred, "rank"
        )
    )
    has_deferred = not deferred.isEmpty()
    items_to_pair = (
        basket_items.join(deferred, ["basket", "item"], "left_anti")
        if has_deferred
        else basket_items
    )
    occurrences = _generate_pairs(items_to_pair, ["basket"], large_basket_threshold)
    counts = occurrences.groupBy(*_ITEM_PAIR_KEY).agg(F.count("*").alias("baskets"))
    if has_deferred:
        counts = checkpoint(
            counts.filter(F.col("baskets") >= min_baskets - max_deferred)
        )
        deferred_occurrences = union_all(
            _find_deferred_occurrences(
                counts, deferred, large_baskets, deferred_col, other_col
            )
            for deferred_col, other_col in (_ITEM_PAIR_KEY, _ITEM_PAIR_KEY[::-1])
        )
        deferred_occurrences = checkpoint(deferred_occurrences.distinct())
        occurrences = occurrences.unionByName(deferred_occurrences)
        counts = counts.unionByName(
            deferred_occurrences.select(*_ITEM_PAIR_KEY, F.lit(1).alias("baskets"))
        )
        counts = counts.groupBy(*_ITEM_PAIR_KEY).agg(F.sum("baskets").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets), occurrences


def _generate_pairs(
    basket_items: DataFrame, group_cols: list[str], bucket_size: int
) -> DataFrame:
    """Generate item pairs within groups of known ``size``, salting the self-join to limit the rows per join key."""
    num_buckets = F.ceil(F.col("size") / bucket_size)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left = basket_items.select(
        *group_cols, all_buckets.alias("lane"), F.col("item").alias("item_a")
    )
    right = basket_items.select(
        *group_cols,
        F.pmod(F.xxhash64("item"), num_buckets).alias("lane"),
        F.col("item").alias("item_b")
    )
    return (
        left.join(right.hint("merge"), [*group_cols, "lane"])
        .filter("item_a < item_b")
        .drop("lane")
    )


def _find_deferred_occurrences(
    candidates: DataFrame,
    deferred: DataFrame,
    large_baskets: DataFrame,
    deferred_col: str,
    other_col: str,
) -> DataFrame:
    """Find occurrences of candidate pairs in the baskets where their ``deferred_col`` item was deferred."""
    probes = skew_join(
        candidates.select(*_ITEM_PAIR_KEY),
        deferred.select("basket", F.col("item").alias(deferred_col)),
        [deferred_col],
        "inner",
    )
    return skew_join(
        probes,
        large_baskets.select("basket", F.col("item").alias(other_col)),
        ["basket", other_col],
        "left_semi",
    )


def _extend(
    occurrences: DataFrame, size: int, pairs: DataFrame, bucket_size: int
) -> DataFrame:
    """Join a basket's frequent itemsets that differ only in their last item, if those two items are a frequent pair."""
    group_cols = ["basket", "stem"]
    prefixes = occurrences.select(
        "basket",
        F.slice("items", 1, size - 1).alias("stem"),
        F.get("items", size - 1).alias("item"),
    )
    large_groups = (
        prefixes.groupBy(*group_cols)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > bucket_size)
    )
    with_sizes = skew_join(prefixes, checkpoint(large_groups), group_cols).fillna(
        1, ["size"]
    )
    candidates = skew_join(
        _generate_pairs(with_sizes, group_cols, bucket_size),
        pairs.select(*_ITEM_PAIR_KEY),
        _ITEM_PAIR_KEY,
        "left_semi",
    )
    return candidates.select(
        "basket", F.concat("stem", F.array(*_ITEM_PAIR_KEY)).alias("items")
    )
