"""Order-dependent deduplication. Null keys are treated as equal.

Rows are selected by aggregation rather than window ranking, so a hot key is partially aggregated before the
shuffle and its rows never all end up in one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join, prevent_broadcast
from starcellar.operators.prefilter import (
    flag_possible_matches,
    filter_possible_matches,
    split_possible_duplicates,
)
from starcellar.operators.windows import with_running_columns, running_count
from starcellar.sources.scratch import checkpoint


def dedup_drop_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop the first row of each duplicated key, keeping unique rows and all later duplicates.

    The last column of ``order_by`` must be a unique row ID. Only candidates for removal are shuffled in full, by that ID.
    """
    id_col = order_by[-1]
    first_ids = find_first_duplicate_ids(df, keys, order_by)
    flagged = flag_possible_matches(df, first_ids, [id_col], "_first")
    false_positives = flagged.filter("_first").join(
        prevent_broadcast(first_ids), id_col, "left_anti"
    )
    return flagged.filter("NOT _first").unionByName(false_positives).drop("_first")


def find_first_duplicate_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ID (the last column of ``order_by``) of the first row of each duplicated key.

    Selecting the first row makes Spark sort by the keys, while counting key hashes doesn't. So only rows whose hash
    may be duplicated are compared on their actual keys.
    """
    id_col = order_by[-1]
    candidates = split_possible_duplicates(df, keys).suspects
    return (
        candidates.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(F.col("first")[id_col].alias(id_col))
    )


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, adding the key's original row count as ``copies``. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.max_by)


def prefilter_last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, possibly with false positives. Nulls sort first.

    Only ``keys`` and ``order_by`` are sorted and shuffled, which helps when wide rows share keys across many partitions.
    """
    last_per_key = (
        df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("last")).select("last.*")
    )
    return filter_possible_matches(df, last_per_key, order_by[-1:])


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, adding the key's original row count as ``copies``. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.min_by)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicated key, adding the key's row count as ``copies``."""
    candidates = split_possible_duplicates(df, keys).suspects
    duplicate_keys = (
        candidates.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return checkpoint(
        skew_join(candidates, prevent_broadcast(duplicate_keys), keys, "inner")
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``copy_no``, a 1-based row number within each key."""
    return with_running_columns(df, keys, order_by, copy_no=running_count())


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("kept"),
        F.count("*").alias("copies"),
    )
    return deduped.select(
        *(name if name in keys else f"kept.{name}" for name in df.columns), "copies"
    )
