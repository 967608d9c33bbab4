"""Lookup join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``.

    The join is null-safe, and ``where`` is an additional join condition.

    No broadcast is forced: Spark broadcasts ``lookup`` if it is below the session's broadcast threshold, and
    otherwise shuffles both sides and splits skewed partitions. It can only split them when the join has its own
    shuffles, rather than sharing one with an upstream or downstream aggregation. Null-safe keys are
    hashed differently from grouping keys, which guarantees separate shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that is much larger than Spark estimates.

    Spark's estimate is based on compressed file sizes and ignores rows added by ``explode``.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
