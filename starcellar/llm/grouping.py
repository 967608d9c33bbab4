"""Tile pairwise comparisons within groups of any size, and reduce the resulting edges with union-find."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.storage import CheckpointManager
from starcellar.operators.joins import skew_join

TILE_KEY = ["low_lane", "high_lane"]


def tile_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    lane_rows: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Partition each group's pairwise comparisons into tiles of at most about ``2 * lane_rows`` rows.

    An oversized group is split into buckets (the ``lane`` column) by a hash of ``id_col``. Each row is replicated to
    one tile, identified by ``TILE_KEY``, for every bucket its own is paired with. Rows in the same bucket are compared
    in that bucket's diagonal tile, and rows in different buckets in the tile for that bucket pair, so each pair of
    rows belongs to exactly one tile.
    """
    lane_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / lane_rows).cast("int").alias("lanes")
    )
    oversized_groups = checkpoints.table(lane_counts.filter("lanes > 1"))
    num_lanes = F.coalesce("lanes", F.lit(1))
    replicated = skew_join(df, oversized_groups, keys).select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), num_lanes).cast("int").alias("lane"),
        F.explode(F.sequence(F.lit(0), num_lanes - 1)).alias("other"),
    )
    tile_columns = {
        "low_lane": F.least("lane", "other"),
        "high_lane": F.greatest("lane", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of linked elements in place. ``roots`` maps each element to its set's minimum, on entry and exit.

    Tasks emit this forest instead of every link, so a dense cluster costs one edge per member rather than per pair.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
