"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcellar.functions.logic import any_null

HLL_LG_CONFIG_K = 14
"""Gives a standard error of 0.8% using at most 16 KB per sketch. Estimates are nearly exact at low cardinality."""


def distinct_sketch(*col_names: str) -> Column:
    """Build a HyperLogLog sketch of the columns' distinct combinations, skipping rows where any of them is null.

    The values are hashed first, because the sketch accepts only one column and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(~any_null(col_names), F.xxhash64(*col_names)), HLL_LG_CONFIG_K
    )
