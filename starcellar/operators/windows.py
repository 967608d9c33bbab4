"""Window calculations that scale to groups of any size.

A standard window processes each group in a single task. Here large groups are range-partitioned, the window runs
within each partition, and one summary row per partition carries the result across partition boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcellar.functions.logic import last_not_null
from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

GROUP_LIMIT_SETTING = "spark.starcellar.maxRowsPerWindow"
DEFAULT_GROUP_LIMIT = 100_000
MAX_COLLECTED_GROUPS = 1000


class RunningAggregate(NamedTuple):
    """A window calculation over an ordered group, split into four steps so that it can span range partitions."""

    in_slice: Callable[[WindowSpec], Column]
    """The local result within the row's own partition."""
    summary: Callable[[Column], Column]
    """The per-partition aggregate passed to other partitions, given each row's sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """A partition's carryover, computed from the other partitions' summaries."""
    combined: Callable[[Column, Column], Column] = F.coalesce
    """The final value, combining the local result and the carryover."""


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        in_slice=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        carried=lambda total, window: F.sum(total).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combined=lambda local_sum, carryover: local_sum
        + F.coalesce(carryover, F.lit(0)),
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def lag_struct(*col_names: str) -> RunningAggregate:
    """Return the given columns of the previous row as a struct, or null for the first row."""
    value = F.struct(*col_names)
    return RunningAggregate(
        in_slice=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carried=lambda last, window: F.lag(last).over(window),
    )


def lead_struct(*col_names: str) -> RunningAggregate:
    """Return the given columns of the next row as a struct, or null for the last row."""
    value = F.struct(*col_names)
    return RunningAggregate(
        in_slice=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carried=lambda first, window: F.lead(first).over(window),
    )


def last_non_null(col_name: str) -> RunningAggregate:
    """Forward-fill a column with its last non-null value at or before the current row."""
    return RunningAggregate(
        in_slice=lambda window: F.last(col_name, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: last_not_null(col_name, [sort_key]),
        carried=lambda last, window: F.last(last, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running ``columns`` per group of ``keys``, sorted ascending by ``order_by``, which must have no ties.

    Group sizes are counted first, by key hash. Only groups above the session's ``GROUP_LIMIT_SETTING`` are
    range-partitioned; the rest use a standard window with one shuffle. If more than ``MAX_COLLECTED_GROUPS`` are large,
    all are range-partitioned, with the same result. Without keys, all rows form one group that is always range-partitioned.
    """
    if not keys:
        return with_running_columns_by_range(rows, keys, order_by, **columns)
    limit = int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    group_hash = F.xxhash64(*keys)
    large_groups = (
        rows.groupBy(group_hash)
        .count()
        .filter(F.col("count") > limit)
        .take(MAX_COLLECTED_GROUPS + 1)
    )
    if len(large_groups) > MAX_COLLECTED_GROUPS:
        return with_running_columns_by_range(rows, keys, order_by, **columns)

    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {name: agg.in_slice(window) for name, agg in columns.items()}
    if not large_groups:
        return rows.withColumns(window_exprs)
    is_large = group_hash.isin(*(hash_value for hash_value, _ in large_groups))
    large_results = with_running_columns_by_range(
        rows.filter(is_large), keys, order_by, **columns
    )
    return rows.filter(~is_large).withColumns(window_exprs).unionByName(large_results)


def with_running_columns_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_columns``, but range-partition without counting first. Use for groups expected to be large."""
    partitioned = checkpoint(_range_partition(rows, [*keys, *order_by])).withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    local_results = partitioned.withColumns(
        {f"_own_{name}": agg.in_slice(window) for name, agg in columns.items()}
    )
    carryover = F.broadcast(
        _compute_partition_carryover(partitioned, order_by, columns)
    )
    result_exprs = {
        name: agg.combined(F.col(f"_own_{name}"), F.col(f"_{name}"))
        for name, agg in columns.items()
    }
    joined = skew_join(local_results, carryover, ["_slice", "_group"]).withColumns(
        result_exprs
    )
    return joined.select(*dict.fromkeys([*rows.columns, *columns]))


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, using a single shuffle."""
    partitioned = checkpoint(
        _range_partition(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    # Ids are consecutive within a partition, so one offset per partition converts them to row numbers.
    sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = sizes.select(
        "_slice",
        (F.sum("size").over(Window.orderBy("_slice")) - F.col("last_id")).alias(
            "_offset"
        ),
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_slice")
    return with_offsets.select(
        *rows.columns, (F.col("_id") + F.col("_offset")).alias(output_col)
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's total weight and exact weighted ``median``, treating ``weight_col`` as a frequency.

    The median is derived from a cumulative histogram, so a group's values are never held in memory.
    """
    histogram = checkpoint(
        rows.groupBy(*keys, value_col).agg(F.sum(weight_col).alias("_copies"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_copies").alias(weight_col))
    running_weight = F.col("_through")
    total_weight = F.col(weight_col)
    cumulative = skew_join(
        with_running_columns(
            histogram, keys, [value_col], _through=running_sum(F.col("_copies"))
        ),
        totals,
        keys,
    )
    # Either one value spans the midpoint, or the midpoint falls between two values, which are averaged.
    median_rows = cumulative.filter(
        (2 * running_weight >= total_weight)
        & (2 * (running_weight - F.col("_copies")) <= total_weight)
    )
    return median_rows.groupBy(*keys, weight_col).agg(F.avg(value_col).alias("median"))


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows. The boundaries are sampled, so the result must be checkpointed before reuse."""
    return rows.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the values carried into each partition from the others.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per shuffle partition.
    """
    boundary_groups = partitioned.groupBy("_slice").agg(
        F.array(F.min("_group"), F.max("_group")).alias("groups")
    )
    boundary_groups = boundary_groups.select(
        "_slice", F.explode("groups").alias("_group")
    )
    summaries = (
        skew_join(
            partitioned, F.broadcast(boundary_groups), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            *(
                agg.summary(F.struct(*order_by)).alias(f"_{name}")
                for name, agg in columns.items()
            )
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    return summaries.withColumns(
        {
            f"_{name}": agg.carried(F.col(f"_{name}"), window)
            for name, agg in columns.items()
        }
    )
