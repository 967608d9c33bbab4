"""Building, validating and querying SCD Type 2 version histories.

Plain window functions are used only after reducing the data to one row per key and day, so the date range bounds
the size of every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join, prevent_broadcast
from starcellar.operators.windows import (
    with_running_columns,
    lead_struct,
    last_non_null,
)
from starcellar.schemas import Dimension

_DAY_BITS = 32


def collapse_to_periods(
    snapshots: DataFrame, key: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse daily snapshots (one row per key and day) into periods of unchanged values.

    Each period has a ``start_date``, the next period's start as ``end_date``, and its snapshot count as ``days``.
    ``is_active`` flags each key's latest period. Missing days don't close a period.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = F.struct(*value_cols)
    changes = snapshots.withColumns(
        {
            "_changed": ~values.eqNullSafe(F.lag(values).over(window)),
            "_remaining": F.count("*").over(Window.partitionBy(key))
            - F.row_number().over(window)
            + 1,
        }
    ).filter("_changed")
    return changes.select(
        key,
        F.col(date_col).alias("start_date"),
        *value_cols,
        F.lead(date_col).over(window).alias("end_date"),
        F.lead(date_col).over(window).isNull().alias("is_active"),
        (F.col("_remaining") - F.lead("_remaining", 1, 0).over(window)).alias("days"),
    )


def audit_history(
    versions: DataFrame, keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Count each key's versions, active rows, gaps, overlaps and active flags that contradict the end date."""
    end_date = F.col("end_date")
    is_active = F.col("is_active")
    next_start = F.col("next.start_date")
    order_by = ["start_date", "open_ended", "end_date", surrogate_key]
    with_next = with_running_columns(
        versions.withColumn("open_ended", end_date.isNull()),
        keys,
        order_by,
        next=lead_struct("start_date"),
    )
    return with_next.groupBy(*keys).agg(
        F.count("*").alias("versions"),
        F.count_if(is_active).alias("active_rows"),
        F.count_if(end_date < next_start).alias("gaps"),
        F.count_if(
            next_start.isNotNull() & (end_date.isNull() | (end_date > next_start))
        ).alias("overlaps"),
        F.count_if(~is_active.eqNullSafe(end_date.isNull())).alias("flag_conflicts"),
    )


def repair_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Remove gaps and overlaps between each key's versions, leaving only the latest one active.

    Nulls in the ``dimension.carried`` columns are forward-filled from earlier versions. ``repaired`` flags the rows
    that changed.
    """
    repairable_values = F.struct("end_date", "is_active", *dimension.carried)
    with_next = with_running_columns(
        versions.withColumn("_original", repairable_values),
        [dimension.natural_key],
        ["start_date", dimension.surrogate_key],
        next=lead_struct("start_date"),
        **{name: last_non_null(name) for name in dimension.carried},
    )
    repaired = with_next.withColumns(
        {"end_date": F.col("next.start_date"), "is_active": F.isnull("next")}
    )
    return repaired.select(
        *versions.columns, (repairable_values != F.col("_original")).alias("repaired")
    )


def build_validity_timeline(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each key's version start and end dates as ``valid_from``, with the surrogate key in effect, or null.

    Overlaps resolve to the latest start date, then the highest surrogate key. To avoid a self-join, each version is
    assigned to the few segment tree nodes that cover its date range, and each date queries its ancestor nodes. The
    cost is therefore linear in a key's version count and is distributed across tasks.
    """
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    levels = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS))).alias("level")

    def get_node_index(day_number: Column) -> Column:
        return F.call_function("shiftright", day_number, F.col("level"))

    start_node = get_node_index(_day_number("start_date") - 1) + 1
    end_node = get_node_index(_day_number("end_date"))
    boundary_nodes = F.array_compact(
        F.array(
            F.when(start_node % 2 == 1, start_node),
            F.when(end_node % 2 == 1, end_node - 1),
        )
    )
    nodes = (
        versions.select(natural_key, surrogate_key, "start_date", "end_date", levels)
        .filter(start_node < end_node)
        .withColumn("node", F.explode(boundary_nodes))
        .groupBy(natural_key, "level", "node")
        .agg(F.max(F.struct("start_date", surrogate_key)).alias("best"))
    )
    change_dates = versions.select(
        natural_key,
        F.explode(F.array_compact(F.array("start_date", "end_date"))).alias(
            "valid_from"
        ),
    )
    ancestors = (
        change_dates.distinct()
        .select("*", levels)
        .withColumn("node", get_node_index(_day_number("valid_from")))
    )
    joined = skew_join(
        ancestors, prevent_broadcast(nodes), [natural_key, "level", "node"]
    )
    return joined.groupBy(natural_key, "valid_from").agg(
        F.max("best")[surrogate_key].alias(surrogate_key)
    )


def lookup_keys_as_of(
    df: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Return each distinct natural key and date with its point-in-time surrogate key, if any, as ``output_col``.

    The lookup dates are unioned with the validity timeline, and the surrogate key is forward-filled in one window pass.
    """
    natural_key = dimension.natural_key
    change = F.struct(F.col(dimension.surrogate_key).alias(output_col)).alias("change")
    changes = build_validity_timeline(versions, dimension).select(
        natural_key, F.col("valid_from").alias(date_col), change
    )
    timeline = (
        df.select(natural_key, date_col)
        .dropna()
        .distinct()
        .unionByName(changes, allowMissingColumns=True)
    )
    effective_version = F.last("change", ignorenulls=True).over(
        Window.partitionBy(natural_key).orderBy(date_col, F.isnull("change"))
    )
    return (
        timeline.withColumn(output_col, effective_version[output_col])
        .filter(F.isnull("change"))
        .drop("change")
    )


def _day_number(date_col: str) -> Column:
    """Encode a date as an integer in ``[0, 2**_DAY_BITS)``. Null (open-ended) maps to ``2**_DAY_BITS``."""
    return F.coalesce(
        F.unix_date(date_col).cast("bigint") + 2 ** (_DAY_BITS - 1), F.lit(2**_DAY_BITS)
    )
