"""Type 2 slowly changing dimensions (SCD2): a change closes a key's active version and opens a new one.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive).
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.functions.logic import (
    all_matching_labels,
    all_of,
    any_of,
    first_matching_label,
)
from starcellar.operators.joins import skew_join
from starcellar.operators.keys import add_surrogate_keys
from starcellar.schemas import MISSING, Dimension

MatchMode = Literal["any", "all"]


def get_active_keys(
    versions: DataFrame, dimension: Dimension, *aggregates: Column
) -> DataFrame:
    """Return the minimum active surrogate key and the ``active_rows`` count for each active natural key."""
    surrogate_key = dimension.surrogate_key
    active = versions.filter("is_active").groupBy(dimension.natural_key)
    return active.agg(
        F.min(surrogate_key).alias(surrogate_key),
        F.count("*").alias("active_rows"),
        *aggregates,
    )


def scd2_classify(
    incoming: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    match_mode: MatchMode = "any",
) -> DataFrame:
    """Compare ``incoming``, which has one row per natural key, with the active versions.

    Every key on either side gets a ``status`` of 'new', 'absent', 'changed' or 'unchanged'. ``changed_columns``
    lists the tracked columns in which any active version differs from the incoming row, using null-safe
    comparison. ``match_mode`` sets whether any or all of them must differ for the key to count as changed.
    """
    # A key may have several active rows. They all equal a value if their min and max do; wrapping values in a
    # struct stops min and max from ignoring nulls.
    values = {name: F.struct(F.col(name).alias("value")) for name in dimension.tracked}
    active = get_active_keys(
        versions,
        dimension,
        *(F.min(value).alias(f"_least_{name}") for name, value in values.items()),
        *(F.max(value).alias(f"_greatest_{name}") for name, value in values.items()),
    )
    change_flags = {
        name: F.col("_incoming")
        & ((value != F.col(f"_least_{name}")) | (value != F.col(f"_greatest_{name}")))
        for name, value in values.items()
    }
    is_changed = {"any": any_of, "all": all_of}[match_mode](change_flags.values())
    statuses = {
        "new": F.isnull("active_rows"),
        "absent": F.isnull("_incoming"),
        "changed": is_changed,
    }
    return (
        incoming.withColumn("_incoming", F.lit(True))
        .join(active, dimension.natural_key, "full")
        .select(
            *(*incoming.columns, dimension.surrogate_key, "active_rows"),
            first_matching_label(statuses, "unchanged").alias("status"),
            all_matching_labels(change_flags).alias("changed_columns"),
        )
    )


def scd2_assign_keys(
    incoming: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    match_mode: MatchMode = "any",
    keys_above: int = MISSING,
) -> DataFrame:
    """Classify incoming rows and assign their post-merge surrogate key and ``active_rows`` count.

    The result is also the key map for the batch's facts. It contains only the batch's ids, regardless of dimension size.
    """
    surrogate_key = dimension.surrogate_key
    is_unchanged = F.col("status") == "unchanged"
    classified = scd2_classify(incoming, versions, dimension, match_mode).filter(
        "status != 'absent'"
    )
    keyed = with_new_keys(
        classified.withColumnRenamed(surrogate_key, "_stored_key"),
        versions,
        dimension,
        keys_above,
    )
    return keyed.withColumns(
        {
            surrogate_key: F.when(is_unchanged, F.col("_stored_key")).otherwise(
                F.col(surrogate_key)
            ),
            "active_rows": F.when(is_unchanged, F.col("active_rows")).otherwise(1),
        }
    ).drop("_stored_key")


def with_new_keys(
    df: DataFrame, versions: DataFrame, dimension: Dimension, keys_above: int = MISSING
) -> DataFrame:
    """Assign surrogate keys greater than ``keys_above`` and all keys in ``versions``. Natural keys must be unique."""
    max_key = versions.agg(
        F.greatest(F.max(dimension.surrogate_key), F.lit(keys_above))
    ).scalar()
    return add_surrogate_keys(
        df, dimension.surrogate_key, [dimension.natural_key], max_key
    )


def scd2_open_versions(df: DataFrame, run_date: date) -> DataFrame:
    """Mark rows as active versions effective from ``run_date``."""
    return df.withColumns(
        {
            "start_date": F.lit(run_date),
            "end_date": F.lit(None).cast("date"),
            "is_active": F.lit(True),
        }
    )


def scd2_merge(
    versions: DataFrame, updates: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Merge ``scd2_assign_keys`` output into the full dimension, closing superseded versions and opening new ones."""
    natural_key = dimension.natural_key
    changes = updates.filter("status != 'unchanged'")
    should_close = F.col("_superseded") & F.col("is_active")
    history = skew_join(
        versions,
        changes.select(natural_key, F.lit(True).alias("_superseded")),
        [natural_key],
    ).withColumns(
        {
            "end_date": F.when(should_close, run_date).otherwise(F.col("end_date")),
            "is_active": F.when(should_close, False).otherwise(F.col("is_active")),
        }
    )
    return history.select(*versions.columns).unionByName(
        scd2_open_versions(changes, run_date).select(*versions.columns)
    )
