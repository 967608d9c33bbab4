"""Data quality checks for the dimensions and for staged data that joins to them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.operators.checks import require_empty
from starcellar.operators.history import audit_history
from starcellar.operators.joins import union_all
from starcellar.operators.scd2 import get_active_keys, scd2_classify
from starcellar.plans.transform import (
    get_latest_attributes,
    build_parse_expressions,
    transform_backlog,
)
from starcellar.schemas import (
    DATE,
    DIMENSIONS,
    STAGING_SALES,
    STORE,
    STORE_DIM,
    VERSIONED_DIMENSIONS,
    Dimension,
)
from starcellar.sources.warehouse import open_warehouse


def union_dimension_reports(
    dimensions: Sequence[Dimension], build_report: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Union one report per dimension, adding the ``dimension`` name and casting the natural key to a string."""

    def build_labelled_report(dimension: Dimension) -> DataFrame:
        key = F.col(dimension.natural_key).cast("string").alias("natural_key")
        return (
            build_report(dimension)
            .select(F.lit(dimension.name).alias("dimension"), key, "*")
            .drop(dimension.natural_key)
        )

    return union_all(build_labelled_report(dimension) for dimension in dimensions)


def duplicate_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find natural keys with multiple rows. Only multiple active rows are a conflict; the rest is valid history."""
    warehouse = open_warehouse(spark, location)

    def read_keys(dimension: Dimension) -> DataFrame:
        is_active = F.lit(True) if dimension is DATE else F.col("is_active")
        return warehouse.read(dimension.table).select(
            dimension.natural_key, is_active.alias("active")
        )

    return (
        union_dimension_reports(DIMENSIONS, read_keys)
        .groupBy("dimension", "natural_key")
        .agg(F.count("*").alias("row_count"), F.count_if("active").alias("active_rows"))
        .filter("row_count > 1")
        .withColumn("is_conflict", F.col("active_rows") > 1)
    )


def dimension_history_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find stores, items and vendors with SCD2 gaps, overlaps, flag conflicts or an active row count other than one."""
    warehouse = open_warehouse(spark, location)

    def read_versions(dimension: Dimension) -> DataFrame:
        key = F.col(dimension.surrogate_key).alias("surrogate_key")
        return warehouse.read(dimension.table).select(
            dimension.natural_key, key, "start_date", "end_date", "is_active"
        )

    all_versions = union_dimension_reports(VERSIONED_DIMENSIONS, read_versions)
    audit = audit_history(all_versions, ["dimension", "natural_key"], "surrogate_key")
    return audit.filter("active_rows != 1 OR gaps + overlaps + flag_conflicts > 0")


def unmatched_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find staged date, store, item and vendor keys with no matching dimension row."""
    warehouse = open_warehouse(spark, location)
    staged = warehouse.read(STAGING_SALES).withColumns(build_parse_expressions())
    existing_keys = union_dimension_reports(
        DIMENSIONS, lambda dim: warehouse.read(dim.table).select(dim.natural_key)
    )
    return _count_keys(staged, DIMENSIONS, "staged_rows").join(
        existing_keys, ["dimension", "natural_key"], "left_anti"
    )


def join_fanout_check(
    spark: SparkSession, location: str, fail: bool = False
) -> DataFrame:
    """Find backlog keys with multiple active versions and count the extra rows a join on them would produce.

    If ``fail`` is set, raise an error when any are found.
    """
    warehouse = open_warehouse(spark, location)
    active_keys = union_dimension_reports(
        VERSIONED_DIMENSIONS,
        lambda dim: get_active_keys(warehouse.read(dim.table), dim).drop(
            dim.surrogate_key
        ),
    )
    key_counts = _count_keys(
        transform_backlog(warehouse), VERSIONED_DIMENSIONS, "batch_rows"
    )
    violations = (
        active_keys.filter("active_rows > 1")
        .join(key_counts, ["dimension", "natural_key"])
        .withColumn("extra_rows", F.col("batch_rows") * (F.col("active_rows") - 1))
    )
    if fail:
        require_empty(violations, "Dimension lookups would multiply rows")
    return violations


def store_change_preview(spark: SparkSession, location: str) -> DataFrame:
    """Classify each store as new, changed, unchanged or absent in the next load, and list the changed columns."""
    warehouse = open_warehouse(spark, location)
    incoming = get_latest_attributes(transform_backlog(warehouse), STORE)
    all_changed = F.col("changed_columns") == ",".join(STORE.tracked)
    classified = scd2_classify(incoming, warehouse.read(STORE_DIM), STORE)
    return classified.select(
        "store_id", "status", "changed_columns", all_changed.alias("all_changed")
    )


def _count_keys(
    lines: DataFrame, dimensions: Sequence[Dimension], count_column: str
) -> DataFrame:
    """Count rows per natural key for all dimensions in a single pass."""
    keys = [
        F.col(dimension.natural_key).cast("string").alias(dimension.name)
        for dimension in dimensions
    ]
    return (
        lines.select(*keys)
        .unpivot([], None, "dimension", "natural_key")
        .filter(F.isnotnull("natural_key"))
        .groupBy("dimension", "natural_key")
        .agg(F.count("*").alias(count_column))
    )
