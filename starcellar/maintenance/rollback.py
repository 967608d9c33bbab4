"""Rollback of warehouse loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import timestamp_ntz_literal
from starcellar.functions.logic import any_of, first_matching_label
from starcellar.operators.joins import skew_join, union_all
from starcellar.schemas import (
    MISSING,
    PROCESSED_FILES,
    SALES_FACT,
    STAGING_SALES,
    VERSIONED_DIMENSIONS,
    Dimension,
    Table,
)
from starcellar.sources.scratch import Scratch, checkpoint
from starcellar.sources.warehouse import Warehouse, open_for_writing

TRIAL_CUT_OFF = datetime(2022, 10, 1)

_VERSION_KEYS = [dimension.surrogate_key for dimension in VERSIONED_DIMENSIONS]


def roll_back_loads(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Roll back all loads on or after ``cut_off`` so their files can be reloaded, and return the affected rows.

    Facts and versions from those loads are 'removed', and the versions they closed are 'reopened'. A remaining fact
    that references a removed version is 'rekeyed' to the reactivated one. Files are removed from the processed-files
    ledger unless their rows are still staged. ``cut_off`` is optional only for a dry run.

    Facts are written first, while the versions they reference still exist, so an interrupted run can be retried.
    """
    if target and not cut_off:
        raise ValueError("A roll-back that is to be kept needs a cut-off")
    warehouse, cut_off = (
        open_for_writing(spark, location, target),
        cut_off or TRIAL_CUT_OFF,
    )
    versions = {
        dimension: _roll_back_versions(warehouse.read(dimension.table), cut_off)
        for dimension in VERSIONED_DIMENSIONS
    }
    reports = [
        _build_report(SALES_FACT, _roll_back_facts(warehouse, versions, cut_off))
    ]

    rollback_plans = {dimension.table: df for dimension, df in versions.items()}
    for table, df in (
        rollback_plans | {PROCESSED_FILES: _plan_ledger_rollback(warehouse, cut_off)}
    ).items():
        affected = df.filter(F.isnotnull("action"))
        if not affected.isEmpty():
            warehouse.replace(table, _exclude_removed(df))
            reports.append(_build_report(table, affected).distinct())
    return union_all(reports)


def _is_on_or_after_cut_off(col_name: str, cut_off: datetime) -> Column:
    return F.col(col_name).cast("timestamp_ntz") >= timestamp_ntz_literal(cut_off)


def _exclude_removed(df: DataFrame) -> DataFrame:
    return df.filter("action IS DISTINCT FROM 'removed'")


def _roll_back_versions(versions: DataFrame, cut_off: datetime) -> DataFrame:
    should_reopen = _is_on_or_after_cut_off("end_date", cut_off)
    return versions.withColumns(
        {
            "action": first_matching_label(
                {
                    "removed": _is_on_or_after_cut_off("start_date", cut_off),
                    "reopened": should_reopen,
                }
            ),
            "end_date": F.when(~should_reopen, F.col("end_date")),
            "is_active": F.when(should_reopen, True).otherwise(F.col("is_active")),
        }
    )


def _plan_ledger_rollback(warehouse: Warehouse, cut_off: datetime) -> DataFrame:
    staged_files = checkpoint(
        warehouse.read(STAGING_SALES)
        .select("file_name", F.lit(True).alias("staged"))
        .distinct()
    )
    action = F.when(
        _is_on_or_after_cut_off("processed_timestamp", cut_off) & F.isnull("staged"),
        "removed",
    )
    return skew_join(
        warehouse.read(PROCESSED_FILES), staged_files, ["file_name"]
    ).withColumn("action", action)


def _replacement_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each removed version to the highest active surrogate key for its natural key, or ``MISSING`` if none."""
    key = dimension.surrogate_key
    natural_key = dimension.natural_key
    active = (
        _exclude_removed(versions)
        .filter("is_active")
        .groupBy(natural_key)
        .agg(F.max(key).alias("active_key"))
    )
    removed = skew_join(versions.filter("action = 'removed'"), active, [natural_key])
    return removed.select(
        key, F.coalesce("active_key", F.lit(MISSING)).alias(f"new_{key}")
    )


def _roll_back_facts(
    warehouse: Warehouse, versions: dict[Dimension, DataFrame], cut_off: datetime
) -> DataFrame:
    """Rewrite only the files that contain affected facts, and return those facts."""
    with Scratch() as scratch:
        new_keys = {
            dim.surrogate_key: scratch.table(_replacement_keys(df, dim))
            for dim, df in versions.items()
        }

        def plan_rollback(facts: DataFrame) -> DataFrame:
            for key, replacements in new_keys.items():
                facts = skew_join(facts, replacements, [key])
            is_rekeyed = any_of(F.isnotnull(f"new_{key}") for key in new_keys)
            action = first_matching_label(
                {
                    "removed": _is_on_or_after_cut_off("processed_timestamp", cut_off),
                    "rekeyed": is_rekeyed,
                }
            )
            return facts.withColumns(
                {
                    "action": action,
                    **{key: F.coalesce(f"new_{key}", key) for key in new_keys},
                }
            )

        rollback_plan = plan_rollback(warehouse.read(SALES_FACT)).select(
            "sales_key", "action", *_VERSION_KEYS
        )
        affected = checkpoint(rollback_plan.filter(F.isnotnull("action")))
        if not affected.isEmpty():
            warehouse.rewrite(
                SALES_FACT,
                affected.select("sales_key"),
                lambda facts: _exclude_removed(plan_rollback(facts)),
            )
    return affected


def _build_report(table: Table, affected: DataFrame) -> DataFrame:
    def key_if_rekeyed(key: str) -> Column:
        return (
            F.when(F.col("action") == "rekeyed", F.col(key))
            if table is SALES_FACT
            else F.lit(None)
        )

    return affected.select(
        F.lit(table.name).alias("table_name"),
        F.col(next(iter(table.columns))).cast("string").alias("row_id"),
        "action",
        *(key_if_rekeyed(key).alias(key) for key in _VERSION_KEYS),
    )
