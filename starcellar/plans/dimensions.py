"""Loading the four dimensions. Each merge compares with what is stored, so repeating it changes nothing."""

import logging
from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import any_null, any_of
from starcellar.functions.money import exceeds_money_limit, to_money
from starcellar.operators.addresses import keep_stored_spelling
from starcellar.operators.checks import check_decimal_range, require_empty
from starcellar.operators.scd2 import scd2_assign_keys, scd2_merge
from starcellar.plans.progress import LoadProgress, fact_version, read_progress
from starcellar.plans.rules import DEFAULT_RULES, LoadRules, default_run_time
from starcellar.plans.transform import incremental_scan, extract_dimensions, transform
from starcellar.schemas import DATE, ITEM, PRICE_COLUMNS, STORE, VENDOR, Dimension
from starcellar.session import run_concurrently
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, run_time_to_batch, open_for_writing

logger = logging.getLogger(__name__)


class LoadedDimensions(NamedTuple):
    """The counts of new and changed keys, and each versioned dimension's ``active_keys`` for the batch's ids."""

    counts: Counter
    key_maps: dict[Dimension, DataFrame]


class _DimensionMerge(NamedTuple):
    dimension: Dimension
    rows: DataFrame
    counts: Counter
    has_changes: bool


def load_dimensions(
    warehouse: Warehouse,
    incoming: Mapping[Dimension, DataFrame],
    run_time: datetime,
    progress: LoadProgress,
    scratch: Scratch,
    rules: LoadRules = DEFAULT_RULES,
) -> LoadedDimensions:
    """Merge the incoming rows of some dimensions.

    All changes are worked out, and all prices checked, before the first write. An unchanged dimension isn't written.
    Each write notes its counts, so that they still count after a stop between the dimensions and the facts.
    """
    version = fact_version(warehouse)

    def compare(dimension: Dimension) -> _DimensionMerge:
        rows = scratch.table(
            _assign_keys(
                incoming[dimension],
                warehouse.read(dimension.table),
                dimension,
                progress,
                rules,
            )
        )
        if dimension is ITEM:
            _check_prices(rows.select("itemno", "stated_prices.*"), rules)
        counts = (
            F.count_if(F.col("status") == kind).alias(f"{kind}_{dimension.name}s")
            for kind in ("new", "changed")
        )
        counts = Counter(rows.agg(*counts).first().asDict())
        note = warehouse.note(dimension.table)
        before_stop = Counter(
            note["counts"] if note.get("fact_version") == version else {}
        )
        return _DimensionMerge(
            dimension, rows, counts + before_stop, has_changes=counts.total() > 0
        )

    merges = run_concurrently(warehouse.spark, compare, incoming)
    with_changes = [merge for merge in merges if merge.has_changes]
    run_concurrently(
        warehouse.spark,
        lambda merge: _store(warehouse, merge, run_time, version),
        with_changes,
    )
    return LoadedDimensions(
        counts=sum((merge.counts for merge in merges), Counter()),
        key_maps={
            merge.dimension: merge.rows
            for merge in merges
            if merge.dimension is not DATE
        },
    )


def _assign_keys(
    rows: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    progress: LoadProgress,
    rules: LoadRules,
) -> DataFrame:
    """Incoming rows in their stored form, with a ``status`` and a surrogate key."""
    if dimension is DATE:
        return rows.join(stored, "date", "left_anti").withColumn("status", F.lit("new"))
    if dimension is STORE and rules.ignore_respellings:
        rows = keep_stored_spelling(rows, stored)
    if dimension is ITEM:
        prices = {
            name: to_money(F.when(~exceeds_money_limit(F.col(name)), F.col(name)))
            for name in PRICE_COLUMNS
        }
        rows = rows.withColumns({"stated_prices": F.struct(*PRICE_COLUMNS), **prices})
    return scd2_assign_keys(
        rows,
        stored,
        dimension,
        rules.match,
        progress.greatest_keys[dimension.surrogate_key],
    )


def _check_prices(items: DataFrame, rules: LoadRules) -> None:
    """Warn of unreadable prices, and fail on oversized ones unless the rules count them as unreadable too."""
    any_oversized = any_of(exceeds_money_limit(F.col(name)) for name in PRICE_COLUMNS)
    any_unusable = any_oversized | any_null(PRICE_COLUMNS)
    oversized, unusable = items.agg(
        F.count_if(any_oversized), F.count_if(any_unusable)
    ).first()
    if oversized and rules.fail_on_oversized_price:
        require_empty(
            check_decimal_range(items, ["itemno"], PRICE_COLUMNS),
            "Item prices are too large to store",
        )
    if unusable:
        logger.warning(
            "%d incoming items have an unreadable price, which is stored as -1",
            unusable,
        )


def _store(
    warehouse: Warehouse, merge: _DimensionMerge, run_time: datetime, version: str
) -> None:
    table = merge.dimension.table
    note = {"fact_version": version, "counts": merge.counts}
    if merge.dimension is DATE:
        warehouse.append_small(table, merge.rows, run_time_to_batch(run_time), note)
    else:
        merged = scd2_merge(
            warehouse.read(table), merge.rows, merge.dimension, run_time.date()
        )
        warehouse.replace(table, merged, run_time_to_batch(run_time), note)


def load_date_dim(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the backlog's unseen sale dates to the date dimension, and return the whole dimension."""
    return _load_single_dimension(
        open_for_writing(spark, location, target),
        DATE,
        run_time or default_run_time(target),
        rules,
    )


def load_store_dim(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the backlog's stores, keeping the history of their addresses, and return all versions."""
    return _load_single_dimension(
        open_for_writing(spark, location, target),
        STORE,
        run_time or default_run_time(target),
        rules,
    )


def load_item_dim(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the backlog's items, keeping the history of category, packaging and prices, and return all versions."""
    return _load_single_dimension(
        open_for_writing(spark, location, target),
        ITEM,
        run_time or default_run_time(target),
        rules,
    )


def load_vendor_dim(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the backlog's vendors, keeping the history of their names, and return all versions."""
    return _load_single_dimension(
        open_for_writing(spark, location, target),
        VENDOR,
        run_time or default_run_time(target),
        rules,
    )


def _load_single_dimension(
    warehouse: Warehouse, dimension: Dimension, run_time: datetime, rules: LoadRules
) -> DataFrame:
    progress = read_progress(
        warehouse, [dimension.surrogate_key] if dimension is not DATE else []
    )
    sales = transform(incremental_scan(warehouse, progress.mark), rules)
    with Scratch() as scratch:
        load_dimensions(
            warehouse,
            {dimension: extract_dimensions(sales)[dimension]},
            run_time,
            progress,
            scratch,
            rules,
        )
    return warehouse.read(dimension.table)
