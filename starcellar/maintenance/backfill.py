"""Backfill of staged sales skipped by the high-water mark."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starcellar.operators.scd2 import get_active_keys
from starcellar.plans.dimensions import load_dimensions
from starcellar.plans.facts import (
    accepted_sales,
    append_facts,
    quarantine,
    rejected_sales,
    to_facts,
    with_version_starts,
)
from starcellar.plans.progress import read_progress
from starcellar.plans.rules import DEFAULT_RULES, LoadRules, default_run_time
from starcellar.plans.transform import extract_dimensions
from starcellar.quality.facts import find_skipped_sales
from starcellar.schemas import (
    DATE_DIM,
    ITEM,
    SALES_FACT,
    STORE,
    VENDOR,
    VERSIONED_DIMENSIONS,
)
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, open_for_writing


def backfill_skipped_sales(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the staged sales skipped by the high-water mark, and return their facts.

    These rows predate the current dimension data, so versions are only added for natural keys with no active version.
    The facts are timestamped with the current high-water mark, so it does not advance. The job is idempotent.
    """
    warehouse = open_for_writing(spark, location, target)
    run_time = run_time or default_run_time(target)
    output_attributes = {STORE: "address", ITEM: "itemno", VENDOR: "vendor_no"}
    facts = with_version_starts(
        _backfill(warehouse, run_time, rules), warehouse, output_attributes
    )
    return facts.drop(
        "sales_key", *(dimension.surrogate_key for dimension in VERSIONED_DIMENSIONS)
    )


def _backfill(warehouse: Warehouse, run_time: datetime, rules: LoadRules) -> DataFrame:
    progress = read_progress(warehouse)
    with Scratch() as scratch:
        sales = scratch.table(find_skipped_sales(warehouse, progress.mark, rules))
        incoming = extract_dimensions(sales)
        for dimension in VERSIONED_DIMENSIONS:
            active = warehouse.read(dimension.table).filter("is_active")
            incoming[dimension] = incoming[dimension].join(
                active, dimension.natural_key, "left_anti"
            )
        load_dimensions(warehouse, incoming, run_time, progress, scratch, rules)
        key_maps = {
            dim: get_active_keys(warehouse.read(dim.table), dim)
            for dim in VERSIONED_DIMENSIONS
        }
        if (
            quarantine(warehouse, rejected_sales(sales, key_maps, scratch), run_time)
            == sales.count()
        ):
            return warehouse.read(SALES_FACT, writes=[])
        accepted = accepted_sales(sales, key_maps, warehouse.read(DATE_DIM))
        facts = to_facts(
            accepted,
            progress.mark,
            progress.mark,
            progress.greatest_keys["sales_key"],
            rules,
        )
        return append_facts(warehouse, facts, run_time)
