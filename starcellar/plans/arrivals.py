"""Incremental loading of arriving files. The resulting facts do not depend on how the files are batched."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starcellar.operators.checks import check_decimal_range
from starcellar.operators.dedup import dedup_keep_last
from starcellar.plans.extract import extract
from starcellar.plans.load import load_backlog
from starcellar.plans.progress import get_high_water_mark
from starcellar.plans.rules import LoadRules, utc_now
from starcellar.plans.transform import transform
from starcellar.schemas import PRICE_COLUMNS, PROCESSED_FILES, STAGING_SALES
from starcellar.sources.warehouse import Warehouse, run_time_to_batch, batch_to_run_time


def load_arrivals(
    warehouse: Warehouse, landing: str, listing: DataFrame, rules: LoadRules
) -> datetime:
    """Stage and load the new files in ``listing``, and return the run time.

    Deduplication and price validation run per file, and only files that fail validation are rejected.
    The processed-files ledger and the high-water mark make the load idempotent.
    """
    rules = replace(rules, dedup_per_file=True)
    run_time = _next_run_time(warehouse)
    validator = (
        partial(_find_files_with_oversized_prices, rules=rules)
        if rules.fail_on_oversized_price
        else None
    )
    extract(warehouse, landing, run_time, listing, validator)
    load_backlog(warehouse, run_time, rules)
    return run_time


def _find_files_with_oversized_prices(
    rows: DataFrame, rules: LoadRules
) -> dict[str, str]:
    prices = transform(rows, rules).select(
        "file_name", "itemno", "source_row", *PRICE_COLUMNS
    )
    latest_prices = dedup_keep_last(prices, ["file_name", "itemno"], ["source_row"])
    invalid_files = (
        check_decimal_range(latest_prices, ["file_name"], PRICE_COLUMNS)
        .select("file_name")
        .distinct()
    )
    return {file_name: "oversized_price" for (file_name,) in invalid_files.collect()}


def _next_run_time(warehouse: Warehouse) -> datetime:
    """Return the current time, advanced past the high-water mark and all previous runs if the clock is behind."""
    last_batches = map(warehouse.last_batch, (STAGING_SALES, PROCESSED_FILES))
    return max(
        utc_now(),
        batch_to_run_time(
            max(run_time_to_batch(get_high_water_mark(warehouse)), *last_batches) + 1
        ),
    )
