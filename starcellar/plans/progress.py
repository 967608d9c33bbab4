"""Incremental load progress tracking and the load audit log."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from starcellar.functions.dates import timestamp_ntz_literal
from starcellar.schemas import MISSING, SALES_FACT, Table
from starcellar.sources.warehouse import Warehouse, batch_to_run_time

INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1)
GENERATED_KEYS = ("sales_key", "store_key", "item_key", "vendor_key")
METRICS = (
    "read",
    "dropped_duplicate",
    "dropped_incomplete",
    "transformed",
    "rejected",
    "loaded",
    "new_dates",
    "new_stores",
    "new_items",
    "new_vendors",
    "changed_stores",
    "changed_items",
    "changed_vendors",
)
LOAD_LOG = Table(
    "load_log",
    {
        "run_time": "timestamp_ntz",
        "fact_version": "string",
        "mark": "timestamp_ntz",
        **dict.fromkeys(GENERATED_KEYS + METRICS, "bigint"),
    },
)


class LoadProgress(NamedTuple):
    """The high-water mark and maximum surrogate keys that the next load resumes from."""

    mark: datetime
    """The high-water mark: rows staged after it have not been loaded yet."""

    greatest_keys: dict[str, int]
    """The maximum of each surrogate key in the fact table. New versions must not reuse a key that a fact references."""


def get_high_water_mark(warehouse: Warehouse) -> datetime:
    """Return the timestamp after which staged rows have not been loaded yet."""
    return read_progress(warehouse, keys=()).mark


def read_progress(
    warehouse: Warehouse, keys: Sequence[str] = GENERATED_KEYS
) -> LoadProgress:
    """Return the fact table's high-water mark and the maximum value of each column in ``keys``.

    The mark uses each load's latest staging timestamp rather than its run time, so rows staged during a load
    are not skipped. Imported facts only have the run time. The fact table is scanned only if it has changed
    since the last logged load.
    """
    version, row = fact_version(warehouse), dict.fromkeys(["mark", *keys])
    if _is_logged(warehouse, version):
        row = warehouse.read(LOAD_LOG).filter(F.col("fact_version") == version).first()
    elif version:
        high_water_mark = F.max(
            F.coalesce("staged_through", "processed_timestamp")
        ).alias("mark")
        row = (
            warehouse.read(SALES_FACT)
            .agg(high_water_mark, *(F.max(key).alias(key) for key in keys))
            .first()
        )
    return LoadProgress(
        row["mark"] or INITIAL_HIGH_WATER_MARK,
        {key: MISSING if row[key] is None else row[key] for key in keys},
    )


def build_load_metadata(
    previous_progress: LoadProgress,
    high_water_mark: datetime,
    counts: Mapping[str, int],
) -> dict:
    """Build the metadata stored with a fact write, so the load can be logged even if it fails right after writing."""
    return {
        "mark": high_water_mark.isoformat(),
        "keys_before": previous_progress.greatest_keys,
        "counts": counts,
    }


def log_load(warehouse: Warehouse) -> None:
    """Append the metrics and progress of the latest fact write to the load log, unless already logged."""
    latest_write = warehouse.newest_write(SALES_FACT)
    metadata = warehouse.note(SALES_FACT)
    if not metadata or _is_logged(warehouse, latest_write.name):
        return
    entry = warehouse.read(SALES_FACT, [latest_write]).agg(
        timestamp_ntz_literal(batch_to_run_time(latest_write.batch)).alias("run_time"),
        F.lit(latest_write.name).alias("fact_version"),
        timestamp_ntz_literal(datetime.fromisoformat(metadata["mark"])).alias("mark"),
        *(
            F.greatest(F.max(key), F.lit(previous_max)).alias(key)
            for key, previous_max in metadata["keys_before"].items()
        ),
        *(
            F.lit(metadata["counts"].get(metric, 0)).cast("bigint").alias(metric)
            for metric in METRICS
        ),
    )
    warehouse.append_small(
        LOAD_LOG, entry, latest_write.batch, {"fact_version": latest_write.name}
    )


def fact_version(warehouse: Warehouse) -> str:
    """Return the fact table's current version identifier, or an empty string if there is none."""
    return warehouse.newest_write(SALES_FACT).name


def _is_logged(warehouse: Warehouse, version: str) -> bool:
    return warehouse.note(LOAD_LOG).get("fact_version") == version
