"""Load configuration options."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal

from starcellar.operators.scd2 import MatchMode
from starcellar.schemas import MISSING

DRY_RUN_TIME = datetime(2024, 2, 1)


def utc_now() -> datetime:
    """Return the current time in UTC to avoid repeated DST hours, as a naive datetime to match the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def default_run_time(target: str | None) -> datetime:
    """Return the current time if the job has a target, otherwise a fixed time so that dry runs are comparable."""
    return utc_now() if target else DRY_RUN_TIME


@dataclass(frozen=True)
class LoadRules:
    """Settings for deduplication, SCD2 change detection and invalid numeric values."""

    dedup: Literal["drop_first", "keep_last"] = "drop_first"
    """Whether to drop only the first occurrence of a duplicated invoice line, or keep only the last."""

    dedup_per_file: bool = False
    """Whether to deduplicate within each file rather than across files."""

    match: MatchMode = "any"
    """Whether any or all tracked columns must differ to create a new SCD2 version."""

    ignore_respellings: bool = False
    """Whether change detection ignores store addresses that differ only by abbreviation or misspelling."""

    placeholder: int | None = MISSING
    """The sentinel value stored for an unparseable measure. None excludes such measures from sums."""

    fail_on_oversized_price: bool = True
    """Whether an item price that overflows its column fails the load or is treated as unparseable."""

    def __post_init__(self):
        if self.dedup not in ("drop_first", "keep_last"):
            raise ValueError(
                f"dedup must be 'drop_first' or 'keep_last', not {self.dedup!r}"
            )
        if self.match not in ("any", "all"):
            raise ValueError(f"match must be 'any' or 'all', not {self.match!r}")


DEFAULT_RULES = LoadRules()
