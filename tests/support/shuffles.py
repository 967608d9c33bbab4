"""Helpers for generating large feed lines and measuring a job's shuffle size."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from typing import TypeVar

from tests.support.tables import make_line

Result = TypeVar("Result")

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LINES, BYTES_PER_LINE = 1000, 8000
PAYLOAD_BYTES = LINES * BYTES_PER_LINE


def make_large_lines() -> list[dict]:
    """Build ``LINES`` lines with a bad date, a second store and a malformed item, plus a duplicate and a correction."""
    # Use random synthetic city values so that compression can't hide a shuffle of this column.
    rng = random.Random(5)
    lines = [
        make_line(f"L{number}", city=rng.randbytes(BYTES_PER_LINE // 2).hex())
        for number in range(LINES)
    ]
    lines[2]["date"], lines[3]["store"], lines[4]["itemno"] = "pending", "2", "X20"
    return [*lines, lines[0], lines[1] | {"sale_dollars": "7"}]


def measure_shuffle_bytes(
    local_dir: Path, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Return a job's result and shuffle file bytes. Files are polled, as Spark may delete some before the job ends."""
    existing_files = set(local_dir.rglob("shuffle_*.data"))
    sizes = {}
    running = True
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        while running:
            running = wait([future], timeout=0.2).not_done
            for path in set(local_dir.rglob("shuffle_*.data")) - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    return future.result(), sum(sizes.values())
