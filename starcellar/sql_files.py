"""Reference SQL queries that define each job's expected output.

Each package keeps them in its ``sql`` directory, in DuckDB's dialect. They favour clarity over scalability and are
never run by the jobs; the tests compare job output against them.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE = Path(__file__).parent


def read_sql(name: str, search_paths: Sequence[Path] = (PACKAGE,)) -> str:
    """Read ``<name>.sql``, recursively expanding each ``${other}`` placeholder into a subquery from ``other.sql``."""
    for folder in search_paths:
        for path in folder.rglob(f"{name}.sql"):
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{read_sql(match[1], search_paths)})",
                sql,
            )
    raise FileNotFoundError(f"There is no {name}.sql")
