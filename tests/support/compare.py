"""Helpers for comparing results against DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.compute
import pyarrow.parquet

from starcellar.schemas import MISSING
from tests.support.tables import INPUT_TABLES

KEY_TABLES = {
    "sales_key": "sales_fact",
    "store_key": "store_dim",
    "item_key": "item_dim",
    "vendor_key": "vendor_dim",
}


def run_sql(sql: str, folder: str) -> pyarrow.Table:
    """Run a DuckDB query with the input tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def mask_generated_keys(result: pyarrow.Table, folder: str) -> pyarrow.Table:
    """Null out surrogate keys not yet stored in ``folder``, since the reference SQL can't predict generated keys."""
    for key in KEY_TABLES.keys() & set(result.column_names):
        stored_keys = pyarrow.parquet.read_table(f"{folder}/{KEY_TABLES[key]}.parquet")[
            key
        ].to_pylist()
        known_keys = pyarrow.array([MISSING, *stored_keys])
        masked_keys = pyarrow.compute.if_else(
            pyarrow.compute.is_in(result[key], known_keys), result[key], None
        )
        result = result.set_column(result.column_names.index(key), key, masked_keys)
    return result


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance because summation order affects rounding."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        f"{v + 0:.6g}" for v in row if isinstance(v, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
