"""Data quality checks that return violations as rows, and assertions that fail the job on any violation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.functions.logic import any_of
from starcellar.functions.money import MONEY_LIMIT, exceeds_money_limit
from starcellar.schemas import Table

EXAMPLES_IN_MESSAGE = 5


class DataQualityError(ValueError):
    """Raised when data violates a warehouse constraint."""


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``DataQualityError`` if an expected column is missing or has the wrong SQL type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {sql_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, sql_type in expected_types.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise DataQualityError("; ".join(errors))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if there are any violations."""
    examples = violations.take(EXAMPLES_IN_MESSAGE)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[example.asDict() for example in examples]}"
        )


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate the schema and select exactly the table's stored columns for writing.

    A missing or mistyped column fails immediately. Parquet doesn't enforce NOT NULL, so a null in a required column
    raises an error during the write, which avoids an extra pass over the data.
    """
    require_columns(df, table.stored_columns)
    return df.selectExpr(
        *(
            (
                f"coalesce(`{name}`, raise_error('{table.name}.{name} must not be null')) AS `{name}`"
                if name in table.required
                else f"`{name}`"
            )
            for name in table.stored_columns
        )
    )


def find_flagged_values(
    df: DataFrame,
    id_cols: Sequence[str],
    checks: Mapping[str, Callable[[Column], Column]],
    value_col: str,
) -> DataFrame:
    """Return one row of ``id_cols``, ``column_name`` and ``value_col`` per value flagged by its column's check."""
    flags = {name: check(F.col(name)) for name, check in checks.items()}
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias(value_col),
            flag.alias("flagged"),
        )
        for name, flag in flags.items()
    )
    # Flagged values are rare, so filter the rows before unpivoting them.
    return (
        df.filter(any_of(flags.values()))
        .select(*id_cols, F.inline(F.array(*cells)))
        .filter("flagged")
        .drop("flagged")
    )


def check_decimal_range(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    limit: float = MONEY_LIMIT,
) -> DataFrame:
    """Return, as ``price``, the doubles whose absolute value exceeds ``limit`` after rounding to cents."""
    return find_flagged_values(
        df,
        id_cols,
        dict.fromkeys(columns, lambda value: exceeds_money_limit(value, limit)),
        "price",
    )


def find_value(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], substring: str
) -> DataFrame:
    """Return, as ``found_value``, the values that contain ``substring`` when cast to string."""
    checks = dict.fromkeys(
        columns, lambda value: value.cast("string").contains(substring)
    )
    return find_flagged_values(df, id_cols, checks, "found_value")
