"""Row-level cleaning transformations. None of them triggers a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.functions.logic import all_of, any_null
from starcellar.functions.parsing import parse_date, number
from starcellar.schemas import UNKNOWN


def fill_unknown(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in string columns with ``UNKNOWN``."""
    return rows.fillna(UNKNOWN, list(columns))


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(~any_null(columns))


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; invalid values become null."""
    return rows.withColumns({name: number(name) for name in columns})


def coerce_numeric_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``coerce_numeric``, but parse each value once (see ``select_once``). Other columns can still be pruned."""
    parsed_cols = F.inline(
        F.array(F.struct(*(number(name).alias(name) for name in columns)))
    )
    return rows.select(
        *(name for name in rows.columns if name not in columns), parsed_cols
    ).select(*rows.columns)


def coerce_date(rows: DataFrame, column: str) -> DataFrame:
    """Parse a string column as dates; invalid values become null."""
    return rows.withColumn(column, parse_date(column))


def filter_all_above(
    rows: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Keep rows where all ``columns`` are strictly above ``threshold``. Nulls fail the filter."""
    return rows.filter(all_of(F.col(name) > threshold for name in columns))


def filter_all_below(
    rows: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Keep rows where all ``columns`` are strictly below ``threshold``. Nulls fail the filter."""
    return rows.filter(all_of(F.col(name) < threshold for name in columns))


def select_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions so that downstream filters don't re-evaluate them.

    Spark pushes a filter below a plain projection by inlining the expressions, which evaluates them twice. A
    generator blocks this predicate pushdown.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))
