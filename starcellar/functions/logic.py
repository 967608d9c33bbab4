"""Helpers for combining conditions and handling nulls."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(col_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(F.isnull(col_name) for col_name in col_names)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(default)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def last_not_null(col_name: str, order_by: Iterable[Column | str]) -> Column:
    """Aggregate a column to its last non-null value, ordered by ``order_by``."""
    return F.max_by(col_name, F.when(F.isnotnull(col_name), F.struct(*order_by)))
