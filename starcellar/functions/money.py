"""Helpers for rounding to cents and casting doubles to the warehouse's decimal types."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcellar.schemas import MEASURE_TYPES, MISSING, MONEY, MONEY_TOTAL

# Maximum absolute values of decimal(10,2) and decimal(5,2).
MONEY_LIMIT = 99_999_999.99
MARGIN_LIMIT = 999.99


def round_cents(value: Column) -> Column:
    """Round a double's binary value to two decimal places, half to even: 0.125 gives 0.12 and 1.015 gives 1.01."""
    return F.rint(value * 100) / 100


def exceeds_money_limit(value: Column, limit: float = MONEY_LIMIT) -> Column:
    """Check whether a double would overflow the money type. Return null for null input."""
    return F.abs(round_cents(value)) > limit


def to_money(value: Column, placeholder: float | None = MISSING) -> Column:
    """Cast a double to the money type. Null becomes ``placeholder``, and a value that overflows becomes null."""
    return _to_decimal(F.coalesce(value, F.lit(placeholder)), MONEY)


def clamp_margin(margin: Column, placeholder: float | None = MISSING) -> Column:
    """Clamp a percentage margin to the range of its decimal type. Null becomes ``placeholder``."""
    clamped = (
        F.when(margin > MARGIN_LIMIT, MARGIN_LIMIT)
        .when(margin < -MARGIN_LIMIT, -MARGIN_LIMIT)
        .otherwise(margin)
    )
    return _to_decimal(
        F.coalesce(clamped, F.lit(placeholder)), MEASURE_TYPES["profit_margin"]
    )


def sum_money(amount: Column | str) -> Column:
    """Compute the exact sum of a money column, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def _to_decimal(value: Column, sql_type: str) -> Column:
    """Cast to decimal, rounding like ``round_cents``. Using integer cents is faster than Spark's string-based cast."""
    return (F.rint(value * 100).try_cast("bigint") * F.lit(Decimal("0.01"))).try_cast(
        sql_type
    )
