"""The eight sales measures, computed as doubles from a parsed invoice line and then cast to their storage types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcellar.functions.money import clamp_margin, round_cents, to_money
from starcellar.functions.parsing import truncate_to_bigint
from starcellar.schemas import MISSING, MONEY_MEASURES


def sales_measures() -> dict[str, Column]:
    """Compute the measures for an invoice line whose prices and quantities are doubles.

    Profit is the markup on the bottles sold. It is not revenue minus cost, because a line's sale amount
    can differ from its list price.
    """
    unit_cost = F.col("state_bottle_cost")
    unit_price = F.col("state_bottle_retail")
    bottles = F.col("sale_bottles")
    dollars = F.col("sale_dollars")
    liters = F.col("sale_liters")
    profit = (unit_price - unit_cost) * bottles
    return {
        "revenue": dollars,
        "cost": unit_cost * bottles,
        "profit": profit,
        "total_bottles_sold": bottles,
        "total_volume_sold_in_liters": liters,
        "profit_margin": sales_ratio(profit, dollars, scale=100),
        "average_bottle_price": sales_ratio(dollars, bottles),
        "volume_per_bottle_sold": sales_ratio(liters, bottles),
    }


def sales_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Compute a ratio to two decimal places. Return 0 if the denominator is not positive, as on returns and void lines."""
    return F.when(
        denominator > 0, round_cents(numerator / denominator * scale)
    ).otherwise(0.0)


def stored_measures(placeholder: int | None = MISSING) -> dict[str, Column]:
    """Cast the measure columns to the fact table's types, using ``placeholder`` for unparsable values."""
    return {
        **{name: to_money(F.col(name), placeholder) for name in MONEY_MEASURES},
        "total_bottles_sold": F.coalesce(
            truncate_to_bigint(F.col("total_bottles_sold")), F.lit(placeholder)
        ),
        "profit_margin": clamp_margin(F.col("profit_margin"), placeholder),
    }
