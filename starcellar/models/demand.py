"""Monthly demand forecasting.

The forecast is a category's recent level times its seasonal index. Seasonality is weighted by its year-over-year
reliability, so with short or noisy history the forecast shrinks toward the level.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcellar.functions.dates import month_label
from starcellar.functions.money import sum_money
from starcellar.plans.star import with_labels, with_sale_date
from starcellar.schemas import ITEM, SALES_FACT
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

SEASON_LENGTH = 12


def forecast_category_demand(
    spark: SparkSession, location: str, horizon: int = 6
) -> DataFrame:
    """Backtest a forecast of liters sold per category, holding out the last ``horizon`` months."""
    warehouse = open_warehouse(spark, location)
    facts = with_labels(
        with_sale_date(warehouse.read(SALES_FACT), warehouse),
        warehouse,
        ITEM,
        "category_name",
    )
    monthly_demand = facts.groupBy(
        "category_name", F.trunc("sale_date", "month").alias("month")
    ).agg(F.sum("total_volume_sold_in_liters").alias("liters"))
    return back_test(checkpoint(monthly_demand), horizon)


def back_test(monthly_demand: DataFrame, horizon: int) -> DataFrame:
    """Forecast the last ``horizon`` months of (``category_name``, ``month``, ``liters``) from the prior two years.

    ``baseline_liters`` is the mean of the last training year, for comparison. Missing months count as 0.
    """
    if not 1 <= horizon <= SEASON_LENGTH:
        raise ValueError(f"The horizon must be 1 to {SEASON_LENGTH} months")
    holdout_start = F.add_months(
        monthly_demand.agg(F.max("month")).scalar(), 1 - horizon
    )
    offsets = monthly_demand.withColumn(
        "offset", F.months_between("month", holdout_start).cast("int")
    )
    year_lags = {"actual": 0, "recent": 1, "earlier": 2}
    # One row per category and calendar month, with that month's liters in each of the three years.
    seasonal = (
        offsets.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(SEASON_LENGTH - 1)))
        )
        .groupBy("category_name", "step")
        .agg(
            *(
                sum_money(
                    F.when(
                        F.col("offset") == F.col("step") - SEASON_LENGTH * lag,
                        F.col("liters"),
                    )
                ).alias(name)
                for name, lag in year_lags.items()
            )
        )
    )
    recent = F.col("recent").cast("double")
    earlier = F.col("earlier").cast("double")
    window = Window.partitionBy("category_name")
    seasonal = checkpoint(
        seasonal.withColumns(
            {
                "level": F.avg(recent).over(window),
                "earlier_level": F.avg(earlier).over(window),
            }
        )
    )

    level = F.col("level")
    earlier_level = F.col("earlier_level")
    recent_dev = recent - level
    earlier_dev = earlier - earlier_level
    concordance = F.greatest(
        F.try_divide(
            2 * F.sum(recent_dev * earlier_dev), F.sum(recent_dev**2 + earlier_dev**2)
        ),
        F.lit(0),
    )
    # Spearman-Brown reliability of a two-year mean. Rounding removes floating-point noise from Spark's summation order.
    reliability = seasonal.agg(F.round(2 * concordance / (1 + concordance), 6)).scalar()
    seasonal_index = F.when(
        (level > 0) & (earlier_level > 0), (recent + earlier) / (level + earlier_level)
    ).otherwise(1)
    return seasonal.filter(F.col("step") < horizon).select(
        "category_name",
        month_label(F.add_months(holdout_start, F.col("step"))).alias("sale_month"),
        F.col("actual").alias("actual_liters"),
        level.alias("baseline_liters"),
        F.greatest(level * (1 + reliability * (seasonal_index - 1)), F.lit(0.0)).alias(
            "forecast_liters"
        ),
    )
