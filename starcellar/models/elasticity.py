"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.plans.star import with_version_attributes
from starcellar.schemas import ITEM, SALES_FACT, UNKNOWN
from starcellar.sources.warehouse import open_warehouse


def category_price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each category's elasticity: the percent change in bottles per sales line for a 1% change in price.

    This is the least-squares slope of log bottles on log price with item fixed effects, so expensive items are
    not compared with cheap ones. It is computed from per-item moments in one pass over the fact table, and is null
    if no item in the category ever changed price.
    """
    warehouse = open_warehouse(spark, location)
    sales = warehouse.read(SALES_FACT).filter(
        "total_bottles_sold > 0 AND average_bottle_price > 1"
    )
    log_price = F.ln("average_bottle_price")
    log_bottles = F.ln("total_bottles_sold")
    item_stats = (
        with_version_attributes(
            sales, warehouse, ITEM, "itemno", "category_name", how="inner"
        )
        .fillna(UNKNOWN, ["category_name"])
        .groupBy("category_name", "itemno")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_bottles, log_price).alias("sum_xy"),
            F.regr_sxx(log_bottles, log_price).alias("sum_xx"),
            (F.min("average_bottle_price") < F.max("average_bottle_price")).alias(
                "price_varies"
            ),
        )
    )
    return item_stats.groupBy("category_name").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("item_count"),
        F.when(F.bool_or("price_varies"), F.sum("sum_xy") / F.sum("sum_xx")).alias(
            "elasticity"
        ),
    )
