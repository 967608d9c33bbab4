"""Create a warehouse from existing tables, or rebuild the star schema from staging."""

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.operators.joins import union_all
from starcellar.operators.profiling import aggregate_per_column
from starcellar.plans.load import load_backlog
from starcellar.plans.progress import LOAD_LOG
from starcellar.plans.rules import DEFAULT_RULES, LoadRules, default_run_time
from starcellar.plans.star import with_attributes
from starcellar.schemas import (
    DATE,
    DIMENSIONS,
    ITEM,
    LINE_KEY,
    MEASURES,
    REJECTS,
    SALES_FACT,
    STORE,
    VENDOR,
    WAREHOUSE_TABLES,
    Table,
)
from starcellar.session import run_concurrently
from starcellar.sources.scratch import make_temp_path
from starcellar.sources.warehouse import Warehouse, open_for_writing, open_warehouse


def create_warehouse(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Create the seven tables at ``target`` as typed copies of those at ``location``, and return their column profiles.

    Existing target tables are overwritten, and tables missing from the source are created empty. Nulls in
    required columns are rejected.
    """
    source = open_warehouse(spark, location)
    warehouse = Warehouse(spark, target or make_temp_path(spark, "warehouse"))

    def create_table(table: Table) -> DataFrame:
        return describe_table(table, warehouse.replace(table, source.read(table)))

    return union_all(run_concurrently(spark, create_table, WAREHOUSE_TABLES))


def describe_table(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, required flag, row count and non-null count."""
    col_names = list(table.columns)
    dtypes = dict(df.dtypes)
    profile = aggregate_per_column(
        df,
        col_names,
        position=lambda name: F.lit(col_names.index(name) + 1).cast("bigint"),
        data_type=lambda name: F.lit(dtypes[name]),
        required=lambda name: F.lit(name in table.required),
        row_count=lambda name: F.count("*"),
        non_null_count=F.count,
    )
    return profile.select(F.lit(table.name).alias("table_name"), "*")


def rebuild_warehouse(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the star schema from all staged data in one batch, and return the facts joined to their dimensions.

    The new tables are built in a draft and published atomically, so a failure leaves the warehouse unchanged.
    """
    warehouse = open_for_writing(spark, location, target)
    run_time = run_time or default_run_time(target)
    star_tables = (SALES_FACT, REJECTS, *(dimension.table for dimension in DIMENSIONS))
    draft = warehouse.draft()
    for table in star_tables:
        draft.clear(table)
    load_backlog(draft, run_time, rules)
    warehouse.publish(draft, (*star_tables, LOAD_LOG))
    attributes = {
        DATE: ("weekday",),
        STORE: ("address", "county"),
        ITEM: ("itemno", "im_desc", "state_bottle_retail"),
        VENDOR: ("vendor_no", "vendor_name"),
    }
    facts = with_attributes(warehouse.read(SALES_FACT), warehouse, attributes)
    return facts.select(
        "source_row", *LINE_KEY, "sale_date", *chain(*attributes.values()), *MEASURES
    )
