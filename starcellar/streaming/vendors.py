"""SCD Type 2 history of vendor names, streamed from the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.parsing import normalise_id
from starcellar.operators.cleaning import drop_incomplete
from starcellar.operators.dedup import dedup_keep_last
from starcellar.operators.history import collapse_to_periods
from starcellar.schemas import ARRIVAL_ORDER, STAGING_SALES, Table
from starcellar.sources.warehouse import open_warehouse
from starcellar.streaming.runner import stream_table, open_stream_output

VENDOR_HISTORY = Table(
    "vendor_history",
    {
        "vendor_no": "string",
        "start_date": "date",
        "vendor_name": "string",
        "end_date": "date",
        "is_active": "boolean",
    },
)
DAILY_VENDOR_NAMES = Table(
    "daily_vendor_names",
    {
        "day": "date",
        **{
            name: STAGING_SALES.columns[name]
            for name in ("vendor_no", "vendor_name", *ARRIVAL_ORDER)
        },
    },
)


def stream_vendor_history(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return a table with one row per version of a vendor's name, effective from its staging date.

    The latest name per vendor and day is stored in a separate table. The history is rebuilt from it in every batch,
    because a late-arriving row can split a version or merge two. Both writes are idempotent on replay.
    """
    source = open_warehouse(spark, location)
    output = open_stream_output(spark, target)

    def update_history(staged_df: DataFrame, batch_id: int) -> None:
        names_df = drop_incomplete(staged_df, ["vendor_no", "vendor_name"]).select(
            normalise_id("vendor_no").alias("vendor_no"),
            F.col("processed_timestamp").cast("date").alias("day"),
            "vendor_name",
            *ARRIVAL_ORDER,
        )
        daily_df = dedup_keep_last(
            output.read(DAILY_VENDOR_NAMES).unionByName(names_df),
            ["vendor_no", "day"],
            ARRIVAL_ORDER,
        )
        daily_df = output.replace(DAILY_VENDOR_NAMES, daily_df, batch_id)
        output.replace(
            VENDOR_HISTORY,
            collapse_to_periods(daily_df, "vendor_no", "day", ["vendor_name"]),
            batch_id,
        )

    stream_table(
        source, STAGING_SALES, VENDOR_HISTORY.name, output, update_history, every
    )
    return output.read(VENDOR_HISTORY)
