"""Streaming sales aggregates over the staging table.

Invoices and their corrections can arrive months late, so there is no watermark and late data is never dropped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import month_label
from starcellar.functions.money import sum_money, to_money
from starcellar.functions.parsing import parse_date, number, store_id
from starcellar.operators.cleaning import select_once
from starcellar.operators.joins import skew_join, union_all
from starcellar.schemas import (
    ARRIVAL_ORDER,
    MONEY,
    MONEY_TOTAL,
    STAGING_SALES,
    STORE_DIM,
    UNKNOWN,
    Table,
)
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, open_warehouse
from starcellar.streaming.runner import (
    stream_table,
    read_key_ranges,
    open_stream_output,
)

DAILY_COUNTY_SALES = Table(
    "daily_county_sales",
    {
        "sale_date": "date",
        "county": "string",
        "line_count": "bigint",
        "revenue": MONEY_TOTAL,
        "liters": MONEY_TOTAL,
    },
)
STORE_TOTALS = Table(
    "store_totals",
    {
        "store_id": "bigint",
        "sale_month": "string",
        "line_count": "bigint",
        "resent_lines": "bigint",
        "revenue": MONEY_TOTAL,
    },
    clustering=("sale_month", "store_id"),
)
SEEN_LINES = Table(
    "seen_lines",
    {
        "invoice_line_no": "string",
        "store_id": "bigint",
        **{name: STAGING_SALES.columns[name] for name in ARRIVAL_ORDER},
        "sale_month": "string",
        "revenue": MONEY,
        "copies": "bigint",
    },
    clustering=("invoice_line_no", "store_id"),
    is_log=True,
)

_LINE_KEY = ["invoice_line_no", "store_id"]


def stream_daily_county_sales(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return a table of line count, revenue and liters per sale date and county.

    The county comes from the store dimension version that is active when the stream starts. Each batch is merged
    directly into the output table, whose size grows with the number of dates rather than with sales volume.
    """
    source = open_warehouse(spark, location)
    output = open_stream_output(spark, target)
    county = F.max_by("county", "store_key").alias("county")
    counties_df = (
        source.read(STORE_DIM).filter("is_active").groupBy("store_id").agg(county)
    )

    def merge_batch(staged: DataFrame, batch_id: int) -> None:
        if output.last_batch(DAILY_COUNTY_SALES) < batch_id:
            totals_df = (
                output.read(DAILY_COUNTY_SALES)
                .unionByName(_join_counties(staged, counties_df))
                .groupBy("sale_date", "county")
                .agg(F.sum("line_count"), sum_money("revenue"), sum_money("liters"))
            )
            output.replace(
                DAILY_COUNTY_SALES,
                totals_df.toDF(*DAILY_COUNTY_SALES.columns),
                batch_id,
            )

    stream_table(
        source, STAGING_SALES, DAILY_COUNTY_SALES.name, output, merge_batch, every
    )
    return output.read(DAILY_COUNTY_SALES)


def stream_corrected_store_totals(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return monthly totals per store, counting only the latest version of each invoice line.

    Any line may be corrected at any time, and tracking all of them would overwhelm the state store. They are
    kept in a table instead, from which each batch reads back only the affected lines.
    """
    source = open_warehouse(spark, location)
    output = open_stream_output(spark, target)
    stream_table(
        source,
        STAGING_SALES,
        STORE_TOTALS.name,
        output,
        partial(_update_store_totals, output),
        every,
    )
    return output.read(STORE_TOTALS)


def _join_counties(staged: DataFrame, counties_df: DataFrame) -> DataFrame:
    lines_df = select_once(
        staged,
        store_id().alias("store_id"),
        parse_date("date").alias("sale_date"),
        F.lit(1).alias("line_count"),
        _parse_amount("sale_dollars").alias("revenue"),
        _parse_amount("sale_liters").alias("liters"),
    )
    joined_df = skew_join(
        lines_df.filter(F.isnotnull("sale_date")), counties_df, ["store_id"]
    )
    return joined_df.fillna(UNKNOWN, ["county"]).drop("store_id")


def _update_store_totals(output: Warehouse, staged: DataFrame, batch_id: int) -> None:
    """Retract the previous contributions of the batch's lines from the totals and add their current ones.

    The totals are committed before the lines, so a replayed batch never reads its own rows as previous versions.
    """
    if output.last_batch(SEEN_LINES) >= batch_id:
        return
    lines_df = select_once(
        staged,
        "invoice_line_no",
        store_id().alias("store_id"),
        *ARRIVAL_ORDER,
        month_label(parse_date("date")).alias("sale_month"),
        _parse_amount("sale_dollars").alias("revenue"),
        F.lit(1).alias("copies"),
    )
    with Scratch() as scratch:
        incoming_df = scratch.table(
            _deduplicate_lines(lines_df.dropna(subset=_LINE_KEY))
        )
        if output.last_batch(STORE_TOTALS) < batch_id:
            seen_df = read_key_ranges(output, SEEN_LINES, incoming_df)
            previous_df = scratch.table(
                _deduplicate_lines(seen_df.join(incoming_df, _LINE_KEY, "left_semi"))
            )
            current_df = _deduplicate_lines(previous_df.unionByName(incoming_df))
            deltas_df = scratch.table(
                _sum_deltas(
                    _compute_deltas(previous_df, -1), _compute_deltas(current_df, 1)
                )
            )
            output.rewrite_often(
                STORE_TOTALS,
                deltas_df.select(*STORE_TOTALS.clustering),
                lambda totals_df: _sum_deltas(totals_df, deltas_df).filter(
                    "line_count > 0"
                ),
                batch_id,
            )
        output.append(SEEN_LINES, incoming_df, batch_id)


def _sum_deltas(*dfs: DataFrame) -> DataFrame:
    sums = F.sum("line_count"), F.sum("resent_lines"), sum_money("revenue")
    return (
        union_all(dfs)
        .groupBy("store_id", "sale_month")
        .agg(*sums)
        .toDF(*STORE_TOTALS.columns)
    )


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*ARRIVAL_ORDER, "sale_month", "revenue"))
    deduplicated_df = lines_df.groupBy(*_LINE_KEY).agg(
        latest.alias("last"), F.sum("copies").alias("copies")
    )
    return deduplicated_df.select(*_LINE_KEY, "last.*", "copies")


def _compute_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    return lines_df.filter(F.isnotnull("sale_month")).select(
        "store_id",
        "sale_month",
        F.lit(sign).alias("line_count"),
        F.when(F.col("copies") > 1, sign).otherwise(0).alias("resent_lines"),
        (F.col("revenue") * sign).alias("revenue"),
    )


def _parse_amount(column_name: str) -> Column:
    """Parse a raw amount as money. Malformed or overflowing values become null and are excluded from sums."""
    return to_money(number(column_name), placeholder=None)
