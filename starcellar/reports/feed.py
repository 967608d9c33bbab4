"""Reports computed directly from the staged feed, before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import year_quarter_label
from starcellar.functions.measures import sales_measures
from starcellar.functions.parsing import extract_invoice_no, number
from starcellar.operators.batches import preview_rows
from starcellar.operators.cleaning import (
    coerce_date,
    coerce_numeric,
    coerce_numeric_once,
    drop_incomplete,
    fill_unknown,
    filter_all_above,
    filter_all_below,
)
from starcellar.operators.joins import union_all
from starcellar.plans.transform import deduplicate
from starcellar.schemas import (
    ARRIVAL_ORDER,
    DESCRIPTIVE_COLUMNS,
    LINE_KEY,
    NUMERIC_COLUMNS,
    STAGING_SALES,
)
from starcellar.sources.warehouse import open_warehouse

PLAUSIBILITY_THRESHOLD = 1
_SAMPLE_RESOLUTION = 1_000_000


def get_plausible_sales(staged: DataFrame) -> DataFrame:
    """Return deduplicated lines whose eight numeric columns all exceed 1, with the sales measures added.

    This is stricter than the load: it also excludes single bottles, miniatures and returns.
    """
    # The gallons filter is the most selective, so applying it at the scan avoids joining and parsing the rows it drops.
    lines = deduplicate(staged).filter(number("sale_gallons") > PLAUSIBILITY_THRESHOLD)
    plausible = filter_all_above(
        coerce_numeric_once(lines, NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        PLAUSIBILITY_THRESHOLD,
    )
    return coerce_date(
        fill_unknown(plausible, DESCRIPTIVE_COLUMNS), "date"
    ).withColumns(sales_measures())


def aggregate_quarterly_sales(sales: DataFrame) -> DataFrame:
    """Sum profit and bottles sold per calendar quarter, in chronological order. Undated sales are excluded."""
    totals = sales.groupBy(F.trunc("date", "quarter").alias("first_day")).agg(
        F.sum("profit").alias("profit"),
        F.sum("total_bottles_sold").alias("total_bottles_sold"),
    )
    year = F.year("first_day").cast("bigint")
    quarter = F.quarter("first_day").cast("bigint")
    return (
        totals.filter(F.isnotnull("first_day"))
        .select(
            year.alias("year"),
            quarter.alias("quarter"),
            year_quarter_label(year, quarter).alias("year_quarter"),
            "profit",
            "total_bottles_sold",
        )
        .orderBy("year", "quarter")
    )


def quarterly_profit_report(spark: SparkSession, location: str) -> DataFrame:
    """Report total profit and bottles sold per quarter for lines that pass the plausibility filter."""
    return aggregate_quarterly_sales(
        get_plausible_sales(open_warehouse(spark, location).read(STAGING_SALES))
    )


def analysis_sale_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return the analysis dataset: lines that pass the plausibility filter, with the eight sales measures."""
    return get_plausible_sales(
        open_warehouse(spark, location).read(STAGING_SALES)
    ).select(
        "source_row",
        "invoice_line_no",
        "date",
        "store",
        *DESCRIPTIVE_COLUMNS,
        "vendor_no",
        "itemno",
        *sales_measures(),
    )


def all_below_one_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return void lines from the deduplicated feed: those whose eight numeric columns are all below 1."""
    typed = coerce_numeric(
        deduplicate(open_warehouse(spark, location).read(STAGING_SALES)),
        NUMERIC_COLUMNS,
    )
    return filter_all_below(typed, NUMERIC_COLUMNS, PLAUSIBILITY_THRESHOLD).select(
        "source_row", *LINE_KEY, *NUMERIC_COLUMNS
    )


def preview_staged_rows(spark: SparkSession, location: str, rows: int = 5) -> DataFrame:
    """Return the first and last ``rows`` staged rows in arrival order."""
    output_columns = (
        "source_row",
        "file_name",
        "processed_timestamp",
        "invoice_line_no",
        "date",
        "store",
        "itemno",
    )
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .select(*output_columns, "sale_dollars")
    )
    return union_all(
        preview_rows(staged, ARRIVAL_ORDER, rows, tail=side == "tail").select(
            F.lit(side).alias("side"), "*"
        )
        for side in ("head", "tail")
    )


def sample_invoices(
    spark: SparkSession, location: str, fraction: float = 0.1
) -> DataFrame:
    """Sample whole invoices deterministically by hash, so an invoice's inclusion is stable as the feed grows."""
    staged = drop_incomplete(
        open_warehouse(spark, location).read(STAGING_SALES), LINE_KEY
    )
    is_sampled = (
        F.pmod(F.xxhash64("store", extract_invoice_no()), F.lit(_SAMPLE_RESOLUTION))
        < fraction * _SAMPLE_RESOLUTION
    )
    return staged.filter(is_sampled).select(
        "source_row", *LINE_KEY, "date", "itemno", "sale_bottles", "sale_dollars"
    )
