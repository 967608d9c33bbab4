"""Transform step: deduplicate and clean staged rows, compute measures and extract dimensions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import date_attributes, timestamp_ntz_literal
from starcellar.functions.measures import sales_measures
from starcellar.functions.money import round_cents
from starcellar.functions.parsing import parse_date, number, store_id, normalise_id
from starcellar.operators.cleaning import drop_incomplete, fill_unknown
from starcellar.operators.dedup import (
    dedup_drop_first,
    dedup_keep_last,
    prefilter_last_rows,
)
from starcellar.plans.progress import get_high_water_mark
from starcellar.plans.rules import DEFAULT_RULES, LoadRules
from starcellar.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DESCRIPTIVE_COLUMNS,
    ESSENTIAL_COLUMNS,
    ITEM,
    LINE_KEY,
    PACKAGING_COLUMNS,
    PRICE_COLUMNS,
    STAGING_SALES,
    STORE,
    VENDOR,
    Dimension,
)
from starcellar.sources.warehouse import (
    NO_BATCH,
    Warehouse,
    run_time_to_batch,
    open_warehouse,
)


def incremental_scan(warehouse: Warehouse, high_water_mark: datetime) -> DataFrame:
    """Read rows staged strictly after ``high_water_mark``, pruning the directories of earlier batches."""
    writes = [
        w
        for w in warehouse.writes(STAGING_SALES)
        if w.batch == NO_BATCH or w.batch > run_time_to_batch(high_water_mark)
    ]
    return warehouse.read(STAGING_SALES, writes).filter(
        F.col("processed_timestamp") > timestamp_ntz_literal(high_water_mark)
    )


def deduplicate(staged: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate invoice lines according to ``rules``, matching on raw key values."""
    keys = (*LINE_KEY, "file_name") if rules.dedup_per_file else LINE_KEY
    if rules.dedup == "keep_last":
        return dedup_keep_last(staged, keys, ARRIVAL_ORDER).drop("copies")
    return dedup_drop_first(staged, keys, ARRIVAL_ORDER)


def build_parse_expressions() -> dict[str, Column]:
    """Build the expressions that parse raw columns. ID names and types match their dimensions."""
    return {
        "date": parse_date("date"),
        "store_id": store_id(),
        "itemno": normalise_id("itemno"),
        "vendor_no": normalise_id("vendor_no"),
        **{
            name: number(name)
            for name in (*PRICE_COLUMNS, "sale_bottles", "sale_dollars", "sale_liters")
        },
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop incomplete lines and add a ``parsed`` struct alongside the raw columns.

    Completeness is checked before parsing, so a line with an unparseable date or number is kept with a null value.
    """
    parsed = F.struct(
        *(expr.alias(name) for name, expr in build_parse_expressions().items())
    )
    return drop_incomplete(lines, ESSENTIAL_COLUMNS).withColumn("parsed", parsed)


def to_sales(lines: DataFrame) -> DataFrame:
    """Flatten the ``parsed`` struct, fill missing descriptions and add the sales measures.

    The ``raw`` struct preserves the original values of the staging columns present in ``lines``.
    """
    parsed = {
        name: F.col(f"parsed.{name}") for name in lines.schema["parsed"].dataType.names
    }
    raw = F.struct(
        *(name for name in STAGING_SALES.stored_columns if name in lines.columns)
    )
    typed = lines.withColumns({"raw": raw, **parsed}).drop("parsed")
    return (
        fill_unknown(typed, DESCRIPTIVE_COLUMNS)
        .withColumns(sales_measures())
        .drop("store_location")
    )


def transform(staged: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Convert staged rows to sales. Deduplication runs first, so a line whose correction is incomplete is dropped."""
    return to_sales(parse_lines(deduplicate(staged, rules)))


def transform_backlog(
    warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Transform the staged rows that the next load will process."""
    return transform(incremental_scan(warehouse, get_high_water_mark(warehouse)), rules)


def extract_dimensions(sales: DataFrame) -> dict[Dimension, DataFrame]:
    """Extract one row per date, store, item and vendor. Undated sales still contribute to the last three."""
    return {
        DATE: sales.select("date")
        .distinct()
        .filter(F.isnotnull("date"))
        .withColumns(date_attributes("date")),
        STORE: get_latest_attributes(sales, STORE),
        ITEM: get_latest_attributes(sales, ITEM).withColumns(
            {name: round_cents(number(name)) for name in PACKAGING_COLUMNS}
        ),
        VENDOR: get_latest_attributes(sales, VENDOR),
    }


def get_latest_attributes(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest attributes for each natural key by arrival order, skipping null keys."""
    key = dimension.natural_key
    columns = (key, *dimension.carried, *dimension.tracked)
    lines = sales.select(*columns, *ARRIVAL_ORDER).filter(F.isnotnull(key))
    return dedup_keep_last(
        prefilter_last_rows(lines, [key], ARRIVAL_ORDER), [key], ARRIVAL_ORDER
    ).select(*columns)


def transform_increment(
    spark: SparkSession, location: str, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows staged after the high-water mark, deduplicated and cleaned, with the eight sales measures."""
    return transform_backlog(open_warehouse(spark, location), rules).select(
        *("source_row", "invoice_line_no", "date", "store"),
        *DESCRIPTIVE_COLUMNS,
        *("raw.vendor_no", "vendor_name", "raw.itemno", "im_desc"),
        *sales_measures().keys(),
    )
