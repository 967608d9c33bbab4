"""Reports on duplicate invoice lines in staging. Lines are compared by their raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.operators.cleaning import drop_incomplete
from starcellar.operators.dedup import (
    dedup_keep_last,
    number_duplicates,
    find_duplicate_rows,
)
from starcellar.operators.windows import with_running_columns, lag_struct
from starcellar.schemas import ARRIVAL_ORDER, FEED_COLUMNS, LINE_KEY, STAGING_SALES
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse


def lookup_invoice_line(
    spark: SparkSession,
    location: str,
    line: str = "INV-20300000001",
    store: str = "7000",
) -> DataFrame:
    """Return all staged rows for an invoice line, numbered per store, flagging those that match ``store``."""
    output_columns = (
        "invoice_line_no",
        "date",
        "store",
        "itemno",
        "sale_bottles",
        "sale_dollars",
    )
    matches = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .filter(F.col("invoice_line_no") == line)
    )
    numbered = number_duplicates(
        matches.select(*ARRIVAL_ORDER, *output_columns), ["store"], ARRIVAL_ORDER
    )
    matches_store = F.col("store").eqNullSafe(store).alias("at_store")
    return numbered.select(
        "source_row", matches_store, "copy_no", "file_name", *output_columns
    )


def latest_sale_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest staged row for each invoice line, with its occurrence count."""
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .select(*STAGING_SALES.columns)
    )
    return dedup_keep_last(staged, LINE_KEY, ARRIVAL_ORDER)


def duplicate_key_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return all staged rows that share an invoice line and store, numbered in arrival order."""
    output_columns = (
        "source_row",
        *LINE_KEY,
        "file_name",
        "sale_bottles",
        "sale_dollars",
    )
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .select(*output_columns, "processed_timestamp")
    )
    numbered = number_duplicates(
        find_duplicate_rows(staged, LINE_KEY), LINE_KEY, ARRIVAL_ORDER
    )
    return numbered.select(
        *output_columns, "copies", "copy_no", (F.col("copy_no") > 1).alias("is_repeat")
    )


def duplicate_full_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of staged rows that are identical in every feed column, with totals across all groups."""
    staged = open_warehouse(spark, location).read(STAGING_SALES)
    # Only rows that share a hash can be duplicates, so filter to those before grouping by every feed column.
    hashed = staged.withColumn("fingerprint", F.xxhash64(*FEED_COLUMNS))
    groups = checkpoint(
        find_duplicate_rows(
            hashed.select("source_row", "file_name", "fingerprint", *FEED_COLUMNS),
            ["fingerprint"],
        )
        .groupBy(*FEED_COLUMNS)
        .agg(
            F.min("source_row").alias("least_source_row"),
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("files"),
        )
        .filter("copies > 1")
        .select("least_source_row", *LINE_KEY, "copies", "files")
    )
    return groups.select(
        "*",
        groups.agg(F.sum("copies")).scalar().alias("duplicated_rows"),
        groups.agg(F.count("*")).scalar().alias("duplicated_groups"),
    )


def correction_field_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per field that differs between a re-sent invoice line and its previous occurrence."""
    fields = [name for name in FEED_COLUMNS if name not in LINE_KEY]
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .select(*ARRIVAL_ORDER, *FEED_COLUMNS)
    )
    duplicates = find_duplicate_rows(drop_incomplete(staged, LINE_KEY), LINE_KEY)
    with_previous = with_running_columns(
        duplicates, LINE_KEY, ARRIVAL_ORDER, before=lag_struct("source_row", *fields)
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("name"),
            F.col("before")[name].alias("old"),
            F.col(name).alias("new"),
        )
        for name in fields
    )
    return (
        with_previous.filter(F.isnotnull("before"))
        .withColumn("field", F.explode(F.array(*comparisons)))
        .filter("field.old IS DISTINCT FROM field.new")
        .select(
            "source_row",
            F.col("field.name").alias("column_name"),
            F.col("before.source_row").alias("previous_source_row"),
            *LINE_KEY,
            F.col("field.old").alias("old_value"),
            F.col("field.new").alias("new_value"),
        )
    )
