"""Column profiling. Each profile scans the data once and shuffles a single row per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.functions.logic import any_null
from starcellar.functions.sketches import distinct_sketch

# The frequent-items sketch has a maximum error of 3.5 / size, as a fraction of the row count.
_SKETCH_SIZE_FACTOR = 50


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Apply every aggregate to each column, returning one row per ``column_name``."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(agg_fn(name).alias(alias) for alias, agg_fn in aggregates.items())
        )
        for name in columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and non-null values per column, overall and among rows with a null in any of ``columns``."""
    row_count = F.count("*")
    incomplete_count = F.count_if("_incomplete")
    counts = aggregate_per_column(
        df.withColumn("_incomplete", any_null(columns)),
        columns,
        all_rows=lambda name: row_count,
        non_null_count=F.count,
        incomplete_rows=lambda name: incomplete_count,
    )
    null_count = F.col("all_rows") - F.col("non_null_count")
    return counts.select(
        "column_name",
        null_count.alias("null_count"),
        "non_null_count",
        (null_count > 0).alias("has_nulls"),
        "incomplete_rows",
        (F.col("incomplete_rows") - null_count).alias("filled_in_incomplete"),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return aggregate_per_column(
        df,
        columns,
        non_null_count=F.count,
        distinct_estimate=lambda name: F.hll_sketch_estimate(distinct_sketch(name)),
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return values that occur in at least ``min_fraction`` of rows. Values down to 75% of that may also be included."""
    top_k = round(2 / min_fraction)
    sketch_args = F.lit(top_k), F.lit(top_k * _SKETCH_SIZE_FACTOR)
    top_values = aggregate_per_column(
        df,
        columns,
        all_rows=lambda name: F.count("*"),
        top=lambda name: F.call_function("approx_top_k", F.col(name), *sketch_args),
    )
    return (
        top_values.select(
            "column_name",
            "all_rows",
            F.inline("top").alias("raw_value", "rows_estimate"),
        )
        .filter(
            F.isnotnull("raw_value")
            & (F.col("rows_estimate") >= 0.75 * min_fraction * F.col("all_rows"))
        )
        .drop("all_rows")
    )
