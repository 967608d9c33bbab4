"""Previewing and batching an ordered DataFrame by row position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.operators.windows import number_rows


def preview_rows(
    df: DataFrame, order_by: Sequence[str], n: int = 5, tail: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows with their ``position`` in the result. Each task emits at most ``n`` rows."""
    limited = df.orderBy(list(order_by), ascending=not tail).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_by, F.struct("*").alias("row")))
    )["row"]
    numbered = limited.agg(sorted_rows.alias("rows")).select(F.posexplode("rows"))
    return numbered.select((F.col("pos") + 1).cast("bigint").alias("position"), "col.*")


def split_batches(
    df: DataFrame, order_by: Sequence[str], first_size: int, size: int
) -> DataFrame:
    """Add ``batch`` and ``row_in_batch``, with ``first_size`` rows in batch 0 and ``size`` rows in later batches."""
    offset = F.col("_row") - 1 - first_size
    in_first_batch = offset < 0
    return (
        number_rows(df, order_by, "_row")
        .withColumns(
            {
                "batch": F.when(in_first_batch, 0).otherwise(
                    F.floor(offset / size) + 1
                ),
                "row_in_batch": F.when(in_first_batch, F.col("_row")).otherwise(
                    offset % size + 1
                ),
            }
        )
        .drop("_row")
    )
