"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_KEY_BUCKETS = 65_536
_HALF_KEY_SPACE = 2**62


def add_surrogate_keys(
    df: DataFrame, key_col: str, natural_keys: Sequence[str], above: Column | int
) -> DataFrame:
    """Assign each row a unique, non-negative surrogate key greater than ``above``.

    Rows are hashed into buckets by ``natural_keys`` and numbered within each bucket, which avoids both a global
    sort and key collisions. The keys have gaps but are deterministic across partitionings and retries.
    Duplicate natural keys fail the job.
    """
    bucket = F.pmod(F.xxhash64(*natural_keys), F.lit(NUM_KEY_BUCKETS))
    bucket_window = Window.partitionBy("_lane").orderBy(*natural_keys)
    ranked = df.withColumn("_lane", bucket).withColumns(
        {
            "_place": F.row_number().over(bucket_window),
            "_rank": F.rank().over(bucket_window),
        }
    )
    first_key = F.greatest(F.lit(above).cast("bigint") + 1, F.lit(0))
    key = (
        first_key
        + (F.col("_place").cast("bigint") - 1) * NUM_KEY_BUCKETS
        + F.col("_lane")
    )
    duplicate_error = F.raise_error(
        f"Several rows have the same {' and '.join(natural_keys)}"
    )
    validated_key = F.when(F.col("_place") == F.col("_rank"), key).otherwise(
        duplicate_error
    )
    return ranked.withColumn(key_col, validated_key).drop("_lane", "_place", "_rank")


def add_keys_from_ids(
    df: DataFrame, key_col: str, id_col: str, id_range: Sequence[int], above: int
) -> DataFrame:
    """Assign surrogate keys by offsetting a unique integer id, which avoids a shuffle.

    ``id_range`` is the (min, max) id. Falls back to ``add_surrogate_keys`` if the range risks exhausting the key space.
    """
    (min_id, max_id), first_key = id_range, max(above + 1, 0)
    if first_key + max_id - min_id >= _HALF_KEY_SPACE:
        return add_surrogate_keys(df, key_col, [id_col], above)
    return df.withColumn(key_col, F.col(id_col) - min_id + first_key)
