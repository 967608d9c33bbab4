"""Helpers for joining the fact table to its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join
from starcellar.schemas import (
    DATE,
    DATE_DIM,
    ITEM,
    MISSING,
    SALES_FACT,
    STORE,
    UNKNOWN,
    VENDOR,
    Dimension,
)
from starcellar.sources.warehouse import Warehouse


def with_sale_date(
    facts: DataFrame, warehouse: Warehouse, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add ``sale_date`` and other calendar attributes. Undated facts are dropped unless ``how`` is 'left'."""
    # Deduplicate because early loads appended some dates more than once.
    dates = (
        warehouse.read(DATE_DIM)
        .select("date_key", F.col("date").alias("sale_date"), *attributes)
        .distinct()
    )
    return skew_join(facts, dates, ["date_key"], how)


def with_version_attributes(
    facts: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    *attributes: str,
    how: str = "left"
) -> DataFrame:
    """Add attributes from the dimension version, active or expired, that each fact references."""
    join_key = dimension.surrogate_key
    return skew_join(
        facts,
        warehouse.read(dimension.table).select(join_key, *attributes),
        [join_key],
        how,
    )


def with_labels(
    facts: DataFrame, warehouse: Warehouse, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Add string attributes for grouping, using ``UNKNOWN`` for null values and unmatched keys."""
    return with_version_attributes(facts, warehouse, dimension, *attributes).fillna(
        UNKNOWN, list(attributes)
    )


def with_attributes(
    facts: DataFrame,
    warehouse: Warehouse,
    dim_attributes: Mapping[Dimension, Sequence[str]],
) -> DataFrame:
    """Add ``sale_date`` and the requested attributes of each dimension without dropping or duplicating facts."""
    facts = with_sale_date(facts, warehouse, *dim_attributes.get(DATE, ()), how="left")
    # Joining a large dimension shuffles all columns added so far, so join the one adding fewer string columns first.
    large_dims = sorted(
        (STORE, ITEM),
        key=lambda dimension: _count_string_columns(
            dimension, dim_attributes.get(dimension, ())
        ),
    )
    for dimension in (*large_dims, VENDOR):
        if dimension in dim_attributes:
            facts = with_version_attributes(
                facts, warehouse, dimension, *dim_attributes[dimension]
            )
    return facts


def _count_string_columns(dimension: Dimension, attributes: Sequence[str]) -> int:
    return sum(dimension.table.columns[name] == "string" for name in attributes)


def read_known_store_facts(warehouse: Warehouse) -> DataFrame:
    """Read the facts whose store number was parsed successfully."""
    return warehouse.read(SALES_FACT).filter(F.col("store") != MISSING)


def read_purchases(warehouse: Warehouse) -> DataFrame:
    """Read purchase facts with a known store and item, adding ``itemno``. Returns are excluded."""
    purchases = read_known_store_facts(warehouse).filter("total_bottles_sold > 0")
    return with_version_attributes(purchases, warehouse, ITEM, "itemno", how="inner")
