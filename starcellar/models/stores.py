"""Entity resolution and address standardization for store master data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.parsing import store_id
from starcellar.operators.addresses import with_standard_address
from starcellar.operators.components import group_linked_nodes
from starcellar.operators.joins import skew_join, union_all
from starcellar.schemas import STAGING_SALES, STORE_DIM, UNKNOWN
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

MATCH_KEYS = (("address", "zipcode"), ("name", "city"))


def store_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group store IDs that match, directly or transitively, on address and ZIP code or on name and city.

    ``group_id`` is the minimum store ID in the group.
    """
    staged = open_warehouse(spark, location).read(STAGING_SALES)
    match_cols = [name for match_key in MATCH_KEYS for name in match_key]
    store_records = checkpoint(
        staged.select("store", *match_cols)
        .distinct()
        .select(
            store_id().alias("node"),
            *(_normalise_text(name).alias(name) for name in match_cols),
        )
        .filter(F.isnotnull("node"))
    )
    links = union_all(
        store_records.dropna(subset=match_key).select(
            "node", F.array(F.lit(match_key[0]), *match_key).alias("link")
        )
        for match_key in MATCH_KEYS
    )
    components = group_linked_nodes(links.distinct())
    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    stores = store_records.select("node").distinct().join(components, "node", "left")
    stores = stores.select(
        F.col("node").alias("store_id"), F.coalesce("root", "node").alias("group_id")
    )
    return skew_join(stores, group_sizes, ["group_id"]).fillna(1, ["group_size"])


def standardize_store_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Map every store address variant in staging or the store dimension to its standard form.

    ``respells_active`` flags alternative spellings of the store's active address, which would create a redundant
    SCD Type 2 version. Load with ``LoadRules(ignore_respellings=True)`` to avoid those versions.
    """
    warehouse = open_warehouse(spark, location)
    staged = (
        warehouse.read(STAGING_SALES)
        .groupBy("store", "address")
        .agg(F.count("*").alias("lines"))
    )
    variants = (
        staged.select(store_id().alias("store_id"), "address", "lines")
        .unionByName(warehouse.read(STORE_DIM), allowMissingColumns=True)
        .filter(F.isnotnull("store_id") & (F.col("address") != UNKNOWN))
        .groupBy("store_id", "address")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("staged_rows"),
            F.count("store_key").alias("versions"),
            (F.count_if("is_active") > 0).alias("is_active"),
        )
    )
    standardized = with_standard_address(
        variants.withColumn("weight", F.col("staged_rows") + F.col("versions"))
    )
    join_keys = ["store_id", "standard_address"]
    current = (
        standardized.filter("is_active")
        .select(*join_keys, F.lit(True).alias("is_current"))
        .distinct()
    )
    return skew_join(standardized, current, join_keys).select(
        *("store_id", "address", "standard_address", "staged_rows", "versions"),
        (F.isnotnull("is_current") & ~F.col("is_active")).alias("respells_active"),
    )


def _normalise_text(column: str) -> Column:
    """Trim and lowercase a string column, mapping empty and ``UNKNOWN`` values to null."""
    text = F.lower(F.trim(column))
    return F.when(~text.isin("", UNKNOWN.lower()), text)
