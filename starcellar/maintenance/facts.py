"""Corrections to the fact table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.dates import timestamp_ntz_literal
from starcellar.functions.logic import first_matching_label
from starcellar.maintenance.dimensions import repair_duplicates
from starcellar.operators.dedup import dedup_keep_last
from starcellar.operators.history import lookup_keys_as_of
from starcellar.operators.joins import skew_join, prevent_broadcast
from starcellar.operators.prefilter import (
    filter_possible_matches,
    split_possible_duplicates,
)
from starcellar.operators.scd2 import get_active_keys
from starcellar.plans.facts import (
    accepted_sales,
    append_facts,
    to_facts,
    with_version_starts,
)
from starcellar.plans.load import load_backlog, prepare_load
from starcellar.plans.progress import log_load, read_progress
from starcellar.plans.rules import DEFAULT_RULES, LoadRules, default_run_time
from starcellar.plans.star import with_sale_date, with_version_attributes
from starcellar.plans.transform import parse_lines, to_sales
from starcellar.schemas import (
    ARRIVAL_ORDER,
    DATE_DIM,
    ITEM,
    LINE_KEY,
    MEASURES,
    MISSING,
    REJECTS,
    SALES_FACT,
    STORE,
    VERSIONED_DIMENSIONS,
)
from starcellar.sources.scratch import COMPRESSION_OPTIONS, Scratch, checkpoint
from starcellar.sources.warehouse import (
    Warehouse,
    run_time_to_batch,
    open_for_writing,
    open_warehouse,
)


def upsert_facts(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert facts that are unique by line key. Each replaces all matching rows and reuses their lowest ``sales_key``.

    Only rows whose line key may occur more than once across the stored and incoming facts are shuffled.
    """
    combined = facts.withColumn("_new", F.lit(False)).unionByName(
        incoming.withColumn("_new", F.lit(True))
    )
    candidates, unique_rows = split_possible_duplicates(combined, LINE_KEY)
    merged = _upsert_lines(
        candidates.filter("NOT _new").drop("_new"),
        candidates.filter("_new").drop("_new"),
    )
    return unique_rows.drop("_new").unionByName(merged)


def _upsert_lines(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    line_keys = prevent_broadcast(incoming.select(*LINE_KEY))
    old_keys = (
        skew_join(facts, line_keys, LINE_KEY, "left_semi")
        .groupBy(*LINE_KEY)
        .agg(F.min("sales_key").alias("old_key"))
    )
    corrections = incoming.join(prevent_broadcast(old_keys), list(LINE_KEY), "left")
    corrections = corrections.withColumn(
        "sales_key", F.coalesce("old_key", "sales_key")
    ).drop("old_key")
    return skew_join(facts, line_keys, LINE_KEY, "left_anti").unionByName(corrections)


def upsert_fact_corrections(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the backlog, so that a corrected line replaces its existing facts instead of being appended.

    Returns the whole fact table, each row marked as 'kept', 'updated' or 'inserted'.
    """
    warehouse = open_for_writing(spark, location, target)
    run_time = run_time or default_run_time(target)
    with Scratch() as scratch:
        load = prepare_load(warehouse, run_time, rules, scratch)
        prior_progress = load.before if load else read_progress(warehouse)
        if load:
            candidates, unique_rows = split_possible_duplicates(load.accepted, LINE_KEY)
            latest = unique_rows.unionByName(
                dedup_keep_last(candidates, LINE_KEY, ARRIVAL_ORDER).drop("copies")
            )
            incoming = scratch.table(
                load.facts_of(latest, run_time, rules), COMPRESSION_OPTIONS
            )
            upsert = partial(upsert_facts, incoming=incoming)
            warehouse.rewrite(
                SALES_FACT,
                incoming.select(*LINE_KEY),
                upsert,
                run_time_to_batch(run_time),
                load.note(),
            )
            log_load(warehouse)
    is_inserted = F.col("sales_key") > prior_progress.greatest_keys["sales_key"]
    action = first_matching_label(
        {
            "inserted": is_inserted,
            "updated": F.col("staged_through")
            > timestamp_ntz_literal(prior_progress.mark),
        },
        "kept",
    )
    return warehouse.read(SALES_FACT).select(
        F.when(~is_inserted, F.col("sales_key")).alias("prior_sales_key"),
        action.alias("action"),
        *(*LINE_KEY, "date_key", *MEASURES, "processed_timestamp"),
    )


def compact_fact_table(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Rewrite the fact table with only the latest fact per line key, clustered by the four dimension keys.

    Returns the remaining facts, each with the number of rows it superseded.
    """
    warehouse = open_for_writing(spark, location, target)
    latest = dedup_keep_last(
        warehouse.read(SALES_FACT), LINE_KEY, ["processed_timestamp", "sales_key"]
    )
    compacted = warehouse.replace(
        SALES_FACT, latest.withColumn("superseded_rows", F.col("copies") - 1)
    )
    return compacted.select(*SALES_FACT.columns, "superseded_rows")


def reload_ambiguous(
    warehouse: Warehouse, run_time: datetime, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Load rejected sales whose keys are no longer ambiguous, remove them from quarantine, and return the new facts."""
    rejects = warehouse.read(REJECTS)
    progress = read_progress(warehouse)
    sales = to_sales(
        parse_lines(rejects.filter("reason = 'ambiguous_key'").drop("reason"))
    )
    key_maps = {
        dim: get_active_keys(warehouse.read(dim.table), dim)
        for dim in VERSIONED_DIMENSIONS
    }
    with Scratch() as scratch:
        recovered = scratch.table(
            accepted_sales(sales, key_maps, warehouse.read(DATE_DIM))
        )
        if recovered.isEmpty():
            return warehouse.read(SALES_FACT, writes=[])
        # Skip facts already appended by an earlier attempt that failed before removing its rows from quarantine.
        join_keys = ["source_row", "invoice_line_no"]
        candidates = filter_possible_matches(
            warehouse.read(SALES_FACT), recovered, join_keys
        )
        already_loaded = candidates.join(recovered, join_keys, "left_semi")
        pending = recovered.join(already_loaded, join_keys, "left_anti")
        facts = to_facts(
            pending, run_time, progress.mark, progress.greatest_keys["sales_key"], rules
        )
        appended = append_facts(warehouse, facts, run_time)
        warehouse.replace(
            REJECTS,
            rejects.join(recovered, list(ARRIVAL_ORDER), "left_anti"),
            run_time_to_batch(run_time),
        )
    return appended


def reload_rejected_sales(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Load any backlog, deduplicate active versions, and reload the sales quarantined because of those duplicates.

    Returns the recovered facts. Sales rejected for other reasons stay in quarantine.
    """
    warehouse = open_for_writing(spark, location, target)
    run_time = run_time or default_run_time(target)
    load_backlog(warehouse, run_time, rules)
    repair_duplicates(warehouse, VERSIONED_DIMENSIONS)
    recovered = reload_ambiguous(warehouse, run_time, rules)
    return with_version_starts(recovered, warehouse).drop(
        "sales_key", "processed_timestamp"
    )


def rekey_facts_as_of_sale(spark: SparkSession, location: str) -> DataFrame:
    """Look up each fact's store and item keys as of its sale date rather than its load date."""
    warehouse = open_warehouse(spark, location)
    dated_facts = with_sale_date(
        warehouse.read(SALES_FACT), warehouse, how="left"
    ).withColumnRenamed("store", "store_id")
    facts = with_version_attributes(dated_facts, warehouse, ITEM, "itemno")
    for dimension, sales in {STORE: dated_facts, ITEM: facts}.items():
        key_col = f"{dimension.surrogate_key}_at_sale"
        keys = checkpoint(
            lookup_keys_as_of(
                sales, warehouse.read(dimension.table), dimension, "sale_date", key_col
            )
        )
        facts = skew_join(
            facts, prevent_broadcast(keys), [dimension.natural_key, "sale_date"]
        ).fillna(MISSING, [key_col])
    key_changed = (F.col("store_key_at_sale") != F.col("store_key")) | (
        F.col("item_key_at_sale") != F.col("item_key")
    )
    return facts.select(
        "sales_key",
        "sale_date",
        "store_key_at_sale",
        "item_key_at_sale",
        key_changed.alias("moved"),
    )
