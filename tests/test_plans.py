"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from starcellar.jobs import JOBS
from starcellar.operators.dedup import number_duplicates
from starcellar.operators.history import build_validity_timeline
from starcellar.operators.joins import skew_join
from starcellar.operators.windows import GROUP_LIMIT_SETTING
from starcellar.quality.facts import find_skipped_sales
from starcellar.schemas import STORE
from starcellar.sources.warehouse import Warehouse
from tests.support.tables import (
    STAGED_AT,
    make_fact,
    make_line,
    staged,
    make_store_version,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_skewed_rows(session):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return session.range(60_000, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize(
    "name",
    [
        "quarterly_profit_report",
        "transform_increment",
        "latest_sale_lines",
        "file_quality_scorecard",
        "null_profile",
    ],
)
def test_feed_jobs_avoid_windows_python_udfs_and_nested_loop_joins(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Window|Python|CartesianProduct|NestedLoop", plan_of(JOBS[name](spark, sample))
    )


@pytest.mark.parametrize(
    "name", ["top_items_per_county", "rekey_facts_as_of_sale", "fact_integrity_audit"]
)
def test_dimensions_above_size_threshold_are_not_broadcast(
    session_with, sample, plan_of, name
):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of(JOBS[name](session, sample))


def test_profit_report_prunes_unused_columns(spark, sample, plan_of):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(JOBS["quarterly_profit_report"](spark, sample))
    )
    assert read_schemas and not any(
        "address" in schema or "im_desc" in schema for schema in read_schemas
    )


def test_profit_report_parses_each_price_once(spark, sample, plan_of):
    plan_lines = plan_of(JOBS["quarterly_profit_report"](spark, sample)).splitlines()
    assert sum("RLIKE(state_bottle_cost" in line for line in plan_lines) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(JOBS["top_items_per_county"](spark, sample), "simple"),
    )


def test_skew_join_splits_hot_key_between_aggregations(session_with, plan_of):
    session = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_rows(session)
    totals_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df, "simple")


def test_number_duplicates_distributes_hot_key_across_partitions(session_with):
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    numbered_df = number_duplicates(
        make_skewed_rows(session_with(settings | {GROUP_LIMIT_SETTING: "1000"})),
        ["key"],
        ["id"],
    )
    stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("copy_no").alias("last")
    )
    max_partition_rows, max_copy_no = stats_df.agg(F.max("rows"), F.max("last")).first()
    assert max_copy_no == 20_000 and max_partition_rows < 12_000


def test_validity_timeline_avoids_broadcast_for_small_dimension(spark, tables, plan_of):
    versions_df = Warehouse(
        spark, tables(store_dim=[make_store_version(key, key) for key in range(20)])
    ).read(STORE.table)
    timeline_df = build_validity_timeline(versions_df, STORE)
    assert len(timeline_df.collect()) == 20
    assert "Broadcast" not in plan_of(timeline_df)


def test_skipped_sales_from_one_file_are_distributed_across_partitions(
    session_with, tables
):
    session = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = staged(*(make_line(f"L{i}") for i in range(800)))
    skipped_df = find_skipped_sales(
        Warehouse(
            session, tables(staging_sales=lines, sales_fact=[make_fact(1, "L0")])
        ),
        STAGED_AT,
    )
    rows_per_partition = values(
        skipped_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 799 and max(rows_per_partition) < 200
