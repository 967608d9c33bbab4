"""Streaming jobs that route and sessionise storage notifications.

Notifications are delivered at least once and can be arbitrarily late. No watermark could safely evict them from
the state store, so processed events are tracked in a table for deduplication.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcellar.functions.dates import ntz_epoch_seconds
from starcellar.functions.events import notification_field, parse_notification
from starcellar.functions.logic import any_null, first_matching_label
from starcellar.operators.cleaning import select_once
from starcellar.schemas import UPLOAD_EVENTS, Table
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, open_warehouse
from starcellar.streaming.runner import (
    stream_table,
    read_key_ranges,
    open_stream_output,
)

LANDING_BUCKET = "feed-landing"

UPLOAD_DECISIONS = Table(
    "upload_decisions",
    {
        "event_id": "bigint",
        "event_time": "timestamp_ntz",
        "bucket": "string",
        "object_name": "string",
        "action": "string",
    },
    clustering=("event_id",),
    is_log=True,
)
UPLOAD_BURSTS = Table(
    "upload_bursts",
    {
        "object_name": "string",
        "first_event": "timestamp_ntz",
        "last_event": "timestamp_ntz",
        "event_count": "bigint",
    },
    clustering=("object_name", "first_event"),
)
COUNTED_EVENTS = Table(
    "counted_events", {"event_id": "bigint"}, clustering=("event_id",), is_log=True
)


def classify_events(events: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Parse notifications and assign each an ``action``: 'run' for the landing bucket, else 'skip' or 'invalid'."""
    notification = F.col("notification")
    parsed_df = select_once(
        events.withColumn("notification", parse_notification(F.col("payload"))),
        "event_id",
        "event_time",
        notification_field(notification, "bucket").alias("bucket"),
        notification_field(notification, "name").alias("object_name"),
    )
    action = first_matching_label(
        {
            "invalid": any_null(["bucket", "object_name"]),
            "run": F.col("bucket") == bucket,
        },
        "skip",
    )
    return parsed_df.withColumn("action", action)


def log_decisions(
    output: Warehouse, bucket: str, events: DataFrame, batch_id: int
) -> None:
    """Append a routing decision for each event that is not already in the log."""
    output.append(
        UPLOAD_DECISIONS,
        classify_events(_deduplicate_events(events, output, UPLOAD_DECISIONS), bucket),
        batch_id,
    )


def route_upload_events(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Decide once per notification whether it triggers a load, and return the decision log."""
    source = open_warehouse(spark, location)
    output = open_stream_output(spark, target)
    stream_table(
        source,
        UPLOAD_EVENTS,
        UPLOAD_DECISIONS.name,
        output,
        partial(log_decisions, output, bucket),
        every,
    )
    return output.read(UPLOAD_DECISIONS)


def stream_upload_bursts(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    bucket: str = LANDING_BUCKET,
    gap_seconds: int = 60,
) -> DataFrame:
    """Sessionise each landing object's notifications into bursts that need one load each, and return the bursts."""
    source = open_warehouse(spark, location)
    output = open_stream_output(spark, target)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            uploads_df = scratch.table(
                classify_events(
                    _deduplicate_events(batch_df, output, COUNTED_EVENTS), bucket
                ).filter("action = 'run'")
            )
            # Commit the bursts first so that a replayed batch can detect that it has already been applied.
            if output.last_batch(UPLOAD_BURSTS) < batch_id:
                merge_uploads = partial(
                    add_to_bursts, events=uploads_df, gap_seconds=gap_seconds
                )
                output.rewrite_often(
                    UPLOAD_BURSTS,
                    uploads_df.select("object_name").distinct(),
                    merge_uploads,
                    batch_id,
                )
            output.append(COUNTED_EVENTS, uploads_df, batch_id)

    stream_table(source, UPLOAD_EVENTS, UPLOAD_BURSTS.name, output, merge_batch, every)
    return output.read(UPLOAD_BURSTS)


def add_to_bursts(bursts: DataFrame, events: DataFrame, gap_seconds: int) -> DataFrame:
    """Add each event as a single-event burst, then merge an object's bursts that are at most ``gap_seconds`` apart."""
    new_bursts_df = events.selectExpr(
        "object_name",
        "event_time AS first_event",
        "event_time AS last_event",
        "1 AS event_count",
    )
    aggregations = (
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("event_count").alias("event_count"),
    )
    # Bursts that start in the same gap-sized time bucket always merge. Pre-aggregating them limits the window
    # to one row per time bucket, regardless of how many events an object has.
    time_bucket = F.floor(ntz_epoch_seconds("first_event") / gap_seconds)
    bucketed_df = (
        bursts.unionByName(new_bursts_df)
        .groupBy("object_name", time_bucket.alias("slot"))
        .agg(*aggregations)
    )
    window = Window.partitionBy("object_name").orderBy("slot")
    previous_end = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "starts",
            F.col("first_event")
            > previous_end + F.make_dt_interval(secs=F.lit(gap_seconds)),
        )
        .withColumn("burst", F.count_if("starts").over(window))
        .groupBy("object_name", "burst")
        .agg(*aggregations)
        .drop("burst")
    )


def _deduplicate_events(
    batch_df: DataFrame, output: Warehouse, log_table: Table
) -> DataFrame:
    """Deduplicate the batch by event ID and drop events already recorded in ``log_table``."""
    return batch_df.dropDuplicates(["event_id"]).join(
        read_key_ranges(output, log_table, batch_df), "event_id", "left_anti"
    )
