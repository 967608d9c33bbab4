"""Event-driven file ingestion, triggered by storage notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import first_matching_label
from starcellar.functions.money import sum_money
from starcellar.operators.joins import skew_join
from starcellar.plans.arrivals import load_arrivals
from starcellar.plans.rules import DEFAULT_RULES, LoadRules
from starcellar.schemas import (
    PROCESSED_FILES,
    REJECTS,
    SALES_FACT,
    STAGING_SALES,
    UPLOAD_EVENTS,
    Table,
)
from starcellar.sources.landing import is_csv, list_files
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse, open_warehouse
from starcellar.streaming.runner import stream_table
from starcellar.streaming.uploads import (
    LANDING_BUCKET,
    UPLOAD_DECISIONS,
    classify_events,
    log_decisions,
)

UPLOAD_OUTCOMES = Table(
    "upload_outcomes",
    {"file_name": "string", "status": "string"},
    clustering=("file_name",),
    is_log=True,
)
# In ascending precedence. Repeated notifications add log entries for an object; the highest status is its outcome.
STATUSES = ["missing", "not_csv", "processed", "loading", "refused", "loaded"]


def load_notified_files(
    spark: SparkSession,
    events: str,
    landing: str,
    location: str,
    rules: LoadRules = DEFAULT_RULES,
    every: str | None = None,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Load each file referenced by a 'run' notification at ``events``, exactly once.

    Other files are left untouched. Routing decisions and each object's outcome are logged in the warehouse at
    ``location``. Returns one row per referenced object, with its outcome and load metrics.
    """
    warehouse = Warehouse(spark, location)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_decisions(warehouse, bucket, batch_df, batch_id)
        notified_df = (
            classify_events(batch_df, bucket)
            .filter("action = 'run'")
            .select(F.col("object_name").alias("file_name"))
        )
        _load_objects(warehouse, landing, notified_df.distinct(), rules)

    stream_table(
        open_warehouse(spark, events),
        UPLOAD_EVENTS,
        UPLOAD_OUTCOMES.name,
        warehouse,
        load_batch,
        every,
    )
    return _build_upload_report(warehouse)


def _load_objects(
    warehouse: Warehouse, landing: str, notified_df: DataFrame, rules: LoadRules
) -> None:
    """Load files, logging them as 'loading' first so a restart can distinguish them from previously processed ones."""

    def flag_matches(
        df: DataFrame, lookup_df: DataFrame, flag_column: str
    ) -> DataFrame:
        return df.join(
            lookup_df.select("file_name", F.lit(True).alias(flag_column)).distinct(),
            "file_name",
            "left",
        )

    flagged_df = flag_matches(
        notified_df, list_files(warehouse.spark, landing), "listed"
    )
    status = first_matching_label(
        {
            "missing": F.isnull("listed"),
            "not_csv": ~is_csv(),
            "processed": F.col("known"),
        },
        "loading",
    )
    status_df = flag_matches(
        flagged_df, warehouse.read(PROCESSED_FILES), "known"
    ).withColumn("status", status)
    with Scratch() as scratch:
        status_df = scratch.table(status_df)
        warehouse.append(UPLOAD_OUTCOMES, status_df)
        load_arrivals(warehouse, landing, status_df.filter("status = 'loading'"), rules)
        attempted_df = (
            warehouse.read(UPLOAD_OUTCOMES)
            .filter("status = 'loading'")
            .join(status_df, "file_name", "left_semi")
        )
        results_df = flag_matches(
            attempted_df.distinct(), warehouse.read(PROCESSED_FILES), "known"
        )
        outcome = first_matching_label({"loaded": F.col("known")}, "refused")
        warehouse.append(UPLOAD_OUTCOMES, results_df.withColumn("status", outcome))


def _build_upload_report(warehouse: Warehouse) -> DataFrame:
    run_events_df = (
        warehouse.read(UPLOAD_DECISIONS)
        .filter("action = 'run'")
        .withColumnRenamed("object_name", "file_name")
    )
    outcome = F.max_by(
        "status", F.array_position(F.lit(STATUSES), F.col("status"))
    ).alias("status")
    outcomes_df = warehouse.read(UPLOAD_OUTCOMES).groupBy("file_name").agg(outcome)
    staged_df = skew_join(
        warehouse.read(STAGING_SALES),
        outcomes_df.filter("status = 'loaded'"),
        ["file_name"],
        "left_semi",
    )
    metrics_df = (
        staged_df.join(
            warehouse.read(REJECTS).select("source_row", "reason"), "source_row", "left"
        )
        .join(
            warehouse.read(SALES_FACT).select("source_row", "sales_key", "revenue"),
            "source_row",
            "left",
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count("sales_key").alias("loaded_rows"),
            sum_money("revenue").alias("revenue"),
        )
    )
    notified_df = (
        run_events_df.groupBy("file_name")
        .agg(F.count("*").alias("run_events"))
        .join(outcomes_df, "file_name")
    )
    return (
        notified_df.join(metrics_df, "file_name", "left")
        .fillna(0)
        .withColumnRenamed("file_name", "object_name")
    )
