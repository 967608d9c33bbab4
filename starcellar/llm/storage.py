"""Utilities for reading corpus tables and checkpointing intermediate results between operator phases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcellar.session import setting
from starcellar.sources.scratch import Scratch

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``directory``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


class CheckpointManager(Scratch):
    """Manages scratch tables, cleaning up each table's shuffle files as soon as it is written to shared storage.

    Executors then only need enough disk space for an operator's largest phase, rather than for all phases combined.
    """

    def table(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return super().table(df, options)
