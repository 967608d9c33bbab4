"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Mapping
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcellar.sources.folders import Folder, TemporaryFolder, escape_glob

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

COMPRESSION_OPTIONS = {"compression": "zstd"}
"""Writer options for a table that is as large as the job's input."""

# Scratch tables are always scanned in full, so data-skipping statistics would only slow down writes.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcellar-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    logger.info("Writing to %s", path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage. Use for results that outlive the calling function."""
    spark = rows.sparkSession
    shared_path = Folder(spark, get_shared_folder(spark)).path
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(shared_path):
        spark.sparkContext.setCheckpointDir(shared_path)
    return rows.checkpoint()


class Scratch(ExitStack):
    """Context manager that stores intermediate results and deletes them on exit."""

    def table(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialise ``rows`` as temporary Parquet files, passing any extra ``options`` to the writer.

        This enables column pruning in downstream steps and gives the optimiser an accurate size when it
        decides whether to use a broadcast join.
        """
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        self.callback(folder.remove)
        rows.write.options(**_NO_STATISTICS_OPTIONS, **(options or {})).parquet(
            folder.path
        )
        return spark.read.schema(rows.schema).parquet(escape_glob(folder.path))
