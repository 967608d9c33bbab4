"""Streaming ingestion of files from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.plans.arrivals import load_arrivals
from starcellar.plans.rules import DEFAULT_RULES, LoadRules
from starcellar.schemas import PROCESSED_FILES
from starcellar.session import run_concurrently
from starcellar.sources.folders import Folder, escape_glob
from starcellar.sources.landing import relative_path, create_string_dataframe
from starcellar.sources.warehouse import Warehouse
from starcellar.streaming.runner import MAX_FILES_PER_BATCH, run_stream, stream_paths


def watch_landing(
    spark: SparkSession,
    landing: str,
    location: str,
    archive: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> None:
    """Load each CSV file that arrives in ``landing`` into the warehouse at ``location``, exactly once.

    Each micro-batch loads the newly discovered files and then moves them under ``archive``, if set. A file with
    an unclosed quote or an oversized item price is rejected: it is logged and recorded in ``refused_files``,
    has no other effect, and stays in place until a corrected file replaces it.

    Spark's file source ignores overwritten files, empty files and names starting with ``.`` or ``_``. Whenever the
    stream has caught up, the directory is therefore rescanned for files whose current version hasn't been attempted.
    """
    warehouse = Warehouse(spark, location)
    source = Folder(spark, landing)
    if archive and (Folder(spark, archive) / "").startswith(source / ""):
        raise ValueError(
            "The archive must lie outside the landing folder, or its files would be loaded again"
        )
    attempted_mtimes: dict[str, int] = {}

    def load_files(mtimes: dict[str, int]) -> None:
        files_df = create_string_dataframe(spark, file_name=list(mtimes))
        run_time = load_arrivals(warehouse, landing, files_df, rules)
        attempted_mtimes.update(mtimes)
        if archive:
            # Use one directory per run so that files re-uploaded under the same name don't collide.
            archive_dir = f"{archive}/{run_time:%Y%m%dT%H%M%S%f}"
            processed_df = files_df.join(
                warehouse.read(PROCESSED_FILES), "file_name", "left_semi"
            )
            processed_files = [name for (name,) in processed_df.collect()]
            run_concurrently(
                spark,
                lambda name: source.move(name, f"{archive_dir}/{name}"),
                processed_files,
            )
            for name in processed_files:
                del attempted_mtimes[name]

    def load_missed_files() -> None:
        pending = [
            (name, mtime)
            for name, mtime in source.files()
            if name.endswith(".csv") and attempted_mtimes.get(name) != mtime
        ]
        for start in range(0, len(pending), files_per_batch):
            load_files(dict(pending[start : start + files_per_batch]))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = [
            name for (name,) in batch_df.dropna().collect() if source.exists(name)
        ]
        if file_names:
            load_files({name: source.modified(name) for name in file_names})
        else:
            load_missed_files()

    reader_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    paths_df = stream_paths(
        spark, escape_glob(landing), files_per_batch, **reader_options
    )
    stream_df = paths_df.select(
        relative_path(spark, landing, F.col("path")).alias("file_name")
    )
    if every:
        heartbeat_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        stream_df = stream_df.union(heartbeat_df.select(F.lit(None)))
    run_stream(stream_df, "landing", warehouse, load_batch, every)
    if not every:
        load_missed_files()
