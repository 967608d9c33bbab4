"""Warehouse storage: tables with declared schemas, stored as directories of plain Parquet.

A table's initial data is ``<location>/<table>.parquet``, if it exists. Each write goes to a new directory under
``<location>/<table>/`` and is committed once Spark creates the ``_SUCCESS`` marker. Nothing is overwritten or deleted,
so a failed write has no effect, and a job can replace a table while reading it. Concurrent writes to the same table
are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.operators.checks import enforce_schema
from starcellar.operators.joins import skew_join
from starcellar.schemas import Table
from starcellar.sources.folders import Folder, escape_glob
from starcellar.sources.scratch import COMPRESSION_OPTIONS, make_temp_path

_SUCCESS_MARKER = "_SUCCESS"
_REWRITTEN_FILES = "_REWRITTEN_FILES"
_METADATA_FILE = "_NOTE"
_DEPENDENCY_FILE = "_AWAITS"
NO_BATCH = -1
MAX_SMALL_WRITES = 32
LOG_FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A committed write to a table.

    Replacing a table starts a new ``generation``, and ``number`` is the sequence number within it. A commit
    supersedes the earlier data files listed in ``rewrites`` and the ``merged`` commits immediately preceding it.
    """

    generation: int
    number: int
    batch: int
    path: str
    merged: int = 0
    rewrites: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def run_time_to_batch(run_time: datetime) -> int:
    """Convert a run time to a batch ID in microseconds, so that later runs have higher IDs."""
    return (run_time - datetime.min) // timedelta(microseconds=1)


def batch_to_run_time(batch: int) -> datetime:
    """Convert a batch ID back to its run time."""
    return datetime.min + timedelta(microseconds=batch)


class Warehouse:
    """Reads and writes the tables at one location.

    With a ``base``, this warehouse is a zero-copy branch: it inherits the base's tables, and its writes do not
    affect the base. A branch is valid only until the next write to its base.
    """

    def __init__(
        self, spark: SparkSession, location: str, base: Warehouse | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.base = base

    def writes(self, table: Table) -> list[Commit]:
        """Return the commits in the table's current snapshot, oldest first. Superseded directories are not read."""
        inherited = self.base.writes(table) if self.base else []
        if self.folder.exists(f"{table.name}.parquet"):
            inherited.append(
                Commit(0, 0, NO_BATCH, self.folder / f"{table.name}.parquet")
            )
        attempts = set(self._attempts(table))
        snapshot = []
        for commit in sorted([*inherited, *attempts], reverse=True):
            newer = snapshot[-1] if snapshot else commit
            if commit.generation < newer.generation:
                break
            if 0 < newer.number - commit.number <= newer.merged:
                continue
            if commit in attempts:
                if not self._is_finished(table, commit):
                    continue
                commit = commit._replace(
                    rewrites=tuple(
                        self._marker(table, commit, _REWRITTEN_FILES).splitlines()
                    )
                )
            if snapshot and commit.number == newer.number:
                raise RuntimeError(
                    f"Two jobs wrote {table.name} at once. Keep either {commit.path} or {newer.path}"
                )
            snapshot.append(commit)
        return snapshot[::-1]

    def newest_write(self, table: Table) -> Commit:
        """Return the table's latest commit, or a placeholder with an empty path if there is none."""
        return max(self.writes(table), default=Commit(0, 0, NO_BATCH, ""))

    def last_batch(self, table: Table) -> int:
        """Return the highest batch ID in the table's current snapshot."""
        return max((commit.batch for commit in self.writes(table)), default=NO_BATCH)

    def read(self, table: Table, writes: list[Commit] | None = None) -> DataFrame:
        """Read the table, or only the given commits. A table that was never written is empty."""
        writes = self.writes(table) if writes is None else writes
        if not writes:
            # limit(0) tells the optimiser that the relation is empty.
            return self.spark.createDataFrame([], table.ddl).limit(0)
        df = self.spark.read.schema(table.ddl).parquet(
            *(escape_glob(commit.path) for commit in writes)
        )
        superseded_files = [name for commit in writes for name in commit.rewrites]
        return df.filter(~_in_files(superseded_files)) if superseded_files else df

    def note(self, table: Table) -> dict:
        """Return the metadata of the table's latest commit. Metadata is committed atomically with the data."""
        path = self.newest_write(table).path
        has_metadata = (
            path
            and not path.endswith(".parquet")
            and Folder(self.spark, path).exists(_METADATA_FILE)
        )
        return (
            json.loads(Folder(self.spark, path).read(_METADATA_FILE))
            if has_metadata
            else {}
        )

    def commit_pattern(self, table: Table) -> str:
        """Return the glob for streaming a table: it matches the imported data and one commit file per append."""
        generation = self.newest_write(table).generation
        self._announce(table)
        pattern = f"commits/{table.name}/{generation:06d}_*"
        return f"{escape_glob(self.folder.path)}/" + (
            pattern if generation else f"{{{table.name}.parquet,{pattern}}}"
        )

    def read_commits(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the rows referenced by ``paths``, which are files matched by ``commit_pattern``."""
        names = {path.rpartition("/")[2] for path in paths}
        imported = [
            Commit(0, 0, NO_BATCH, path)
            for path in paths
            if f"/{table.name}.parquet" in path
        ]
        return self.read(
            table,
            imported
            + [c for c in self.writes(table) if c.name in names and c[:2] != (0, 0)],
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch: int = NO_BATCH,
        metadata: Mapping | None = None,
    ) -> DataFrame:
        """Atomically append rows to the table and return the contents of the new commit.

        Log tables use tiered compaction: every ``LOG_FAN_IN`` commits in a tier are merged into one in the next. The
        number of directories to read and the write amplification both grow logarithmically with the number of appends.
        """
        latest = self.newest_write(table)
        sequence_number, span = latest.number + 1, 1
        while table.is_log and sequence_number % (span * LOG_FAN_IN) == 0:
            span *= LOG_FAN_IN
        if span > 1:
            to_compact = [
                commit
                for commit in self.writes(table)
                if commit.number > sequence_number - span
            ]
            df = self.read(table, to_compact).union(enforce_schema(df, table))
        return self._store(
            table,
            df,
            self._new_write(table, latest.generation, sequence_number, batch, span - 1),
            metadata,
        )

    def append_small(
        self,
        table: Table,
        df: DataFrame,
        batch: int = NO_BATCH,
        metadata: Mapping | None = None,
    ) -> None:
        """Append to a small table (one row per day, file or run), compacting it periodically to limit small files."""
        commits = self.writes(table)
        if len(commits) < MAX_SMALL_WRITES:
            self.append(table, df.coalesce(1), batch, metadata)
        else:
            self.replace(
                table,
                self.read(table, commits)
                .union(enforce_schema(df, table))
                .hint("rebalance"),
                batch,
                metadata,
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        batch: int = NO_BATCH,
        metadata: Mapping | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._store(
            table,
            df,
            self._new_write(table, self.newest_write(table).generation + 1, 0, batch),
            metadata,
        )

    def rewrite(
        self,
        table: Table,
        keys: DataFrame,
        transform: Transform,
        batch: int = NO_BATCH,
        metadata: Mapping | None = None,
    ) -> None:
        """Rewrite the files containing any of the distinct ``keys``, applying ``transform`` to all of their rows.

        This is file-level copy-on-write: other files are untouched, so updating a few rows doesn't copy a large table.
        """
        latest = self.newest_write(table)
        existing_df = self.read(table)
        file_names = []
        if latest.path:
            key_files_df = existing_df.select(
                *keys.columns, F.col("_metadata.file_name").alias("_file")
            )
            affected_files_df = (
                skew_join(key_files_df, keys, keys.columns, "left_semi")
                .select("_file")
                .distinct()
            )
            file_names = [name for (name,) in affected_files_df.collect()]
        commit = self._new_write(table, latest.generation, latest.number + 1, batch)
        Folder(self.spark, commit.path).create(_REWRITTEN_FILES, "\n".join(file_names))
        self._store(
            table,
            transform(
                existing_df.filter(_in_files(file_names))
                if file_names
                else existing_df.limit(0)
            ),
            commit,
            metadata,
        )

    def rewrite_often(
        self, table: Table, keys: DataFrame, transform: Transform, batch: int
    ) -> None:
        """Like ``rewrite``, but periodically compact into a single commit. Use for tables updated in every batch."""
        if len(self.writes(table)) < MAX_SMALL_WRITES:
            self.rewrite(table, keys, transform, batch)
        else:
            self.replace(table, transform(self.read(table)), batch)

    def clear(self, table: Table) -> None:
        """Truncate the table by committing an empty generation."""
        commit = self._new_write(
            table, self.newest_write(table).generation + 1, 0, NO_BATCH
        )
        Folder(self.spark, commit.path).create(_SUCCESS_MARKER)

    def draft(self) -> Warehouse:
        """Create a branch on the same file system for staging changes before ``publish``."""
        return Warehouse(self.spark, self.folder / f"drafts/{uuid4().hex}", base=self)

    def publish(self, draft: Warehouse, tables: Iterable[Table]) -> None:
        """Publish a draft's commits atomically across the given tables."""
        publish_marker = (
            f"{draft.folder.path.removeprefix(self.folder / '')}/_PUBLISHED"
        )
        for table in tables:
            for commit in draft._attempts(table):
                commit_dir = f"{table.name}/{commit.name}"
                draft.folder.create(f"{commit_dir}/{_DEPENDENCY_FILE}", publish_marker)
                draft.folder.move(commit_dir, self.folder / commit_dir)
        self.folder.create(publish_marker)

    def _new_write(
        self,
        table: Table,
        generation: int,
        sequence_number: int,
        batch: int,
        merged: int = 0,
    ) -> Commit:
        # The random component prevents a retry from colliding with files left by a failed attempt.
        name = f"{generation:06d}_{sequence_number:06d}_{batch}_{uuid4().hex[:8]}" + (
            f"_{merged}" if merged else ""
        )
        return Commit(
            generation,
            sequence_number,
            batch,
            self.folder / f"{table.name}/{name}",
            merged,
        )

    def _attempts(self, table: Table) -> Iterable[Commit]:
        """Yield every write attempt at this location, committed or not, parsed from its directory name."""
        for name in self.folder.names_in(table.name):
            if name[0].isdigit():
                generation, sequence_number, batch, _, *merged = name.split("_")
                path = self.folder / f"{table.name}/{name}"
                yield Commit(
                    int(generation),
                    int(sequence_number),
                    int(batch),
                    path,
                    *map(int, merged),
                )

    def _is_finished(self, table: Table, commit: Commit) -> bool:
        markers = f"{table.name}/{commit.name}/{_SUCCESS_MARKER}", self._marker(
            table, commit, _DEPENDENCY_FILE
        )
        return all(self.folder.exists(marker) for marker in markers if marker)

    def _marker(self, table: Table, commit: Commit, marker: str) -> str:
        marker_path = f"{table.name}/{commit.name}/{marker}"
        return self.folder.read(marker_path) if self.folder.exists(marker_path) else ""

    def _store(
        self, table: Table, df: DataFrame, commit: Commit, metadata: Mapping | None
    ) -> DataFrame:
        df = enforce_schema(df, table)
        if table.clustering:
            df = df.repartitionByRange(*table.clustering).sortWithinPartitions(
                *table.clustering
            )
        if metadata:
            Folder(self.spark, commit.path).create(_METADATA_FILE, json.dumps(metadata))
        writer = df.write.options(**COMPRESSION_OPTIONS).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(commit.path, mode="append")
        if table.is_streamed:
            self._announce(table)
        return self.read(table, [commit])

    def _announce(self, table: Table) -> None:
        """Create missing commit files, including those of jobs that crashed right after finishing a write."""
        commit_files = set(self.folder.names_in(f"commits/{table.name}"))
        for commit in self._attempts(table):
            if commit.name not in commit_files and self._is_finished(table, commit):
                # Write to a temporary path and rename, because a stream skips a file that is still empty when listed.
                temp_path = f"commits/{table.name}/_{uuid4().hex}"
                self.folder.create(temp_path, commit.name)
                with suppress(FileExistsError):
                    self.folder.move(
                        temp_path, self.folder / f"commits/{table.name}/{commit.name}"
                    )


def _in_files(file_names: Sequence[str]) -> Column:
    """Return a predicate matching rows from the given data files. Spark uses it to prune files before scanning."""
    return F.col("_metadata.file_name").isin(*file_names)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open an existing warehouse. Raises if the location is missing, so a typo doesn't silently yield empty tables."""
    warehouse = Warehouse(spark, location)
    if not warehouse.folder.exists():
        raise FileNotFoundError(f"There is no warehouse at {location}")
    return warehouse


def open_for_writing(
    spark: SparkSession, location: str, target: str | None
) -> Warehouse:
    """Open the warehouse at ``location``, directing writes to ``target``.

    Pass the same path for both to write in place. Without a target the job is a dry run,
    which writes to a new branch in the shared directory.
    """
    warehouse = open_warehouse(spark, location)
    branch = Warehouse(spark, target or make_temp_path(spark, "branch"), base=warehouse)
    return warehouse if branch.folder.path == warehouse.folder.path else branch
