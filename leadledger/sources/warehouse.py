"""Write-audit-publish: atomic commits for plain Parquet tables.

A job first *stages* its rows in a new folder that is invisible to readers. It then *publishes* any
number of staged folders atomically by adding one small file to ``_commits``, which lists the
folders that make up each table. Readers use the latest commit, so they see either the old state or
the new one, and never the partial output of an interrupted job.

A staged folder replaces a whole table or only some of its partitions; all other files stay in
place. Files are never overwritten, and files from earlier runs are never deleted. A warehouse
supports one writer process at a time.
"""

import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import lru_cache, partial
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from leadledger.errors import ConcurrentWriteError
from leadledger.operators.joins import union_by_name
from leadledger.schemas import LOADED_TABLES, Table
from leadledger.session import run_concurrently
from leadledger.sources.commits import Commit, StagedWrite, TableFolder
from leadledger.sources.files import StorageFolder
from leadledger.sources.parquet import table_path
from leadledger.sources.partitions import (
    in_partitions,
    with_partition_column,
    write_partition,
    write_partitioned,
)
from leadledger.sources.scratch import new_scratch_path

_LISTING_CACHE_SIZE = 256


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit. Published files are immutable, so a snapshot stays readable."""

    warehouse: "Warehouse"
    commit: Commit

    def version(self, table: Table) -> int:
        """Return the number of the last commit to change the table, or 0 if it does not exist."""
        return self.commit.state_of(table).version

    def fragments(self, table: Table) -> int:
        """Return the number of folders in the table. Each requires a separate scan."""
        return len(self.commit.state_of(table).folders)

    def read(
        self, table: Table, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions with the stored schema; empty if never written."""
        state = self.commit.state_of(table)
        requested = None if partitions is None else [*map(str, partitions)]
        folders = [
            x for x in state.folders if requested is None or x.may_hold(requested)
        ]
        stored_table = replace(
            state.table, partition=state.table.partition or table.partition
        )
        if not folders:
            nulls = (f"NULL AS `{name}`" for name in stored_table.columns)
            return stored_table.conform(
                self.warehouse.spark.range(0).filter("false").selectExpr(*nulls)
            )
        return union_by_name(
            self.warehouse.scan(stored_table, folder, requested) for folder in folders
        )

    def built_with(self, table: Table) -> str | None:
        """Return the digest of the settings used to build a derived table, if recorded."""
        return self.commit.state_of(table).built_with

    def replaced_since(self, earlier: "Snapshot", table: Table) -> set[str] | None:
        """Return the partitions replaced since ``earlier``, or None if all may have changed."""
        state = self.commit.state_of(table)
        earlier_version = earlier.commit.number
        if state.rewritten > earlier_version:
            return None
        return {
            partition
            for partition, version in state.changed.items()
            if version > earlier_version
        }


class Warehouse:
    """The published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = StorageFolder(spark, f"{self.root}/_commits")
        self._known = Commit()
        self._own_folders: set[str] = set()
        self._lock = threading.RLock()
        # Written folders are immutable, so cache the listing of their many partition directories.
        self._files = lru_cache(_LISTING_CACHE_SIZE)(
            lambda ddl, path: spark.read.schema(ddl).parquet(path)
        )

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return the snapshot as of the given commit, defaulting to the latest."""
        commit = self._newest() if commit_number is None else self._load(commit_number)
        return Snapshot(self, commit)

    def read(
        self, table: Table, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the latest version of the table; see ``Snapshot.read``."""
        return self.snapshot().read(table, partitions)

    def version(self, table: Table) -> int:
        """Return the number of the last commit to change the table, or 0 if it does not exist."""
        return self.snapshot().version(table)

    def progress(self, name: str) -> Any:
        """Return the stream progress last published under ``name`` (e.g. a batch id), or None."""
        return self._newest().progress.get(name)

    def tables(self) -> dict[str, Table]:
        """Return all published tables by name, with their stored schemas."""
        return {name: state.table for name, state in self._newest().tables.items()}

    def location(self, path: str) -> str:
        """Resolve the path of a staged or external folder to its full location."""
        return path if urlparse(path).scheme else f"{self.root}/{path}"

    def scan(
        self,
        table: Table,
        folder: TableFolder,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read one folder, skipping replaced partitions and applying any ``partitions`` filter."""
        df = with_partition_column(
            table, self._files(table.ddl, self.location(folder.path))
        )
        if folder.replaced:
            df = df.filter(
                isnull(table.partition) | ~in_partitions(table, folder.replaced)
            )
        if partitions is not None:
            df = df.filter(in_partitions(table, partitions))
        return table.conform(df)

    def stage(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        read_from: Snapshot | None = None,
        files: Mapping[str, int] | None = None,
        is_gathered: bool = False,
    ) -> StagedWrite:
        """Stage an overwrite of a table, or of the given partitions, without publishing it.

        A listed partition with no rows in ``df`` is truncated. If ``df`` derives from the table's
        existing rows, pass the source snapshot as ``read_from``: publishing then fails instead of
        overwriting a concurrent change. ``files`` optionally sets the file count per partition. Set
        ``is_gathered`` to skip the shuffle when each partition is already colocated in a few tasks.
        """
        base_version = (read_from or self.snapshot()).version(table)
        path = f"{table.name}/{uuid.uuid4().hex}"
        location = self.location(path)
        self._own_folders.add(location)
        written_partitions = write_partitioned(
            table, table.conform(df), location, files, is_gathered
        )
        replaced_partitions = (
            None if partitions is None else sorted(map(str, partitions))
        )
        return StagedWrite(
            table, path, replaced_partitions, base_version, written_partitions
        )

    def stage_append(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage rows to append to a table."""
        return self.stage(table, df, partitions=())

    def carry_over(
        self, staged: StagedWrite, source: Snapshot, partitions: list[str]
    ) -> StagedWrite:
        """Copy missing partitions from ``source`` into a staged folder, one file per partition."""
        table = staged.table
        location = self.location(staged.path)

        def copy_partitions(names: list[str]) -> None:
            for name in names:
                write_partition(table, source.read(table, [name]), location, name)

        workers = min(len(partitions), self.spark.sparkContext.defaultParallelism)
        run_concurrently(
            self.spark,
            *(partial(copy_partitions, partitions[i::workers]) for i in range(workers)),
        )
        return (
            staged
            if staged.holds is None
            else replace(staged, holds=staged.holds + partitions)
        )

    def stage_from(self, source: Table, table: Table) -> StagedWrite:
        """Stage ``table`` as a zero-copy clone of ``source``, which must be from one full write."""
        state = self._newest().state_of(source)
        (folder,) = state.folders or [TableFolder("", [])]
        version = self.version(table)
        return StagedWrite(
            table, folder.path, None, version, folder.partitions, state.built_with
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so they can be validated before publishing."""
        return self.scan(staged.table, TableFolder(staged.path, staged.holds))

    def publish(
        self, *changes: StagedWrite, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the staged changes together with any stream progress."""
        with self._lock:
            commit = self._newest().followed_by(changes, progress or {})
            try:
                self._commits.create_json(
                    _commit_filename(commit.number), commit.to_json()
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"another process is writing to {self.root}"
                ) from error
            self._known = commit

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.publish(self.stage(table, df))
        return self.read(table)

    def adopt(self, folder: str, *tables: Table) -> None:
        """Register external Parquet tables in ``folder``. They are read in place, not modified."""
        uri = StorageFolder(self.spark, folder).uri()
        self.publish(
            *(StagedWrite(table, table_path(uri, table), None, 0) for table in tables)
        )

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List staged folders and partitions that no table referenced in the retention period."""
        if retention < timedelta(0):
            raise ValueError("a retention cannot be negative")
        cutoff = datetime.now(UTC) - retention
        commit = self._newest()
        referenced = commit.folders()
        while (
            commit.number
            and self._commits.modified(_commit_filename(commit.number)) > cutoff
        ):
            commit = self._load(commit.number - 1)
            referenced += commit.folders()
        root = StorageFolder(self.spark, self.root)

        def find_unused_paths(path: str) -> list[str]:
            replaced = [
                set(folder.replaced) for folder in referenced if folder.path == path
            ]
            if not replaced:
                return [path] if root.modified(path) <= cutoff else []
            superseded = set.intersection(*replaced)
            names = root.names(path) if superseded else []
            return [
                f"{path}/{name}"
                for name in names
                if name.partition("=")[2] in superseded
            ]

        tables = [name for name in root.names() if not name.startswith("_")]
        paths = (f"{table}/{name}" for table in tables for name in root.names(table))
        return [
            self.location(x)
            for path in filter(_is_staged, paths)
            for x in find_unused_paths(path)
        ]

    def free_own_folders(self, retention: timedelta) -> list[str]:
        """Delete only the ``unused_folders`` staged by this instance and return their paths.

        ``retention`` must exceed the duration of any old-snapshot read or in-flight write.
        """
        with self._lock:
            owned_prefixes = tuple(self._own_folders)
            expired_paths = [
                x
                for x in self.unused_folders(retention)
                if x.startswith(owned_prefixes)
            ]
            for path in expired_paths:
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )
            self._files.cache_clear()
            return expired_paths

    def _load(self, commit_number: int) -> Commit:
        if commit_number == 0:
            return Commit()
        return Commit.from_json(
            self._commits.read_json(_commit_filename(commit_number))
        )

    def _newest(self) -> Commit:
        """Find the latest commit. Numbers are contiguous, so exponential search avoids listing."""

        def is_missing(commit_number: int) -> bool:
            return not self._commits.exists(_commit_filename(commit_number))

        with self._lock:
            cached_number, step = self._known.number, 1
            while not is_missing(cached_number + step):
                step *= 2
            if step > 1:
                offset = bisect_left(
                    range(cached_number + 1, cached_number + step), True, key=is_missing
                )
                self._known = self._load(cached_number + offset)
            return self._known


def create_scratch_warehouse(
    spark: SparkSession, seed_dir: str | None = None
) -> Warehouse:
    """Create a scratch warehouse, optionally seeded with the loaded Parquet tables in ``seed_dir``.

    Jobs can run against it at full scale without affecting other readers.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if seed_dir:
        warehouse.adopt(seed_dir, *LOADED_TABLES)
    return warehouse


def _is_staged(path: str) -> bool:
    """Return whether ``stage`` generated this path. External tables may also be under the root."""
    return re.fullmatch(r"\w+/[0-9a-f]{32}", path) is not None


def _commit_filename(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
