"""A Parquet warehouse with atomic commits.

Plain Parquet cannot delete rows, and overwriting a folder while reading it loses data. Each change
is therefore written to a new folder, and a versioned JSON manifest in ``_commits`` lists the
folders that make up each table. A job that fails before publishing its manifest changes nothing.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickfold.model import Period
from tickfold.sources.files import FileSystem, RunFolder
from tickfold.sources.frames import (
    Metrics,
    create_local_dataframe,
    union_by_name,
    observe_metrics,
)
from tickfold.sources.settings import unless_set
from tickfold.sources.tables import TablePart, Table, WriteResult

# By default a task sorts all rows by partition before writing. With concurrent writers it only
# buffers one open file per partition, and sorts the remaining rows if it exceeds this limit.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 16


class ConcurrentWriteError(RuntimeError):
    """Another process has committed to the warehouse since this one opened it."""


@dataclass
class _Manifest:
    """The contents of a commit file: each table's schema and folders, plus progress markers."""

    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[TablePart]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, manifest_json: str) -> _Manifest:
        data = json.loads(manifest_json)
        parts = {
            name: [TablePart(**p) for p in entries]
            for name, entries in data["parts"].items()
        }
        return cls(data["schemas"], parts, data["marks"])


class Warehouse:
    """A snapshot of the tables under ``root`` at ``version``, which defaults to the latest.

    An instance sees its own commits but not those of other processes, and fails to commit if its
    snapshot is stale. Its threads may run concurrent transactions as long as they are append-only.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._files = FileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        self.version = self._latest_version() if version is None else version
        self._lock = Lock()
        self._contents = _Manifest()
        self._own_versions: dict[int, set[str]] = {}
        self._own_folders: dict[str, RunFolder] = {}
        if self.version:
            self._contents = _Manifest.parse(
                self._files.read_text(self._commit_file(self.version))
            )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._contents.schemas

    def parts(self, table: Table) -> list[TablePart]:
        """Return the folders that make up the table."""
        return self._contents.parts.get(table.name, [])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the named progress marker that a job committed with its data."""
        return self._contents.marks.get(name, default)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table or the given partitions. Later commits do not affect the result."""
        return self._scan(table, self._schema(table), self.parts(table), partitions)

    def read_period(self, table: Table, period: Period | None) -> DataFrame:
        """Read a month-partitioned table's rows within ``period``, or all rows if it is None.

        Other months' partitions are pruned before their files are listed.
        """
        if period is None:
            return self.read(table)
        start_month = str(period.start.replace(day=1))
        end_date = str(period.end)
        parts = [
            p
            for p in self.parts(table)
            if p.adopted or start_month <= p.partition <= end_date
        ]
        return self.read_parts(table, parts).where(period.covers())

    def read_parts(self, table: Table, parts: Iterable[TablePart]) -> DataFrame:
        """Read the given parts of a table."""
        return self._scan(table, self._schema(table), parts, None)

    def read_back(self, write_result: WriteResult) -> DataFrame:
        """Read the output of a single write from storage."""
        return self._scan(
            write_result.table, write_result.schema, write_result.parts, None
        )

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows appended or rewritten after the given version."""
        previous_paths = {
            part.path for part in Warehouse(self.spark, self.root, version).parts(table)
        }
        return self.read_parts(
            table,
            [part for part in self.parts(table) if part.path not in previous_paths],
        )

    @contextmanager
    def transaction(self, job: str) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        transaction = Transaction(self, job)
        try:
            yield transaction
        except BaseException:
            transaction.abandon()
            raise
        with self._lock:
            manifest = transaction.applied_to(self._contents)
            if manifest != self._contents:
                self._commit(job, manifest)
                self._own_folders |= {
                    folder.path: folder for folder in transaction.folders
                }

    def retire(self, retained_versions: int) -> None:
        """Expire the versions this instance committed, except the latest ``retained_versions``.

        Folders it wrote that only the expired versions reference are also deleted. Streaming jobs
        call this to limit storage growth. Data written by other runs is never touched.
        """
        with self._lock:
            for version in sorted(self._own_versions)[: -max(retained_versions, 1)]:
                self._files.withdraw(self._commit_file(version))
                del self._own_versions[version]
            for path in self._own_folders.keys() - set().union(
                *self._own_versions.values()
            ):
                self._own_folders.pop(path).discard()

    def stage(
        self, table: Table, rows: DataFrame, tallies: Metrics | None = None
    ) -> WriteResult:
        """Write rows that stay invisible until committed through :meth:`Transaction.add`."""
        return self._write(self._fresh_folder(table), table, rows, tallies)

    def unused_folders(self) -> Iterator[str]:
        """Yield the data folders this version does not reference, without deleting them."""
        for table_name, parts in self._contents.parts.items():
            referenced_paths = {part.path for part in parts}
            referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
            for name in self._files.names_in(f"{self.root}/{table_name}"):
                folders = [f"{table_name}/{name}"]
                if folders[0] in referenced_parents:
                    entries = self._files.names_in(f"{self.root}/{table_name}/{name}")
                    folders = [
                        f"{table_name}/{name}/{entry}"
                        for entry in entries
                        if "=" in entry
                    ]
                yield from (
                    f"{self.root}/{folder}"
                    for folder in folders
                    if folder not in referenced_paths
                )

    def _latest_version(self) -> int:
        names = self._files.names_in(f"{self.root}/_commits")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _commit(self, job: str, manifest: _Manifest) -> None:
        manifest_json = json.dumps({"job": job, **asdict(manifest)})
        conflict_message = (
            f"{self.root} has moved on from version {self.version}; run {job} again"
        )
        # The next version number may be free only because a stream has expired that version.
        if self._latest_version() > self.version:
            raise ConcurrentWriteError(conflict_message)
        try:
            self._files.publish_text(self._commit_file(self.version + 1), manifest_json)
        except FileExistsError:
            raise ConcurrentWriteError(conflict_message) from None
        self.version, self._contents = self.version + 1, manifest
        referenced_folders = {
            f"{self.root}/{part.folder}"
            for parts in manifest.parts.values()
            for part in parts
        }
        self._own_versions[self.version] = referenced_folders

    def _fresh_folder(self, table: Table) -> RunFolder:
        return RunFolder(self.spark, f"{self.root}/{table.name}")

    def _write(
        self, folder: RunFolder, table: Table, rows: DataFrame, tallies: Metrics | None
    ) -> WriteResult:
        observed_df, observation = observe_metrics(rows, tallies)
        conformed_df = table.conform(observed_df)
        path = f"{table.name}/{folder.name}"
        if partitioning := table.partitioning:
            output_df = conformed_df.withColumn(partitioning.name, partitioning.value())
            with unless_set(
                rows.sparkSession, MAX_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES
            ):
                output_df.write.partitionBy(partitioning.name).parquet(folder.path)
            partition_folders = [
                n
                for n in self._files.names_in(folder.path)
                if n.startswith(f"{partitioning.name}=")
            ]
            parts = tuple(
                TablePart(f"{path}/{name}", name.partition("=")[2])
                for name in partition_folders
            )
        else:
            conformed_df.write.parquet(folder.path)
            parts = (TablePart(path),)
        metric_values = dict(observation.get)
        row_count = metric_values.pop("rows")
        if not row_count:
            folder.discard()
        return WriteResult(
            table,
            conformed_df.schema.toNullable(),
            row_count,
            metric_values,
            parts if row_count else (),
        )

    def _schema(self, table: Table) -> StructType:
        if self.has(table):
            return StructType.fromJson(self._contents.schemas[table.name])
        if table.schema is None:
            raise LookupError(f"{self.root} has no table {table.name}")
        return table.schema

    def _scan(
        self,
        table: Table,
        schema: StructType,
        parts: Iterable[TablePart],
        partitions: Collection | None,
    ) -> DataFrame:
        selected_partitions = None if partitions is None else set(map(str, partitions))
        dfs = []
        managed_paths = []
        external_paths_by_exclusions = defaultdict(list)
        for part in parts:
            if part.adopted:
                external_paths_by_exclusions[tuple(part.without)].append(part.path)
            elif selected_partitions is None or part.partition in selected_partitions:
                managed_paths.append(f"{self.root}/{part.path}")
        for excluded_partitions, paths in external_paths_by_exclusions.items():
            df = self.spark.read.schema(schema).parquet(*paths).select(schema.names)
            if partitions is not None:
                df = df.where(table.partitioning.selects(partitions))
            if excluded_partitions:
                df = df.where(table.partitioning.excludes(excluded_partitions))
            dfs.append(df)
        if managed_paths:
            dfs.append(
                self.spark.read.schema(schema).parquet(
                    *managed_paths, recursiveFileLookup=True
                )
            )
        return (
            union_by_name(dfs)
            if dfs
            else create_local_dataframe(self.spark, [], schema)
        )


class Transaction:
    """Pending changes. Drops apply only to previously committed data, regardless of call order."""

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse = warehouse
        self._job = job
        self.folders: list[RunFolder] = []
        self._drops: list[tuple[str, set[str] | None]] = []
        self._additions: list[WriteResult] = []
        self._marks: dict[str, Any] = {}

    def append(
        self, table: Table, rows: DataFrame, tallies: Metrics | None = None
    ) -> WriteResult:
        """Append rows, creating the table if needed. Metrics are computed during the write."""
        folder = self.warehouse._fresh_folder(table)
        self.folders.append(folder)
        write_result = self.warehouse._write(folder, table, rows, tallies)
        self.add(write_result)
        return write_result

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None = None,
        tallies: Metrics | None = None,
    ) -> WriteResult:
        """Overwrite a table or the given partitions. ``rows`` may derive from the same table."""
        self.drop(table, partitions)
        return self.append(table, rows, tallies)

    def drop(self, table: Table, partitions: Collection | None = None) -> None:
        """Logically delete all rows of a table or the given partitions. No files are deleted."""
        self._drops.append(
            (table.name, None if partitions is None else set(map(str, partitions)))
        )

    def add(self, write_result: WriteResult) -> None:
        """Add a staged write to its table."""
        self._additions.append(write_result)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table as a shallow clone of existing Parquet files, without copying data.

        The source files are never modified. Changes are written to the warehouse per partition.
        """
        spark = self.warehouse.spark
        schema = table.conform(spark.read.parquet(path)).schema.toNullable()
        part = TablePart(FileSystem(spark, path).qualified(path), adopted=True)
        self.add(WriteResult(table, schema, 0, {}, (part,)))

    def mark(self, name: str, value: Any) -> None:
        """Record a progress marker in the same commit as the data, keeping the two consistent."""
        self._marks[name] = value

    def abandon(self) -> None:
        """Delete the uncommitted files written by this transaction."""
        for folder in self.folders:
            folder.discard()

    def applied_to(self, manifest: _Manifest) -> _Manifest:
        """Return a new manifest with this transaction's changes applied."""
        schemas = dict(manifest.schemas)
        parts = dict(manifest.parts)
        for name, partitions in list(self._drops):
            parts[name] = (
                [] if partitions is None else _without(parts.get(name, []), partitions)
            )
        for write_result in list(self._additions):
            name = write_result.table.name
            schemas[name] = write_result.schema.jsonValue()
            new_parts = [
                replace(part, job=part.job or self._job) for part in write_result.parts
            ]
            parts[name] = parts.get(name, []) + new_parts
        return _Manifest(schemas, parts, manifest.marks | self._marks)


def _without(parts: list[TablePart], partitions: set[str]) -> list[TablePart]:
    return [
        (
            replace(part, without=sorted({*part.without, *partitions}))
            if part.adopted
            else part
        )
        for part in parts
        if part.partition not in partitions
    ]
