"""Source file ledger that lets an incremental load read only the files it needs.

Each new file is scanned and indexed: the ledger records its cell count per day, for all
instruments, and its undated rows. After a load, every indexed day of every member is loaded, so a
day can only be missing for three reasons: it is in a new file, its instrument has become a member,
or observations were deleted from its month. Each case is detected without reading source rows, and
the index then identifies the files that contain the day. There is no cutoff for late-arriving data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from datetime import date
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
    xxhash64,
)

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import in_months, trade_month
from tickfold.market import DAILY_TABLES, OBSERVATIONS, QUARANTINE, daily_source
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.reshape import to_quarantine_records
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.operators.sieve import MembershipFilter
from tickfold.plans.loaded_days import LoadedDays, find_replaced_months
from tickfold.sources.frames import union_by_name
from tickfold.sources.parquet import ParquetFolder, list_files
from tickfold.sources.tables import BY_MONTH, TablePart, Table
from tickfold.sources.warehouse import Transaction, Warehouse

SOURCE_FILES = Table(
    "source_file",
    "source string, path string, bytes bigint, modified_at timestamp,"
    " run int, delivery int, file_id bigint",
)
SOURCE_FILE_DAYS = Table(
    "source_file_day",
    "file_id bigint, instrument_id bigint, trade_date date, cells bigint",
    BY_MONTH,
)
UNDATED_ROWS = Table(
    "source_file_undated", f"file_id bigint, instrument_id bigint, {QUARANTINE.columns}"
)
LOADED_MEMBERS = Table("loaded_member", "instrument_id bigint")

FILES_PER_SCAN = 10_000

_LEDGER_PROGRESS_KEY = "source ledger"
_WITHDRAWN_DELIVERIES_KEY = "withdrawn deliveries"

# A file is treated as new if any of these columns differs from its ledger entry.
_FILE_IDENTITY_COLUMNS = ["source", "path", "bytes", "modified_at"]


def has_ledger(warehouse: Warehouse) -> bool:
    """Return whether a load has written a ledger to this warehouse."""
    return warehouse.mark(_LEDGER_PROGRESS_KEY) is not None


def get_withdrawn_deliveries(warehouse: Warehouse) -> dict[str, list[int]]:
    """Return the delivery numbers excluded from loads, keyed by source."""
    return warehouse.mark(_WITHDRAWN_DELIVERIES_KEY, {})


def withdraw(txn: Transaction, source: str, delivery: int) -> None:
    """Exclude a delivery's files from future loads. Raise LookupError if it was never ingested."""
    last_delivery = txn.warehouse.mark(_LEDGER_PROGRESS_KEY, {"deliveries": {}})[
        "deliveries"
    ].get(source, 0)
    if not 1 <= delivery <= last_delivery:
        raise LookupError(
            f"{source} has had {last_delivery} deliveries, so none is number {delivery}"
        )
    withdrawn = get_withdrawn_deliveries(txn.warehouse)
    txn.mark(
        _WITHDRAWN_DELIVERIES_KEY,
        withdrawn | {source: [*withdrawn.get(source, []), delivery]},
    )


class SourceChangeTracker:
    """Detect changes since the last run recorded in the ledger, and the days missing as a result.

    The new files that one ``run`` finds for a source form one *delivery*; both are numbered from 1.
    Each scan reads at most ``files_per_scan`` files. The tracker only writes to the warehouse when
    given a ``txn``: the days of new files immediately, and the rest of the ledger in :meth:`record`.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        folder: ParquetFolder,
        members: DataFrame,
        warehouse: Warehouse,
        tables: Sequence[str] = DAILY_TABLES,
        files_per_scan: int = FILES_PER_SCAN,
        txn: Transaction | None = None,
    ):
        self._scratch = scratch
        self._folder = folder
        self._warehouse = warehouse
        self._tables = tables
        self._files_per_scan = files_per_scan
        self._change = txn
        last_state = warehouse.mark(
            _LEDGER_PROGRESS_KEY, {"run": 0, "deliveries": {}, "folders": []}
        )
        self.run = last_state["run"] + 1
        self._deliveries = last_state["deliveries"]
        self._folders = warehouse.parts(OBSERVATIONS)
        self._thinned = find_replaced_months(
            [TablePart(**p) for p in last_state["folders"]], self._folders
        )
        self._files, self._members = run_in_parallel(
            warehouse.spark, self._compare_files, lambda: self._compare_members(members)
        )
        self.new_files: int = sum(self._files.tallies[f"new {name}"] for name in tables)
        self._shapes: dict[tuple[str, str], WideSource] = {}
        self._new_days: list[MaterializedResult] = []
        self._new_undated: list[MaterializedResult] = []
        if self.new_files:
            for feed in self._opened(self._present.where(col("run") == self.run)):
                self._describe(feed)

    @property
    def is_idle(self) -> bool:
        """Whether no files or members changed and no observations were deleted since the last run."""
        change_counts = [*self._files.tallies.values(), *self._members.tallies.values()]
        return not any(change_counts) and self._thinned == set()

    @property
    def new_shapes(self) -> list[WideSource]:
        """One source for each distinct schema among a table's new files."""
        return list(self._shapes.values())

    @property
    def listed(self) -> DataFrame:
        """The distinct ``instrument_id`` values of the current members."""
        return self._members.frame.where("is_listed").select("instrument_id")

    @property
    def valid_files(self) -> DataFrame:
        """The files that exist in the source folder and have not been withdrawn."""
        valid_df = self._present
        for source, deliveries in get_withdrawn_deliveries(self._warehouse).items():
            valid_df = valid_df.where(
                (col("source") != source) | ~col("delivery").isin(deliveries)
            )
        return valid_df

    def holders_of(self, days: MaterializedResult) -> MaterializedResult:
        """Pair each day with every file that contains it. ``days`` needs a ``months`` metric."""
        file_days_df = self._warehouse.read(SOURCE_FILE_DAYS, days.tallies["months"])
        matched_df = self._relevant(days.look_up(file_days_df, DAY_KEY, "left_semi"))
        return self._scratch.store(matched_df, {"months": collect_set(trade_month())})

    def missing(self, loaded_days: LoadedDays) -> MaterializedResult:
        """Return the members' unloaded days, with their nonzero ``cells`` count in each file."""
        months = None if self._members.tallies["joined"] else self._thinned
        file_days_df = self._warehouse.read(SOURCE_FILE_DAYS, months)
        days_df = union_by_name(
            [file_days_df, *(batch.frame for batch in self._new_days)]
        ).where("cells > 0")
        loaded_df = loaded_days.rows
        if months is not None:
            new_months = {
                month for batch in self._new_days for month in batch.tallies["months"]
            }
            loaded_df = loaded_df.where(
                in_months({*map(date.fromisoformat, months), *new_months})
            )
        days_df = self._relevant(days_df, "source", "delivery").join(
            loaded_df.distinct(), DAY_KEY, "left_anti"
        )
        metrics = {"months": collect_set(trade_month()), "cells": F.sum("cells")}
        return self._scratch.store(days_df, metrics)

    def rows_of(self, missing_days: MaterializedResult) -> Iterator[Feed]:
        """Yield the missing days' source rows in batches, reading only files that contain them."""
        files_df = self._present.join(
            missing_days.frame.select("file_id").distinct(), "file_id"
        )
        for feed in self._opened(files_df) if missing_days.rows else ():
            pruned_feed = feed.where(in_months(missing_days.tallies["months"]))
            yield pruned_feed.transform(
                MembershipFilter(
                    missing_days, DAY_KEY, [source.rows for source in pruned_feed]
                ).matched
            )

    def known_rows(self) -> Iterator[Feed]:
        """Yield all rows of the valid files ingested by earlier runs, in batches."""
        return self._opened(self.valid_files.where(col("run") < self.run))

    def undated_records(self) -> DataFrame:
        """Return all the members' undated rows as quarantine records, without reading source files."""
        undated_dfs = [
            self._warehouse.read(UNDATED_ROWS),
            *(batch.frame for batch in self._new_undated),
        ]
        return QUARANTINE.conform(self._relevant(union_by_name(undated_dfs)))

    def record(self, loaded_parts: Sequence[TablePart]) -> None:
        """Update the ledger after the transaction has written the missing days to ``loaded_parts``."""
        txn, writes = self._change, []
        if any(self._files.tallies.values()):
            writes.append(lambda: txn.replace(SOURCE_FILES, self._present))
        if any(self._members.tallies.values()):
            writes.append(lambda: txn.replace(LOADED_MEMBERS, self.listed))
        if self.new_files:
            undated_df = union_by_name(batch.frame for batch in self._new_undated).hint(
                "rebalance"
            )
            writes.append(lambda: txn.append(UNDATED_ROWS, undated_df))
        run_in_parallel(self._warehouse.spark, *writes)
        updated_sources = [
            name for name in self._tables if self._files.tallies[f"new {name}"]
        ]
        deliveries = self._deliveries | {
            name: self._next_delivery(name) for name in updated_sources
        }
        folders = [asdict(part) for part in (*self._folders, *loaded_parts)]
        txn.mark(
            _LEDGER_PROGRESS_KEY,
            {"run": self.run, "deliveries": deliveries, "folders": folders},
        )

    @property
    def _present(self) -> DataFrame:
        return self._files.frame.where("is_present")

    def _next_delivery(self, table: str) -> int:
        return self._deliveries.get(table, 0) + 1

    def _file_id(self, path_column: str) -> Column:
        return xxhash64(path_column, lit(self.run)).alias("file_id")

    def _compare_files(self) -> MaterializedResult:
        """Diff the folder listing against the ledger, counting new and deleted files."""
        listing_df = union_by_name(
            list_files(self._warehouse.spark, [self._folder.path(name)]).withColumns(
                {"source": lit(name), "next": lit(self._next_delivery(name))}
            )
            for name in self._tables
        )
        files_df = listing_df.join(
            self._warehouse.read(SOURCE_FILES), _FILE_IDENTITY_COLUMNS, "full"
        ).select(
            *_FILE_IDENTITY_COLUMNS,
            coalesce("run", lit(self.run)).alias("run"),
            coalesce("delivery", "next").alias("delivery"),
            coalesce("file_id", self._file_id("path")).alias("file_id"),
            col("next").isNotNull().alias("is_present"),
        )
        source_if_new = when(col("run") == self.run, col("source"))
        metrics = {
            f"new {name}": count_if(source_if_new == name) for name in self._tables
        }
        return self._scratch.store(
            files_df, metrics | {"gone": count_if(~col("is_present"))}
        )

    def _compare_members(self, members: DataFrame) -> MaterializedResult:
        """Diff the current members against the last run's, counting additions and removals."""
        current_df = (
            members.select("instrument_id", lit(True).alias("is_listed"))
            .dropna()
            .distinct()
        )
        previous_df = self._warehouse.read(LOADED_MEMBERS).withColumn(
            "was_listed", lit(True)
        )
        added_count, removed_count = (
            count_if(col(flag).isNull()) for flag in ("was_listed", "is_listed")
        )
        joined_df = current_df.join(previous_df, "instrument_id", "full")
        return self._scratch.store(
            joined_df, {"joined": added_count, "left": removed_count}
        )

    def _relevant(self, ledger_df: DataFrame, *file_columns: str) -> DataFrame:
        """Filter ledger rows to current members and valid files, and add ``file_columns``."""
        members = replace(self._members, frame=self.listed)
        files = replace(
            self._files, frame=self.valid_files.select("file_id", *file_columns)
        )
        return files.look_up(
            members.look_up(ledger_df, ["instrument_id"], "left_semi"), ["file_id"]
        )

    def _opened(self, files_df: DataFrame) -> Iterator[Feed]:
        """Read the files in batches, oldest first per source, preserving each file's data types."""
        sorted_df = files_df.orderBy("source", "modified_at", "path").select(
            "source", "path"
        )
        pending_files = sorted_df.toLocalIterator()
        while batch := list(islice(pending_files, self._files_per_scan)):
            sources = []
            for name in self._tables:
                if paths := [
                    unquote(file.path) for file in batch if file.source == name
                ]:
                    sources += [
                        daily_source(name, df) for df in self._folder.files(name, paths)
                    ]
            yield Feed(sources)

    def _describe(self, feed: Feed) -> None:
        file_id = self._file_id("_metadata.file_path")
        day_dfs = []
        undated_dfs = []
        for source in feed.where(col("instrument_id").isNotNull()):
            self._shapes.setdefault((source.name, source.rows.schema.json()), source)
            cell_count = extract.cell_count(source).alias("cells")
            day_dfs.append(source.rows.select(file_id, *DAY_KEY, cell_count))
            undated_df = source.rows.where(col("trade_date").isNull())
            undated_dfs.append(
                to_quarantine_records(
                    undated_df, source.name, "no_date", file_id, "instrument_id"
                )
            )
        # Keep rows without cells: they load nothing, but may still be the current row for their day.
        dated_df = union_by_name(day_dfs).where("trade_date IS NOT NULL")
        cell_counts_df = dated_df.groupBy("file_id", *DAY_KEY).agg(
            F.sum("cells").alias("cells")
        )
        new_days, new_undated = run_in_parallel(
            self._warehouse.spark,
            lambda: self._store_days(cell_counts_df),
            lambda: self._scratch.store(union_by_name(undated_dfs)),
        )
        self._new_days.append(new_days)
        self._new_undated.append(new_undated)

    def _store_days(self, days_df: DataFrame) -> MaterializedResult:
        """Write the days of new files once: to the ledger if in a transaction, else to scratch."""
        metrics = {"months": collect_set(trade_month())}
        if self._change is None:
            return self._scratch.store(days_df, metrics)
        result = self._change.append(
            SOURCE_FILE_DAYS, BY_MONTH.gather(days_df), metrics
        )
        return MaterializedResult(
            self._warehouse.read_back(result),
            result.rows,
            result.tallies,
            self._scratch,
        )
