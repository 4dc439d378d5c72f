"""Nightly job for file-based sources: load missing data and merge corrections.

:func:`tickfold.plans.maintenance.merge_corrections` compares all sources with the entire long
table, and limiting it to a period would miss late-arriving corrections. Once the table is up to
date, however, a day can become stale for only three reasons: a file containing it was added or
removed, its instrument became a member, or its month was rewritten. The ledger identifies those
days and their files without reading any source rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import in_months, trade_month
from tickfold.market import DAILY_TABLES, OBSERVATIONS
from tickfold.model import DAY_KEY, Feed
from tickfold.operators.joins import lookup_join
from tickfold.operators.reshape import union_preserving_format
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.plans.journal import load_new_deliveries
from tickfold.plans.ledger import SOURCE_FILE_DAYS, FILES_PER_SCAN, SourceChangeTracker
from tickfold.plans.loaded_days import find_replaced_months
from tickfold.plans.maintenance import merge_corrections
from tickfold.plans.report import RunReport, reporting
from tickfold.sources.frames import union_by_name
from tickfold.sources.parquet import ParquetFolder
from tickfold.sources.tables import TablePart, Table
from tickfold.sources.warehouse import Warehouse

CORRECTED_FILES = Table("corrected_file", "file_id bigint")
CORRECTED_MEMBERS = Table("corrected_member", "instrument_id bigint")

_CORRECTED_FOLDERS_KEY = "corrected folders"


def load_and_correct(
    folder: ParquetFolder,
    members: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[str] = DAILY_TABLES,
    files_per_scan: int = FILES_PER_SCAN,
) -> RunReport:
    """Load the missing days, then upsert the current values for every potentially stale day.

    The result equals a load followed by a merge of all corrections, regardless of age. The first
    run compares everything; a run that detects no changes reads no source rows. Regular loads may
    run in between. Progress is committed last, so a failed run is safe to retry.

    Cells that another job appends to already loaded days are not detected; a full merge fixes them.
    """
    spark = warehouse.spark
    with reporting("load_and_correct") as report, ScratchSpace(
        spark, "corrections"
    ) as scratch:
        report.add(days_compared=0, cells_updated=0, cells_inserted=0)
        report.add(
            **load_new_deliveries(
                folder, members, warehouse, tables, files_per_scan
            ).counts
        )
        tracker = SourceChangeTracker(
            scratch, folder, members, warehouse, tables, files_per_scan
        )
        valid_files_df = tracker.valid_files.where(col("run") < tracker.run).select(
            "file_id"
        )
        changed_files, changed_instruments = run_in_parallel(
            spark,
            lambda: scratch.store(
                _symmetric_difference(valid_files_df, warehouse.read(CORRECTED_FILES))
            ),
            lambda: scratch.store(
                _symmetric_difference(tracker.listed, warehouse.read(CORRECTED_MEMBERS))
            ),
        )
        previous_parts = [
            TablePart(**part) for part in warehouse.mark(_CORRECTED_FOLDERS_KEY, [])
        ]
        rewritten_months = find_replaced_months(
            previous_parts, warehouse.parts(OBSERVATIONS)
        )
        if (
            not changed_files.rows
            and not changed_instruments.rows
            and rewritten_months == set()
        ):
            return report

        if warehouse.has(CORRECTED_FILES):
            affected_df = _find_affected_days(
                warehouse.read(SOURCE_FILE_DAYS),
                changed_files,
                changed_instruments,
                rewritten_months,
            )
            affected_df = lookup_join(
                affected_df, tracker.listed, ["instrument_id"], "left_semi"
            )
            days = scratch.store(affected_df, {"months": collect_set(trade_month())})
            report.add(
                days_compared=days.rows, **_merge_days(tracker, days, warehouse, tables)
            )
        else:
            report.add(**_merge_all_days(tracker, warehouse, tables))
        with warehouse.transaction(report.job) as txn:
            if changed_files.rows:
                txn.replace(CORRECTED_FILES, valid_files_df)
            if changed_instruments.rows:
                txn.replace(CORRECTED_MEMBERS, tracker.listed)
            txn.mark(
                _CORRECTED_FOLDERS_KEY,
                [asdict(part) for part in warehouse.parts(OBSERVATIONS)],
            )
    return report


def _symmetric_difference(current: DataFrame, before: DataFrame) -> DataFrame:
    """Return the ids that were added or removed. Assumes neither input contains duplicates."""
    return (
        union_by_name([current, before])
        .groupBy(*current.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


def _find_affected_days(
    file_days_df: DataFrame,
    files: MaterializedResult,
    instruments: MaterializedResult,
    months: set[str] | None,
) -> DataFrame:
    """Return ledger days matching the files, instruments or months; all if ``months`` is None."""
    if months is not None:
        affected_dfs = [
            file_days_df.where(in_months({*map(date.fromisoformat, months)}))
        ]
        for changed in (files, instruments):
            if changed.rows:
                affected_dfs.append(
                    changed.look_up(file_days_df, changed.frame.columns, "left_semi")
                )
        file_days_df = union_by_name(affected_dfs)
    return file_days_df.select(*DAY_KEY).distinct()


def _merge_days(
    tracker: SourceChangeTracker,
    days: MaterializedResult,
    warehouse: Warehouse,
    tables: Sequence[str],
) -> dict[str, int]:
    """Merge the current values for ``days``, touching only their source files and target months."""
    feed = _union_scans(tracker.rows_of(tracker.holders_of(days)), tables)
    if not feed.measure_names:
        return {}
    stored_df = warehouse.read(OBSERVATIONS, days.tallies["months"])
    # Extra days are harmless, and aggregating them is cheaper than a shuffle to filter them out.
    if days.is_small:
        stored_df = days.look_up(stored_df, DAY_KEY, "left_semi")
    return merge_corrections(feed, warehouse, stored=stored_df).counts


def _merge_all_days(
    tracker: SourceChangeTracker, warehouse: Warehouse, tables: Sequence[str]
) -> dict[str, int]:
    """Merge the current values for all days of all members, which needs no per-day lookup."""
    feed = replace(_union_scans(tracker.known_rows(), tables), members=tracker.listed)
    day_count = feed.keep_members(
        warehouse.read(SOURCE_FILE_DAYS).select(*DAY_KEY).distinct()
    ).count()
    merge_counts = (
        merge_corrections(feed, warehouse).counts
        if day_count and feed.measure_names
        else {}
    )
    return {"days_compared": day_count, **merge_counts}


def _union_scans(scans: Iterable[Feed], tables: Sequence[str]) -> Feed:
    """Union the scans into one source per table, preserving the string format a load produces."""
    feed = Feed([source for scan in scans for source in scan])
    return union_preserving_format(
        feed.only(name for name in tables if name in feed.names)
    )
