"""Incremental load for file-based sources. A run's cost scales with the amount of changed data.

It appends exactly the rows that :func:`tickfold.plans.load.load_incremental` would, but finds them
through the source file ledger, and records in a journal which delivery each day came from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickfold.concurrency import run_in_parallel
from tickfold.market import DAILY_TABLES
from tickfold.model import DAY_KEY, Feed
from tickfold.operators import extract
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.plans.ledger import FILES_PER_SCAN, SourceChangeTracker
from tickfold.plans.loaded_days import LoadedDays
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import append_cells, register_source_columns, quarantine_rows
from tickfold.sources.parquet import ParquetFolder
from tickfold.sources.tables import Table
from tickfold.sources.warehouse import Warehouse

JOURNAL = Table(
    "load_journal",
    "run int, source string, delivery int, instrument_id bigint, trade_date date, cells bigint",
)


class SourceChangedError(RuntimeError):
    """Raised when a source file's contents no longer match the ledger."""


def load_new_deliveries(
    folder: ParquetFolder,
    members: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[str] = DAILY_TABLES,
    files_per_scan: int = FILES_PER_SCAN,
) -> RunReport:
    """Append the cells for all member days missing from the long table, regardless of age.

    An ingested file is reread only if it contains a newly added member or a deleted day, or if its
    size or modification time has changed. If nothing has changed, no source rows are read and
    nothing is committed. Cells, journal and ledger are committed atomically, so a failed run leaves
    at most new attribute ids behind and is safe to retry.
    """
    with reporting("load_incremental") as report, ScratchSpace(
        warehouse.spark, "load"
    ) as scratch:
        with warehouse.transaction(report.job) as txn:
            tracker = SourceChangeTracker(
                scratch, folder, members, warehouse, tables, files_per_scan, txn
            )
            report.add(
                new_files=tracker.new_files,
                attributes_added=0,
                cells=0,
                rows_set_aside=0,
            )
            if tracker.is_idle:
                return report

            loaded_days = LoadedDays(warehouse)
            registration, _ = run_in_parallel(
                warehouse.spark,
                lambda: register_source_columns(tracker.new_shapes, warehouse),
                lambda: loaded_days.catch_up(txn),
            )
            missing_days = tracker.missing(loaded_days)
            write_results = [
                append_cells(txn, scan, register_source_columns(scan, warehouse).ids)
                for scan in tracker.rows_of(missing_days)
            ]
            if sum(result.rows for result in write_results) != (
                missing_days.tallies["cells"] or 0
            ):
                raise SourceChangedError(
                    "The files hold other cells than when they were taken in"
                )
            quarantined_count, *_ = run_in_parallel(
                warehouse.spark,
                lambda: quarantine_rows(txn, warehouse, tracker.undated_records()),
                lambda: txn.append(JOURNAL, _entries(tracker.run, missing_days)),
                lambda: loaded_days.extend(
                    txn, missing_days.frame.select(*DAY_KEY).distinct()
                ),
                lambda: tracker.record(
                    [part for result in write_results for part in result.parts]
                ),
            )
            loaded_days.cover(txn, *write_results)
        report.add(
            attributes_added=len(registration.added), rows_set_aside=quarantined_count
        )
        for scan_number, result in enumerate(write_results, 1):
            report.add_cells(f"scan {scan_number}", result)
    return report


def new_rows(feed: Feed, folder: ParquetFolder, warehouse: Warehouse) -> Feed:
    """Return the same rows as :func:`tickfold.operators.extract.find_new_rows`, using the ledger.

    ``feed`` must be the folder's feed. No state is recorded, so the next load still finds the rows.
    """
    scratch = ScratchSpace(warehouse.spark, "backlog")
    tracker = SourceChangeTracker(scratch, folder, feed.members, warehouse, feed.names)
    scans = tracker.rows_of(tracker.missing(LoadedDays(warehouse)))
    undated_feed = extract.filter_member_rows(feed.where(col("trade_date").isNull()))
    return Feed([*(source for scan in scans for source in scan), *undated_feed]).map(
        extract.with_cells
    )


def _entries(run_id: int, missing_days: MaterializedResult) -> DataFrame:
    by_delivery = missing_days.frame.groupBy("source", "delivery", *DAY_KEY)
    return by_delivery.agg(F.sum("cells").alias("cells")).withColumn("run", lit(run_id))
