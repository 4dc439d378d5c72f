"""Resumable reload of the full history, one month at a time."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import in_months, trade_month
from tickfold.market import OBSERVATIONS
from tickfold.model import Feed
from tickfold.operators import extract
from tickfold.operators.reshape import to_observations
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.plans.load import Progress, in_groups
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import register_source_columns
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.tables import BY_MONTH, Partitioning, Table, WriteResult
from tickfold.sources.warehouse import Warehouse

REBUILD_PROGRESS = Table(
    "rebuild_progress",
    "run string, trade_month date, active_equities bigint,"
    " rows_deleted bigint, rows_kept bigint, cells_loaded bigint",
    Partitioning("month", lambda: col("trade_month")),
)


def read_rebuild_progress(warehouse: Warehouse, run_name: str) -> DataFrame:
    """Return one row for each month completed by the named rebuild."""
    return warehouse.read(REBUILD_PROGRESS).where(col("run") == run_name).drop("run")


def rebuild_by_month(
    feed: Feed,
    warehouse: Warehouse,
    run_name: str,
    months_per_scan: int = 6,
    on_commit: Progress | None = None,
) -> RunReport:
    """For each month, overwrite the observations of its active equities with the source cells.

    Each month is replaced in its own commit, together with its progress row. Rerunning with the
    same ``run_name`` resumes with the unfinished months; a new name starts over. Rows are staged
    in batches of ``months_per_scan`` months: larger batches need fewer source scans, but lose more
    work if the job is interrupted.
    """
    spark = warehouse.spark
    with reporting("rebuild_by_month") as report, ScratchSpace(
        spark, "rebuild"
    ) as scratch:
        registration, active_months = run_in_parallel(
            spark,
            lambda: register_source_columns(feed, warehouse),
            lambda: scratch.store(extract.active_months(feed)),
        )
        equity_counts = dict(
            active_months.frame.groupBy("trade_month").count().collect()
        )
        completed_months = {
            row.trade_month
            for row in read_rebuild_progress(warehouse, run_name).collect()
        }
        report.add(
            attributes_added=len(registration.added),
            months_skipped=len(completed_months),
        )

        for months in in_groups(
            sorted(equity_counts.keys() - completed_months), months_per_scan
        ):
            batch_counts = {month: equity_counts[month] for month in months}
            staged_writes = _stage_months(
                feed, warehouse, run_name, registration.ids, active_months, batch_counts
            )
            for month in months:
                with warehouse.transaction(report.job) as txn:
                    txn.drop(OBSERVATIONS, [month])
                    for result in staged_writes:
                        txn.add(result.only(month))
                report.add(months_rebuilt=1)
                if on_commit:
                    on_commit([month])
    return report


def _stage_months(
    feed: Feed,
    warehouse: Warehouse,
    run_name: str,
    ids: Mapping[str, int],
    active_months: MaterializedResult,
    equity_counts: Mapping[date, int],
) -> list[WriteResult]:
    """Stage the retained rows, source cells and progress rows for the months in ``equity_counts``."""
    months = list(equity_counts)
    observations_df = warehouse.read(OBSERVATIONS, months).withColumn(
        "trade_month", trade_month()
    )
    retained_df = active_months.look_up(
        observations_df, ["instrument_id", "trade_month"], "left_anti"
    )
    member_feed = extract.filter_member_rows(feed.where(in_months(months))).transform(
        BY_MONTH.gather
    )
    metrics = {str(month): count_if(in_months([month])) for month in months}
    previous_counts, retained_result, cells_result = run_in_parallel(
        warehouse.spark,
        lambda: dict(observations_df.groupBy("trade_month").count().collect()),
        lambda: warehouse.stage(OBSERVATIONS, BY_MONTH.gather(retained_df), metrics),
        lambda: warehouse.stage(
            OBSERVATIONS, to_observations(member_feed, ids), metrics
        ),
    )

    def build_progress_row(month: date) -> tuple:
        retained_count = retained_result.tallies[str(month)]
        loaded_count = cells_result.tallies[str(month)]
        return (
            run_name,
            month,
            equity_counts[month],
            previous_counts.get(month, 0) - retained_count,
            retained_count,
            loaded_count,
        )

    progress_df = create_local_dataframe(
        warehouse.spark, map(build_progress_row, months), REBUILD_PROGRESS.columns
    )
    return [
        retained_result,
        cells_result,
        warehouse.stage(REBUILD_PROGRESS, progress_df),
    ]
