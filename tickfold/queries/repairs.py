"""Repair jobs for days that are already loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickfold.audit import repairs
from tickfold.market import DAILY_TABLES, OBSERVATIONS
from tickfold.model import Period
from tickfold.plans import corrections, load, maintenance, recovery
from tickfold.queries import PERIOD_END, PERIOD_START, resolve_period
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace


def backfill_missing_cells(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill missing measures for loaded days, and return the appended observations."""
    workspace = Workspace(spark, data_dir, target_dir)
    report = maintenance.backfill_missing_cells(workspace.spelt, workspace.warehouse)
    return workspace.warehouse.read_back(report.written["backfilled"])


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Upsert the sources' current values into the long table, and return it.

    If ``since`` is set, earlier days are neither compared nor changed.
    """
    period = Period(since, date.max) if since else None
    workspace = Workspace(spark, data_dir, target_dir)
    maintenance.merge_corrections(workspace.spelt, workspace.warehouse, period)
    return workspace.warehouse.read(OBSERVATIONS)


def merge_corrections_period(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Upsert the sources' current values for a period only, and return the full long table."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    maintenance.merge_corrections(workspace.spelt, workspace.warehouse, period)
    return workspace.warehouse.read(OBSERVATIONS)


def load_and_correct(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load missing days and merge corrections for any date, reading only the affected files.

    Returns the full long table.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    corrections.load_and_correct(
        workspace.sources, workspace.members, workspace.warehouse
    )
    return workspace.warehouse.read(OBSERVATIONS)


def reload_set_aside_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load missing days, then reload quarantined rows whose missing date has been repaired.

    Returns the observations appended for those rows.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    load.load_incremental(workspace.deliveries, workspace.warehouse)
    report = recovery.reload_quarantined_rows(
        workspace.spelt, _read_repair_tables(workspace), workspace.warehouse
    )
    return workspace.warehouse.read_back(report.written["repaired"])


def repair_backlog(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report the number of pending undated rows per source, and repairs matching no undated row."""
    workspace = Workspace(spark, data_dir, target_dir)
    if workspace.holds_target():
        reloaded_df = workspace.warehouse.read(recovery.REPAIRED_ROWS)
    else:
        reloaded_df = create_local_dataframe(spark, [], recovery.REPAIRED_ROWS.columns)
    return repairs.compute_repair_backlog(
        workspace.feed, _read_repair_tables(workspace), reloaded_df
    )


def _read_repair_tables(workspace: Workspace) -> dict[str, DataFrame]:
    return {name: workspace.table(f"{name}_repair") for name in DAILY_TABLES}


def respell_stored_values(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Normalize the format of values written by earlier loaders, and return the full long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    maintenance.normalize_value_formats(workspace.spelt, workspace.warehouse)
    return workspace.warehouse.read(OBSERVATIONS)


def merge_attribute_aliases(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge duplicate registrations of an attribute into one id, and return the long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    maintenance.merge_attribute_aliases(workspace.warehouse)
    return workspace.warehouse.read(OBSERVATIONS)


def purge_withdrawn_days(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Propagate source deletes to the long table, and return the deleted rows with the reason."""
    workspace = Workspace(spark, data_dir, target_dir)
    report = maintenance.purge_withdrawn_days(workspace.feed, workspace.warehouse)
    return workspace.warehouse.read_back(report.written["purged"])


def compact_observations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compact the long table by month, dropping exact duplicates, and return it."""
    workspace = Workspace(spark, data_dir, target_dir)
    maintenance.compact_observations(workspace.warehouse)
    return workspace.warehouse.read(OBSERVATIONS)
