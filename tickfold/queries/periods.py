"""Period jobs that delete and reload the stored data of equities active in a period."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.audit.reconcile import preview_delete
from tickfold.market import OBSERVATIONS
from tickfold.model import Period
from tickfold.operators import extract
from tickfold.plans import rebuild, reload
from tickfold.queries import PERIOD_END, PERIOD_START, resolve_period
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace


def extract_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return both sources' wide equity rows in a period, whether or not they are already loaded."""
    period = Period(start, end)
    return extract.union_sources(
        extract.filter_period_rows(Workspace(spark, data_dir).feed, period)
    )


def preview_period_delete(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Count the rows that a delete or reload would remove for each equity active in a period."""
    period = Period(start, end)
    workspace = Workspace(spark, data_dir, target_dir)
    return preview_delete(
        workspace.feed, workspace.dimension, workspace.observations, period
    )


def delete_observation_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    scope: str = "history",
) -> DataFrame:
    """Delete the full history of equities active in a period, and return the remaining rows."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    reload.delete_observations(workspace.feed, workspace.warehouse, period, scope)
    return workspace.warehouse.read(OBSERVATIONS)


def delete_observations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Delete active equities' observations in the period only, and return the remaining rows."""
    return delete_observation_history(
        spark, data_dir, target_dir, start, end, scope="period"
    )


def reload_period(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Correct a period by reloading it from both sources, and return the full long table."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    reload.reload_period(workspace.spelt, workspace.warehouse, period)
    return workspace.warehouse.read(OBSERVATIONS)


def reload_with_history_delete(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Reload the full history of equities active in a period, and load all other missing days.

    Returns the full long table.
    """
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    reload.reload_period(
        workspace.spelt, workspace.warehouse, period, reload.DeleteScope.HISTORY
    )
    return workspace.warehouse.read(OBSERVATIONS)


def run_migration(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Migrate a period: update the registry and dimension, reload the period and load missing days.

    Returns a single row with counts of the rows written and deleted.
    """
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    counts = reload.run_migration(
        workspace, workspace.warehouse, period, workspace.spelt
    ).counts
    metric_names = (
        "attributes_added",
        "observations_deleted",
        "dimension_deleted",
        "dimension_added",
        "period_cells",
        "incremental_cells",
        "cells",
    )
    schema = ", ".join(f"{name} bigint" for name in metric_names)
    totals_df = create_local_dataframe(
        spark, [[counts[name] for name in metric_names]], schema
    )
    return totals_df.withColumnRenamed("cells", "total_cells")


def rebuild_by_month(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run: str = "first",
    months_per_scan: int = 6,
) -> DataFrame:
    """Reload the full history month by month, or resume the rebuild named ``run``.

    Returns its progress record.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    rebuild.rebuild_by_month(workspace.spelt, workspace.warehouse, run, months_per_scan)
    return rebuild.read_rebuild_progress(workspace.warehouse, run)
