"""Entry points to load and update the equity dimension and track its history."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.analytics.identity import find_identity_groups
from tickfold.audit import reconcile
from tickfold.market import DIMENSION
from tickfold.operators.versions import build_version_history
from tickfold.plans import dimension
from tickfold.plans.publish import publish
from tickfold.queries import PERIOD_END, PERIOD_START, resolve_period
from tickfold.series.history import label_days
from tickfold.workspace import Workspace


def load_dimension(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert missing equities from the denormalised master tables, and return the dimension."""
    workspace = Workspace(spark, data_dir, target_dir)
    dimension.load_dimension(workspace, workspace.warehouse)
    return workspace.warehouse.read(DIMENSION)


def append_dimension_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append caller-supplied equity records unchanged, and return the dimension."""
    workspace = Workspace(spark, data_dir, target_dir)
    dimension.append_records(workspace.table("equity_record"), workspace.warehouse)
    return workspace.warehouse.read(DIMENSION)


def upsert_dimension_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert each equity's latest record, replacing its existing rows, and return the dimension."""
    workspace = Workspace(spark, data_dir, target_dir)
    dimension.upsert_records(workspace.table("equity_record"), workspace.warehouse)
    return workspace.warehouse.read(DIMENSION)


def delete_dimension_rows(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Delete the equities active in a period from the dimension, and return the remaining rows."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    dimension.delete_active_equities(workspace.feed, workspace.warehouse, period)
    return workspace.warehouse.read(DIMENSION)


def refresh_dimension_period(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Reload a period's active equities, insert missing ones, and return the dimension."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    dimension.refresh_period(workspace, workspace.warehouse, period)
    return workspace.warehouse.read(DIMENSION)


def dimension_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each equity, with one version per change."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    return publish(
        workspace.warehouse,
        "equity_history",
        build_version_history(workspace.table("equity_record")),
    )


def label_days_as_of(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Label each loaded day with its point-in-time ticker, name and sector, without look-ahead."""
    workspace = Workspace(spark, data_dir, target_dir)
    return label_days(workspace.observations, workspace.table("equity_record"))


def dimension_drift(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the dimension fields that no longer match the master data."""
    workspace = Workspace(spark, data_dir, target_dir)
    return reconcile.detect_dimension_drift(workspace, workspace.dimension)


def equity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a relisted company's equity ids as connected components over shared identifiers."""
    workspace = Workspace(spark, data_dir)
    return find_identity_groups(
        workspace.table("equity"), workspace.table("instrument")
    )
