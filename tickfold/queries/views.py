"""Views and exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.model import as_date
from tickfold.operators.consolidate import consolidate
from tickfold.plans import publish
from tickfold.series import history, monthly, shapes
from tickfold.sources.files import create_scratch_folder
from tickfold.workspace import Workspace

PIVOT_ATTRIBUTES = (
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "volume",
    "turnover",
    "status",
    "note",
    "yield_rate",
    "rating",
    "shares_outstanding",
    "dividend",
    "payment_date",
    "split_factor",
    "shortable",
)


def consolidate_daily_sources(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish and return both daily sources as one wide table, with one row per equity-day."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    return publish.publish(
        workspace.warehouse, "consolidated_daily", consolidate(workspace.feed)
    )


def long_to_wide(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    names: tuple[str, ...] = PIVOT_ATTRIBUTES,
) -> DataFrame:
    """Publish and return the requested attributes pivoted to one row per instrument-day."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    wide_df = shapes.pivot_to_wide(workspace.observations, workspace.registry, names)
    return publish.publish(workspace.warehouse, "wide_observation", wide_df)


def typed_observations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish and return the observations with typed values, flagging parse failures."""
    workspace = Workspace(spark, data_dir, target_dir)
    publish.type_observations(workspace.warehouse)
    return workspace.warehouse.read(publish.TYPED_OBSERVATIONS)


def export_equity_documents(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Export one JSON document per instrument-day to a new folder, and read the documents back."""
    folder = folder or create_scratch_folder(spark, "documents").path
    publish.export_documents(Workspace(spark, data_dir, target_dir).warehouse, folder)
    return publish.read_documents(spark, folder)


def export_history_pages(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    folder: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Export each instrument's history as paginated JSON, and read the pages back."""
    folder = folder or create_scratch_folder(spark, "pages").path
    publish.export_pages(
        Workspace(spark, data_dir, target_dir).warehouse, folder, page_size
    )
    return publish.read_documents(spark, folder, publish.PAGE_SCHEMA)


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    on: str = "2023-12-31",
) -> DataFrame:
    """Return the latest value per instrument and attribute as of a date."""
    workspace = Workspace(spark, data_dir, target_dir)
    return history.get_snapshot_as_of(
        workspace.observations, workspace.registry, as_date(on, "The snapshot date")
    )


def value_change_intervals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Collapse each stored series into intervals of unchanged value."""
    workspace = Workspace(spark, data_dir, target_dir)
    return history.compute_change_intervals(workspace.observations, workspace.registry)


def forward_fill_series(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    names: tuple[str, ...] = ("close_price", "rating", "shares_outstanding"),
) -> DataFrame:
    """Forward-fill sparse series over the trading calendar."""
    workspace = Workspace(spark, data_dir, target_dir)
    return history.forward_fill(workspace.observations, workspace.registry, names)


def series_gaps(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the ranges of missing trading days within each instrument's stored history."""
    return history.find_gaps(Workspace(spark, data_dir, target_dir).observations)


def monthly_bars(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute monthly OHLCV bars for each instrument from the long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    return monthly.compute_ohlcv_bars(workspace.observations, workspace.registry)


def sector_turnover_rollup(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Roll up stored turnover by month at every level of the sector hierarchy."""
    workspace = Workspace(spark, data_dir, target_dir)
    return monthly.aggregate_turnover_by_sector(
        workspace.observations, workspace.registry, workspace.dimension
    )
