"""Clustering of the long table into blocks, for lookups and deletes by instrument or date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickfold.market import OBSERVATIONS
from tickfold.model import Feed, Period, as_date
from tickfold.operators import extract
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans import clustering, reload
from tickfold.plans.clustering import MAX_BLOCKS
from tickfold.queries import PERIOD_END, PERIOD_START, resolve_period
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace


def cluster_observations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    most_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Cluster the long table by instrument and date, and return it with each row's block."""
    warehouse = Workspace(spark, data_dir, target_dir).warehouse
    clustering.cluster_observations(warehouse, most_blocks)
    clustered_df = clustering.Layout(warehouse).enclosing()
    return clustered_df.withColumn("block", col("block").cast("string"))


def find_observations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    instruments: tuple[str, ...] = (),
    dates: tuple[str, ...] = (),
) -> DataFrame:
    """Look up observations by instrument, date or both, skipping blocks that cannot match."""
    ids_df = create_local_dataframe(
        spark,
        [(int(instrument_id),) for instrument_id in instruments],
        "instrument_id bigint",
    )
    return clustering.find_observations(
        Workspace(spark, data_dir, target_dir).warehouse,
        ScratchSpace(spark, "ids").store(ids_df) if instruments else None,
        [as_date(day, "Each of the dates") for day in dates] or None,
    )


def find_split_histories(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Return the stored history of the few equities with a stock split in a period.

    Their earlier prices need adjusting. A trial run clusters its copy of the target first.
    """
    period = Period(start, end)
    workspace = _build_clustered_workspace(spark, data_dir, target_dir)
    instrument_ids = ScratchSpace(spark, "ids").store(
        extract.active_instruments(_get_stock_split_feed(workspace), period)
    )
    return clustering.find_observations(workspace.warehouse, instrument_ids)


def delete_split_histories(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Delete the history of equities with a stock split in a period, so that it gets reloaded.

    A trial run clusters its copy of the target first. Returns the remaining observations.
    """
    period = resolve_period(start, end, target_dir)
    workspace = _build_clustered_workspace(spark, data_dir, target_dir)
    reload.delete_observations(
        _get_stock_split_feed(workspace),
        workspace.warehouse,
        period,
        reload.DeleteScope.HISTORY,
    )
    return workspace.warehouse.read(OBSERVATIONS)


def _get_stock_split_feed(workspace: Workspace) -> Feed:
    return workspace.feed.only(["equity_daily"]).where(col("split_factor").isNotNull())


def _build_clustered_workspace(
    spark: SparkSession, data_dir: str, target_dir: str | None
) -> Workspace:
    workspace = Workspace(spark, data_dir, target_dir)
    if target_dir is None:
        clustering.cluster_observations(workspace.warehouse)
    return workspace
