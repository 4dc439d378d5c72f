"""Price statistics and models."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.analytics import prices
from tickfold.analytics.anomalies import rank_anomalies
from tickfold.analytics.imputation import impute_closes
from tickfold.analytics.outliers import clip_outliers
from tickfold.analytics.peers import find_similar_series
from tickfold.analytics.sectors import predict_sectors
from tickfold.model import as_date
from tickfold.workspace import Workspace


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted closing prices and the growth ratio between consecutive closes."""
    workspace = Workspace(spark, data_dir)
    instrument_daily_df = workspace.table("instrument_daily")
    equity_daily_df = workspace.table("equity_daily")
    return prices.adjust_for_splits(
        instrument_daily_df, equity_daily_df, workspace.members
    )


def rolling_price_statistics(
    spark: SparkSession, data_dir: str, days: int = 20
) -> DataFrame:
    """Compute the rolling mean, volatility and ratio to running peak of each equity's closes."""
    workspace = Workspace(spark, data_dir)
    return prices.compute_rolling_statistics(
        workspace.table("instrument_daily"), workspace.members, days
    )


def top_traded_equities(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top equities by turnover for each sector and month."""
    workspace = Workspace(spark, data_dir)
    return prices.rank_by_turnover(
        workspace.table("instrument_daily"), workspace.table("equity"), places
    )


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equity future's daily close minus the last known close of its underlying."""
    workspace = Workspace(spark, data_dir)
    return prices.compute_futures_basis(
        *map(workspace.table, ("instrument_daily", "equity_future", "equity"))
    )


def similar_price_series(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find the peers with the most similar daily returns for each actively traded equity."""
    workspace = Workspace(spark, data_dir)
    return find_similar_series(
        workspace.table("instrument_daily"), workspace.members, peers
    )


def clip_price_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Find rows with mistyped prices by iteratively removing extreme moves until none remain."""
    workspace = Workspace(spark, data_dir)
    return clip_outliers(
        workspace.table("instrument_daily"), workspace.members, deviations
    )


def impute_missing_closes(
    spark: SparkSession, data_dir: str, train_before: str = "2024-04-01"
) -> DataFrame:
    """Impute missing closing prices, and predict the known closes of held-out rows."""
    workspace = Workspace(spark, data_dir)
    cutoff = as_date(train_before, "The end of training")
    return impute_closes(workspace.table("instrument_daily"), workspace.members, cutoff)


def predict_equity_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each actively traded equity's sector from its returns, alongside its listed sector."""
    workspace = Workspace(spark, data_dir)
    return predict_sectors(
        workspace.table("instrument_daily"), workspace.table("equity")
    )


def learn_observation_anomalies(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return all stored values with an anomalous format or a sudden jump, most severe first."""
    workspace = Workspace(spark, data_dir, target_dir)
    return rank_anomalies(workspace.observations, workspace.registry)
