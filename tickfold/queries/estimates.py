"""Low-cost approximate statistics and samples of the long table, for monitoring and sizing."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.audit import sketches
from tickfold.plans import screen
from tickfold.workspace import Workspace


def approx_attribute_cardinality(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct value and instrument counts per attribute, by month and overall."""
    return sketches.estimate_attribute_cardinality(
        Workspace(spark, data_dir, target_dir).observations
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate monthly percentiles of each numeric attribute, to detect shifts in scale or unit."""
    workspace = Workspace(spark, data_dir, target_dir)
    return sketches.estimate_value_quantiles(workspace.observations, workspace.registry)


def approx_heavy_instruments(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    share: float = 0.01,
) -> DataFrame:
    """Find heavy-hitter instruments in the long table, which can indicate a runaway feed."""
    return sketches.find_heavy_hitters(
        Workspace(spark, data_dir, target_dir).observations, share
    )


def approx_new_day_screen(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the loaded days, and use it to flag definitely new source days."""
    workspace = Workspace(spark, data_dir, target_dir)
    screen.build_loaded_days_bloom_filter(workspace.warehouse)
    return screen.screen_days(workspace.feed, workspace.warehouse)


def sample_days_for_audit(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic sample of complete instrument-days from the long table."""
    observations = Workspace(spark, data_dir, target_dir).observations
    return sketches.sample_days(observations, fraction, seed)
