"""Data quality and reconciliation checks to run before and after a load."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.audit import arrival, inference, quality, reconcile, schema
from tickfold.market import daily_sources
from tickfold.plans import publish
from tickfold.workspace import Workspace


def schema_drift_report(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report new columns, retired columns and type changes, with their observation counts."""
    workspace = Workspace(spark, data_dir, target_dir)
    return schema.build_drift_report(
        daily_sources(workspace), workspace.registry, workspace.observations
    )


def detect_renamed_attributes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Detect renames by comparing the daily values of retired attributes and current columns."""
    workspace = Workspace(spark, data_dir, target_dir)
    return schema.renamed_attributes(
        workspace.spelt, workspace.registry, workspace.observations
    )


def infer_attribute_types(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Infer each attribute's type, integer digits and scale from its stored string values."""
    workspace = Workspace(spark, data_dir, target_dir)
    return inference.inferred_types(workspace.observations, workspace.registry)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column's completeness, cardinality, instrument count and date range."""
    return schema.profile_columns(daily_sources(Workspace(spark, data_dir)))


def validate_daily_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid source rows separately; return each invalid row's failed checks."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    publish.validate_sources(
        workspace.feed, quality.get_known_instruments(workspace), workspace.warehouse
    )
    return publish.summarise_quarantine(workspace.feed, workspace.warehouse)


def reconcile_cells(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the values on loaded days whose counts differ between the sources and the target."""
    workspace = Workspace(spark, data_dir, target_dir)
    return reconcile.cell_differences(
        workspace.spelt, workspace.registry, workspace.observations
    )


def reconcile_values(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile normalised values, ignoring differences in decimal scale and legacy formatting."""
    workspace = Workspace(spark, data_dir, target_dir)
    return reconcile.value_differences(
        workspace.spelt, workspace.registry, workspace.observations
    )


def reconcile_control_totals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return monthly counts and exact sums per numeric measure, for the sources and the target."""
    workspace = Workspace(spark, data_dir, target_dir)
    return reconcile.compute_control_totals(
        workspace.feed, workspace.registry, workspace.observations
    )


def load_backlog(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report each equity's load progress and what the next incremental load would add."""
    workspace = Workspace(spark, data_dir, target_dir)
    return reconcile.load_backlog(workspace.feed, workspace.observations)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving source rows and how many each reload lookback window would miss."""
    return arrival.profile_lateness(daily_sources(Workspace(spark, data_dir)))


def referential_integrity(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find orphaned foreign keys in the master data, the daily sources and the target."""
    return quality.find_orphaned_keys(Workspace(spark, data_dir, target_dir))


def source_price_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equity-days whose open or close price differs between the two daily sources."""
    return quality.find_price_mismatches(Workspace(spark, data_dir).feed)


def observation_conflicts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find conflicting values for the same instrument, attribute and date in the long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    return quality.find_observation_conflicts(
        workspace.observations, workspace.registry
    )
