"""Jobs that load the wide daily tables into the long table."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickfold.market import DAILY_TABLES, OBSERVATIONS, REGISTRY, daily_sources
from tickfold.model import Feed, Period, WideSource
from tickfold.operators import extract
from tickfold.operators.registry import attribute_names, join_attributes
from tickfold.plans import journal, load
from tickfold.plans.ledger import has_ledger
from tickfold.plans.loaded_days import LoadedDays
from tickfold.sources.frames import union_by_name
from tickfold.workspace import Workspace


def load_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Register new columns and load every missing equity-day from both daily sources.

    A warehouse in ``target_dir`` keeps a ledger of the source files, so that the next run reads
    only what has changed. No ledger is kept for trial runs, which are one-off, or for runs with
    ``since``, which skip earlier dates. Returns the appended observations.
    """
    if target_dir and not since:
        return load_new_deliveries(spark, data_dir, target_dir)
    period = Period(since, date.max) if since else None
    workspace = Workspace(spark, data_dir, target_dir)
    report = load.load_incremental(
        workspace.deliveries, workspace.warehouse, period=period
    )
    return union_by_name(map(workspace.warehouse.read_back, report.written.values()))


def load_new_deliveries(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load every missing equity-day using the source file ledger, and journal its lineage.

    Returns the appended observations.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    report = journal.load_new_deliveries(
        workspace.sources, workspace.members, workspace.warehouse
    )
    appended_parts = [
        part for write_result in report.written.values() for part in write_result.parts
    ]
    return workspace.warehouse.read_parts(OBSERVATIONS, appended_parts)


def load_incremental_single_source(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    source: str = "instrument_daily",
) -> DataFrame:
    """Register the columns of both sources, but load missing days only from ``source``.

    Returns the full long table.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    load.load_incremental(workspace.deliveries, workspace.warehouse, [source])
    return workspace.warehouse.read(OBSERVATIONS)


def load_sources_in_turn(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    order: tuple[str, ...] = DAILY_TABLES,
) -> DataFrame:
    """Load the sources sequentially, so that later sources only fill days that are still missing.

    Returns the appended observations with their source.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    report = load.load_in_turn(workspace.deliveries, workspace.warehouse, order)
    return union_by_name(
        workspace.warehouse.read_back(write_result).select(
            lit(source).alias("source"), "*"
        )
        for source, write_result in report.written.items()
    )


def sync_attributes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign a stable new id to every source column missing from the registry.

    Returns the full registry, with the added rows flagged ``is_new``.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    existing_ids_df = workspace.warehouse.read(REGISTRY).select(
        "id", lit(False).alias("is_new")
    )
    load.sync_attributes(daily_sources(workspace), workspace.warehouse)
    return (
        workspace.warehouse.read(REGISTRY)
        .join(existing_ids_df, "id", "left")
        .fillna(True, "is_new")
    )


def initial_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Fully load both daily sources into a new registry and long table, and return the table."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    load.initial_load(workspace.deliveries, workspace.warehouse)
    return workspace.warehouse.read(OBSERVATIONS)


class StopRequested(Exception):
    """Raised to deliberately interrupt a load between commits."""


def resume_stopped_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, shares: int = 2
) -> DataFrame:
    """Simulate recovery by interrupting an incremental load after one batch and restarting it.

    The second run reopens the source and target and relies only on persisted state. Returns the
    full long table, which is the same regardless of where the load was interrupted.
    """

    def interrupt_load(months: list[date]) -> None:
        raise StopRequested(f"stopped after days of {len(months)} months")

    initial_workspace = Workspace(spark, data_dir, target_dir)
    with suppress(StopRequested):
        load.load_incremental(
            initial_workspace.deliveries,
            initial_workspace.warehouse,
            commits=shares,
            on_commit=interrupt_load,
        )
    resumed_workspace = Workspace(spark, data_dir, initial_workspace.warehouse.root)
    load.load_incremental(resumed_workspace.deliveries, resumed_workspace.warehouse)
    return resumed_workspace.warehouse.read(OBSERVATIONS)


def extract_new_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return both sources' wide equity rows that have a non-null measure and are not yet loaded."""
    workspace = Workspace(spark, data_dir, target_dir)
    if not workspace.holds_target():
        new_rows = extract.find_new_rows(workspace.feed, workspace.observations)
    elif has_ledger(workspace.warehouse):
        new_rows = journal.new_rows(
            workspace.feed, workspace.sources, workspace.warehouse
        )
    else:
        new_rows = extract.find_new_rows(
            workspace.feed, LoadedDays(workspace.warehouse).rows
        )
    return extract.union_sources(new_rows)


def load_other_wide_table(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table: str = "events",
    entity: str = "user_id",
    dated_by: str = "ts",
    ignore: tuple[str, ...] = ("event_id",),
) -> DataFrame:
    """Load any wide table into its own registry and long table, given its key columns.

    Both are stored in a warehouse at ``feeds/<table>`` under ``target_dir``, separate from any
    market tables there. Returns that long table with attribute names.
    """
    workspace = Workspace(
        spark, data_dir, target_dir and f"{target_dir}/feeds/{table}", adopt=False
    )
    source = WideSource.keyed_by(
        table, workspace.table(table), entity, dated_by, ignore
    )
    load.initial_load(Feed([source]), workspace.warehouse)
    names = attribute_names(workspace.warehouse.read(REGISTRY))
    return (
        join_attributes(workspace.warehouse.read(OBSERVATIONS), names)
        .select("instrument_id", "attribute_id", "name", "trade_date", "value")
        .withColumnsRenamed({"instrument_id": "entity_id", "trade_date": "observed_on"})
    )
