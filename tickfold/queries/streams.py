"""Streaming jobs that run over stored tables until all available data is processed.

Each job replays its source tables in several micro-batches, so a backfill uses the streaming code
path. When restarted with the same ``target_dir``, a replay resumes where it stopped and ingests
any files added since. For directories that receive files continuously, call
:mod:`tickfold.streaming` with your own inbox, which avoids copying the data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickfold.concurrency import run_in_parallel
from tickfold.market import DAILY_TABLES, daily_source
from tickfold.model import Feed
from tickfold.streaming import current
from tickfold.streaming.batches import await_queries
from tickfold.streaming.inbox import Inbox
from tickfold.streaming.load import load_continuously, read_streamed_observations
from tickfold.workspace import Workspace

BATCHES = 3


def _create_replay_inboxes(
    workspace: Workspace, tables: tuple[str, ...], batches: int
) -> dict[str, Inbox]:
    paths = map(workspace.sources.path, tables)
    replay_tasks = [
        partial(Inbox.replaying, path, batches, workspace.warehouse) for path in paths
    ]
    return dict(
        zip(tables, run_in_parallel(workspace.spark, *replay_tasks), strict=True)
    )


def _replay_as_stream(workspace: Workspace, table: str, batches: int) -> DataFrame:
    return Inbox.replaying(
        workspace.sources.path(table), batches, workspace.warehouse
    ).stream(workspace.spark)


def stream_load_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream both daily sources into the long table and return the rows appended by all runs."""
    workspace = Workspace(spark, data_dir, target_dir)
    load_continuously(
        _create_replay_inboxes(workspace, DAILY_TABLES, batches),
        workspace.members,
        workspace.warehouse,
    )
    return read_streamed_observations(workspace.warehouse, DAILY_TABLES)


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain and return the latest value per equity and measure from a stream of daily rows."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    source = daily_source(
        "instrument_daily", _replay_as_stream(workspace, "instrument_daily", batches)
    )
    await_queries(
        current.start_latest_values_stream(
            source, workspace.members, workspace.warehouse
        )
    )
    return current.LATEST_VALUES.read(workspace.warehouse)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain and return daily trading totals per sector; corrections replace earlier rows."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    stream_df = _replay_as_stream(workspace, "instrument_daily", batches)
    await_queries(
        current.start_daily_totals_stream(
            stream_df, workspace.table("equity"), workspace.warehouse
        )
    )
    return current.DAILY_TOTALS.read(workspace.warehouse)


def stream_match_sources(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream both daily sources and return which of them have delivered each equity-day."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    inboxes = _create_replay_inboxes(workspace, DAILY_TABLES, batches)
    sources = [
        daily_source(name, inbox.stream(spark)) for name, inbox in inboxes.items()
    ]
    await_queries(
        current.start_matched_days_stream(
            Feed(sources, workspace.members), workspace.warehouse
        )
    )
    return current.MATCHED_DAYS.read(workspace.warehouse)


def stream_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each equity's current description, handling late and duplicate records."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    await_queries(
        current.start_current_equities_stream(
            _replay_as_stream(workspace, "equity_record", batches), workspace.warehouse
        )
    )
    return current.CURRENT_EQUITIES.read(workspace.warehouse)
