"""Individual stages of the load jobs, exposed for debugging unexpected totals."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.functions.text import column
from tickfold.market import OBSERVATIONS, daily_source, read_delivered_feed
from tickfold.model import DAY_KEY, Period, WideSource
from tickfold.operators import dimension, extract, reshape
from tickfold.operators.joins import runtime_filtered_join
from tickfold.operators.registry import assign_ids
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans import dimension as dimension_jobs
from tickfold.plans import load
from tickfold.plans.clustering import find_observations
from tickfold.queries import PERIOD_END, PERIOD_START, resolve_period
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace


def _read_source(spark: SparkSession, data_dir: str, name: str) -> WideSource:
    return daily_source(name, Workspace(spark, data_dir).table(name))


def _read_formatted_source(spark: SparkSession, data_dir: str, name: str) -> WideSource:
    delivered_feed = read_delivered_feed(
        Workspace(spark, data_dir).sources, None, [name]
    )
    return reshape.union_preserving_format(delivered_feed)[name]


def scan_table(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table: str = "instrument_daily",
) -> DataFrame:
    """Read a source or target table as the jobs do, with the merged schema of all its files."""
    return Workspace(spark, data_dir, target_dir).table(table)


def select_measures(
    spark: SparkSession, data_dir: str, source: str = "equity_daily"
) -> DataFrame:
    """Select a source's key columns and the measure columns to load."""
    wide_source = _read_source(spark, data_dir, source)
    return wide_source.rows.select(
        *DAY_KEY, *[column(field.name) for field in wide_source.measures]
    )


def filter_period(
    spark: SparkSession,
    data_dir: str,
    source: str = "instrument_daily",
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Return the source rows within a period, including non-equity instruments."""
    return _read_source(spark, data_dir, source).rows.where(Period(start, end).covers())


def filter_any_measure(
    spark: SparkSession, data_dir: str, source: str = "equity_daily"
) -> DataFrame:
    """Return the source rows with at least one non-null measure."""
    return extract.with_cells(_read_source(spark, data_dir, source)).rows


def join_equity_membership(
    spark: SparkSession, data_dir: str, source: str = "instrument_daily"
) -> DataFrame:
    """Return the source rows whose instrument is an equity."""
    feed = Workspace(spark, data_dir).feed
    return extract.filter_member_rows(feed)[source].rows.select(
        *map(column, feed[source].rows.columns)
    )


def anti_join_loaded_days(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the equity-days that have a source value but no observation in the long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    return extract.pending_days(workspace.feed, workspace.observations)


def screen_backlog_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return source rows for pending days, using the join for backlogs too large to broadcast."""
    workspace = Workspace(spark, data_dir, target_dir)
    scratch = ScratchSpace(spark, "backlog")
    pending_days = scratch.store(
        extract.pending_days(workspace.feed, workspace.observations)
    )
    pending_feed = workspace.feed.transform(
        lambda df: runtime_filtered_join(
            df,
            pending_days.frame,
            DAY_KEY,
            "left_semi",
            pending_days.rows,
            scratch.keep,
        )
    )
    return extract.union_sources(pending_feed.map(extract.with_cells))


def values_to_text(
    spark: SparkSession, data_dir: str, source: str = "equity_daily"
) -> DataFrame:
    """Format a source's measures as the strings the long table would store, without unpivoting."""
    wide_source = _read_formatted_source(spark, data_dir, source)
    text_columns = reshape.measure_texts(wide_source)
    return wide_source.rows.select(
        *DAY_KEY, *[expr.alias(name) for name, expr in text_columns.items()]
    )


def unpivot_measures(
    spark: SparkSession, data_dir: str, source: str = "equity_daily"
) -> DataFrame:
    """Unpivot a source to one row per source row and measure, including nulls."""
    wide_source = _read_formatted_source(spark, data_dir, source)
    return reshape.unpivot(
        wide_source.rows, DAY_KEY, reshape.measure_texts(wide_source)
    )


def drop_null_cells(
    spark: SparkSession, data_dir: str, source: str = "instrument_daily"
) -> DataFrame:
    """Return one row per non-null source value, keeping zero, false and empty strings."""
    return reshape.to_cells(_read_formatted_source(spark, data_dir, source))


def unpivot_filled_cells(
    spark: SparkSession, data_dir: str, source: str = "equity_daily"
) -> DataFrame:
    """Unpivot a source with the sparse strategy for very wide tables, which emits no null cells."""
    return reshape.to_cells(
        _read_formatted_source(spark, data_dir, source), sparse=True
    )


def lookup_attribute_id(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Dry-run the incremental load and return the new observations with their attribute IDs."""
    workspace = Workspace(spark, data_dir, target_dir)
    new_rows = extract.find_new_rows(
        extract.filter_dated_rows(workspace.spelt), workspace.observations
    )
    return reshape.to_observations(
        new_rows, assign_ids(workspace.registry, new_rows).ids
    )


def wide_to_long(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Append and return a period's equity observations without checking for existing rows."""
    period = resolve_period(start, end, target_dir)
    workspace = Workspace(spark, data_dir, target_dir)
    report = load.append_rows(workspace.spelt.within(period), workspace.warehouse)
    return workspace.warehouse.read_back(report.written["appended"])


def append_observations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    source: str = "equity_daily",
) -> DataFrame:
    """Append a source's equity observations, even if already loaded, and return the long table."""
    workspace = Workspace(spark, data_dir, target_dir)
    load.append_rows(workspace.spelt, workspace.warehouse, [source])
    return workspace.warehouse.read(OBSERVATIONS)


def load_counts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the missing equities and equity-days, and return the write metrics."""
    workspace = Workspace(spark, data_dir, target_dir)
    counts = {
        **dimension_jobs.load_dimension(workspace, workspace.warehouse).counts,
        **load.load_incremental(workspace.spelt, workspace.warehouse).counts,
    }
    return create_local_dataframe(spark, counts.items(), "name string, total bigint")


def union_active_instruments(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the equities that have a row in either source within a period."""
    return extract.active_instruments(
        Workspace(spark, data_dir).feed, Period(start, end)
    )


def semi_join_active(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Preview the observations removed by deleting the history of a period's active equities."""
    workspace = Workspace(spark, data_dir, target_dir)
    active_ids = extract.active_instruments(workspace.feed, Period(start, end))
    active_ids = ScratchSpace(spark, "ids").store(active_ids)
    if workspace.holds_target():
        return find_observations(workspace.warehouse, active_ids)
    return active_ids.look_up(workspace.observations, ["instrument_id"], "left_semi")


def anti_join_known_keys(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the equities that are not yet in the dimension."""
    workspace = Workspace(spark, data_dir, target_dir)
    return dimension.find_missing_equities(
        workspace.table("equity"), workspace.dimension
    )


def join_dimension_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the master tables into one row per equity and future, before deduplication."""
    return dimension.join_master_tables(Workspace(spark, data_dir))


def distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the current master tables, one row per equity and index code."""
    return dimension.flatten(Workspace(spark, data_dir))


def insert_select_dimension(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the missing equities into the dimension, and return only the appended rows."""
    workspace = Workspace(spark, data_dir, target_dir)
    report = dimension_jobs.load_dimension(workspace, workspace.warehouse)
    return workspace.warehouse.read_back(report.written["added"])
