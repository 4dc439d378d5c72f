"""Jobs that delete and reload observations, in the warehouse or in a database.

An equity is *active* in a period if any source has a row for it then, even one without values.
The delete and the reload are committed in one transaction, so a failed run loses no data.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from tickfold.concurrency import run_in_parallel
from tickfold.market import daily_feed
from tickfold.model import Feed, Period
from tickfold.operators import extract
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.plans import deletes, dimension
from tickfold.plans.loaded_days import LoadedDays
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import append_cells, register_source_columns, quarantine_rows
from tickfold.sources.tables import Catalog, TargetTransaction, Target


class DeleteScope(StrEnum):
    """How much of an active equity's stored history a delete removes."""

    PERIOD = "period"
    HISTORY = "history"

    def reach(self, period: Period) -> Period | None:
        """Return the date range to delete for the period, or None to delete all dates."""
        return period if self is DeleteScope.PERIOD else None


def delete_observations(
    feed: Feed,
    target: Target,
    period: Period,
    scope: DeleteScope | str = DeleteScope.PERIOD,
) -> RunReport:
    """Delete the active equities' observations, within the period or across all dates."""
    delete_range = DeleteScope(scope).reach(period)
    with reporting("delete_observations") as report, ScratchSpace(
        target.spark, "ids"
    ) as scratch:
        active_ids = scratch.store(extract.active_instruments(feed, period))
        with target.transaction(report.job) as txn:
            deleted_count = deletes.delete_observations(
                txn, target, active_ids, delete_range
            )
        report.add(observations_deleted=deleted_count)
    return report


def reload_period(
    feed: Feed,
    target: Target,
    period: Period,
    scope: DeleteScope | str = DeleteScope.PERIOD,
) -> RunReport:
    """Replace the active equities' observations in the period with the current source data.

    With the ``history`` scope their other dates are deleted too. All missing days of all equities
    are then backfilled, so the active equities do not lose their history.
    """
    scope = DeleteScope(scope)
    backfill_steps = (
        [_load_history, _load_inactive, _quarantine_undated_rows]
        if scope is DeleteScope.HISTORY
        else []
    )
    return _reload(
        "reload_period",
        feed,
        target,
        period,
        scope,
        [_delete, _load_period, *backfill_steps],
    )


def run_migration(
    catalog: Catalog, target: Target, period: Period, feed: Feed | None = None
) -> RunReport:
    """Bring the whole target up to date.

    Registers new columns, refreshes the dimension for the period, reloads the period's
    observations and loads all other missing days. ``feed`` defaults to the catalog's daily feed.
    """

    def refresh_dimension(run: _ReloadContext) -> dict[str, int]:
        return dimension.refresh(run.change, catalog, target, run.active)

    steps = [
        _delete,
        refresh_dimension,
        _load_period,
        _load_other_days,
        _quarantine_undated_rows,
    ]
    feed = daily_feed(catalog) if feed is None else feed
    return _reload("run_migration", feed, target, period, DeleteScope.PERIOD, steps)


@dataclass(frozen=True)
class _ReloadContext:
    """Shared reload state. Steps read the pre-commit target, so they can run in parallel."""

    feed: Feed
    target: Target
    period: Period
    scope: DeleteScope
    ids: dict[str, int]
    active: MaterializedResult
    scratch: ScratchSpace
    change: TargetTransaction

    @property
    def outside_period(self) -> Feed:
        return self.feed.where(~self.period.covers())

    def join_active(self, df: DataFrame, how: str) -> DataFrame:
        return self.active.look_up(df, ["instrument_id"], how)


def _reload(
    job: str,
    feed: Feed,
    target: Target,
    period: Period,
    scope: DeleteScope,
    steps: list[Callable[[_ReloadContext], dict[str, int]]],
) -> RunReport:
    spark = target.spark
    with reporting(job) as report, ScratchSpace(spark, "reload") as scratch:
        registration, active_ids = run_in_parallel(
            spark,
            lambda: register_source_columns(feed, target),
            lambda: scratch.store(extract.active_instruments(feed, period)),
        )
        report.add(attributes_added=len(registration.added))
        with target.transaction(job) as txn:
            run = _ReloadContext(
                feed, target, period, scope, registration.ids, active_ids, scratch, txn
            )
            step_counts = run_in_parallel(
                spark, *[partial(step, run) for step in steps]
            )
        for counts in step_counts:
            report.add(**counts)
    return report


def _delete(run: _ReloadContext) -> dict[str, int]:
    delete_range = run.scope.reach(run.period)
    deleted_count = deletes.delete_observations(
        run.change, run.target, run.active, delete_range
    )
    return {"observations_deleted": deleted_count}


def _load_period(run: _ReloadContext) -> dict[str, int]:
    return _append(
        run, extract.filter_period_rows(run.feed, run.period), "period_cells"
    )


def _load_other_days(run: _ReloadContext) -> dict[str, int]:
    backlog = extract.Backlog(
        run.scratch, run.outside_period, LoadedDays(run.target).rows
    )
    return _append(run, backlog.rows(), "incremental_cells")


def _load_history(run: _ReloadContext) -> dict[str, int]:
    """Backfill the active equities. A history delete leaves no loaded days to check against."""
    active_feed = run.outside_period.transform(
        partial(run.join_active, how="left_semi")
    )
    return _append(run, active_feed, "incremental_cells")


def _load_inactive(run: _ReloadContext) -> dict[str, int]:
    exclude_active = partial(run.join_active, how="left_anti")
    loaded_days = exclude_active(LoadedDays(run.target).rows)
    backlog = extract.Backlog(
        run.scratch, run.outside_period.transform(exclude_active), loaded_days
    )
    return _append(run, backlog.rows(), "incremental_cells")


def _append(run: _ReloadContext, feed: Feed, metric_name: str) -> dict[str, int]:
    write_result = append_cells(run.change, feed, run.ids)
    return {
        metric_name: write_result.rows,
        "cells": write_result.rows,
        **write_result.tallies,
    }


def _quarantine_undated_rows(run: _ReloadContext) -> dict[str, int]:
    undated_rows = extract.find_unloadable_records(run.feed)
    return {"rows_set_aside": quarantine_rows(run.change, run.target, undated_rows)}
