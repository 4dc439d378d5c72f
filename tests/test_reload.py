"""Tests for deletes, reloads and the full migration on the hand-written golden dataset."""

import json
from collections import Counter

import pytest

from tests.golden import MISSING_ROWS, PERIOD, STORED_ROWS, jan_date
from tests.support import collect_row_counts
from tickfold.market import DIMENSION, OBSERVATIONS
from tickfold.model import Period
from tickfold.operators import dimension, extract
from tickfold.plans import rebuild, reload
from tickfold.sources.warehouse import Warehouse
from tickfold.workspace import Workspace

OUTSIDE_PERIOD = [STORED_ROWS[0], STORED_ROWS[2]]


@pytest.mark.parametrize(
    "start, end",
    [(None, "2020-01-01"), ("2020-01-01", ""), ("2020-01-02", "2020-01-01")],
)
def test_period_rejects_missing_or_reversed_dates(start, end):
    with pytest.raises(ValueError):
        Period(start, end)


def test_single_day_period_keeps_rows_with_all_null_measures(space):
    period_df = extract.union_sources(
        extract.filter_period_rows(space.feed, Period("2020-01-02", jan_date(2)))
    )

    assert collect_row_counts(period_df.select("source", "id")) == Counter(
        [("instrument_daily", 2), ("instrument_daily", 3), ("equity_daily", 1)]
    )


@pytest.mark.parametrize(
    "scope, left", [("period", OUTSIDE_PERIOD), ("history", STORED_ROWS[2:])]
)
def test_delete_respects_scope_and_is_idempotent(space, scope, left):
    first_report = reload.delete_observations(
        space.feed, space.warehouse, PERIOD, scope
    )
    version = space.warehouse.version
    second_report = reload.delete_observations(
        space.feed, space.warehouse, PERIOD, scope
    )

    assert collect_row_counts(space.observations) == Counter(left)
    assert first_report.counts["observations_deleted"] == len(STORED_ROWS) - len(left)
    assert (
        second_report.counts["observations_deleted"] == 0
        and space.warehouse.version == version
    )


def test_delete_can_remove_all_rows(space):
    reload.delete_observations(
        space.feed, space.warehouse, Period(jan_date(1), jan_date(31))
    )

    assert space.observations.isEmpty()


def test_delete_rejects_unknown_scope(space):
    with pytest.raises(ValueError):
        reload.delete_observations(space.feed, space.warehouse, PERIOD, "everything")


def test_reload_is_idempotent_and_preserves_rows_outside_period(space):
    first_report = reload.reload_period(space.feed, space.warehouse, PERIOD)
    reload.reload_period(space.feed, space.warehouse, PERIOD)

    assert collect_row_counts(space.observations) == Counter(
        OUTSIDE_PERIOD + MISSING_ROWS
    )
    assert first_report.counts["observations_deleted"] == 1
    assert (
        first_report.counts["equity_daily_cells"],
        first_report.counts["instrument_daily_cells"],
    ) == (2, 5)


def test_history_reload_backfills_deleted_dates(space):
    report = reload.reload_period(space.feed, space.warehouse, PERIOD, "history")

    backfilled_rows = [
        (1, 1, jan_date(1), "10.00"),
        (1, 6, jan_date(1), "10.50"),
        (1, 5, jan_date(1), "100"),
    ]
    assert collect_row_counts(space.observations) == Counter(
        STORED_ROWS[2:] + MISSING_ROWS + backfilled_rows
    )
    assert (report.counts["period_cells"], report.counts["incremental_cells"]) == (7, 3)


def test_failed_migration_preserves_data_and_can_be_retried(space, monkeypatch, caplog):
    def raise_disk_full(*args):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(dimension, "flatten", raise_disk_full)
        reload.run_migration(space, space.warehouse, PERIOD)

    log_entry = json.loads(caplog.records[-1].getMessage())
    assert (log_entry["status"], log_entry["error"]) == (
        "failed",
        "OSError: no space left",
    )
    assert log_entry["started_at"] <= log_entry["finished_at"]
    assert (
        collect_row_counts(space.observations) == Counter(STORED_ROWS)
        and space.dimension.count() == 2
    )

    reopened = Warehouse(space.spark, space.warehouse.root)
    report = reload.run_migration(space, reopened, PERIOD)

    assert collect_row_counts(reopened.read(OBSERVATIONS)) == Counter(
        OUTSIDE_PERIOD + MISSING_ROWS
    )
    assert {row.id for row in reopened.read(DIMENSION).collect()} == {1, 2, 3, 4}
    assert (report.counts["dimension_deleted"], report.counts["dimension_added"]) == (
        1,
        5,
    )


def test_interrupted_rebuild_resumes_with_remaining_months(
    spark, awkward_dir, tmp_path
):
    baseline = Workspace(spark, awkward_dir, str(tmp_path / "whole"))
    rebuild.rebuild_by_month(baseline.feed, baseline.warehouse, "run")
    months = sorted(
        row.trade_month
        for row in rebuild.read_rebuild_progress(baseline.warehouse, "run").collect()
    )

    def interrupt_after_second_month(committed_months):
        if committed_months == [months[1]]:
            raise KeyboardInterrupt

    interrupted = Workspace(spark, awkward_dir, str(tmp_path / "stopped"))
    with pytest.raises(KeyboardInterrupt):
        rebuild.rebuild_by_month(
            interrupted.feed,
            interrupted.warehouse,
            "run",
            on_commit=interrupt_after_second_month,
        )
    reopened = Warehouse(spark, interrupted.warehouse.root)
    resumed_months = []
    assert rebuild.read_rebuild_progress(reopened, "run").count() == 2
    rebuild.rebuild_by_month(
        interrupted.feed, reopened, "run", 3, on_commit=resumed_months.extend
    )

    assert resumed_months == months[2:]
    assert collect_row_counts(
        rebuild.read_rebuild_progress(reopened, "run")
    ) == collect_row_counts(rebuild.read_rebuild_progress(baseline.warehouse, "run"))
    assert collect_row_counts(reopened.read(OBSERVATIONS)) == collect_row_counts(
        baseline.observations
    )


def test_rebuild_stores_exactly_the_cells_of_active_equities(space):
    rebuild.rebuild_by_month(space.feed, space.warehouse, "run")

    first_day_rows = [
        (1, 1, jan_date(1), "10.00"),
        (1, 6, jan_date(1), "10.50"),
        (1, 5, jan_date(1), "100"),
    ]
    assert collect_row_counts(space.observations) == Counter(
        first_day_rows + MISSING_ROWS + STORED_ROWS[2:]
    )
    assert collect_row_counts(
        rebuild.read_rebuild_progress(space.warehouse, "run")
    ) == {(jan_date(1), 4, 3, 0, 11): 1}
