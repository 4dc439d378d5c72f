"""Tests that runtime filters lose no rows and keep most unmatched rows out of the shuffle."""

import pytest

from tests.support import collect_row_counts, get_plan_metrics
from tickfold.model import Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.joins import BROADCAST_ROWS_SETTING, lookup_join
from tickfold.operators.runtime_filter import FILTER_BYTES_SETTING, RuntimeFilter
from tickfold.operators.scratch import ScratchSpace
from tickfold.operators.sieve import MembershipFilter
from tickfold.plans.deletes import surviving_observations

DAY_KEY_EXPRS = [
    "id % 500 AS instrument_id",
    "date_add(DATE '2020-01-01', int(id DIV 500)) AS trade_date",
]


@pytest.fixture
def scratch(spark, settings):
    settings({BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.adaptive.enabled": False})
    with ScratchSpace(spark, "test") as scratch_space:
        yield scratch_space


@pytest.fixture
def history(spark, scratch):
    return scratch.keep(
        spark.range(0, 100_000, numPartitions=20).selectExpr(
            *DAY_KEY_EXPRS, "id AS volume"
        )
    )


def get_max_shuffle_records(df):
    return max(get_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


@pytest.mark.parametrize("every", [997, 13])
def test_shuffle_size_scales_with_backlog_not_history(scratch, history, every):
    feed = Feed([WideSource("daily", history)])
    loaded_df = history.where(f"volume % {every} != 0")

    backlog_df = extract.Backlog(scratch, feed, loaded_df).rows()["daily"].rows

    assert sorted(row.volume for row in backlog_df.collect()) == list(
        range(0, 100_000, every)
    )
    assert get_max_shuffle_records(backlog_df) < 100_000 / every + 300


def test_files_outside_key_range_are_skipped(scratch, history):
    recent_dates = scratch.store(
        history.where("volume >= 99000").select("trade_date").distinct()
    )

    matched_df = recent_dates.look_up(history, ["trade_date"], "left_semi")

    assert len(matched_df.collect()) == 1000
    assert max(get_plan_metrics(matched_df, "Scan parquet", "numOutputRows")) == 5000


def test_delete_avoids_shuffling_retained_rows(spark, scratch, history):
    ids_to_delete = scratch.store(spark.range(0, 500, 50).toDF("instrument_id"))

    retained_df = surviving_observations(history, ids_to_delete, None)

    assert len(retained_df.collect()) == 98_000
    assert get_max_shuffle_records(retained_df) < 3000


@pytest.mark.parametrize(
    "most_bytes, most_passing", [(1 << 20, 1100), (640, 4000), (64, 20_000)]
)
def test_filter_splits_rows_without_false_negatives_at_any_size(
    spark, settings, most_bytes, most_passing
):
    settings({FILTER_BYTES_SETTING: most_bytes})
    df = spark.range(20_000).selectExpr(
        "nullif(int(id), 40) AS number", "string(id % 7) AS code"
    )
    lookup_df = spark.range(0, 20_000, 20).selectExpr(
        "id AS number", "string(id % 7) AS code"
    )

    runtime_filter = RuntimeFilter(lookup_df, lookup_df.columns, 1000)

    passing = collect_row_counts(runtime_filter.passing(df))
    failing = collect_row_counts(runtime_filter.failing(df))
    assert passing + failing == collect_row_counts(df)
    assert (
        not failing.keys() & collect_row_counts(lookup_df).keys()
        and passing.total() < most_passing
    )


def test_empty_lookup_matches_nothing(spark, settings):
    settings({BROADCAST_ROWS_SETTING: -1})
    df, empty_df = spark.range(5), spark.range(0)

    assert lookup_join(df, empty_df, ["id"], "left_semi").count() == 0
    assert lookup_join(df, empty_df, ["id"], "left_anti").count() == 5


@pytest.mark.parametrize(
    "most_bytes, in_place", [(1 << 20, True), (1280, True), (64, False)]
)
def test_membership_filter_is_exact_despite_false_positives(
    spark, scratch, settings, most_bytes, in_place
):
    settings({FILTER_BYTES_SETTING: most_bytes, BROADCAST_ROWS_SETTING: 900})
    df = spark.range(40_000).selectExpr("nullif(int(id DIV 2), 40) AS number", "id")
    lookup = scratch.store(spark.range(0, 20_000, 20).toDF("number"))

    membership_filter = MembershipFilter(lookup, ["number"], [df])

    assert membership_filter.in_place == in_place
    for result_df, how in (
        (membership_filter.matched(df), "left_semi"),
        (membership_filter.unmatched(df), "left_anti"),
    ):
        assert collect_row_counts(result_df) == collect_row_counts(
            df.join(lookup.frame, "number", how)
        )
        assert (
            any(get_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten"))
            != in_place
        )


@pytest.mark.parametrize("most_bytes", [1 << 20, 1280, 0])
def test_membership_filter_scans_input_once_for_unmatched_rows(
    spark, scratch, settings, most_bytes
):
    settings({FILTER_BYTES_SETTING: most_bytes, BROADCAST_ROWS_SETTING: 900})
    df = spark.range(4000).selectExpr("nullif(int(id DIV 2), 40) AS number")
    lookup = scratch.store(spark.range(1100).where("id % 11 > 0").toDF("number"))

    unmatched_df = MembershipFilter(lookup, ["number"], [df]).unmatched(df)

    assert collect_row_counts(unmatched_df) == collect_row_counts(
        df.join(lookup.frame, "number", "left_anti")
    )
    assert get_plan_metrics(unmatched_df, "Range", "numOutputRows") == [4000]
