"""Tests for append-only loads, using the hand-written golden dataset."""

from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf
from tests.golden import MISSING_ROWS, MISSING_TRADING, STORED_ROWS, jan_date
from tests.support import collect_row_counts, table
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.model import Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.registry import assign_ids
from tickfold.operators.reshape import to_observations
from tickfold.queries import loads
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.warehouse import Warehouse

KEY_SCHEMA = "instrument_id bigint, trade_date date"


def make_feed(spark, rows, measure_schema):
    return Feed(
        [
            WideSource(
                "wide",
                create_local_dataframe(spark, rows, f"{KEY_SCHEMA}, {measure_schema}"),
            )
        ]
    )


def test_days_before_lookback_window_are_deferred_to_full_load(
    spark, golden_dir, tmp_path
):
    recent = loads.load_incremental(
        spark, golden_dir, str(tmp_path), since="2020-01-03"
    )
    older = loads.load_incremental(spark, golden_dir, str(tmp_path))

    assert collect_row_counts(recent) == Counter(MISSING_TRADING[3:])
    assert collect_row_counts(recent) + collect_row_counts(older) == Counter(
        MISSING_ROWS
    )


def test_retried_task_counts_and_writes_rows_exactly_once(spark, warehouse):
    @udf("string")
    def fail_on_first_attempt(row_id):
        if row_id == 2_500 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(row_id)

    df = spark.range(0, 3_000, numPartitions=1).select(
        col("id").alias("instrument_id"),
        lit(jan_date(1)).alias("trade_date"),
        fail_on_first_attempt("id").alias("measure"),
    )

    with warehouse.transaction("test") as txn:
        observations = to_observations(Feed([WideSource("wide", df)]), {"measure": 1})
        write_result = txn.append(OBSERVATIONS, observations)

    assert write_result.rows == warehouse.read(OBSERVATIONS).count() == 3_000


@pytest.mark.parametrize(
    "kind", ["array<int>", "binary", "map<int, int>", "struct<a: int>"]
)
def test_rejects_nested_and_binary_measures(spark, kind):
    with pytest.raises(ValueError, match="nested or binary"):
        make_feed(spark, [], f"odd {kind}")


@pytest.mark.parametrize(
    "keys", ["trade_date date", "instrument_id bigint, trade_date string"]
)
def test_rejects_missing_or_mistyped_key_columns(spark, keys):
    with pytest.raises(ValueError, match="needs"):
        WideSource("wide", create_local_dataframe(spark, [], keys))


def test_value_without_attribute_id_raises_instead_of_being_dropped(spark):
    feed = make_feed(
        spark,
        [(1, jan_date(1), 1, None), (1, jan_date(2), 1, 2)],
        "known int, stray int",
    )

    assert to_observations(feed.where(col("stray").isNull()), {"known": 1}).count() == 1
    with pytest.raises(Exception, match="wide.stray has a value but no attribute id"):
        to_observations(feed, {"known": 1}).collect()


def test_assign_ids_is_case_sensitive_and_uses_highest_id_for_duplicate_names(spark):
    registry_rows = [(2, "a", "CHAR"), (4, "a", "VARCHAR"), (9, "B", "INT")]
    registry = create_local_dataframe(spark, registry_rows, REGISTRY.columns)

    registration = assign_ids(registry, make_feed(spark, [], "b int, a string, Z date"))

    assert registration.ids == {"a": 4, "Z": 10, "b": 11}
    assert registration.added == [(10, "Z", "DATE"), (11, "b", "INT")]


@pytest.mark.parametrize("row", [(None, "a", "INT"), (1, None, "INT")])
def test_rejects_null_registry_keys(spark, row):
    with pytest.raises(ValueError, match="without an id or a name"):
        assign_ids(
            create_local_dataframe(spark, [row], REGISTRY.columns),
            make_feed(spark, [], "b int"),
        )


def test_simulated_interruption_leaves_pending_days_in_single_month_backlog(
    spark, golden_dir, tmp_path
):
    result = loads.resume_stopped_load(spark, golden_dir, str(tmp_path))

    latest_version = Warehouse(spark, str(tmp_path)).version
    before_resume = collect_row_counts(
        Warehouse(spark, str(tmp_path), latest_version - 1).read(OBSERVATIONS)
    )
    first_batch = before_resume - Counter(STORED_ROWS)
    second_batch = collect_row_counts(result) - before_resume
    assert (
        first_batch
        and second_batch
        and first_batch + second_batch == Counter(MISSING_ROWS)
    )
    assert not {row[::2] for row in first_batch} & {row[::2] for row in second_batch}


def test_union_renames_input_column_that_collides_with_source_column(spark):
    feed = make_feed(
        spark, [(1, jan_date(1), "a", "b")], "Source string, source_ string"
    )

    df = extract.union_sources(feed)

    assert collect_row_counts(df.select("source", "source__", "source_")) == {
        ("wide", "a", "b"): 1
    }
