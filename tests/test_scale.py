"""Scalability tests for scan pruning, broadcast thresholds and salting of skewed keys."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tests.golden import PERIOD
from tests.support import collect_row_counts
from tickfold.operators import extract
from tickfold.operators.joins import BROADCAST_ROWS_SETTING, lookup_join
from tickfold.operators.registry import with_names
from tickfold.operators.reshape import to_observations
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans import reload
from tickfold.plans.steps import register_source_columns
from tickfold.sources.warehouse import Transaction


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and a sixth are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id).cast("int")
    return spark.range(0, 60_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 60_000, 2).select(col("id").alias("key"), -col("id"))


def test_small_backlog_loads_without_shuffle_or_python_udfs(space, plan_of):
    with ScratchSpace(space.spark, "test") as scratch:
        backlog_feed = extract.Backlog(scratch, space.feed, space.observations).rows()
        plan = plan_of(
            to_observations(
                backlog_feed, register_source_columns(space.feed, space.warehouse).ids
            )
        )

    assert plan.count("Expand") == plan.count("BroadcastHashJoin") == 2
    assert (
        plan.count("GreaterThanOrEqual(trade_date,2020-01-01)")
        == plan.count("FileScan")
        == 4
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_backlog_reads_only_target_key_columns_and_shuffles_once(space, plan_of):
    plan = plan_of(extract.pending_days(space.feed, space.observations))

    assert "ReadSchema: struct<instrument_id:bigint,trade_date:date>" in plan
    assert re.findall(r"Exchange hashpartitioning.*\n.*?(\w+)\(", plan) == [
        "HashAggregate"
    ]


def test_delete_with_few_keys_uses_broadcast_join_without_shuffle(
    space, plan_of, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        Transaction, "replace", lambda _, table, df, months: written_dfs.append(df)
    )

    reload.delete_observations(space.feed, space.warehouse, PERIOD, "history")

    (plan,) = map(plan_of, written_dfs)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_period_and_attribute_filters_are_pushed_down(space, plan_of):
    period_plan = plan_of(
        extract.filter_period_rows(space.feed, PERIOD)["equity_daily"].rows
    )
    volume_plan = plan_of(with_names(space.observations, space.registry, ["volume"]))

    assert "LessThanOrEqual(trade_date,2020-01-03)" in period_plan
    assert "EqualTo(attribute_id,5)" in volume_plan


@pytest.mark.parametrize(
    "limit, join", [(30_000, "BroadcastHashJoin"), (29_999, "SortMergeJoin")]
)
def test_lookup_is_broadcast_up_to_the_limit(
    skewed, even_keys, plan_of, settings, limit, join
):
    settings({BROADCAST_ROWS_SETTING: limit})

    plan = plan_of(lookup_join(skewed, even_keys, ["key"], "left_semi"))

    assert re.findall(r"(\w+Join) .*\[key#.*LeftSemi", plan) == [join]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(skewed, even_keys, settings, how):
    settings({BROADCAST_ROWS_SETTING: 0})

    salted_df = lookup_join(skewed, even_keys, ["key"], how)

    assert collect_row_counts(salted_df) == collect_row_counts(
        skewed.join(even_keys, "key", how)
    )


def test_salting_spreads_duplicate_rows_across_partitions(skewed, even_keys, settings):
    settings({BROADCAST_ROWS_SETTING: 0, "spark.sql.adaptive.enabled": False})
    settings({"spark.sql.shuffle.partitions": 32})

    joined_df = lookup_join(skewed, even_keys, ["key"], "left")

    partition_sizes = collect_row_counts(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.1 * partition_sizes.total()


def test_with_names_joins_large_registry(spark, space):
    registry_df = spark.range(5_000).select("id", concat(lit("n"), "id").alias("name"))

    assert collect_row_counts(
        with_names(space.observations, registry_df).select("name")
    ) == {("n1",): 2, ("n5",): 1}
