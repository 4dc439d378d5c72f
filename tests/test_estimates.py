"""Tests that compare approximate queries and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col, when

from tests.golden import jan_date
from tests.support import collect_row_counts, connect_duckdb
from tickfold.audit import sketches
from tickfold.market import OBSERVATIONS
from tickfold.queries import estimates
from tickfold.queries.common_sql import IS_EQUITY, IS_NUMBER, MONTH, SOURCE_DAYS
from tickfold.sources.frames import create_local_dataframe


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinality_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT attribute_id, trade_month, count(*), count(DISTINCT value),
            count(DISTINCT instrument_id)
        FROM (SELECT *, {MONTH} AS trade_month FROM target_observation)
        GROUP BY attribute_id, ROLLUP (trade_month)""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}

    actual = estimates.approx_attribute_cardinality(spark, data_dir).collect()

    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for row in actual:
        row_count, distinct_values, distinct_instruments = expected[row[:2]]
        assert row.row_count == row_count
        assert row[3:] == pytest.approx(
            (distinct_values, distinct_instruments), rel=0.05, abs=2
        )


def test_empty_string_counts_as_distinct_value(spark):
    df = create_local_dataframe(spark, [(1, 1, jan_date(1), "")], OBSERVATIONS.columns)

    assert {
        row.distinct_values
        for row in sketches.estimate_attribute_cardinality(df).collect()
    } == {1}


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT attribute_id, {MONTH}, list(value)
        FROM target_observation JOIN target_attribute ON attribute_id = id
        WHERE type_name IN ('DECIMAL', 'BIGINT', 'INT') AND {IS_NUMBER} GROUP BY ALL""")
    groups = {row[:2]: sorted(map(float, row[2])) for row in exact.fetchall()}

    actual = estimates.approx_value_quantiles(spark, data_dir).collect()

    assert {row[:2]: row.numbers for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values = groups[row[:2]]
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), row[3:], strict=True
        ):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.005
                <= quantile
                <= upper_rank / len(values) + 0.005
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    instrument = (
        when(row_id % 3 == 0, -1).when(row_id % 99 == 1, -2).when(row_id % 201 == 2, -3)
    )
    df = spark.range(300_000).select(
        instrument.otherwise(row_id).alias("instrument_id")
    )
    exact = dict(
        df.where("instrument_id < 0").groupBy("instrument_id").count().collect()
    )

    actual = sketches.find_heavy_hitters(df).collect()

    assert {(row.instrument_id, row.total_rows) for row in actual} == {
        (-1, 300_000),
        (-2, 300_000),
    }
    assert all(
        abs(row.estimated_rows - exact[row.instrument_id]) <= 1_500 for row in actual
    )


def test_new_day_screen_flags_no_loaded_days_and_nearly_all_new_days(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {SOURCE_DAYS}
        SELECT instrument_id, trade_date, count(value) = 0
        FROM source_days LEFT JOIN target_observation USING (instrument_id, trade_date)
        WHERE {IS_EQUITY} AND trade_date IS NOT NULL GROUP BY ALL""")
    is_new = {row[:2]: row[2] for row in exact.fetchall()}

    actual = estimates.approx_new_day_screen(spark, data_dir).collect()

    confusion_matrix = Counter((is_new[row[:2]], row.surely_new) for row in actual)
    assert len(actual) == len(is_new) and confusion_matrix[False, True] == 0
    assert confusion_matrix[True, True] >= 0.98 * sum(is_new.values())


def test_sample_selects_complete_days_independent_of_row_order_and_other_days(
    spark, data_dir
):
    observations = spark.read.parquet(f"{data_dir}/target_observation.parquet")
    population = collect_row_counts(observations)
    sample = collect_row_counts(estimates.sample_days_for_audit(spark, data_dir))
    all_days, sampled_days = (
        {(row[0], row[2]) for row in rows} for rows in (population, sample)
    )

    assert sample == {
        row: n for row, n in population.items() if (row[0], row[2]) in sampled_days
    }
    for month, day_count in Counter(day.replace(day=1) for _, day in all_days).items():
        sampled_count = sum(day.replace(day=1) == month for _, day in sampled_days)
        assert abs(sampled_count - 0.05 * day_count) <= 1 + sqrt(day_count)
    subset_sample = sketches.sample_days(
        observations.where("year(trade_date) = 2024").repartition(5)
    )
    assert collect_row_counts(subset_sample) == {
        row: n for row, n in sample.items() if row[2].year == 2024
    }
