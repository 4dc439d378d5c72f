"""Tests for cell reconciliation: edge cases and where aggregation runs in the physical plan."""

import pytest

from tests.golden import KEY_SCHEMA, jan_date
from tests.support import collect_row_counts, get_plan_metrics
from tickfold.audit.reconcile import cell_differences, value_differences
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.model import Feed, WideSource
from tickfold.sources.frames import create_local_dataframe


def run_reconciliation(spark, job, source_rows, target_rows):
    source = WideSource(
        "daily",
        create_local_dataframe(
            spark, source_rows, f"{KEY_SCHEMA}, volume int, note string"
        ),
    )
    registry_df = create_local_dataframe(
        spark, [(1, "volume", "INT"), (2, "note", "VARCHAR")], REGISTRY.columns
    )
    return job(
        Feed([source]),
        registry_df,
        create_local_dataframe(spark, target_rows, OBSERVATIONS.columns),
    )


@pytest.mark.parametrize("job", [cell_differences, value_differences])
def test_cells_are_aggregated_only_after_shuffle(spark, settings, job):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5})
    source_rows = [(n, 1, jan_date(2), n, None) for n in range(100)]

    diff_df = run_reconciliation(
        spark, job, source_rows, [(1, 1, jan_date(2), str(n)) for n in range(99)]
    )

    assert collect_row_counts(diff_df) == {(1, jan_date(2), "volume", "99", 1, 0): 1}
    last_stage = (
        diff_df._jdf.queryExecution().executedPlan().toString().partition("Exchange")[0]
    )
    assert last_stage.count("HashAggregate") == 2
    assert get_plan_metrics(diff_df, "Exchange", "numPartitions")[0] == 10


def test_counts_duplicates_nulls_and_empty_strings(spark):
    source_rows = [
        (1, 1, jan_date(2), 7, ""),
        (1, 1, jan_date(2), 7, ""),
        (2, 1, jan_date(3), 8, None),
    ]
    source_rows += [(3, None, jan_date(2), 9, None), (4, 1, None, 9, None)]
    target_rows = [
        (1, 1, jan_date(2), "7"),
        (1, 1, jan_date(2), "07,0"),
        (1, 2, jan_date(2), ""),
        (1, 9, jan_date(2), "x"),
    ]
    target_rows += [
        (1, 1, jan_date(2), None),
        (None, 1, jan_date(2), "9"),
        (None, 1, jan_date(2), "9.0"),
    ]

    assert collect_row_counts(
        run_reconciliation(spark, value_differences, source_rows, target_rows)
    ) == {
        (1, jan_date(2), "note", "", 2, 1): 1,
        (1, jan_date(2), "volume", None, 0, 1): 1,
        (None, jan_date(2), "volume", "9", 0, 2): 1,
    }
    assert not collect_row_counts(
        run_reconciliation(spark, value_differences, source_rows, [])
    )
