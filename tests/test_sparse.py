"""Tests for the bitmap-based unpivot of very wide tables with mostly null measures."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.golden import KEY_SCHEMA, jan_date
from tests.support import collect_row_counts, get_plan_metrics, table, write_tables
from tickfold.model import WideSource
from tickfold.operators.reshape import to_cells, to_observations

# (data type, value that could be mistaken for null, expected string representation)
TYPE_CASES = [("int", 0, "0"), ("string", "", ""), ("boolean", False, "false")]
TYPE_CASES += [
    ("decimal(9,2)", Decimal(0), "0.00"),
    ("date", jan_date(1), "2020-01-01"),
]


def make_wide_source(spark, data_dir, num_measures):
    """Return a source (one all-null row, one full row, many sparse rows) and its expected cells."""
    rng = random.Random(1)
    column_cases = [TYPE_CASES[n % len(TYPE_CASES)] for n in range(num_measures)]
    populated_by_row = [
        set(),
        set(range(num_measures)),
        *({*rng.sample(range(num_measures), 5)} for _ in range(200)),
    ]
    rows = [
        (
            key,
            key,
            jan_date(2),
            *(
                case[1] if n in populated else None
                for n, case in enumerate(column_cases)
            ),
        )
        for key, populated in enumerate(populated_by_row)
    ]
    measure_schema = ", ".join(
        f'"m.{n:04}" {case[0]}' for n, case in enumerate(column_cases)
    )
    write_tables(data_dir, {"wide": table(f"{KEY_SCHEMA}, {measure_schema}", rows)})
    expected_cells = [
        (key, n, column_cases[n][2])
        for key, populated in enumerate(populated_by_row)
        for n in populated
    ]
    return (
        WideSource("wide", spark.read.parquet(str(data_dir / "wide.parquet"))),
        expected_cells,
    )


def test_wide_unpivot_generates_only_non_null_cells(spark, tmp_path):
    source, expected_cells = make_wide_source(spark, tmp_path, 2000)

    cells_df = to_cells(source)

    assert collect_row_counts(cells_df) == Counter(
        (key, jan_date(2), f"m.{n:04}", text) for key, n, text in expected_cells
    )
    assert get_plan_metrics(cells_df, "Generate", "numOutputRows") == [
        len(expected_cells)
    ]
    assert not get_plan_metrics(cells_df, "Expand", "numOutputRows")


def test_source_without_measures_has_no_cells(spark):
    keys_df = spark.range(3).selectExpr(
        "id AS instrument_id", "current_date() AS trade_date"
    )

    assert to_cells(WideSource("bare", keys_df), sparse=True).isEmpty()
