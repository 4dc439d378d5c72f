"""Compare audits, views and price statistics with hand-computed results. All data is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal as D
from math import log
from statistics import stdev

import pytest

from tests import golden
from tests.golden import KEY_SCHEMA, jan_date
from tests.support import collect_row_counts, table, write_tables
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.model import DAY_KEY
from tickfold.queries import audits, equities, prices, views

FEB = date(2020, 2, 1)


@pytest.fixture
def market(tmp_path):
    """Return a function that writes the golden dataset with optional table overrides."""
    return lambda **overrides: write_tables(tmp_path, golden.TABLES | overrides)


@pytest.fixture
def target(market):
    """Return a function that writes the dataset with custom target attributes and observations."""

    def write_target(attributes, observations):
        registry = [
            (attribute_id, name, "DECIMAL") for attribute_id, name in attributes.items()
        ]
        return market(
            target_attribute=table(REGISTRY.columns, registry),
            target_observation=table(OBSERVATIONS.columns, observations),
        )

    return write_target


def assert_rows_equal(df, *expected_rows):
    assert collect_row_counts(df) == Counter(expected_rows)


def test_reconcile_cells_reports_mismatches_on_loaded_days(spark, golden_dir):
    assert_rows_equal(
        audits.reconcile_cells(spark, golden_dir),
        (1, jan_date(1), "open_price", "10.00", 1, 0),
        (1, jan_date(1), "open_price", "9.99", 0, 1),
        (1, jan_date(1), "close_price", "10.50", 1, 0),
        (1, jan_date(1), "volume", "100", 1, 0),
        (3, jan_date(3), "volume", "42", 0, 1),
    )


def test_control_totals(spark, target):
    observations = [
        *golden.STORED_ROWS,
        (1, 1, jan_date(9), "1,50"),
        (1, 5, FEB, "-2"),
        (1, 77, FEB, "1"),
    ]

    assert_rows_equal(
        audits.reconcile_control_totals(
            spark, target({1: "open_price", 5: "volume"}, observations)
        ),
        (jan_date(1), "open_price", 3, D("25.5"), 3, D("14.99"), 1),
        (jan_date(1), "close_price", 2, D("30.5"), 0, 0, 0),
        (jan_date(1), "volume", 2, 100, 1, 42, 0),
        (jan_date(1), "yield_rate", 1, D("0.05"), 0, 0, 0),
        (FEB, "volume", 0, 0, 1, -2, 0),
    )


def test_detects_renamed_attributes_by_matching_daily_values(spark, target):
    observations = [
        (1, 2, jan_date(1), "10.50"),
        (2, 3, jan_date(3), "20.00"),
        (2, 3, jan_date(3), "20.00"),
    ]
    observations += [(1, 4, jan_date(1), "100"), (1, 4, jan_date(2), "1")]

    assert_rows_equal(
        audits.detect_renamed_attributes(
            spark, target({2: "last", 3: "last", 4: "units"}, observations)
        ),
        ("last", "close_price", 2, 2, True),
        ("units", "volume", 2, 1, False),
    )


def test_schema_drift(spark, market):
    registry = [
        (1, "open_price", "DECIMAL"),
        (2, "gone", "INT"),
        (4, "volume", "BIGINT"),
    ]
    data_dir = market(
        equity_daily=table(f"{KEY_SCHEMA}, close_price int", []),
        target_attribute=table(REGISTRY.columns, [*registry, (5, "volume", "INT")]),
    )

    assert_rows_equal(
        audits.schema_drift_report(spark, data_dir),
        ("open_price", "DECIMAL", None, 1, "DECIMAL", 1, 2, "ok"),
        ("close_price", "DECIMAL", "INT", None, None, 0, 0, "type_conflict"),
        ("status", "VARCHAR", None, None, None, 0, 0, "new"),
        ("gone", None, None, 2, "INT", 1, 0, "retired"),
        ("volume", "BIGINT", None, 5, "INT", 2, 1, "type_changed"),
    )


def test_lateness_is_measured_from_latest_previously_seen_date(spark, golden_dir):
    assert_rows_equal(
        audits.late_arrival_profile(spark, golden_dir),
        ("instrument_daily", 0, 5, 2),
        ("instrument_daily", 3, 2, 0),
        ("equity_daily", 0, 2, 0),
    )


def test_detects_orphaned_foreign_keys(spark, golden_dir):
    assert_rows_equal(
        audits.referential_integrity(spark, golden_dir),
        ("equity.id", 3, 1),
        ("instrument.id", 9, 1),
        ("target_observation.instrument_id", 3, 1),
    )


def test_detects_stale_dimension_field(spark, golden_dir):
    assert_rows_equal(
        equities.dimension_drift(spark, golden_dir), (1, "name", "Old name", "Alfa")
    )


def test_as_of_labels_have_no_lookahead(spark, target):
    observations = [(1, 1, jan_date(day), "x") for day in (1, 2, 2, 9)] + [
        (4, 1, jan_date(9), "x")
    ]

    assert_rows_equal(
        equities.label_days_as_of(spark, target({}, observations)),
        (1, jan_date(1), 1, None, None, None, None),
        (1, jan_date(2), 2, 2, "OLDD3", None, None),
        (1, jan_date(9), 1, 1, "NEWW3", "O'Novo", None),
        (4, jan_date(9), 1, None, None, None, None),
    )


def test_consolidation_fills_nulls_from_other_source(spark, golden_dir):
    merged_df = views.consolidate_daily_sources(spark, golden_dir)

    assert_rows_equal(
        merged_df.select(*DAY_KEY, "sources", "open_price", "close_price", "rating"),
        (1, jan_date(1), "instrument_daily", 10, D("10.5"), None),
        (1, jan_date(2), "both", D("10.5"), 99, "A"),
        (2, jan_date(2), "instrument_daily", None, None, None),
        (2, jan_date(3), "instrument_daily", None, 20, None),
        (3, jan_date(3), "equity_daily", 7, 7, None),
        (4, jan_date(5), "instrument_daily", 5, None, None),
    )


def test_recurring_value_starts_new_interval(spark, target):
    observations = [
        (1, 1, jan_date(1), "A"),
        (1, 2, jan_date(4), "A"),
        (1, 1, jan_date(5), "A"),
        (1, 1, jan_date(5), "B"),
    ]
    observations += [(1, 1, jan_date(7), "A"), (1, 9, jan_date(2), "unregistered")]

    assert_rows_equal(
        views.value_change_intervals(
            spark, target({1: "rating", 2: "rating"}, observations)
        ),
        (1, "rating", jan_date(1), jan_date(4), jan_date(5), "A", 2),
        (1, "rating", jan_date(5), jan_date(5), jan_date(7), "B", 1),
        (1, "rating", jan_date(7), jan_date(7), None, "A", 1),
    )


def test_forward_fill_and_gap_detection_use_shared_calendar(spark, target):
    observations = [(2, 9, jan_date(day), "x") for day in (1, 2, 3, 6, 7, 8, 9)]
    observations += [
        (1, 1, jan_date(2), "A"),
        (1, 1, jan_date(2), "B"),
        (1, 1, jan_date(7), ""),
        (1, 9, jan_date(8), "x"),
    ]
    data_dir = target({1: "rating"}, observations)

    assert_rows_equal(
        views.forward_fill_series(spark, data_dir),
        *[(1, "rating", jan_date(day), jan_date(2), "B") for day in (2, 3, 6)],
        *[(1, "rating", jan_date(day), jan_date(7), "") for day in (7, 8)],
    )
    assert_rows_equal(
        views.series_gaps(spark, data_dir), (1, jan_date(3), jan_date(6), 2)
    )


def test_monthly_bars(spark, target):
    attributes = dict(
        enumerate(["open_price", "high_price", "low_price", "close_price", "volume"])
    )
    daily_bars = {2: ["9", "12", "8", "11", "100"], 3: ["11", "10", "7", "N/D", "-30"]}
    observations = [
        (1, i, jan_date(day), value)
        for day, bar in daily_bars.items()
        for i, value in enumerate(bar)
    ]
    observations += [
        (1, 0, jan_date(2), "10"),
        (1, 4, jan_date(2), "100"),
        (1, 0, jan_date(1), "1,5"),
        (1, 3, FEB, "0"),
    ]

    assert_rows_equal(
        views.monthly_bars(spark, target(attributes, observations)),
        (1, jan_date(1), 10, 12, 7, 11, 70, 2),
        (1, FEB, None, None, None, 0, None, 1),
    )


def test_turnover_rollup_sums_at_every_level(spark, target):
    observations = [
        (1, 1, jan_date(1), "9"),
        (1, 1, jan_date(1), "10"),
        (1, 1, jan_date(2), "5"),
        (8, 1, jan_date(1), "2"),
    ]

    assert_rows_equal(
        views.sector_turnover_rollup(spark, target({1: "turnover"}, observations)),
        (jan_date(1), 0, None, None, None, 17, 2),
        (jan_date(1), 1, "Energy", None, None, 15, 1),
        (jan_date(1), 2, "Energy", "Oil", None, 15, 1),
        (jan_date(1), 3, "Energy", "Oil", "Refining", 15, 1),
        *[(jan_date(1), depth, None, None, None, 2, 1) for depth in (1, 2, 3)],
    )


def test_history_export_paginates_in_order(spark, target):
    observations = [(1, 1, jan_date(2), "a")] * 3 + [
        (1, 9, jan_date(1), ""),
        (1, 1, jan_date(1), "z"),
        (2, 1, FEB, '"'),
    ]

    pages_df = views.export_history_pages(
        spark, target({1: "note"}, observations), page_size=2
    )

    assert sorted(pages_df.collect()) == [
        (1, 1, 3, [(jan_date(1), 1, "note", "z"), (jan_date(1), 9, None, "")]),
        (1, 2, 3, [(jan_date(2), 1, "note", "a")] * 2),
        (1, 3, 3, [(jan_date(2), 1, "note", "a")]),
        (2, 1, 1, [(FEB, 1, "note", '"')]),
    ]


def make_close_price_table(*rows):
    rows_with_ids = [
        (i, instrument, day, D(close))
        for i, (instrument, day, close) in enumerate(rows)
    ]
    return table(f"{KEY_SCHEMA}, close_price decimal(18,2)", rows_with_ids)


def test_split_adjusts_prior_closes_even_without_close_on_split_date(spark, market):
    splits = [
        (1, 1, jan_date(2), 9),
        (2, 1, jan_date(2), 2),
        (3, 1, jan_date(4), 5),
        (4, 1, jan_date(3), 0),
    ]
    data_dir = market(
        instrument_daily=make_close_price_table(
            (1, jan_date(1), 100),
            (1, jan_date(3), 60),
            (1, jan_date(4), 6),
            (1, jan_date(5), 0),
        ),
        equity_daily=table(f"{KEY_SCHEMA}, split_factor decimal(12,6)", splits),
    )

    actual = sorted(prices.split_adjusted_closes(spark, data_dir).collect())

    assert [row[1:3] for row in actual] == [
        (jan_date(1), 100),
        (jan_date(3), 60),
        (jan_date(4), 6),
    ]
    expected = [(10, 10, None), (5, 12, 1.2), (1, 6, 0.5)]
    assert [row[3:] for row in actual] == [pytest.approx(values) for values in expected]


def test_rolling_statistics_require_full_window(spark, market):
    closes = make_close_price_table(
        (1, jan_date(1), 99),
        (1, jan_date(1), 4),
        (1, jan_date(2), 8),
        (1, jan_date(3), 0),
        (1, jan_date(9), 2),
    )

    result_df = prices.rolling_price_statistics(
        spark, market(instrument_daily=closes), days=2
    )

    expected = [(None, None, 1), (6, None, 1), (5, stdev([log(2), log(0.25)]), 0.25)]
    assert [row[3:] for row in sorted(result_df.collect())] == list(
        map(pytest.approx, expected)
    )


def test_top_traded_deduplicates_corrections_and_breaks_ties_by_lowest_id(
    spark, market
):
    rows = [
        (4, jan_date(1), 99),
        (4, jan_date(1), 2),
        (4, jan_date(2), 3),
        (3, jan_date(1), 5),
    ]
    rows = make_close_price_table(*rows, (4, FEB, 1), (9, FEB, 7)).rename_columns(
        {"close_price": "turnover"}
    )

    assert_rows_equal(
        prices.top_traded_equities(spark, market(instrument_daily=rows), places=1),
        (jan_date(1), "Finance", 1, 3, "CCCC3", 5),
        (FEB, "Finance", 1, 4, "DDDD3", 1),
    )


def test_futures_basis_uses_last_underlying_close(spark, market):
    underlying = [(2, jan_date(2), 20), (2, jan_date(4), 0), (2, jan_date(9), 50)]
    closes = make_close_price_table(
        *underlying,
        (101, jan_date(1), 19),
        (101, jan_date(2), 21),
        (102, jan_date(5), 18),
    )

    assert_rows_equal(
        prices.futures_basis(spark, market(instrument_daily=closes)),
        (101, jan_date(1), 2, 19, None, None, None),
        (101, jan_date(2), 2, 21, jan_date(2), 20, 1),
        (102, jan_date(5), 2, 18, jan_date(2), 20, -2),
    )
