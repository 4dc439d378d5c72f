"""Tests for queries on empty input tables, as in a new deployment."""

import pytest

from tests import golden
from tests.support import collect_row_counts, write_tables
from tickfold.queries import (
    audits,
    layout,
    links,
    loads,
    periods,
    prices,
    repairs,
    streams,
    views,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {name: rows.slice(0, 0) for name, rows in golden.TABLES.items()}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "query",
    [
        loads.load_incremental,
        loads.load_new_deliveries,
        layout.cluster_observations,
        links.discover_table_links,
        links.discover_text_links,
        links.list_dangling_values,
        links.link_records_to_equities,
        repairs.load_and_correct,
        audits.infer_attribute_types,
        streams.stream_match_sources,
        audits.late_arrival_profile,
        views.forward_fill_series,
        prices.predict_equity_sector,
        prices.learn_observation_anomalies,
    ],
)
def test_result_is_empty(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_migration_only_registers_columns(spark, empty_dir):
    assert collect_row_counts(periods.run_migration(spark, empty_dir)) == {
        (6, 0, 0, 0, 0, 0, 0): 1
    }


def test_profile_still_lists_every_column(spark, empty_dir):
    profile = audits.profile_source_columns(spark, empty_dir)

    assert collect_row_counts(profile.drop("source", "name")) == {
        (0, 0, 0, 0, None, None): 8
    }
