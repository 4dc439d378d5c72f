"""Tests for the equity dimension, its version history and entity resolution of relisted companies."""

from collections import Counter
from random import Random

import pytest

from tests.golden import PERIOD
from tests.support import assert_matches_sql, collect_row_counts
from tickfold.analytics.identity import find_identity_groups
from tickfold.market import DIMENSION, QUARANTINE
from tickfold.operators.components import connected_components
from tickfold.operators.versions import build_version_history
from tickfold.plans import dimension
from tickfold.queries.equities_sql import DESCRIPTION_VERSIONS
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.parquet import ParquetFolder


def test_load_adds_one_row_per_index_code_and_preserves_existing_equities(space):
    report = dimension.load_dimension(space, space.warehouse)

    assert collect_row_counts(
        space.dimension.select("id", "isin", "name", "b3_code")
    ) == Counter(
        [
            (1, "BR1", "Old name", None),
            (2, "BR2", "D'Beta", "IDX7"),
            (2, "BR2", "D'Beta", "IDX8"),
            (2, "BR2", "D'Beta", None),
            (3, None, None, None),
            (4, "BR4", "Delta", None),
        ]
    )
    assert report.counts["dimension_added"] == 4
    assert (
        dimension.load_dimension(space, space.warehouse).counts["dimension_added"] == 0
    )


def test_load_rejects_dimension_with_null_id(space):
    with space.warehouse.transaction("spoil") as txn:
        txn.append(
            DIMENSION,
            create_local_dataframe(space.spark, [[None] * 10], DIMENSION.columns),
        )

    with pytest.raises(ValueError, match="without an id"):
        dimension.load_dimension(space, space.warehouse)


def test_delete_preserves_inactive_equities(space):
    first = dimension.delete_active_equities(space.feed, space.warehouse, PERIOD)
    second = dimension.delete_active_equities(space.feed, space.warehouse, PERIOD)

    assert collect_row_counts(space.dimension.select("id")) == {(4,): 1}
    assert (first.counts["dimension_deleted"], second.counts["dimension_deleted"]) == (
        1,
        0,
    )


def test_refresh_reloads_active_equities_with_current_values(space):
    dimension.refresh_period(space, space.warehouse, PERIOD)
    after_first_refresh = collect_row_counts(space.dimension)
    dimension.refresh_period(space, space.warehouse, PERIOD)

    names = {(row[0], row[3]) for row in after_first_refresh}
    assert names == {(1, "Alfa"), (2, "D'Beta"), (3, None), (4, "Delta")}
    assert collect_row_counts(space.dimension) == after_first_refresh


def test_append_resolves_columns_by_name_and_preserves_nulls(space):
    records = space.table("equity_record")
    report = dimension.append_records(
        records.select(records.columns[::-1]), space.warehouse
    )

    assert collect_row_counts(
        space.dimension.where("id = 1").select("ticker", "name")
    ) == Counter([("AAAA3", "Old name"), ("NEWW3", "O'Novo"), ("OLDD3", None)])
    assert dict(report.counts) == {"dimension_added": 2, "rows_set_aside": 1}
    assert "Nobody" in space.warehouse.read(QUARANTINE).first().record


def test_append_rejects_records_with_missing_column(space):
    with pytest.raises(ValueError, match="lack the columns isin"):
        dimension.append_records(
            space.table("equity_record").drop("isin"), space.warehouse
        )


def test_upsert_keeps_latest_record_and_is_idempotent(space):
    for _ in range(2):
        dimension.upsert_records(space.table("equity_record"), space.warehouse)

    assert collect_row_counts(
        space.dimension.select("id", "ticker", "sector")
    ) == Counter([(1, "NEWW3", None), (4, "DDDD3", "Finance")])
    assert space.warehouse.read(QUARANTINE).count() == 1


@pytest.mark.parametrize("slices", [7, 60])
def test_version_history_is_independent_of_slice_boundaries(spark, awkward_dir, slices):
    records = ParquetFolder(spark, awkward_dir).table("equity_record")

    assert_matches_sql(
        build_version_history(records, slices), DESCRIPTION_VERSIONS, awkward_dir
    )


def test_connected_components_match_reference_implementation(spark):
    rng = Random(5)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(501, 600)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)]
    expected: list[set] = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [group for group in expected if group not in overlapping]
        expected.append(set(edge).union(*overlapping))

    actual: dict[int, list] = {}
    components = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    for node, component in components.collect():
        actual.setdefault(component, []).append(node)

    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(g) for g in expected if len(g) > 1
    )


def test_identifiers_match_only_within_same_column_and_between_equities(spark):
    equities = [
        (1, "ab ", None),
        (2, " AB", "v"),
        (3, "", "V"),
        (4, "", "AB"),
        (5, "é", None),
    ]
    equities.append((6, "É", " "))
    instruments = [(4, "x"), (9, "x"), (5, None)]

    groups = find_identity_groups(
        create_local_dataframe(
            spark, equities, "id long, ticker string, bloomberg_code string"
        ),
        create_local_dataframe(spark, instruments, "id long, isin string"),
    )

    singletons = [(equity_id, equity_id, 1) for equity_id in (4, 5, 6)]
    assert collect_row_counts(groups) == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *singletons]
    )
