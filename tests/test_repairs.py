"""Tests for jobs that repair previously loaded data or publish derived tables."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.golden import KEY_SCHEMA, STORED_ROWS, jan_date
from tests.support import collect_row_counts
from tickfold.audit.quality import get_known_instruments
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.model import Feed, Period, WideSource
from tickfold.operators import repair
from tickfold.plans import maintenance, publish
from tickfold.queries import equities, periods, repairs
from tickfold.sources.files import FileSystem
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace

REPAIRS = {
    "backfill": lambda space: maintenance.backfill_missing_cells(
        space.feed, space.warehouse
    ),
    "corrections": lambda space: maintenance.merge_corrections(
        space.feed, space.warehouse
    ),
    "aliases": lambda space: maintenance.merge_attribute_aliases(space.warehouse),
    "purge": lambda space: maintenance.purge_withdrawn_days(
        space.feed, space.warehouse
    ),
    "respell": lambda space: maintenance.normalize_value_formats(
        space.feed, space.warehouse
    ),
    "compact": lambda space: maintenance.compact_observations(space.warehouse),
}


@pytest.fixture
def awkward(spark, awkward_dir, tmp_path):
    return Workspace(spark, awkward_dir, str(tmp_path / "target"))


@pytest.mark.parametrize("repair", REPAIRS)
def test_repair_is_idempotent(awkward, repair):
    version_before = awkward.warehouse.version
    REPAIRS[repair](awkward)
    version_after = awkward.warehouse.version
    REPAIRS[repair](awkward)

    assert version_before < version_after == awkward.warehouse.version


def test_backfill_adds_missing_cells_without_changing_existing_values(space):
    maintenance.backfill_missing_cells(space.feed, space.warehouse)

    backfilled_rows = [(1, 6, jan_date(1), "10.50"), (1, 5, jan_date(1), "100")]
    assert collect_row_counts(space.observations) == Counter(
        STORED_ROWS + backfilled_rows
    )


def test_corrections_can_be_limited_to_a_period(space):
    report = maintenance.merge_corrections(
        space.feed, space.warehouse, Period(jan_date(1), jan_date(1))
    )

    corrected_rows = [
        (1, 1, jan_date(1), "10.00"),
        (1, 6, jan_date(1), "10.50"),
        (1, 5, jan_date(1), "100"),
    ]
    assert collect_row_counts(space.observations) == Counter(
        STORED_ROWS[1:] + corrected_rows
    )
    assert (report.counts["cells_updated"], report.counts["cells_inserted"]) == (1, 2)


def test_alias_ids_stay_registered_until_unreferenced(awkward, monkeypatch):
    original_publish_text = FileSystem.publish_text
    last_commit_file = f"{awkward.warehouse.version + 2}.json"

    def fail_on_last_commit(fs, path, text):
        if path.endswith(last_commit_file):
            raise OSError("connection lost")
        original_publish_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "publish_text", fail_on_last_commit)
        maintenance.merge_attribute_aliases(awkward.warehouse)
    alias_to_canonical = {-2: 9, 3: 5, 4: 6, 7: 8, 12: 13}
    assert (
        not {row.attribute_id for row in awkward.observations.collect()}
        & alias_to_canonical.keys()
    )
    assert {row.id for row in awkward.registry.collect()} >= alias_to_canonical.keys()

    maintenance.merge_attribute_aliases(awkward.warehouse)

    assert (
        not {row.id for row in awkward.warehouse.read(REGISTRY).collect()}
        & alias_to_canonical.keys()
    )
    assert collect_row_counts(
        awkward.warehouse.read(maintenance.ATTRIBUTE_ALIASES)
    ) == Counter(alias_to_canonical.items())


def test_purged_and_retained_rows_add_up_to_the_input(awkward):
    input_counts = collect_row_counts(awkward.observations)

    maintenance.purge_withdrawn_days(awkward.feed, awkward.warehouse)

    purged_counts = collect_row_counts(
        awkward.warehouse.read(maintenance.PURGED_OBSERVATIONS).drop("reason")
    )
    assert (
        purged_counts
        and purged_counts + collect_row_counts(awkward.observations) == input_counts
    )


def test_compaction_enables_partition_pruning_and_skips_compacted_months(awkward):
    warehouse = awkward.warehouse
    february = date(2024, 2, 1)
    maintenance.compact_observations(warehouse)
    compacted_parts = warehouse.parts(OBSERVATIONS)
    february_df = warehouse.read(OBSERVATIONS, [february])
    assert february_df.inputFiles() and all(
        "=2024-02-01/" in path for path in february_df.inputFiles()
    )

    with warehouse.transaction("repeat a batch") as txn:
        txn.append(OBSERVATIONS, february_df)
    report = maintenance.compact_observations(warehouse)

    assert report.counts["duplicates_removed"] == february_df.count()
    assert [
        p.partition for p in warehouse.parts(OBSERVATIONS) if p not in compacted_parts
    ] == [str(february)]


def test_compacted_files_are_sorted_by_attribute(awkward):
    maintenance.compact_observations(awkward.warehouse)

    for path in awkward.observations.inputFiles():
        ids = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read()["attribute_id"]
            .to_pylist()
        )
        assert ids == sorted(ids)


def test_accepted_and_quarantined_rows_add_up_to_the_input(awkward):
    report = publish.validate_sources(
        awkward.feed, get_known_instruments(awkward), awkward.warehouse
    )

    for source in awkward.feed:
        table = publish.get_validated_table(source.name)
        columns = source.rows.columns
        accepted = collect_row_counts(
            awkward.warehouse.read(table, [publish.ACCEPTED]).select(columns)
        )
        quarantined = collect_row_counts(
            awkward.warehouse.read(table, [publish.QUARANTINED]).select(columns)
        )
        assert accepted + quarantined == collect_row_counts(source.rows)
        assert report.counts[f"{source.name}_quarantined"] == quarantined.total() > 0


def test_unparseable_and_unregistered_observations_are_quarantined(awkward):
    publish.type_observations(awkward.warehouse)

    quarantined_df = awkward.warehouse.read(
        publish.TYPED_OBSERVATIONS, [publish.QUARANTINED]
    )
    assert set(collect_row_counts(quarantined_df.select("state"))) == {
        ("unreadable",),
        ("unregistered",),
    }


@pytest.mark.parametrize(
    "job",
    [
        periods.delete_observation_history,
        periods.delete_observations,
        periods.reload_period,
        periods.reload_with_history_delete,
        periods.run_migration,
        equities.delete_dimension_rows,
        equities.refresh_dimension_period,
        repairs.merge_corrections_period,
    ],
)
@pytest.mark.parametrize("dates", [{}, {"start": "2020-01-01"}, {"end": "2030-01-01"}])
def test_missing_start_or_end_date_fails_before_writing(
    spark, golden_dir, tmp_path, job, dates
):
    with pytest.raises(ValueError, match="both start and end"):
        job(spark, golden_dir, str(tmp_path), **dates)

    assert not list(tmp_path.iterdir())


def test_legacy_formats_are_normalized_only_when_value_fits_type(spark, warehouse):
    # Synthetic test values, either in legacy formats or deliberately corrupted.
    normalized = {
        "price": {"012,5": "12.50", "5E-1": "0.50", "-0": "0.00", "1,230": "1.23"},
        "lot": {"7,0": "7", "10E-1": "1", "-2147483648,00": "-2147483648"},
        "paid": {"0E-8": "0.00000000"},
        "day": {"31/01/2024": "2024-01-31", "01/01/0001": "0001-01-01"},
        "flag": {"True": "true", "FALSE": "false"},
    }
    unchanged = {
        "price": ["1,234", "12345678", " 1", "N/D", "", "1\n", "1E-9"],
        "lot": ["7,5", "02147483648"],
        "paid": ["1E-9"],
        "day": ["30/02/2024", "1/1/2024", "01/01/0000", "2024-01-31"],
        "flag": ["yes", "True "],
        "word": ["012,5"],
        "retired": ["012,5"],
    }
    attribute_ids = {name: attribute_id for attribute_id, name in enumerate(unchanged)}
    cases = [
        (attribute_ids[name], *pair)
        for name, pairs in normalized.items()
        for pair in pairs.items()
    ]
    cases += [
        (attribute_ids[name], value, value)
        for name, values in unchanged.items()
        for value in values
    ]
    cases += [(99, "1,5", "1,5"), cases[0]]
    measure_schema = (
        "price decimal(9,2), lot int, paid decimal(18,8), day date, flag boolean"
    )
    first_df = create_local_dataframe(
        spark, [], f"{KEY_SCHEMA}, lot bigint, word string"
    )
    last_df = create_local_dataframe(spark, [], f"{KEY_SCHEMA}, {measure_schema}")
    with warehouse.transaction("take over") as txn:
        registry_rows = [
            (attribute_id, name, "VARCHAR")
            for name, attribute_id in attribute_ids.items()
        ]
        txn.append(
            REGISTRY, create_local_dataframe(spark, registry_rows, REGISTRY.columns)
        )
        stored_rows = [
            (1, attribute_id, jan_date(1), old) for attribute_id, old, _ in cases
        ]
        txn.append(
            OBSERVATIONS,
            create_local_dataframe(spark, stored_rows, OBSERVATIONS.columns),
        )

    feed = Feed([WideSource("first", first_df), WideSource("last", last_df)])
    report = maintenance.normalize_value_formats(feed, warehouse)

    expected_changes = Counter(case for case in cases if case[1] != case[2])
    assert collect_row_counts(warehouse.read(OBSERVATIONS)) == Counter(
        (1, n, jan_date(1), new) for n, _, new in cases
    )
    audit_df = warehouse.read(maintenance.NORMALIZED_OBSERVATIONS).select(
        "attribute_id", "old_value", "value"
    )
    assert (
        collect_row_counts(audit_df) == expected_changes
        and report.counts["values_rewritten"] == expected_changes.total()
    )
