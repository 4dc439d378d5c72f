"""Tests for file pruning and completeness in loads driven by the source file ledger."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import date

import pytest

from tests.golden import KEY_SCHEMA, MISSING_ROWS, PERIOD, STORED_ROWS, TABLES, jan_date
from tests.support import collect_row_counts, stages_run, table, write_tables
from tickfold.market import OBSERVATIONS, REGISTRY, QUARANTINE
from tickfold.operators.joins import BROADCAST_ROWS_SETTING
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans import deletes, maintenance
from tickfold.plans.journal import JOURNAL, SourceChangedError, load_new_deliveries
from tickfold.plans.ledger import SOURCE_FILE_DAYS, SOURCE_FILES
from tickfold.plans.loaded_days import LOADED_DAYS
from tickfold.plans.rollback import find_days_loaded_from, roll_back_delivery
from tickfold.queries import loads
from tickfold.sources.files import FileSystem
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.parquet import ParquetFolder
from tickfold.sources.warehouse import Warehouse

JUNE = date(2020, 6, 1)


class DeliveryHarness:
    """Test harness with a landing directory and a warehouse that is reopened on each access."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        self.folder = root / "my data" / "daily.parquet"

    @property
    def warehouse(self):
        return Warehouse(self._spark, str(self._root / "target"))

    def deliver(self, name, *rows, columns=f"{KEY_SCHEMA}, volume bigint", into=""):
        write_tables(self.folder / into, {name: table(columns, rows)})

    def load(self, *instrument_ids, **options):
        sources = ParquetFolder(self._spark, str(self.folder.parent))
        ids_df = self._ids(instrument_ids)
        return load_new_deliveries(
            sources, ids_df, self.warehouse, ["daily"], **options
        ).counts

    def delete(self, instrument_id, period):
        warehouse = self.warehouse
        with ScratchSpace(self._spark, "ids") as scratch, warehouse.transaction(
            "delete"
        ) as txn:
            ids = scratch.store(self._ids([instrument_id]))
            deletes.delete_observations(txn, warehouse, ids, period)

    def values(self):
        return sorted(
            int(row.value) for row in self.warehouse.read(OBSERVATIONS).collect()
        )

    def _ids(self, instrument_ids):
        return create_local_dataframe(
            self._spark, [(n,) for n in instrument_ids], "instrument_id bigint"
        )


@contextmanager
def swapped(path, content=None):
    """Temporarily overwrite a file, keeping its mtime. Defaults to zero bytes of the same length."""
    original_bytes = path.read_bytes()
    stat = path.stat()

    def overwrite(data):
        path.write_bytes(data)
        os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    overwrite(content or bytes(len(original_bytes)))
    yield
    overwrite(original_bytes)


@pytest.fixture
def site(spark, tmp_path):
    return DeliveryHarness(spark, tmp_path)


def test_load_reads_only_files_containing_missing_days(site):
    site.deliver(
        "january", (1, 1, jan_date(2), 10), (2, 1, jan_date(9), 11), (3, 2, None, 12)
    )
    site.deliver(
        "june", (4, 1, JUNE, 20), (5, 2, JUNE, 21), (5, 2, JUNE, 21), (6, 1, None, 22)
    )
    january_path = site.folder / "january.parquet"
    june_path = site.folder / "june.parquet"
    assert site.load(1)["rows_set_aside"] == 1

    with swapped(january_path), swapped(june_path):
        version = site.warehouse.version
        assert not any(site.load(1).values()) and site.warehouse.version == version
        site.deliver(
            "late", (7, 1, jan_date(3), 30), (8, 1, jan_date(2), 31), (6, 1, None, 22)
        )
        assert site.load(1)["rows_set_aside"] == 1
    with swapped(january_path):
        assert site.load(1, 2)["rows_set_aside"] == 1
    site.delete(1, PERIOD)
    with swapped(june_path):
        assert site.load(1, 2)["rows_set_aside"] == 0

    assert site.values() == [10, 11, 20, 21, 21, 30, 31]
    assert site.warehouse.read(QUARANTINE).count() == 3
    assert sorted(site.warehouse.read(JOURNAL).drop("source").collect()) == [
        (1, 1, 1, jan_date(2), 1),
        (1, 1, 1, jan_date(9), 1),
        (1, 1, 1, JUNE, 1),
        (2, 2, 1, jan_date(3), 1),
        (3, 1, 2, JUNE, 2),
        (4, 1, 1, jan_date(2), 1),
        (4, 2, 1, jan_date(2), 1),
        (4, 2, 1, jan_date(3), 1),
    ]


def test_target_compaction_and_source_file_removal_do_not_cause_duplicates(site):
    site.deliver("first", (1, 1, jan_date(2), 1))
    site.deliver("second", (2, 1, jan_date(3), 2))
    site.load(1)
    maintenance.compact_observations(site.warehouse)
    (site.folder / "second.parquet").unlink()
    site.deliver(
        "first", (1, 1, jan_date(2), 1), (2, 1, jan_date(3), 2), (3, 1, jan_date(4), 3)
    )

    assert site.load(1)["new_files"] == 1

    assert site.values() == [1, 2, 3]
    assert collect_row_counts(
        site.warehouse.read(SOURCE_FILES).select("run", "delivery")
    ) == {(2, 2): 1}


def test_deleted_day_is_reloaded_when_equity_is_relisted(site):
    site.deliver("only", (1, 1, jan_date(2), 1))
    site.load(1)
    site.delete(1, PERIOD)

    assert (site.load(9)["cells"], site.load(1, 9)["cells"]) == (0, 1)


def test_failed_multi_scan_load_of_date_partitions_can_be_retried(site, monkeypatch):
    key_schema = "id bigint, instrument_id bigint"
    site.deliver(
        "a",
        (1, 1, 1),
        columns=f"{key_schema}, volume int",
        into="trade_date=2020-01-02",
    )
    site.deliver(
        "b", (2, 1, 2), columns=f"{key_schema}, lot int", into="trade_date=2020-01-02"
    )

    def fail_load_commit(fs, path, text, publish_text=FileSystem.publish_text):
        if "source ledger" in text:
            raise OSError("power cut")
        publish_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "publish_text", fail_load_commit)
        site.load(1, files_per_scan=1)
    assert site.values() == []
    site.load(1, files_per_scan=1)

    assert site.values() == [1, 2]
    assert collect_row_counts(site.warehouse.read(JOURNAL)) == {
        (1, "daily", 1, 1, jan_date(2), 2): 1
    }
    assert collect_row_counts(site.warehouse.read(REGISTRY)) == {
        (1, "lot", "INT"): 1,
        (2, "volume", "INT"): 1,
    }


def test_load_fails_when_file_content_changes_without_metadata_change(site):
    path = site.folder / "only.parquet"
    site.deliver("only", (1, 3, jan_date(2), 1))
    modified_bytes = path.read_bytes()
    site.deliver("only", (1, 2, jan_date(2), 1))
    site.load(1)

    with swapped(path, modified_bytes), pytest.raises(SourceChangedError):
        site.load(1, 2)


def test_load_and_extract_use_ledger_for_persistent_warehouse(spark, tmp_path):
    trading = TABLES["instrument_daily"]
    target_dir = str(tmp_path / "target")
    data_dir = write_tables(
        tmp_path / "data", {n: t for n, t in TABLES.items() if t is not trading}
    )
    write_tables(tmp_path / "data/instrument_daily.parquet", {"early": trading[:3]})
    loads.load_incremental(spark, data_dir, target_dir)
    write_tables(tmp_path / "data/instrument_daily.parquet", {"late": trading[3:]})

    new_rows = loads.extract_new_rows(spark, data_dir, target_dir)
    assert collect_row_counts(new_rows.select("source", "id")) == {
        ("instrument_daily", n): 1 for n in (4, 7)
    }
    assert new_rows.dtypes == loads.extract_new_rows(spark, data_dir).dtypes
    loads.load_incremental(spark, data_dir, target_dir)

    assert collect_row_counts(
        Warehouse(spark, target_dir).read(OBSERVATIONS)
    ) == Counter(STORED_ROWS + MISSING_ROWS)
    assert set(
        collect_row_counts(Warehouse(spark, target_dir).read(JOURNAL).select("run"))
    ) == {(1,), (2,)}


def test_rolled_back_days_are_reloaded_without_faulty_files(site):
    site.deliver("first", (1, 1, jan_date(2), 10), (2, 1, None, 11), (3, 2, JUNE, 12))
    site.load(1)
    site.deliver(
        "faulty",
        (4, 1, jan_date(2), 90),
        (5, 2, JUNE, 91),
        (2, 1, None, 11),
        (6, 1, None, 92),
    )
    site.load(1, 2)
    assert site.values() == [10, 12, 91]

    with swapped(site.folder / "faulty.parquet"):
        counts = roll_back_delivery(site.warehouse, "daily", 2).counts
        assert counts == {
            "days_removed": 1,
            "observations_removed": 2,
            "undated_rows_withdrawn": 2,
        }
        assert site.values() == [10]
        site.deliver("replacement", (5, 2, JUNE, 21))
        site.load(1, 2)

    version = site.warehouse.version
    assert not any(roll_back_delivery(site.warehouse, "daily", 2).counts.values())
    assert (site.values(), site.warehouse.version) == ([10, 12, 21], version)
    assert site.warehouse.read(QUARANTINE).count() == 1
    assert collect_row_counts(
        site.warehouse.read(maintenance.PURGED_OBSERVATIONS).select("value")
    ) == {("12",): 1, ("91",): 1}
    with pytest.raises(LookupError, match="3 deliveries"):
        roll_back_delivery(site.warehouse, "daily", 4)


def test_rollback_skips_days_whose_latest_load_did_not_use_the_delivery(spark):
    entries = [
        (1, "a", 1, 1, JUNE, 5),
        (2, "a", 2, 1, JUNE, 5),
        (1, "b", 1, 2, JUNE, 5),
    ]
    entries += [
        (1, "a", 1, 3, JUNE, 5),
        (2, "a", 1, 3, JUNE, 5),
        (2, "a", 2, 3, JUNE, 5),
    ]

    days = find_days_loaded_from(
        create_local_dataframe(spark, entries, JOURNAL.columns), "a", 1
    )

    assert collect_row_counts(days) == {(3, JUNE): 1}


def deliver_wide_file(harness, name, first_id, value):
    """Write a source file with one day of data for instruments 0 to 199, with 30 measures each."""
    columns = ", ".join([KEY_SCHEMA, *(f"measure_{n} bigint" for n in range(30))])
    rows = [(first_id + n, n, jan_date(2), *[value] * 30) for n in range(200)]
    harness.deliver(name, *rows, columns=columns)


def test_large_rollback_does_not_shuffle_observations(spark, site, settings):
    deliver_wide_file(site, "faulty", 0, 7)
    site.load(*range(200))
    site.deliver("sound", (900, 1, jan_date(3), 8))
    site.load(*range(200))
    settings({BROADCAST_ROWS_SETTING: 100})

    with stages_run(spark) as stages:
        report = roll_back_delivery(site.warehouse, "daily", 1)

    assert site.values() == [8] and report.counts["observations_removed"] == 6000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3000


def test_observations_written_by_another_job_are_scanned_once(spark, site):
    observations = create_local_dataframe(
        spark, [(1, n, jan_date(2), "1") for n in range(5000)], OBSERVATIONS.columns
    )
    with site.warehouse.transaction("other") as txn:
        txn.append(OBSERVATIONS, observations)
    site.deliver("only", (1, 1, jan_date(2), 2), (2, 1, jan_date(3), 3))

    with stages_run(spark) as stages:
        assert site.load(1)["cells"] == 1

    assert 5000 <= sum(stage.inputRecords() for stage in stages) < 2 * 5000
    assert collect_row_counts(site.warehouse.read(LOADED_DAYS)) == {
        (1, jan_date(2)): 1,
        (1, jan_date(3)): 1,
    }


def test_source_file_days_are_written_once_despite_duplicates_and_nulls(spark, site):
    edge_case_rows = [
        (1, 1, jan_date(2), 5),
        (1, 1, jan_date(2), 5),
        (2, None, jan_date(2), 6),
        (3, 1, None, 7),
    ]
    filler_rows = [(10 + n, 10 + n, JUNE, None) for n in range(3000)]
    site.deliver("empty")
    site.deliver("odd", *edge_case_rows, *filler_rows)

    with stages_run(spark) as stages:
        assert site.load(1)["rows_set_aside"] == 1

    assert 3000 <= sum(stage.outputRecords() for stage in stages) < 2 * 3000
    assert site.warehouse.read(SOURCE_FILE_DAYS).count() == 3001
    assert collect_row_counts(site.warehouse.read(JOURNAL)) == {
        (1, "daily", 1, 1, jan_date(2), 2): 1
    }
