"""Tests for ledger-based incremental corrections: file pruning and parity with a full merge."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.golden import KEY_SCHEMA, PERIOD, jan_date
from tests.support import collect_row_counts, stages_run
from tests.test_ledger import JUNE, DeliveryHarness, deliver_wide_file, swapped
from tickfold.market import OBSERVATIONS, read_delivered_feed
from tickfold.operators.joins import BROADCAST_ROWS_SETTING
from tickfold.operators.reshape import union_preserving_format
from tickfold.plans import corrections
from tickfold.plans.maintenance import merge_corrections
from tickfold.plans.rollback import roll_back_delivery
from tickfold.sources.parquet import ParquetFolder


class CorrectionsHarness(DeliveryHarness):
    def correct(self, *instrument_ids, **options):
        ids_df = self._ids(instrument_ids)
        job = corrections.load_and_correct
        return job(self._sources, ids_df, self.warehouse, ["daily"], **options).counts

    def merge_everything(self, *instrument_ids):
        self.load(*instrument_ids)
        feed = read_delivered_feed(self._sources, self._ids(instrument_ids), ["daily"])
        merge_corrections(union_preserving_format(feed), self.warehouse)

    @property
    def _sources(self):
        return ParquetFolder(self._spark, str(self.folder.parent))


@pytest.fixture
def site(spark, tmp_path):
    return CorrectionsHarness(spark, tmp_path)


def test_late_correction_reads_only_files_for_affected_days(site):
    site.deliver("january", (1, 1, jan_date(2), 10), (8, 1, jan_date(3), 11))
    site.deliver("june", (3, 1, JUNE, 20), (4, 1, JUNE, 21))
    site.correct(1)
    assert site.values() == [10, 11, 21]

    with swapped(site.folder / "june.parquet"):
        site.deliver("late", (5, 1, jan_date(2), 30), (6, 1, jan_date(3), 31))
        counts = site.correct(1)
        assert (counts["days_compared"], counts["cells_updated"]) == (2, 1)
        with swapped(site.folder / "january.parquet"), swapped(
            site.folder / "late.parquet"
        ):
            assert not any(site.correct(1).values())

    assert site.values() == [11, 21, 30]


def test_stale_correction_is_ignored_when_latest_value_is_null(site):
    site.deliver("first", (1, 1, jan_date(2), 10))
    site.deliver("blank", (9, 1, jan_date(2), None))
    site.load(1)
    site.deliver("older", (5, 1, jan_date(2), 50))

    site.correct(1, files_per_scan=1)

    assert site.values() == [10]


def test_failed_correction_can_be_retried_and_rolled_back(site, monkeypatch):
    site.deliver("first", (1, 1, jan_date(2), 10))
    site.correct(1)
    site.deliver("faulty", (2, 1, jan_date(2), 99))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "merge_corrections", lambda *_, **__: 1 / 0)
        site.correct(1)

    site.correct(1)
    assert site.values() == [99]

    roll_back_delivery(site.warehouse, "daily", 2)
    site.correct(1)
    assert site.values() == [10]


def test_preserves_decimal_scale_of_each_source_file(site):
    price = Decimal("1.50")
    site.deliver(
        "narrow",
        (2, 1, jan_date(2), price),
        columns=f"{KEY_SCHEMA}, price decimal(9,2)",
    )
    high_scale_rows = [(1, 1, jan_date(2), price), (3, 1, jan_date(3), price)]
    site.deliver("wide", *high_scale_rows, columns=f"{KEY_SCHEMA}, price decimal(20,4)")

    site.correct(1)

    assert collect_row_counts(site.warehouse.read(OBSERVATIONS).select("value")) == {
        ("1.50",): 1,
        ("1.5000",): 1,
    }


def test_matches_full_merge_after_relisting_and_deletes(spark, site, tmp_path):
    rng = random.Random(1)
    baseline = CorrectionsHarness(spark, tmp_path / "plain")
    days = [jan_date(2), jan_date(3), JUNE, date(2019, 5, 5)]
    row_ids = rng.sample(range(1000), 60)
    rows = [
        (n, rng.randint(1, 3), rng.choice(days), n if n % 5 else None) for n in row_ids
    ]
    steps = [
        (lambda harness: harness.deliver("first", *rows[:30]), (1, 2, 3)),
        (lambda harness: harness.deliver("second", *rows[25:]), (1, 3)),
        (lambda harness: harness.delete(1, PERIOD), (1, 2, 3)),
    ]

    for apply_step, instrument_ids in steps:
        apply_step(site)
        apply_step(baseline)
        site.correct(*instrument_ids)
        baseline.merge_everything(*instrument_ids)

        assert site.values() == baseline.values()


def test_comparison_above_broadcast_threshold_does_not_shuffle_cells(
    spark, site, settings
):
    settings({BROADCAST_ROWS_SETTING: 100})
    for first_id in (0, 200):
        deliver_wide_file(site, f"from {first_id}", first_id, 7)

        with stages_run(spark) as stages:
            counts = site.correct(*range(1, 200))

        assert (counts["days_compared"], counts["cells_updated"]) == (199, 0)
        assert site.values() == [7] * 30 * 199
        assert max(stage.shuffleWriteRecords() for stage in stages) < 1000
