"""Tests for the command-line interface."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import golden
from tests.support import collect_row_counts
from tickfold.cli import main
from tickfold.market import OBSERVATIONS
from tickfold.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, golden_dir, tmp_path, capsys):
    """Return a function that runs a command on the test warehouse and parses its JSON reports."""

    def run_command(command, *options):
        main(
            [
                command,
                "--data-dir",
                golden_dir,
                "--target-dir",
                str(tmp_path / "target"),
                *options,
            ]
        )
        lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in lines if line.startswith("{")]

    return run_command


def test_backlog_reports_no_pending_days_after_migration(spark, run, tmp_path):
    (report,) = run("run_migration", "--start", "2020-01-02", "--end", "2020-01-03")
    run("load_backlog", "--output", str(tmp_path / "backlog"))

    assert (report["status"], report["counts"]["cells"]) == ("succeeded", 7)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "backlog")).select("pending_days")
    ) == {(0,): 4}


def test_delete_history_requires_period(run):
    with pytest.raises(SystemExit):
        run("delete_observation_history")


def test_ingests_inbox_files_and_csv_delivery(spark, run, tmp_path):
    (tmp_path / "inbox/instrument_daily").mkdir(parents=True)
    pq.write_table(
        golden.TABLES["instrument_daily"][1:2], tmp_path / "inbox/instrument_daily/1"
    )
    (tmp_path / "rows.csv").write_text(
        "instrument_id,trade_date,volume\n2,2020-01-09,3\n"
    )
    schema = "instrument_id bigint, trade_date date, volume bigint"

    run("watch", "--inbox", str(tmp_path / "inbox"), "--sources", "instrument_daily")
    run("load_csv", "--folder", str(tmp_path / "rows.csv"), "--types", schema)

    appended_df = Warehouse(spark, str(tmp_path / "target")).read_since(OBSERVATIONS, 1)
    assert collect_row_counts(appended_df.select("value")) == Counter(
        [("10.50",), ("0",), ("",), ("3",)]
    )
