"""Tests for streaming jobs across restarts, batch retries and schema evolution."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.golden import (
    KEY_SCHEMA,
    MISSING_ROWS,
    RECORD_SCHEMA,
    STORED_ROWS,
    TABLES,
    jan_date,
)
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    stages_run,
    table,
    write_tables,
)
from tickfold.market import OBSERVATIONS, REGISTRY, QUARANTINE, daily_source
from tickfold.model import Feed
from tickfold.queries import streams, streams_sql
from tickfold.queries.streams import stream_load_incremental
from tickfold.sources.files import FileSystem
from tickfold.sources.warehouse import ConcurrentWriteError, Warehouse
from tickfold.streaming import current, load
from tickfold.streaming.batches import RETAINED_VERSIONS_SETTING, await_queries
from tickfold.streaming.inbox import Inbox
from tickfold.streaming.load import load_continuously
from tickfold.streaming.results import MAX_WRITES_BEFORE_COMPACTION_SETTING


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new inbox file and returns the inbox."""
    file_ids = count()

    def write_inbox_file(schema, *rows, subdir="in box"):
        (tmp_path / subdir).mkdir(exist_ok=True)
        pq.write_table(
            table(schema, rows), tmp_path / subdir / f"{next(file_ids)}.parquet"
        )
        return Inbox(str(tmp_path / subdir), files_per_batch=1)

    return write_inbox_file


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_streamed_days_still_accept_rows_after_restart(space, deliver):
    schema = f"{KEY_SCHEMA}, volume bigint"
    first_batch = [
        (1, 1, jan_date(1), 1),
        (2, 1, jan_date(2), 2),
        (3, 1, None, 3),
        (4, 9, jan_date(2), 4),
    ]
    inboxes = {"instrument_daily": deliver(schema, *first_batch)}
    load_continuously(inboxes, space.members, space.warehouse)
    deliver(
        schema, (5, 1, jan_date(2), 5), (2, 1, jan_date(2), 2), (6, 1, jan_date(1), 6)
    )

    report = load_continuously(
        inboxes, space.members, reopen_warehouse(space.warehouse)
    )

    stored_df = reopen_warehouse(space.warehouse).read(OBSERVATIONS)
    assert collect_row_counts(stored_df) == Counter(
        STORED_ROWS + [(1, 5, jan_date(2), v) for v in "225"]
    )
    assert (report.counts["batches"], report.counts["cells"]) == (1, 2)
    assert reopen_warehouse(space.warehouse).read(QUARANTINE).count() == 1


@pytest.mark.parametrize("committed", [True, False])
def test_batch_is_loaded_exactly_once_on_failure_before_or_after_commit(
    warehouse, deliver, monkeypatch, committed
):
    inboxes = {"daily": deliver(f"{KEY_SCHEMA}, volume bigint", (1, 1, jan_date(1), 7))}
    publish_text = FileSystem.publish_text

    def fail_on_batch_commit(fs, path, text):
        if committed or "stream load_daily" not in text:
            publish_text(fs, path, text)
        if "stream load_daily" in text:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileSystem, "publish_text", fail_on_batch_commit)
        load_continuously(inboxes, None, warehouse)
    load_continuously(inboxes, None, reopen_warehouse(warehouse))

    assert collect_row_counts(reopen_warehouse(warehouse).read(OBSERVATIONS)) == {
        (1, 1, jan_date(1), "7"): 1
    }


@pytest.mark.parametrize("while_running", [False, True])
def test_new_column_is_registered_and_loaded(
    warehouse, deliver, monkeypatch, while_running
):
    inbox = deliver(f"{KEY_SCHEMA}, volume bigint", (1, 1, jan_date(1), 7))

    def deliver_file_with_new_column():
        if len(list(Path(inbox.folder).iterdir())) == 1:
            deliver(
                f"{KEY_SCHEMA}, added string, volume bigint",
                (2, 1, jan_date(2), "new", 8),
            )

    if while_running:
        original_stream = Inbox.stream

        def stream_then_deliver(self, spark):
            stream_df = original_stream(self, spark)
            deliver_file_with_new_column()
            return stream_df

        monkeypatch.setattr(Inbox, "stream", stream_then_deliver)
    else:
        load_continuously({"daily": inbox}, None, warehouse)
        deliver_file_with_new_column()
    load_continuously({"daily": inbox}, None, warehouse)

    assert collect_row_counts(warehouse.read(REGISTRY)) == {
        (1, "volume", "BIGINT"): 1,
        (2, "added", "VARCHAR"): 1,
    }
    assert collect_row_counts(warehouse.read(OBSERVATIONS)) == Counter(
        [(1, 1, jan_date(1), "7"), (1, 1, jan_date(2), "8"), (1, 2, jan_date(2), "new")]
    )


def test_latest_value_is_not_overwritten_by_null_or_older_date(
    spark, warehouse, deliver
):
    schema = f"{KEY_SCHEMA}, volume bigint, status string"
    for rows in (
        [(1, 1, jan_date(2), 1, "open")],
        [(2, 1, jan_date(3), 2, None), (3, 1, jan_date(1), 3, "late")],
    ):
        source = daily_source("instrument_daily", deliver(schema, *rows).stream(spark))
        await_queries(
            current.start_latest_values_stream(
                source, None, reopen_warehouse(warehouse)
            )
        )

    assert collect_row_counts(
        current.LATEST_VALUES.read(reopen_warehouse(warehouse))
    ) == Counter(
        [(1, "volume", jan_date(3), 2, "2"), (1, "status", jan_date(2), 1, "open")]
    )


@pytest.mark.parametrize("committed", [True, False])
def test_state_recovers_batch_on_failure_before_or_after_commit(
    spark, warehouse, deliver, monkeypatch, committed
):
    def run_stream(*rows):
        source = daily_source(
            "daily", deliver(f"{KEY_SCHEMA}, volume bigint", *rows).stream(spark)
        )
        query = current.start_latest_values_stream(
            source, None, reopen_warehouse(warehouse)
        )
        await_queries(query)
        return query

    def fail_on_batch_commit(fs, path, text, publish_text=FileSystem.publish_text):
        if committed:
            publish_text(fs, path, text)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileSystem, "publish_text", fail_on_batch_commit)
        run_stream((1, 1, jan_date(9), 9))
    query = run_stream((2, 1, jan_date(1), 1))

    stored_df = current.LATEST_VALUES.read(reopen_warehouse(warehouse))
    assert collect_row_counts(stored_df) == {(1, "volume", jan_date(9), 1, "9"): 1}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_correction_fully_replaces_previous_values_in_totals(
    spark, space, warehouse, deliver
):
    schema = f"{KEY_SCHEMA}, volume bigint, turnover decimal(20,2)"
    first_batch = [
        (5, 3, jan_date(2), 100, Decimal(9)),
        (6, 4, jan_date(2), 10, Decimal(1)),
    ]
    second_batch = [
        (7, 3, jan_date(2), -1, None),
        (1, 4, jan_date(2), 999, Decimal(999)),
    ]
    for rows in (first_batch, second_batch):
        stream_df = deliver(schema, *rows).stream(spark)
        await_queries(
            current.start_daily_totals_stream(
                stream_df, space.table("equity"), reopen_warehouse(warehouse)
            )
        )

    assert collect_row_counts(
        current.DAILY_TOTALS.read(reopen_warehouse(warehouse))
    ) == {(jan_date(2), "Finance", 2, 9, 1): 1}


def test_rows_from_two_streams_match_after_restart(spark, warehouse, deliver):
    states = []
    for instrument_rows, equity_rows in [
        ([(1, 1, jan_date(2))], []),
        ([], [(8, 1, jan_date(2))]),
    ]:
        sources = [
            daily_source(name, deliver(KEY_SCHEMA, *rows, subdir=name).stream(spark))
            for name, rows in (
                ("instrument_daily", instrument_rows),
                ("equity_daily", equity_rows),
            )
        ]
        await_queries(
            current.start_matched_days_stream(
                Feed(sources), reopen_warehouse(warehouse)
            )
        )
        states += collect_row_counts(
            current.MATCHED_DAYS.read(reopen_warehouse(warehouse))
        )

    assert states == [
        (1, jan_date(2), 1, None, "instrument_daily"),
        (1, jan_date(2), 1, 8, "both"),
    ]


def test_late_arriving_record_does_not_overwrite_newer_record(
    spark, warehouse, deliver
):
    def make_record(record_id, day, equity_id):
        return record_id, datetime(2020, 1, day), "desk", equity_id, *[None] * 9

    for rows in (
        [make_record(1, 9, 1), make_record(2, 1, None)],
        [make_record(3, 5, 1), make_record(4, 1, 2)],
    ):
        records_df = deliver(RECORD_SCHEMA, *rows).stream(spark)
        await_queries(
            current.start_current_equities_stream(
                records_df, reopen_warehouse(warehouse)
            )
        )

    stored_df = current.CURRENT_EQUITIES.read(reopen_warehouse(warehouse))
    assert collect_row_counts(stored_df.select("id", "record_id")) == {
        (1, 1): 1,
        (2, 4): 1,
    }
    assert reopen_warehouse(warehouse).read(QUARANTINE).count() == 1


def test_interrupted_replay_resumes_from_last_commit(
    spark, golden_dir, tmp_path, monkeypatch
):
    target_dir = str(tmp_path / "target")
    publish_text = FileSystem.publish_text

    def fail_on_second_batch(fs, path, text):
        if '"stream load_instrument_daily": 1' in text:
            raise OSError("power cut")
        publish_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileSystem, "publish_text", fail_on_second_batch)
        stream_load_incremental(spark, golden_dir, target_dir)
    result_df = stream_load_incremental(spark, golden_dir, target_dir)

    assert collect_row_counts(result_df) == Counter(MISSING_ROWS)
    assert collect_row_counts(
        Warehouse(spark, target_dir).read(OBSERVATIONS)
    ) == Counter(STORED_ROWS + MISSING_ROWS)
    assert collect_row_counts(
        stream_load_incremental(spark, golden_dir, target_dir)
    ) == Counter(MISSING_ROWS)


@pytest.mark.parametrize("files", [1, 2, 3])
def test_replay_ingests_new_file_regardless_of_initial_file_count(
    spark, tmp_path, files
):
    data_dir = tmp_path / "my data"
    target_dir = str(tmp_path / "target")
    for i in range(files + 1):
        if i == files:
            streams.stream_dimension_upsert(spark, str(data_dir), target_dir, batches=2)
        record = (i, datetime(2020, 1, 1), "desk", i, *[None] * 9)
        write_tables(
            data_dir / "equity_record.parquet", {str(i): table(RECORD_SCHEMA, [record])}
        )

    result_df = streams.stream_dimension_upsert(
        spark, str(data_dir), target_dir, batches=2
    )

    assert_matches_sql(result_df, streams_sql.CURRENT_EQUITIES, str(data_dir))


def test_replayed_load_returns_rows_from_all_runs_exactly_once(spark, tmp_path):
    instrument_daily = TABLES["instrument_daily"]
    data_dir = write_tables(
        tmp_path / "data",
        {n: t for n, t in TABLES.items() if t is not instrument_daily},
    )
    for name, rows in {
        "early": instrument_daily[:3],
        "late": instrument_daily[3:],
    }.items():
        write_tables(tmp_path / "data/instrument_daily.parquet", {name: rows})
        result_df = stream_load_incremental(
            spark, data_dir, str(tmp_path / "target"), batches=1
        )

    assert collect_row_counts(result_df) == Counter(MISSING_ROWS)


def test_type_widening_mid_stream_preserves_attribute_id(
    warehouse, deliver, monkeypatch
):
    inbox = deliver(
        f"{KEY_SCHEMA}, lot int, price decimal(9,2)", (1, 1, jan_date(1), 7, None)
    )
    original_stream = Inbox.stream
    widened_rows = [(2, 1, jan_date(2), 2**40, Decimal("0.1234"))]

    def stream_then_deliver(self, spark):
        stream_df = original_stream(self, spark)
        if widened_rows:
            deliver(
                f"{KEY_SCHEMA}, lot bigint, price decimal(20,4)", widened_rows.pop()
            )
        return stream_df

    monkeypatch.setattr(Inbox, "stream", stream_then_deliver)
    load_continuously({"daily": inbox}, None, warehouse)

    assert set(collect_row_counts(warehouse.read(REGISTRY).select("id", "name"))) == {
        (1, "lot"),
        (2, "price"),
    }
    assert collect_row_counts(warehouse.read(OBSERVATIONS)) == Counter(
        [
            (1, 1, jan_date(1), "7"),
            (1, 1, jan_date(2), str(2**40)),
            (1, 2, jan_date(2), "0.1234"),
        ]
    )


def test_equity_listed_mid_stream_is_loaded_in_later_batches(spark, warehouse, deliver):
    for i in (1, 2):
        inbox = deliver(f"{KEY_SCHEMA}, volume bigint", (i, 5, jan_date(i), i))
    member_snapshots = iter(
        [spark.range(1).toDF("instrument_id"), spark.range(9).toDF("instrument_id")]
    )

    report = load_continuously(
        {"daily": inbox}, lambda: next(member_snapshots), warehouse
    )

    assert (report.counts["batches"], report.counts["cells"]) == (2, 1)


def test_small_late_batch_writes_few_rows_regardless_of_state_size(
    spark, warehouse, deliver
):
    schema = f"{KEY_SCHEMA}, volume bigint, turnover decimal(20,2)"
    equities = spark.range(100).selectExpr("id", "string(id) AS sector")
    history = [(n, n % 100, jan_date(1 + n // 100), 1, Decimal(1)) for n in range(1000)]
    written_row_counts = []
    for rows in (
        history,
        [(1000, 7, jan_date(1), 5, None), (1001, 999, jan_date(1), 5, None)],
    ):
        stream_df = deliver(schema, *rows).stream(spark)
        await_queries(current.start_daily_totals_stream(stream_df, equities, warehouse))
        await_queries(
            current.start_latest_values_stream(
                daily_source("daily", stream_df), None, warehouse
            )
        )
        files = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        written_row_counts.append(
            sum(pq.read_metadata(path).num_rows for path in files)
        )

    assert written_row_counts == [2200, 2204]
    totals_df = current.DAILY_TOTALS.read(warehouse).where(
        "volume != 1 OR equities != 1"
    )
    assert collect_row_counts(totals_df) == {(jan_date(1), "7", 1, 5, 0): 1}


def test_long_running_stream_bounds_folder_and_commit_counts(
    spark, warehouse, deliver, settings
):
    settings({RETAINED_VERSIONS_SETTING: 2, MAX_WRITES_BEFORE_COMPACTION_SETTING: 4})
    stale_warehouse = reopen_warehouse(warehouse)
    for i in range(12):
        inbox = deliver(f"{KEY_SCHEMA}, volume bigint", (i, i, jan_date(1), i))

    await_queries(
        current.start_latest_values_stream(
            daily_source("daily", inbox.stream(spark)), None, warehouse
        )
    )

    root = Path(warehouse.root.removeprefix("file:"))
    assert len(list(root.glob("_commits/*.json"))) == 2
    assert len(list(root.glob("latest_value/*"))) <= 5
    assert current.LATEST_VALUES.read(reopen_warehouse(warehouse)).count() == 12
    with pytest.raises(ConcurrentWriteError), stale_warehouse.transaction(
        "late"
    ) as txn:
        txn.mark("anything", 1)


def test_previously_loaded_days_are_anti_joined_without_broadcast(
    space, deliver, monkeypatch, capsys
):
    def explain_and_append(txn, rows, ids, append_cells=load.append_cells):
        rows["instrument_daily"].rows.explain()
        return append_cells(txn, rows, ids)

    monkeypatch.setattr(load, "append_cells", explain_and_append)
    inbox = deliver(
        f"{KEY_SCHEMA}, volume bigint", (1, 1, jan_date(1), 1), (2, 1, jan_date(2), 2)
    )

    report = load_continuously({"instrument_daily": inbox}, None, space.warehouse)

    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
    assert report.counts["cells"] == 1


def test_cells_from_one_large_file_are_distributed_across_tasks(
    spark, warehouse, deliver
):
    schema = ", ".join([KEY_SCHEMA, *(f"measure_{n} bigint" for n in range(10))])
    inbox = deliver(schema, *[(n, n, jan_date(2), *range(10)) for n in range(500)])

    with stages_run(spark) as stages:
        await_queries(
            current.start_latest_values_stream(
                daily_source("daily", inbox.stream(spark)), None, warehouse
            )
        )

    assert current.LATEST_VALUES.read(warehouse).count() == 5000
    assert (
        max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages) < 1000
    )
