"""Tests for warehouse commits, snapshots and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    collect_row_counts,
    get_file_mtimes,
    get_plan_metrics,
    stages_run,
)
from tickfold.model import Period
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.files import shared_folder
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.tables import BY_MONTH, Table
from tickfold.sources.warehouse import (
    MAX_OPEN_FILES_SETTING,
    ConcurrentWriteError,
    Warehouse,
)

NOTES_TABLE = Table("notes", "trade_date date, text string", BY_MONTH)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def make_notes_df(spark, *rows):
    return create_local_dataframe(spark, rows, NOTES_TABLE.columns)


def texts(df):
    return sorted(row.text for row in df.collect())


@pytest.fixture(params=["written", "adopted"])
def filled(request, spark, warehouse, tmp_path):
    notes_df = make_notes_df(
        spark, (date(2020, 1, 31), "a"), (FEBRUARY, "b"), (date(2020, 2, 29), "c")
    )
    with warehouse.transaction("fill") as txn:
        if request.param == "written":
            txn.append(NOTES_TABLE, notes_df)
        else:
            notes_df.write.parquet(str(tmp_path / "existing"))
            txn.adopt(NOTES_TABLE, str(tmp_path / "existing"))
    return warehouse


def test_partition_can_be_overwritten_with_rows_read_from_it(filled):
    with filled.transaction("edit") as txn:
        txn.replace(
            NOTES_TABLE,
            filled.read(NOTES_TABLE, [FEBRUARY]).where("text = 'c'"),
            [FEBRUARY],
        )
        assert texts(filled.read(NOTES_TABLE)) == ["a", "b", "c"]

    assert texts(Warehouse(filled.spark, filled.root).read(NOTES_TABLE)) == ["a", "c"]


def test_partition_can_be_emptied_without_modifying_existing_files(filled, tmp_path):
    mtimes_before = get_file_mtimes(str(tmp_path))

    with filled.transaction("edit") as txn:
        txn.replace(NOTES_TABLE, make_notes_df(filled.spark), [JANUARY])

    assert texts(filled.read(NOTES_TABLE)) == ["b", "c"]
    assert get_file_mtimes(str(tmp_path)).items() >= mtimes_before.items()
    assert texts(Warehouse(filled.spark, filled.root, version=1).read(NOTES_TABLE)) == [
        "a",
        "b",
        "c",
    ]


def test_task_failure_aborts_transaction(filled):
    mtimes_before = get_file_mtimes(filled.root)
    failing_expr = when(col("text") == "c", raise_error("disk full")).otherwise("new")

    with pytest.raises(Exception, match="disk full"), filled.transaction("edit") as txn:
        txn.append(NOTES_TABLE, make_notes_df(filled.spark, (JANUARY, "d")))
        txn.mark("progress", 1)
        txn.replace(
            NOTES_TABLE, filled.read(NOTES_TABLE).withColumn("text", failing_expr)
        )

    reopened = Warehouse(filled.spark, filled.root)
    assert (
        texts(reopened.read(NOTES_TABLE)) == ["a", "b", "c"]
        and reopened.mark("progress") is None
    )
    assert get_file_mtimes(filled.root).items() >= mtimes_before.items()


def test_read_period_prunes_other_month_partitions(filled):
    period_df = filled.read_period(NOTES_TABLE, Period("2020-02-02", date.max))

    assert texts(period_df) == ["c"]
    assert not any(str(JANUARY) in path for path in period_df.inputFiles())


def test_read_since_returns_rows_added_after_version(filled):
    with filled.transaction("add") as txn:
        txn.append(NOTES_TABLE, make_notes_df(filled.spark, (JANUARY, "d")))

    assert texts(filled.read_since(NOTES_TABLE, 1)) == ["d"]


def test_unused_folders_lists_replaced_and_uncommitted_data(filled):
    replaced_parts = [
        part for part in filled.parts(NOTES_TABLE) if part.partition == str(JANUARY)
    ]
    (uncommitted_part,) = filled.stage(
        NOTES_TABLE, make_notes_df(filled.spark, (JANUARY, "lost"))
    ).parts
    with filled.transaction("edit") as txn:
        txn.replace(
            NOTES_TABLE, make_notes_df(filled.spark, (JANUARY, "new")), [JANUARY]
        )

    unused = {
        folder.removeprefix(f"{filled.root}/") for folder in filled.unused_folders()
    }

    assert unused == {
        str(Path(uncommitted_part.path).parent),
        *(part.path for part in replaced_parts),
    }


def test_concurrent_write_is_rejected(spark, warehouse):
    second_writer = Warehouse(spark, warehouse.root)
    with warehouse.transaction("first") as txn:
        txn.append(NOTES_TABLE, make_notes_df(spark, (JANUARY, "first")))

    with pytest.raises(ConcurrentWriteError), second_writer.transaction(
        "second"
    ) as txn:
        txn.append(NOTES_TABLE, make_notes_df(spark, (JANUARY, "second")))

    assert texts(Warehouse(spark, warehouse.root).read(NOTES_TABLE)) == ["first"]


def test_unwritten_table_reads_empty_or_raises_without_schema(warehouse):
    assert warehouse.read(NOTES_TABLE).isEmpty()
    with pytest.raises(LookupError):
        warehouse.read(Table("undeclared"))


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    retained = ScratchSpace(spark, "test").store(spark.range(2))

    with ScratchSpace(spark, "test") as scratch:
        stored = scratch.store(spark.range(5), {"top": F.max("id")})
        file = Path(stored.frame.inputFiles()[0].removeprefix("file://"))
        assert (stored.rows, stored.tallies) == (
            5,
            {"top": 4},
        ) and shared_dir in file.parents

    assert not file.exists() and collect_row_counts(retained.frame) == {
        (0,): 1,
        (1,): 1,
    }


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_reuses_fallback_folder_without_changing_session_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})

    folder = shared_folder(session)

    assert Path(folder.removeprefix("file:")).is_dir()
    assert shared_folder(session) == folder and session.conf == {}


@pytest.mark.parametrize(
    "months, chosen, may_sort", [(12, None, False), (40, None, True), (12, "0", True)]
)
def test_write_skips_sort_for_few_partitions(
    spark, warehouse, settings, months, chosen, may_sort
):
    settings({MAX_OPEN_FILES_SETTING: chosen} if chosen else {})
    date_expr = f"add_months(DATE '2020-01-01', int(id % {months})) AS trade_date"
    notes_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        date_expr, "string(id) AS text"
    )

    with stages_run(spark) as stages, warehouse.transaction("write") as txn:
        txn.append(NOTES_TABLE, notes_df)

    assert may_sort or not any(stage.peakExecutionMemory() for stage in stages)
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) == chosen
    assert len(warehouse.parts(NOTES_TABLE)) == months and collect_row_counts(
        warehouse.read(NOTES_TABLE)
    ) == collect_row_counts(notes_df)


def test_adopted_file_is_skipped_once_its_partitions_are_dropped(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.adaptive.enabled": False})
    folder = str(tmp_path / "existing")
    april = date(2020, 4, 1)
    dropped_rows = [(JANUARY, "gone"), (date(2020, 2, 29), "gone")] * 50
    retained_rows = [
        (date(2019, 12, 31), "a"),
        (date(2020, 3, 1), "b"),
        (date(2020, 3, 31), "c"),
    ]
    retained_rows += [(date(2020, 5, 1), "d")]
    mixed_rows = [*retained_rows, (april, "gone"), (date(2020, 4, 30), "gone")]
    undated_rows = [(None, "e"), (None, "e"), (FEBRUARY, "gone")]
    for rows in (dropped_rows, mixed_rows, undated_rows):
        make_notes_df(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
    with warehouse.transaction("adopt") as txn:
        txn.adopt(NOTES_TABLE, folder)
    with warehouse.transaction("drop") as txn:
        txn.drop(NOTES_TABLE, [april, JANUARY, FEBRUARY])

    remaining_df = warehouse.read(NOTES_TABLE)

    assert texts(remaining_df) == ["a", "b", "c", "d", "e", "e"]
    assert get_plan_metrics(remaining_df, "Scan", "numOutputRows") == [
        len(mixed_rows) + len(undated_rows)
    ]
