"""Tests for observation clustering: block balance, data skipping and subsequent writes."""

from collections import Counter
from datetime import date
from statistics import median

import pytest

from tests.support import collect_row_counts, get_plan_metrics
from tickfold.market import OBSERVATIONS
from tickfold.model import DAY_KEY, Period
from tickfold.operators.scratch import ScratchSpace
from tickfold.operators.tiling import assign_blocks
from tickfold.plans import deletes, maintenance
from tickfold.plans.clustering import (
    BLOCKS,
    Layout,
    cluster_observations,
    find_observations,
)
from tickfold.queries import layout
from tickfold.sources.files import FileSystem
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.warehouse import Warehouse

MARCH = Period("2020-03-01", "2020-03-31")


def make_observations_df(spark, num_rows, instrument_expr, day_offset_expr):
    return spark.range(num_rows).selectExpr(
        f"bigint({instrument_expr}) AS instrument_id",
        "1L AS attribute_id",
        f"date_add(DATE '2020-01-01', int({day_offset_expr})) AS trade_date",
        "'1' AS value",
    )


def assert_well_clustered(df):
    pdf = df.toPandas()
    blocks = pdf.groupby("block")
    assert blocks.ngroups <= 1024 and blocks.size().max() < 0.01 * len(pdf)
    for key in DAY_KEY:
        low, high, sizes = blocks[key].min(), blocks[key].max(), blocks.size()
        rows_scanned = [
            sizes[(low <= value) & (value <= high)].sum() for value in pdf[key].unique()
        ]
        assert median(rows_scanned) < 0.05 * len(pdf)


def ids(spark, *instrument_ids):
    ids_df = create_local_dataframe(
        spark, [(i,) for i in instrument_ids], "instrument_id bigint"
    )
    return ScratchSpace(spark, "ids").store(ids_df)


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.transaction("fill") as txn:
        txn.append(
            OBSERVATIONS,
            make_observations_df(spark, 4000, "id % 40", "id DIV 40").coalesce(1),
        )
    return warehouse


def test_clustering_preserves_rows_and_lookups_scan_under_ten_percent(
    spark, sample_dir, tmp_path, settings
):
    source_df = spark.read.parquet(f"{sample_dir}/{OBSERVATIONS.name}.parquet")

    clustered_df = layout.cluster_observations(spark, sample_dir, str(tmp_path))

    assert collect_row_counts(clustered_df.drop("block")) == collect_row_counts(
        source_df
    )
    assert_well_clustered(clustered_df)
    settings({"spark.sql.adaptive.enabled": False})
    instruments, dates = (
        sorted(value for (value,) in collect_row_counts(source_df.select(key)))
        for key in DAY_KEY
    )
    for key, values in {
        "instruments": instruments[20:81:60],
        "dates": dates[20:81:60],
    }.items():
        filters = {key: tuple(map(str, values))}
        result_df = layout.find_observations(
            spark, sample_dir, str(tmp_path), **filters
        )
        assert collect_row_counts(result_df) == collect_row_counts(
            source_df.where(source_df[DAY_KEY[key == "dates"]].isin(values))
        )
        assert (
            sum(get_plan_metrics(result_df, "Scan parquet", "numOutputRows"))
            < 0.1 * source_df.count()
        )
        assert len(result_df.inputFiles()) < 0.1 * 1024


@pytest.mark.parametrize(
    "instrument, day",
    [
        ("if(id % 3 = 0, 5, id % 101)", "if(id % 3 = 0, 5, id % 103)"),
        ("id DIV 600", "id DIV 600 * 31"),
        ("pow(2, 62) - id % 100 * 2048", "id % 997"),
    ],
    ids=["a third are one row", "each on a date of its own", "huge ids"],
)
def test_blocks_are_balanced_with_narrow_key_ranges_across_distributions(
    spark, instrument, day
):
    assert_well_clustered(
        assign_blocks(make_observations_df(spark, 60_000, instrument, day), 1024)
    )


def test_delete_rewrites_only_affected_blocks(spark, filled):
    cluster_observations(filled, most_blocks=25)
    original_paths = {part.path for part in filled.parts(BLOCKS)}
    rows = collect_row_counts(filled.read(OBSERVATIONS))

    with filled.transaction("delete") as txn:
        assert deletes.delete_observations(txn, filled, ids(spark, 3, 99), None) == 100

    assert (
        len(original_paths) == 25
        and len(original_paths - {part.path for part in filled.parts(BLOCKS)}) == 5
    )
    assert collect_row_counts(filled.read(OBSERVATIONS)) == Counter(
        row for row in rows if row[0] != 3
    )


def test_clustered_table_reflects_appends_partition_overwrites_and_deletes(
    spark, filled
):
    cluster_observations(filled, most_blocks=9)
    with filled.transaction("correct") as txn:
        february_df = filled.read(OBSERVATIONS, [date(2020, 2, 1)]).replace(
            "1", "2", "value"
        )
        txn.replace(OBSERVATIONS, february_df, [date(2020, 2, 1)])
        txn.append(
            OBSERVATIONS, make_observations_df(spark, 6, "3 + id % 2", "70 + 20 * id")
        )
    rows = collect_row_counts(filled.read(OBSERVATIONS))
    remaining = Counter(
        row for row in rows.elements() if row[0] != 3 or row[2].month != 3
    )

    with filled.transaction("delete") as txn:
        assert deletes.delete_observations(txn, filled, ids(spark, 3), MARCH) == 32

    assert (
        rows.total() == 4006
        and collect_row_counts(filled.read(OBSERVATIONS)) == remaining
    )
    actual = collect_row_counts(find_observations(filled, ids(spark, 3)))
    assert actual == Counter(row for row in remaining.elements() if row[0] == 3)
    cluster_observations(filled, most_blocks=9)
    assert (
        Layout(filled).is_whole
        and collect_row_counts(filled.read(OBSERVATIONS)) == remaining
    )
    maintenance.compact_observations(filled)
    assert not filled.parts(BLOCKS) and set(
        collect_row_counts(filled.read(OBSERVATIONS))
    ) == set(remaining)


def test_clustering_is_atomic_and_skips_already_clustered_table(
    spark, filled, monkeypatch
):
    def fail_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "publish_text", fail_publish)
        cluster_observations(filled, most_blocks=2)
    reopened = Warehouse(spark, filled.root)

    assert reopened.read(OBSERVATIONS).count() == 4000
    assert cluster_observations(reopened, 2).counts == {
        "blocks": 2,
        "rows_written": 4000,
    }
    assert not cluster_observations(reopened, 2).counts
