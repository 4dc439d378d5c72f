"""A value is formatted identically by every job, even if its column type differs across files."""

from decimal import Decimal as D

import pytest

from tests.golden import KEY_SCHEMA, TABLES, jan_date
from tests.support import collect_row_counts, table, write_tables
from tickfold.audit.inference import inferred_types
from tickfold.functions.parsing import normalize_number
from tickfold.market import OBSERVATIONS, REGISTRY, QUARANTINE
from tickfold.queries import audits, loads, periods, repairs, streams
from tickfold.sources.frames import create_local_dataframe
from tickfold.sources.warehouse import Warehouse

JANUARY = {"start": "2020-01-01", "end": "2020-01-31"}
REPAIR_SCHEMA = "repair_id bigint, row_id bigint, trade_date date"
LOADED_VALUE_COUNTS = {("10.50",): 1, ("7",): 1, ("0.00000000",): 1, ("8.00",): 1}


@pytest.fixture(scope="module")
def widened_dir(tmp_path_factory):
    """Market data with two trading files, one with widened types, each with null-date rows."""
    data_dir = tmp_path_factory.mktemp("widened")
    duplicate_row = (2, 1, None, D("3.10"), 3)
    narrow_rows = [(1, 1, jan_date(2), D("10.50"), 7), duplicate_row, duplicate_row]
    wide_rows = [(3, 1, jan_date(3), D(0), D(8)), (4, 2, None, D("1E-8"), D(4))]
    files = {
        "narrow": table(
            f"{KEY_SCHEMA}, price decimal(18,2), volume bigint", narrow_rows
        ),
        "wide": table(
            f"{KEY_SCHEMA}, price decimal(26,8), volume decimal(22,2)", wide_rows
        ),
    }
    write_tables(data_dir / "instrument_daily.parquet", files)
    tables = {
        name: rows[:0] for name, rows in TABLES.items() if name != "instrument_daily"
    }
    tables["instrument_daily_repair"] = table(
        REPAIR_SCHEMA, [(1, 2, jan_date(6)), (2, 4, jan_date(6))]
    )
    tables |= {
        "equity": TABLES["equity"],
        "equity_daily_repair": table(REPAIR_SCHEMA, []),
    }
    return write_tables(data_dir, tables)


def test_jobs_preserve_loaded_value_formatting(spark, widened_dir, tmp_path):
    job_args = spark, widened_dir, str(tmp_path)
    assert (
        collect_row_counts(loads.initial_load(*job_args).select("value"))
        == LOADED_VALUE_COUNTS
    )
    version = Warehouse(spark, str(tmp_path)).version

    assert (
        audits.reconcile_cells(*job_args).isEmpty()
        and audits.reconcile_values(*job_args).isEmpty()
    )
    repairs.merge_corrections(*job_args)
    assert Warehouse(spark, str(tmp_path)).version == version
    assert (
        collect_row_counts(repairs.respell_stored_values(*job_args).select("value"))
        == LOADED_VALUE_COUNTS
    )
    assert (
        collect_row_counts(periods.reload_period(*job_args, **JANUARY).select("value"))
        == LOADED_VALUE_COUNTS
    )


def test_migration_registers_declared_types_and_matches_load_formatting(
    spark, widened_dir, tmp_path
):
    periods.run_migration(spark, widened_dir, str(tmp_path), **JANUARY)

    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        collect_row_counts(warehouse.read(OBSERVATIONS).select("value"))
        == LOADED_VALUE_COUNTS
    )
    assert set(collect_row_counts(warehouse.read(REGISTRY))) >= {
        (1, "price", "DECIMAL"),
        (3, "volume", "BIGINT"),
    }


@pytest.mark.parametrize("batch_first, batches", [(True, 4), (False, 1)])
def test_rows_quarantined_by_batch_and_stream_are_repaired_once(
    spark, widened_dir, tmp_path, batch_first, batches
):
    job_args = spark, widened_dir, str(tmp_path)
    if batch_first:
        loads.load_incremental(*job_args)
    streams.stream_load_incremental(*job_args, batches=batches)
    assert (
        collect_row_counts(
            Warehouse(spark, str(tmp_path)).read(OBSERVATIONS).select("value")
        )
        == LOADED_VALUE_COUNTS
    )
    assert repairs.repair_backlog(*job_args).groupBy().sum("row_count").first()[0] == 3

    repaired_df = repairs.reload_set_aside_rows(*job_args)

    assert collect_row_counts(repaired_df.select("value")) == {
        ("3.10",): 2,
        ("3",): 2,
        ("0.00000001",): 1,
        ("4.00",): 1,
    }
    assert Warehouse(spark, str(tmp_path)).read(QUARANTINE).count() == 3
    assert repairs.repair_backlog(*job_args).groupBy().sum("row_count").first()[0] == 0


def test_numbers_of_any_length_are_normalized_without_rounding(spark):
    expected = {
        "010.500": "10.5",
        "100": "100",
        "-0,00": "0",
        "0E-8": "0",
        "-5E-2": "-0.05",
    }
    expected |= {"1200E-2": "12", "9" * 60: "9" * 60, "1E-40": f"0.{'0' * 39}1"}
    expected |= dict.fromkeys(["", " 1", "1\n", "1.", ".5", "1E5", "+1", "1E-100"])
    values_df = create_local_dataframe(
        spark, [(text,) for text in expected], "value string"
    )

    assert (
        dict(values_df.select("value", normalize_number(values_df.value)).collect())
        == expected
    )


def test_type_inference_handles_boundary_values(spark):
    cases = [
        (["-2147483648", "2147483647.00", "10E-1"], ("INT", 10, 0, 3, 0)),
        (["2147483648", "-9223372036854775808"], ("BIGINT", 19, 0, 2, 0)),
        (["9223372036854775808"], ("DECIMAL", 19, 0, 1, 0)),
        (["012,50", "0.05", "0.12345678E-9"], ("DECIMAL", 2, 17, 3, 0)),
        (["0E-8"] * 9 + ["N/D"], ("INT", 0, 0, 10, 1)),
        (["1"] * 8 + [" 1"], ("VARCHAR", None, None, 9, 0)),
        (["31/01/2024"] * 9 + ["2024-02-30"], ("DATE", None, None, 10, 1)),
        (["True", "FALSE"], ("BOOLEAN", None, None, 2, 0)),
    ]
    rows = [
        (1, n, jan_date(1), value)
        for n, (values, _) in enumerate(cases)
        for value in values
    ]
    registry = create_local_dataframe(spark, [(0, "lot", "CHAR")], REGISTRY.columns)

    inferred_df = inferred_types(
        create_local_dataframe(spark, rows, OBSERVATIONS.columns), registry
    )

    assert sorted(inferred_df.collect()) == [
        (n, None if n else "CHAR", *expected) for n, (_, expected) in enumerate(cases)
    ]
