"""Tests for reading, writing and loading CSV deliveries."""

import random
from collections import Counter

import pytest

from tests.awkward import TEXTS
from tests.golden import jan_date
from tests.support import collect_row_counts
from tickfold.market import OBSERVATIONS, REGISTRY, QUARANTINE
from tickfold.plans.deliveries import load_delivery
from tickfold.sources.csv import Delivery
from tickfold.sources.frames import create_local_dataframe

CSV_SCHEMA = (
    "instrument_id bigint, trade_date date, price decimal(9,2), note string, lot int"
)


@pytest.fixture
def deliver(warehouse, tmp_path):
    def write_and_load(name, csv_text):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "rows.csv").write_text(csv_text)
        return load_delivery(
            Delivery(name, str(tmp_path / name)), "daily", CSV_SCHEMA, None, warehouse
        )

    return write_and_load


def test_edge_case_strings_round_trip(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(t, t) for t in [None, *TEXTS]], "first string, last string"
    )
    delivery = Delivery("texts", str(tmp_path / "texts"))

    delivery.write(df)

    assert collect_row_counts(
        delivery.read(spark, df.schema).select(df.columns)
    ) == collect_row_counts(df)


def test_load_handles_added_and_reordered_columns_and_is_idempotent(warehouse, deliver):
    second_csv = "lot,price,trade_date,instrument_id\n100,2,2020-01-02,1\n"
    deliver("one", "instrument_id,trade_date,price\n1,2020-01-01,1.5\n")
    deliver("two", second_csv)

    assert deliver("two", second_csv).counts == {"deliveries_skipped": 1}
    assert collect_row_counts(warehouse.read(REGISTRY)) == {
        (1, "price", "DECIMAL"): 1,
        (2, "lot", "INT"): 1,
    }
    assert collect_row_counts(warehouse.read(OBSERVATIONS)) == Counter(
        [
            (1, 1, jan_date(1), "1.50"),
            (1, 1, jan_date(2), "2.00"),
            (1, 2, jan_date(2), "100"),
        ]
    )


def test_malformed_records_are_quarantined(warehouse, deliver):
    # Every record after the first is intentionally malformed.
    lines = [
        "instrument_id,trade_date,price",
        "1,2020-01-01,1.500",
        "1,2020-01-02",
        "1,2020-01-03,1.50,extra",
        '1,2020-01-04,"12,50"',
        "1,2020-01-05,1.505",
        "1,2020,1.50",
        "1,,1.50",
    ]

    report = deliver("mixed", "\n".join(lines))

    assert collect_row_counts(warehouse.read(OBSERVATIONS)) == {
        (1, 1, jan_date(1), "1.50"): 1
    }
    assert report.counts["rows_set_aside"] == 6
    assert collect_row_counts(warehouse.read(QUARANTINE).select("reason")) == {
        ("wrong number of fields",): 2,
        ("unreadable price",): 2,
        ("unreadable trade_date",): 1,
        ("no_date",): 1,
    }


def test_rejects_column_missing_from_schema(deliver):
    with pytest.raises(ValueError, match="without a type"):
        deliver("odd", "instrument_id,trade_date,surprise\n1,2020-01-01,x\n")


def test_supports_crlf_line_endings(warehouse, deliver):
    deliver(
        "one",
        'instrument_id,trade_date,note\r\n1,2020-01-01,"a\r\nb"\r\n1,2020-01-02,c\r\n',
    )

    assert collect_row_counts(warehouse.read(OBSERVATIONS).select("value")) == {
        ("a\r\nb",): 1,
        ("c",): 1,
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splitting_file_across_partitions_preserves_rows_and_parse_errors(
    spark, tmp_path, settings, line_end
):
    # Synthetic data: notes that resemble records or span input splits, plus malformed records.
    notes = [
        *TEXTS,
        '\n1,2020-01-01,"x"\n',
        "\n\n",
        '"\n"',
        "long\n" * 900,
        '""' * 5000,
    ]
    fields = ['"' + note.replace('"', '""') + '"' for note in notes] + [
        "",
        '5" disk',
        "a,b",
    ]
    rng = random.Random(1)
    header = "instrument_id,trade_date,note"
    samples = [
        *fields,
        *(field for field in rng.choices(fields, k=600) if len(field) < 100),
    ]
    lines = [
        f"{i},{rng.choice(['2020-01-02', '2020'])},{field}"
        for i, field in enumerate(samples)
    ]
    for name, file_lines in {"large": [*lines, "", "7"], "small": lines[:3]}.items():
        (tmp_path / f"{name}.csv").write_text(
            line_end.join([header, *file_lines]), newline=""
        )
    delivery = Delivery("notes", str(tmp_path))
    unsplit_rows = collect_row_counts(delivery.read(spark, CSV_SCHEMA))

    settings({"spark.sql.files.maxPartitionBytes": 1000})

    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert collect_row_counts(delivery.read(spark, CSV_SCHEMA)) == unsplit_rows
    assert unsplit_rows.total() == len(lines) + 4
    assert {row[-2] for row in unsplit_rows} == {
        None,
        "wrong number of fields",
        "unreadable trade_date",
    }


def test_rejects_large_file_with_mismatched_header(spark, tmp_path, settings):
    for name in ("price", "lot"):
        (tmp_path / f"{name}.csv").write_text(
            f"instrument_id,{name}\n" + "1,2\n" * 3000
        )
    settings({"spark.sql.files.maxPartitionBytes": 10_000})

    with pytest.raises(Exception, match="another header"):
        Delivery("mixed", str(tmp_path)).read(spark, CSV_SCHEMA).collect()
