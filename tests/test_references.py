"""Tests for string and composite foreign key discovery against a brute-force search."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, permutations, product

import pytest

from tests.support import collect_row_counts
from tickfold.operators.candidate_keys import value_counts
from tickfold.operators.references import find_references
from tickfold.queries import links
from tickfold.sources.frames import create_local_dataframe

COLUMNS = {
    "shelf": {"aisle": "bigint", "bay": "bigint", "day": "date", "label": "string"},
    "pick": {
        "a.b": "int",
        "count": "int",
        "key": "date",
        "number": "int",
        "value": "string",
    },
    "empty": {"label": "string"},
}


def generate_rows(seed):
    """Generate rows per table. A third of the picks reference one shelf, and some are orphaned."""
    rng = random.Random(seed)
    shelf_keys = product(range(5), range(3, 9), [date(2020, 1, n) for n in range(1, 5)])
    shelves = [(*shelf_key, f"é{n}😀") for n, shelf_key in enumerate(shelf_keys)]
    picks = [
        (
            bay,
            aisle,
            day if n % 17 else None,
            rng.randrange(9),
            label if n % 11 else label + " ",
        )
        for n, (aisle, bay, day, label) in enumerate(
            rng.choices(shelves, k=200) + shelves[:1] * 99
        )
    ]
    return {"shelf": shelves[:100] + shelves[:4], "pick": picks, "empty": []}


def brute_force_references(rows, min_match_percent):
    def count_values(table, columns):
        indices = [[*COLUMNS[table]].index(column) for column in columns]
        values = [[row[n] for n in indices] for row in rows[table]]
        return Counter(tuple(map(str, value)) for value in values if None not in value)

    def get_types(table, columns):
        return [COLUMNS[table][column].removeprefix("big") for column in columns]

    summary, dangling = Counter(), Counter()
    for child, parent in permutations(["shelf", "pick"]):
        column_sets = [
            cols
            for width in (1, 2, 3)
            for cols in combinations(sorted(COLUMNS[parent]), width)
        ]
        near_unique = [
            cols
            for cols in column_sets
            if 100 * len(count_values(parent, cols)) >= 80 * len(rows[parent])
        ]
        keys = [
            cols
            for cols in near_unique
            if not any({*subset} < {*cols} for subset in near_unique)
        ]
        for key, child_cols in (
            (key, c) for key in keys for c in permutations(COLUMNS[child], len(key))
        ):
            child_counts, parent_counts = count_values(child, child_cols), count_values(
                parent, key
            )
            matched = [
                child_counts[value] for value in child_counts if value in parent_counts
            ]
            has_eligible_types = (
                ["int"] != get_types(child, child_cols) == get_types(parent, key)
            )
            if has_eligible_types and 100 * sum(matched) >= min_match_percent * len(
                rows[child]
            ):
                endpoints = child, ",".join(child_cols), parent, ",".join(key)
                stats = (
                    len(rows[child]),
                    child_counts.total(),
                    len(child_counts),
                    sum(matched),
                    len(matched),
                )
                summary[
                    *endpoints,
                    *stats,
                    max(matched),
                    max(parent_counts[value] for value in child_counts),
                ] += 1
                dangling.update(
                    (*endpoints, *entry)
                    for entry in child_counts.items()
                    if entry[0] not in parent_counts
                )
    return summary, dangling


def make_dataframes(spark, rows):
    schemas = {
        t: ", ".join(f"`{n}` {dtype}" for n, dtype in c.items())
        for t, c in COLUMNS.items()
    }
    return {
        name: create_local_dataframe(spark, rows[name], schema)
        for name, schema in schemas.items()
    }


@pytest.mark.parametrize("percent", [1, 60, 100])
def test_pruning_preserves_all_references_and_dangling_values(spark, percent):
    rows = generate_rows(percent)

    references = find_references(
        make_dataframes(spark, rows), widest=3, least_percent=percent
    )

    dangling = references.dangling().collect()
    dangling = Counter(
        (*row[:4], tuple(row.value), row.dangling_rows) for row in dangling
    )
    assert (
        collect_row_counts(references.summary()),
        dangling,
    ) == brute_force_references(rows, percent)
    if percent == 60:
        assert sorted(reference.ends for reference in references.found) == [
            ["pick", "count,a.b,key", "shelf", "aisle,bay,day"],
            ["pick", "value", "shelf", "label"],
        ]


def test_ignores_columns_that_match_only_individually_or_as_strings(spark):
    days = [date(2020, 1, n) for n in (1, 2, 3, 4)]
    schema = "code string, day date"
    pairs = [(code, day) for code in "ab" for day in days[:2]]
    pairs += [(code, day) for code in "cd" for day in days[2:]]
    tables = {
        "key": create_local_dataframe(spark, pairs, schema),
        "crossed": create_local_dataframe(
            spark, sorted({*product("abcd", days)} - {*pairs}), schema
        ),
        "texts": create_local_dataframe(
            spark, [(c, str(day)) for c, day in pairs], "x string, y string"
        ),
        "amounts": create_local_dataframe(spark, [(1.5,)], "amount double"),
    }

    assert not find_references(tables).found


def test_discovers_string_and_composite_keys_in_market_tables(spark, sample_dir):
    foreign_keys = {
        row[:4] for row in links.discover_text_links(spark, sample_dir).collect()
    }

    daily_key = "instrument_id,trade_date"
    assert foreign_keys >= {
        ("equity_record", "isin", "instrument", "isin"),
        ("equity_daily", daily_key, "instrument_daily", daily_key),
    }


def test_only_distinct_values_are_cast_to_string(spark, capsys):
    rows = [(7, date(2020, 1, 2))] * 3 + [(7, None), (None, date(2020, 1, 2))]
    tables = {"t": create_local_dataframe(spark, rows, "lot int, day date")}

    counts_df = value_counts(tables, [("t", ("lot",)), ("t", ("lot", "day"))])

    counts_df.explain()
    assert "as string" not in capsys.readouterr().out.rpartition("Exchange")[2]
    assert collect_row_counts(
        counts_df.selectExpr("number", "array_join(value, '|')", "count")
    ) == Counter([(0, "7", 4), (0, None, 1), (1, "7|2020-01-02", 3), (1, None, 2)])
