"""Compare minimal composite key discovery with a brute-force search over column combinations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_row_counts
from tickfold.operators import candidate_keys as search
from tickfold.operators.candidate_keys import find_candidate_keys
from tickfold.sources.frames import create_local_dataframe


def brute_force_candidate_keys(rows, column_names, percent):
    keys = {}
    for width in (1, 2, 3):
        for indices in combinations(range(len(column_names)), width):
            values = [tuple(row[i] for i in indices) for row in rows]
            groups = Counter(value for value in values if None not in value)
            if 100 * len(groups) >= percent * len(rows) and not any(
                k < {*indices} for k in keys
            ):
                stats = len(rows), groups.total(), len(groups), max(groups.values())
                key_columns = ",".join(column_names[i] for i in indices)
                keys[frozenset(indices)] = (
                    "t",
                    key_columns,
                    width,
                    *stats,
                    len(groups) == len(rows),
                )
    return Counter(keys.values())


@pytest.mark.parametrize("percent", [70, 100])
def test_pruned_search_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    column_names = ["a.b", "count", "hot", "number", "sparse", "value"]
    rows = [
        (
            n % 5,
            n // 5 % 6,
            n % 3 and n,
            n // 30,
            n if n % 2 else None,
            str(rng.randrange(150)),
        )
        for n in range(240)
    ]
    schema = (
        ", ".join(f"`{name}` bigint" for name in column_names[:-1]) + ", value string"
    )
    tables = {
        "t": create_local_dataframe(spark, rows, schema),
        "empty": create_local_dataframe(spark, [], schema),
    }

    actual = collect_row_counts(find_candidate_keys(tables, 3, percent))

    assert actual == brute_force_candidate_keys(rows, column_names, percent)
    assert ("t", "a.b,count,number", 3, 240, 240, 240, 1, True) in actual


def test_composite_string_keys_avoid_concatenation_collisions(spark):
    rows = [("a", "bc"), ("ab", "c"), ("a", "c"), ("ab", "bc")]

    keys_df = find_candidate_keys(
        {"t": create_local_dataframe(spark, rows, "x string, y string")}, 2, 100
    )

    assert collect_row_counts(keys_df.select("key_columns", "is_exact")) == {
        ("x,y", True): 1
    }
