"""Test the filter audit against a brute-force reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts
from tickfold.llm.filter_audit import audit_filters
from tickfold.sources.frames import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(row, rows):
    doc_id = row[0]
    text = row[1] or ""
    words = split_words(row[1])
    same_text_ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_id for filter_id, failed in failed_by_filter.items() if failed}


def brute_force_audit(rows, labels):
    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    results = []
    for lang in {row[2] or "" for row in rows}:
        docs = [
            (row[0], get_failed_filters(row, rows))
            for row in rows
            if (row[2] or "") == lang
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(
                    filter_id in failed_filters for _, failed_filters in already_removed
                )
                unique = sum(
                    failed_filters == {filter_id} for _, failed_filters in docs
                )
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        lang,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[filter_id] += len(removed)
                already_removed += removed
        results += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return Counter(results)


def test_audit_matches_brute_force_for_every_order_and_step(spark):
    rng = random.Random(3)
    unique_words = [f"w{i}" for i in range(100)]
    # Boundary cases at and just past each filter's threshold.
    boundary_cases = [
        unique_words,
        unique_words[:99],
        unique_words[:80] + ["w0"] * 20,
        unique_words[:79] + ["w0"] * 21,
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "A" + "é" * 9,
        "A" + "😀" * 8,
        "a|b",
        "Word word " * 60,
    ]
    for _ in range(40):
        text = generate_text(rng, rng.choice([30, 120]))
        texts.append(
            rng.choice([text, text.upper(), f"{text} {text}"]) + rng.choice(["", " #"])
        )
    texts += rng.choices(texts, k=60)
    rows = [*make_edge_case_rows(), *enumerate(texts, 1000), (None, texts[0])]
    rows = [(*row, rng.choice(["en", "de", "", None])) for row in rows]
    labels = [
        (row[0], *rng.choices([0, 1, None], k=2)) for row in rng.choices(rows, k=150)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "part", "mask", "digest", "quality", "step"
    )

    audit_df = audit_filters(
        docs,
        create_local_dataframe(
            spark, [*labels, (None, 1, 1), (77777, 1, 1)], LABEL_SCHEMA
        ),
    )

    assert collect_row_counts(audit_df) == brute_force_audit(rows, labels)


def test_custom_filters_with_many_groups_and_duplicates(spark, settings):
    settings({"spark.sql.cteRecursionRowLimit": 100})
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 3000, 'same', string(id)) AS text"
    )
    filters = {"o": expr("nullif(doc_id % 2 = 1, false)")}

    audit_df = audit_filters(
        docs,
        create_local_dataframe(spark, [], LABEL_SCHEMA),
        filters,
        "c",
        col("doc_id") % 50,
    )

    totals_df = audit_df.groupBy("filter_order", "step").sum(
        "removed", "redundant", "shapley"
    )
    assert audit_df.count() == 50 * 2 * 2
    assert sorted(totals_df.collect()) == [
        ("co", 1, 2999, 0, 4498),
        ("co", 2, 3000, 1500, 7500),
        ("oc", 1, 4500, 0, 7500),
        ("oc", 2, 1499, 1500, 4498),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("letters", [["E"], ["long"], list("stuvwxyz")])
def test_rejects_duplicate_multi_letter_or_too_many_filter_ids(spark, letters):
    with pytest.raises(ValueError, match="letter"):
        audit_filters(documents(spark, []), None, dict.fromkeys(letters, lit(True)))
