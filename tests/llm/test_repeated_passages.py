"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickfold.llm.repeated_passages import remove_repeated_passages


def brute_force_dedup(rows, window_size):
    """Return a Counter of the expected (doc_id, remaining text, removed word count) rows."""
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        if removed_indices:
            leading_whitespace, *segments = re.split(
                r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text
            )
            text = leading_whitespace + "".join(
                word for i, word in enumerate(segments) if i not in removed_indices
            )
        results[doc_id, text, len(removed_indices)] += 1
    return results


def collect_dedup_results(deduped_rows):
    return Counter((row.doc_id, row.text, row.removed_words) for row in deduped_rows)


def make_overlapping_docs(seed, num_docs):
    """Generate documents that mix random words with random spans from a few shared texts."""
    rng = random.Random(seed)
    shared_texts = [
        generate_text(rng, 150, lang).split() for lang in ("en", "de", "ru")
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 5000), num_docs):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(120)
            words += rng.choice(shared_texts)[start : start + rng.randint(1, 90)]
            words += generate_text(rng, rng.randint(0, 30)).split()
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
    return rows


@pytest.mark.parametrize("size, prefix", [(50, 16), (12, 3), (2, 1)])
def test_removed_windows_match_brute_force(spark, settings, size, prefix):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rows = make_overlapping_docs(size, 150)
    docs_df = documents(spark, rows)

    deduped_rows = remove_repeated_passages(
        docs_df, size, prefix, block_bytes=30_000
    ).collect()

    assert collect_dedup_results(deduped_rows) == brute_force_dedup(rows, size)
    for row in deduped_rows:
        text_bytes = dict(rows)[row.doc_id].encode()
        for start, end in reversed(row.removed_spans):
            text_bytes = text_bytes[:start] + text_bytes[end:]
        assert text_bytes.decode() == row.text


def test_minimum_passage_length_is_fifty_words(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 50, "de").split()
    rows = [
        (1, f"{generate_text(rng, 30_000)} {' '.join(passage)}"),
        (2, f"two {' '.join(passage[:49])} end"),
        *[
            (doc_id, f"own{doc_id} {' '.join(passage)} end{doc_id}")
            for doc_id in range(3, 3000)
        ],
    ]

    deduped_texts = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )

    assert deduped_texts == dict(rows[:2]) | {
        doc_id: f"own{doc_id} end{doc_id}" for doc_id in range(3, 3000)
    }


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 80)
    repeated_passage = generate_text(rng, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, duplicate_text),
        (50, duplicate_text),
        (None, null_id_text),
        (99, null_id_text),
    ]
    rows += [
        (60, " again" * 3000),
        (61, f"{repeated_passage} between {repeated_passage} after"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_words", "row", "rank", "hash"
    )

    deduped_rows = remove_repeated_passages(docs_df).collect()

    assert collect_dedup_results(deduped_rows) == brute_force_dedup(rows, 50)
    assert {(row.row, row.hash, row["a.b"]) for row in deduped_rows} == {("kept",) * 3}


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_or_null_input_is_unchanged(spark, rows):
    deduped_rows = remove_repeated_passages(documents(spark, rows)).collect()

    assert collect_dedup_results(deduped_rows) == brute_force_dedup(rows, 50)
