"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickfold.llm import jaccard
from tickfold.llm.jaccard import jaccard_components

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, shingle_size, threshold_percent):
    """Return (doc_id, text, n_shingles, component_id, n_links) rows and the component count."""
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            old_label, new_label = labels[b], labels[a]
            if old_label != new_label:
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    expected = [
        (*row, len(shingle_sets[i]), min_ids.get(labels[i]), link_counts[i])
        for i, row in enumerate(rows)
    ]
    return expected, len(set(labels))


def assert_matches_brute_force(components_df, rows, shingle_size, threshold_percent):
    actual = components_df.collect()
    expected, num_components = brute_force_components(
        rows, shingle_size, threshold_percent
    )
    columns = [
        "doc_id",
        "text",
        "n_shingles",
        "component_id",
        *{"n_links"} & set(components_df.columns),
    ]
    assert Counter(
        tuple(row[column] for column in columns) for row in actual
    ) == Counter(row[: len(columns)] for row in expected)
    representatives = [row for row in actual if row.is_first]
    assert len(representatives) == num_components and all(
        row.doc_id == row.component_id for row in representatives
    )


def make_near_duplicate_chains(seed, num_docs):
    """Generate documents by slightly editing earlier ones, so that links form trees and chains."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, num_words).split() for num_words in (8, 30, 60, 60, 100, 200)
    ]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(-100, 9000), num_docs), map(" ".join, texts)))


@pytest.mark.parametrize(
    "size, percent, band",
    [(3, 90, 1 << 19), (5, 80, 600), (1, 70, 300), (2, 100, 1 << 19)],
)
def test_components_match_brute_force(spark, size, percent, band):
    rows = make_near_duplicate_chains(percent, 300)

    components_df = jaccard_components(
        documents(spark, rows), size, percent / 100, 30_000, band
    )

    assert_matches_brute_force(components_df, rows, size, percent)


def test_links_are_counted_once_across_all_tiles(spark):
    rows = [
        *make_near_duplicate_chains(4, 250),
        (9001, None),
        (9002, None),
        (9003, "alone"),
    ]
    docs_df = documents(spark, rows)

    components_df = jaccard_components(
        docs_df, 3, 0.8, band_shingles=900, count_links=True
    )

    assert "n_links" in components_df.columns
    assert_matches_brute_force(components_df, rows, 3, 80)


def test_edge_cases_and_threshold_boundary_with_broadcast_disabled(spark, settings):
    settings({"spark.tickfold.maxBroadcastRows": 0})
    rows = make_edge_case_rows()
    words = [f"w{n}" for n in range(12)]
    rows += [
        (None, rows[20][1]),
        (900, None),
        (901, ""),
        (902, "A"),
        (903, "É"),
        (904, "é"),
    ]
    rows += [(905, "a b"), (906, "A\nB"), (907, rows[-10][1] + " more")]
    rows += [(910 + n, " ".join(words[: 12 - n])) for n in range(3)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "row", "size", "node"
    )

    components_df = jaccard_components(docs_df, 3, 0.9)

    assert_matches_brute_force(components_df, rows, 3, 90)
    boundary_df = components_df.where("doc_id >= 910 AND row = 'kept'").select(
        "doc_id", "component_id"
    )
    assert dict(boundary_df.collect()) == {910: 910, 911: 910, 912: 912}


def test_large_near_duplicate_cluster_has_linear_cost(spark, monkeypatch):
    rng = random.Random(3)
    row_counts = []
    original_multiply = jaccard._JaccardJoin._multiply

    def spy_multiply(join, tiled_df, *columns):
        row_counts.append(tiled_df.count())
        return original_multiply(join, tiled_df, *columns)

    monkeypatch.setattr(jaccard._JaccardJoin, "_multiply", spy_multiply)
    base_text = generate_text(rng, 150)
    rows = [(doc_id, f"{base_text} own{doc_id}") for doc_id in range(3000)] + [
        (-1, generate_text(rng, 150))
    ]

    components_df = jaccard_components(documents(spark, rows), band_shingles=10_000)

    assert dict(components_df.groupBy("component_id").count().collect()) == {
        -1: 1,
        0: 3000,
    }
    assert sum(row_counts) < 1.1 * len(rows)


def make_templated_docs(seed, num_docs, twins=0):
    """Generate templated texts (12 slots, 8 values each) plus near-duplicates of the first ``twins``."""
    rng = random.Random(seed)
    slots = [
        [f"a{n} b{n} c{n} d{n} e{n} value{n}-{v}" for v in range(8)] for n in range(12)
    ]
    texts = [" ".join(map(rng.choice, slots)) for _ in range(num_docs)]
    texts += [
        text + " " + generate_text(rng, rng.randint(0, 20)) for text in texts[:twins]
    ]
    return list(enumerate(texts))


@pytest.fixture
def tile_cells(monkeypatch):
    """Record the total number of tile cells in each matrix product the join computes."""
    cell_counts = []
    original_multiply = jaccard._JaccardJoin._multiply

    def spy_multiply(join, tiled_df, tile, edge):
        cell_counts.append(
            sum(num_rows**2 for _, num_rows in tiled_df.groupBy(tile).count().collect())
        )
        return original_multiply(join, tiled_df, tile, edge)

    monkeypatch.setattr(jaccard._JaccardJoin, "_multiply", spy_multiply)
    return cell_counts


@pytest.mark.parametrize(
    "size, percent, count_links, split_rows", [(3, 90, False, 1024), (5, 80, True, 3)]
)
def test_signature_filtering_preserves_all_links(
    spark, monkeypatch, size, percent, count_links, split_rows
):
    monkeypatch.setattr(jaccard, "_CROWDED_RIVALS", 8)
    monkeypatch.setattr(jaccard, "_SPLIT_ROWS", split_rows)
    rows = make_templated_docs(size, 400, twins=150) + make_near_duplicate_chains(
        size, 200
    )

    docs_df = documents(spark, rows)
    components_df = jaccard_components(
        docs_df, size, percent / 100, 60_000, count_links=count_links
    )

    assert_matches_brute_force(components_df, rows, size, percent)


def test_templated_documents_have_near_linear_cost(spark, tile_cells):
    costs = []
    for num_docs in (2000, 8000):
        jaccard_components(
            documents(spark, make_templated_docs(1, num_docs, twins=num_docs // 4)),
            3,
            0.9,
        )
        costs.append(sum(tile_cells))
        tile_cells.clear()

    assert costs[1] < 5 * costs[0] and costs[1] < 200 * 8000


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_produces_no_links(spark, rows):
    assert_matches_brute_force(jaccard_components(documents(spark, rows)), rows, 5, 80)
