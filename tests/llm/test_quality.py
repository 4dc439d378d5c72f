"""Tests for the Kneser-Ney model against a reference, and the quality classifier on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickfold.llm.kneser_ney import REPEAT_WINDOW_BYTES, train_kneser_ney
from tickfold.llm.quality import classify_quality, filter_trusted_documents
from tickfold.sources.frames import create_local_dataframe


class ReferenceKneserNey:
    """Dictionary-based reference implementation of byte-level interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts if text for ngram in self.grams(text))
        for ngram_size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[ngram_size] = [0, 0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[ngram_size] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def chance(self, ngram):
        lower_order_prob = self.chance(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        return 2 ** (
            -sum(n * math.log2(self.chance(g)) for g, n in ngram_counts.items())
            / ngram_counts.total()
        )

    def echo(self, text):
        ngrams = self.grams(text)
        surprisal = {ngram: -math.log2(self.chance(ngram)) for ngram in set(ngrams)}
        repeated_ngrams = [
            g
            for i, g in enumerate(ngrams)
            if g in ngrams[max(0, i - REPEAT_WINDOW_BYTES) : i]
        ]
        return sum(map(surprisal.get, repeated_ngrams)) / sum(
            map(surprisal.get, ngrams)
        )


@pytest.mark.parametrize("order", [2, 5, 7])
def test_perplexity_matches_reference(spark, order):
    rng = random.Random(order)
    trusted_texts = [
        None,
        "",
        *(
            generate_text(rng, 40, lang)
            for lang in ("en", "de", "ru")
            for _ in range(8)
        ),
    ]
    reference = ReferenceKneserNey(trusted_texts, order)
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "Perplexity", "row", "block", "label", "_1"
    )

    model = train_kneser_ney(documents(spark, list(enumerate(trusted_texts))), order)
    scored_rows = classify_quality(docs_df, model, block_bytes=20_000).collect()

    context = reference.grams(trusted_texts[2])[9][:-1]
    assert sum(
        reference.chance(context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row.row == row.block == row["a.b"] == row["_1"] == "kept"
        if row.text:
            assert row.perplexity == pytest.approx(
                reference.perplexity(row.text), rel=1e-5
            )
            assert row.echo == pytest.approx(
                reference.echo(row.text), rel=1e-5, abs=1e-9
            )
        else:
            assert (row.perplexity, row.echo, row.keep) == (None, None, False)


def test_rejects_corrupted_text_and_keeps_clean_text_even_in_unseen_language(spark):
    rng = random.Random(5)
    model = train_kneser_ney(
        documents(spark, [(n, generate_text(rng, 200)) for n in range(60)])
    )
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    # The email address and corrupted text are synthetic.
    clean_rows[0] = (0, f"{generate_text(rng, 5)} jo@example.org", "en")
    corrupted_rows = [
        (100 + n, generate_text(rng, 80).upper().replace(" ", "!! "), "en")
        for n in range(5)
    ]

    scored_rows = classify_quality(
        documents(spark, clean_rows + corrupted_rows), model
    ).collect()

    assert {row.doc_id for row in scored_rows if row.keep} == set(range(80))


def test_rejects_repetitive_text_unless_typical_for_its_language(spark):
    rng = random.Random(7)
    model = train_kneser_ney(
        documents(spark, [(n, generate_text(rng, 200)) for n in range(60)])
    )

    def make_repetitive_text():
        """Generate deliberately corrupted text that repeats each word eight times."""
        return " ".join(
            word for word in generate_text(rng, 10).split() for _ in range(8)
        )

    rows = [(n, generate_text(rng, 80), "en") for n in range(30)]
    rows += [(n, make_repetitive_text(), "chant") for n in range(30, 40)]
    rows += [(n, make_repetitive_text(), "en") for n in range(40, 45)]

    scored_rows = classify_quality(documents(spark, rows), model).collect()

    assert all(row.perplexity <= row.perplexity_limit for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.keep} == set(range(40))


@pytest.mark.parametrize("kind", ["exact", "near", "near stutter"])
def test_duplicate_clusters_do_not_skew_thresholds(spark, kind):
    rng = random.Random(9)
    model = train_kneser_ney(
        documents(spark, [(n, generate_text(rng, 200)) for n in range(60)])
    )

    def make_corrupted_text():
        """Generate deliberately corrupted synthetic text."""
        if "stutter" in kind:
            return f"{generate_text(rng, 1)} " * 80
        return generate_text(rng, 80).upper().replace(" ", "!! ")

    def make_duplicate(text):
        words = text.split()
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        return text if kind == "exact" else " ".join(words)

    clean_texts, corrupted_texts = [generate_text(rng, 80) for _ in range(95)], [
        make_corrupted_text() for _ in range(5)
    ]
    baseline_df = documents(spark, list(enumerate(clean_texts + corrupted_texts)))
    clean_texts += [make_duplicate(clean_texts[0]) for _ in range(100)]
    corrupted_texts += [make_duplicate(corrupted_texts[0]) for _ in range(100)]

    scored_rows = classify_quality(
        documents(spark, list(enumerate(clean_texts + corrupted_texts))), model
    ).collect()

    assert len(scored_rows) == 300
    assert {row.doc_id for row in scored_rows if row.keep} == set(
        range(len(clean_texts))
    )
    thresholds = {
        row.text: (row.perplexity_limit, row.echo_limit) for row in scored_rows
    }
    for row in classify_quality(baseline_df, model).collect():
        expected = (row.perplexity_limit, row.echo_limit)
        assert thresholds[row.text] == pytest.approx(
            expected, rel=0 if kind == "exact" else 0.01
        )


def test_identical_text_is_counted_separately_per_language(spark):
    model = train_kneser_ney(documents(spark, []))
    rows = [
        (n, "the same four words", lang)
        for n, lang in enumerate(["en", "de", "", None] * 2)
    ]

    assert classify_quality(documents(spark, rows), model).where("keep").count() == len(
        rows
    )


def test_training_counts_duplicates_once_and_preserves_unique_ngrams(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, 200) for _ in range(20)]
    near_duplicates = [f"{texts[0]} {suffix}" for suffix in range(20)]

    def compute_ngram_shares(trusted_texts):
        model = train_kneser_ney(documents(spark, list(enumerate(trusted_texts))))
        return dict(model.grams.select("gram", "share").collect())

    baseline = compute_ngram_shares(texts)
    with_duplicates = compute_ngram_shares(texts + near_duplicates)

    assert compute_ngram_shares(texts + texts[:1] * 20) == pytest.approx(baseline)
    assert sum(
        abs(with_duplicates[ngram] - baseline[ngram]) for ngram in baseline
    ) < 0.05 * sum(baseline.values())
    expected_ngrams = {
        ngram
        for text in near_duplicates
        for ngram in ReferenceKneserNey([], 5).grams(text)
    }
    assert all(
        with_duplicates[int.from_bytes(ngram + b"\x01", "little")] > 0
        for ngram in expected_ngrams
    )


def test_scores_are_independent_of_position_in_block(spark):
    rng = random.Random(8)
    model = train_kneser_ney(documents(spark, [(0, generate_text(rng, 200))]))
    texts = ["there", "there", *["wher sting " * 70_000] * 3, "there"]

    scored_rows = classify_quality(
        documents(spark, list(enumerate(texts)), 1), model
    ).collect()

    assert len({(row.text, row.perplexity, row.echo) for row in scored_rows}) == 2


def test_threshold_without_margin_matches_per_language_quantile(spark):
    rng = random.Random(6)
    model = train_kneser_ney(
        documents(spark, [(n, generate_text(rng, 50)) for n in range(20)])
    )
    langs = ["en", "de", None] * 50
    rows = [
        (n, generate_text(rng, 6, lang or "ru"), lang) for n, lang in enumerate(langs)
    ]

    threshold_options = {"quantile": 0.6, "margin": 1, "allowance_bits": 0}
    scored_rows = classify_quality(
        documents(spark, rows), model, **threshold_options
    ).collect()

    for lang in ("en", "de", None):
        lang_scores = sorted(
            (r.perplexity, r.perplexity_limit, r.keep)
            for r in scored_rows
            if r.lang == lang
        )
        assert lang_scores[29][0] <= lang_scores[29][1] <= lang_scores[29][0] * 1.002
        assert all(
            keep == (perplexity <= threshold)
            for perplexity, threshold, keep in lang_scores
        )


def test_empty_model_assigns_uniform_byte_probabilities(spark):
    model = train_kneser_ney(documents(spark, []))

    (row,) = classify_quality(documents(spark, [(1, "abc")]), model).collect()

    assert (row.perplexity, row.keep) == (256, True)
    assert classify_quality(documents(spark, []), model).count() == 0


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels = create_local_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )

    assert sorted(
        row.doc_id for row in filter_trusted_documents(docs_df, labels).collect()
    ) == [1, 5]
