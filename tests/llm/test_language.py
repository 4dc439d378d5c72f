"""Tests for language identification: held-out accuracy and filter agreement with exact sets."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickfold.llm.language import identify_languages, train_language_filters


def make_labelled_rows(seed, num_docs, words):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), weights=[8, 1, 1], k=num_docs)
    return [
        (doc_id, generate_text(rng, words, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


def extract_ngrams(text):
    padded = f" {text.lower()}  ".encode()
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [(900, None, "en"), (901, "qqq qqq", None)]
    return train_language_filters(
        documents(spark, make_labelled_rows(1, 200, 80) + invalid_rows)
    )


def test_identifies_language_of_short_held_out_texts(spark, filters):
    held_out_df = with_conflicting_columns(
        documents(spark, make_labelled_rows(2, 300, 3)), "score", "lang_pred"
    )

    predictions = identify_languages(held_out_df, filters).collect()

    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.5 < row.score <= 1 and row["a.b"] == "kept" for row in predictions)


def test_prediction_uses_full_text_of_long_documents(spark, filters):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 40_000, 'de')}"

    assert (
        identify_languages(documents(spark, [(1, text)]), filters).first().lang_pred
        == "de"
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "12 + 3 = 15!", "a", "😀"]]

    predictions = identify_languages(documents(spark, rows), filters).collect()

    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_undersized_filters_are_corrected_for_false_positives(spark):
    # Ten synthetic languages with disjoint alphabets require two bytes per slot.
    rng = random.Random(4)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyz0123456789+-*/"[4 * n : 4 * n + 4] for n in range(10)
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=3000)), alphabet)
        for n, alphabet in enumerate(alphabets)
    ]
    model = train_language_filters(documents(spark, rows), slots=512)
    text = rows[9][1][:2000] + "".join(rng.choices("".join(alphabets), k=6000))

    (coverage,) = model.coverage(pa.array([text]))

    ngrams_by_lang = {lang: set(extract_ngrams(sample)) for _, sample, lang in rows}
    expected = [
        sum(g in ngrams_by_lang[lang] for g in extract_ngrams(text)) / len(text)
        for lang in model.languages
    ]
    assert model.false_positive_rates.min() > 0.3
    assert coverage == pytest.approx(expected, abs=0.06)


def test_recognizes_word_seen_once_in_large_training_set(spark):
    rng = random.Random(5)
    rows = [
        (1, f"{generate_text(rng, 60_000, 'en')} jackdaw", "en"),
        (2, generate_text(rng, 60_000, "de"), "de"),
    ]
    model = train_language_filters(documents(spark, rows))

    assert identify_languages(documents(spark, [(1, "jackdaw")]), model).first()[
        -2:
    ] == ("en", 1)


def test_filter_size_scales_with_ngram_cardinality(spark):
    # A synthetic language of random letters.
    text = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=400_000))

    model = train_language_filters(documents(spark, [(1, text, "rich")]))

    assert model.coverage(pa.array([text])).tolist() == [[1]]
    assert model.false_positive_rates.max() < 0.02


def test_predictions_tolerate_label_noise_and_match_exact_sets(spark):
    rng = random.Random(7)
    rows = make_labelled_rows(8, 3000, 200)
    rows = [
        (n, text, true_lang if n % 50 else rng.choice(list(SYLLABLES)))
        for n, text, true_lang in rows
    ]
    held_out_rows = [*make_labelled_rows(9, 200, 4), (900, "語語語", "en")] * 2
    model = train_language_filters(documents(spark, rows))

    predictions = identify_languages(documents(spark, held_out_rows), model).collect()

    counts = {lang: Counter() for lang in model.languages}
    for _, text, lang in rows:
        counts[lang].update(extract_ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def compute_score(text, lang):
        frequencies = [
            {label: counts[label][ngram] / totals[label] for label in counts}
            for ngram in extract_ngrams(text)
        ]
        matched = [freq for freq in frequencies if freq[lang]]
        return (
            (
                len(matched)
                + sum(8 * freq[lang] >= max(freq.values()) for freq in matched)
            )
            / 2
            / len(frequencies)
        )

    assert len(predictions) == len(held_out_rows)
    for row in predictions:
        best_lang = max(
            counts, key=lambda lang: (compute_score(row.text, lang), totals[lang])
        )
        assert row.lang_pred == best_lang == row.lang
        assert row.score == pytest.approx(compute_score(row.text, best_lang), abs=1e-4)


def test_without_training_text_everything_is_undetermined(spark, filters):
    empty_model = train_language_filters(documents(spark, []))

    assert identify_languages(documents(spark, [(1, "abc")]), empty_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), filters).collect() == []
