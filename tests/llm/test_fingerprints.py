"""Test fingerprint feature selection against naive loops, and similarity against known overlaps."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickfold.llm import arrays, fingerprints
from tickfold.llm.fingerprints import (
    WINDOW,
    bit_overlap,
    compare_texts,
    digests,
    fingerprint,
    likeness,
)


def digest(text):
    return digests(pa.array([text], pa.string()))[0]


def feature_set(text):
    return set(fingerprints._extract_features(pa.array([text]))[1].tolist())


def exact_dice_similarity(*texts):
    left, right = map(feature_set, texts)
    return 2 * len(left & right) / (len(left) + len(right))


def test_sliding_entropies_match_per_window_calculation():
    data = (generate_text(random.Random(1), 60, "de") + "=" * 50).encode()

    actual = fingerprints.window_entropies(np.frombuffer(data, np.uint8)) / 65536

    window_counts = [
        Counter(data[i : i + WINDOW]).values() for i in range(len(data) - WINDOW + 1)
    ]
    expected = [
        -sum(count / WINDOW * math.log2(count / WINDOW) for count in counts)
        for counts in window_counts
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_selects_windows_most_often_ranked_rarest_as_features():
    text = generate_text(random.Random(2), 400)
    entropies = fingerprints.window_entropies(np.frombuffer(text.encode(), np.uint8))
    rarity = abs(entropies - int(fingerprints.TYPICAL_ENTROPY * 65536))
    neighbourhood_size = fingerprints.NEIGHBOURHOOD
    votes = Counter(
        max(
            range(max(start, 0), min(start + neighbourhood_size, len(rarity))),
            key=rarity.__getitem__,
        )
        for start in range(1 - neighbourhood_size, len(rarity))
    )
    selected_offsets = sorted(
        offset for offset, count in votes.items() if count >= fingerprints.MIN_VOTES
    )

    _, hashes = fingerprints._extract_features(pa.array([text]))

    _, expected = fingerprints._extract_features(
        pa.array([text[i : i + WINDOW] for i in selected_offsets])
    )
    assert hashes.tolist() == expected.tolist()


def test_digest_is_independent_of_batching(monkeypatch):
    texts = [text for _, text in make_edge_case_rows()]
    unbatched_digests = list(map(digest, texts))
    monkeypatch.setattr(fingerprints, "_STRIDE", 101)

    assert digests(pa.array(texts)) == unbatched_digests
    assert [bool(text_digest) for text_digest in unbatched_digests] == [
        bool(text) for text in texts
    ]


@pytest.mark.parametrize("words", [400, 30_000])
@pytest.mark.parametrize("share", [0.0, 0.25, 0.5, 0.9])
def test_similarity_approximates_overlap_regardless_of_position(words, share):
    rng = random.Random(words)
    text = generate_text(rng, words)
    overlap_length = int(share * len(text))
    edited = (
        generate_text(rng, 2 * words)[: len(text) - overlap_length]
        + text[:overlap_length]
    )

    similarity = bit_overlap(digest(text), digest(edited))

    assert similarity == pytest.approx(share, abs=0.1)
    assert similarity == bit_overlap(digest(edited), digest(text))


@pytest.mark.parametrize("share", [0.0, 0.3, 0.8])
def test_bloom_filter_bits_match_features_and_similarity_approximates_dice(share):
    rng = random.Random(3)
    text = generate_text(rng, 4000)
    texts = [text, text[: int(share * len(text))] + generate_text(rng, 1500)]
    features = sorted(feature_set(text))

    similarity = bit_overlap(*map(digest, texts))

    filter_bits = fingerprints.FILTER_BITS
    hash_indices = range(fingerprints.BITS_PER_FEATURE)
    num_filters = next(
        2**n for n in range(9) if 2**n * fingerprints.FILTER_FEATURES >= len(features)
    )
    keyed_features = zip(
        arrays.splitmix64(np.array(features, np.uint64)).tolist(), features
    )
    expected_bits = {
        key % num_filters * filter_bits + feature // filter_bits**i % filter_bits
        for key, feature in keyed_features
        for i in hash_indices
    }
    assert (
        set(np.flatnonzero(np.unpackbits(np.frombuffer(digest(text), np.uint8))))
        == expected_bits
    )
    assert similarity == pytest.approx(exact_dice_similarity(*texts), abs=0.03)


@pytest.mark.parametrize("kept", [20, 3000, 40_000, 150_000])
def test_similarity_approximates_dice_across_digest_lengths(kept):
    text = generate_text(random.Random(4), 40_000)
    texts = [text, text[-kept:] + generate_text(random.Random(5), kept // 10)]

    similarity = bit_overlap(*map(digest, texts))

    assert similarity == pytest.approx(exact_dice_similarity(*texts), abs=0.03)
    assert similarity == bit_overlap(*map(digest, reversed(texts)))


def test_similarity_is_robust_to_paragraph_reordering():
    rng = random.Random(6)
    paragraphs = [generate_text(rng, 150) for _ in range(200)]

    texts = ["\n".join(paragraphs), "\n".join(rng.sample(paragraphs, len(paragraphs)))]

    assert bit_overlap(*map(digest, texts)) > 0.9


def test_every_row_has_fingerprint_with_self_similarity_of_one(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")

    fingerprinted_df = docs.withColumn("fingerprint", fingerprint("text"))
    scores = [likeness("fingerprint", other) for other in ("fingerprint", "lang")]
    scored_rows = fingerprinted_df.select("text", "fingerprint", *scores).collect()

    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(
        {text for _, text in rows}
    )
    for text, text_digest, self_similarity, null_similarity in scored_rows:
        assert (bool(text_digest), self_similarity, null_similarity) == (
            bool(text),
            1,
            0 if text else 1,
        )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_compare_texts_matches_separate_fingerprint_comparison(spark):
    docs = documents(spark, make_edge_case_rows()).selectExpr(
        "text", "left(text, 400) AS head"
    )
    text_fingerprint = fingerprint("text")
    head_fingerprint = fingerprint("head")

    result_df = docs.select(
        compare_texts("text", "head"),
        text_fingerprint,
        head_fingerprint,
        likeness(text_fingerprint, head_fingerprint),
    )

    for comparison, text_digest, head_digest, similarity in result_df.collect():
        assert comparison == [(text_digest, 1), (head_digest, similarity)]
