"""Compare token counts and IDs with the reference tokenizers run on unsplit text."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import make_edge_case_rows, documents, with_conflicting_columns
from tests.support import collect_row_counts
from tickfold.llm.arrays import split_by_bytes
from tickfold.llm.segment_cache import SegmentCache
from tickfold.llm.token_counts import count_tokens
from tickfold.llm.tokenizer import Encoder, split_safely, tokenizer_file

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t\r.,'sa1É\u0301\xa0\N{EM SPACE}\x85\x1c▁語😀",
    "the",
    "<|endoftext|>",
    "<s>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), max_size=5
)


@cache
def library(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


get_cached_encoder = cache(Encoder)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows()
    path = tokenizer_file(name)

    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        path,
        batch_bytes=2000,
    )

    assert collect_row_counts(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "`a.b`")
    ) == Counter(
        (doc_id, len((text or "").encode()), len(library(path)(text or "")), "kept")
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_splitting_preserves_token_ids(name, texts):
    path = tokenizer_file(name)

    ids, offsets = get_cached_encoder(path).ids(pa.array(texts, pa.string()), end_id=7)

    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [[*library(path)(text), 7] for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batch_encoding_matches_reference_for_mixed_unicode_scripts(name):
    rng, path = random.Random(1), tokenizer_file(name)
    blocks = [
        (0, 0x180),
        (0x300, 0x400),
        (0x900, 0x1200),
        (0x1E00, 0x2200),
        (0xF900, 0x1F700),
    ]
    scripts = [[*map(chr, range(*block))] for block in blocks] + [
        FRAGMENTS,
        " .,",
        "ab",
    ] * 2
    texts = ["".join(map(rng.choice, rng.choices(scripts, k=40))) for _ in range(4000)]

    ids, offsets = Encoder(path).ids(pa.array(texts))

    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [*map(library(path), texts)]


def test_text_is_not_split_when_tokenizer_merges_across_words(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True, use_regex=False)
    path = str(tmp_path / "unsplit.json")
    tokenizer.save(path)
    text = "one.two,three\nfour five"

    assert Encoder(path).lengths(pa.array([text])).tolist() == [
        len(library(path)(text))
    ]


def test_splits_only_at_word_ends():
    segments, offsets = split_safely(pa.array(["a  b\nc ", None, "x\xa0 y z"]), b" \n")

    assert segments.to_pylist() == ["a", "  b", "\nc ", "x\xa0 y", " z"]
    assert offsets.tolist() == [0, 3, 3, 5]


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 936] * 10 + ["y" * 36] * 100)

    sizes = [batch.stop - batch.start for batch in split_by_bytes(texts, 5000)]

    assert sizes == [5, 5, 50, 50]
    assert not list(split_by_bytes(texts[:0], 5000))


def test_count_tokens_handles_empty_input_and_avoids_shuffle(spark):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string")
    counts_df = count_tokens(empty_df, tokenizer_file(TOKENIZER_FILES[0]))

    assert counts_df.collect() == []
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_cache_eviction_preserves_counts(monkeypatch):
    monkeypatch.setattr("tickfold.llm.tokenizer._REMEMBERED_BYTES", 500)
    path = tokenizer_file(TOKENIZER_FILES[1])
    texts = [text or "" for _, text in make_edge_case_rows()]

    counts = Encoder(path).lengths(pa.array(texts), batch_bytes=3000)

    assert np.array_equal(counts, [len(library(path)(text)) for text in texts])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_without_word_boundaries_is_not_split(name):
    path = tokenizer_file(name)
    text = "日本語の文章には空白がない。" * 5000

    counts = get_cached_encoder(path).lengths(pa.array([text]), batch_bytes=3000)

    assert counts.tolist() == [len(library(path)(text))]


def test_cache_under_pressure_is_correct_and_rarely_recomputes_hot_segments():
    rng, cache_misses = random.Random(1), []

    def reverse_bytes(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [text.encode()[::-1] for text in segments.to_pylist()], pa.binary()
        )

    cache = SegmentCache(reverse_bytes, np.dtype(np.uint8), size=40_000)
    for _ in range(200):
        rare_segments = {
            "\0" * rng.randint(0, 26) + rng.choice(["", *"abcdefgh"]) for _ in range(20)
        }
        segments = ["the", *rare_segments]
        assert cache.encode(pa.array(segments)).to_pylist() == [
            s.encode()[::-1] for s in segments
        ]
    assert cache_misses.count("the") < 20
