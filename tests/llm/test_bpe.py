"""Test prefix-based BPE against sequential pair merging and the ``tokenizers`` library."""

import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, documents, with_conflicting_columns
from tests.llm.test_token_counts import TEXTS_STRATEGY
from tickfold.llm.arrays import sizes_to_offsets
from tickfold.llm.bpe import Decoder, PrefixModel, decode_ids, encode_texts
from tickfold.llm.merges import BpeMerges
from tickfold.llm.tokenizer import Encoder, tokenizer_file

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(tokenizer_file(name))


@cache
def codec(name):
    return Encoder(PrefixModel(tokenizer_file(name))), Decoder(tokenizer_file(name))


def round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return tuple(ids), library(name).decode(ids, skip_special_tokens=False)


def apply_merges_sequentially(word, merges):
    while candidates := [
        (merges[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in merges
    ]:
        token, pos = min(candidates)
        word = [*word[:pos], token, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_random_merges_match_sequential_merging(seed):
    rng = random.Random(seed)
    num_symbols = 1 + seed % 3
    merges = {}
    while len(merges) < 40:
        pair = tuple(int((num_symbols + len(merges)) * rng.random() ** 2) for _ in "lr")
        merges.setdefault(pair, num_symbols + len(merges))
    words = [rng.choices(range(num_symbols), k=rng.randint(0, 70)) for _ in range(150)]

    flat_symbols, offsets = np.array(sum(words, [])), sizes_to_offsets(
        [len(word) for word in words]
    )
    tokens, offsets = BpeMerges(num_symbols, list(merges)).encode(flat_symbols, offsets)

    actual = [tokens[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(TEXTS_STRATEGY)
def test_encoding_matches_reference_library(name, texts):
    ids, offsets = codec(name)[0].ids(pa.array(texts, pa.string()))

    actual = [tuple(ids[start:stop].tolist()) for start, stop in pairwise(offsets)]
    assert actual == [round_trip(name, text)[0] for text in texts]


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)), max_size=5)
)
def test_decoding_matches_reference_library(name, id_lists):
    texts = codec(name)[1].decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()

    assert texts == [
        library(name).decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@parametrize_tokenizers
def test_edge_case_rows_round_trip_without_shuffle(spark, name):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    rows = [*make_edge_case_rows(), (900, long_word)]
    path = tokenizer_file(name)
    docs = with_conflicting_columns(documents(spark, rows, partitions=1), "IDS", "_0")

    decoded_df = decode_ids(encode_texts(docs, path), path)

    assert decoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "a.b",
        "_0",
        "ids",
        "text",
    ]
    assert Counter(
        (r.doc_id, r["_0"], tuple(r.ids), r.text) for r in decoded_df.collect()
    ) == Counter((doc_id, "kept", *round_trip(name, text)) for doc_id, text in rows)
    plans = [
        df._jdf.queryExecution().sparkPlan().toString() for df in (docs, decoded_df)
    ]
    assert len({plan.count("Exchange") for plan in plans}) == 1


def test_decoding_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 64, -1, 2**40],)], "ids array<bigint>"
    )

    assert [row.text for row in decode_ids(ids_df.coalesce(1), path).collect()] == [
        "",
        "",
        "a",
    ]
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
        lambda config: config["model"]["merges"].reverse(),
    ],
    ids=["dropout", "stripping token", "not byte-level", "merges out of order"],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_bytes())
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))

    with pytest.raises(ValueError):
        PrefixModel(str(tmp_path / "changed.json"))
