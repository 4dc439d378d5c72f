"""Encode texts to token ids with a byte-level BPE vocabulary, and decode ids back to text.

Words are tokenized by the dynamic programming algorithm in :mod:`tickfold.llm.merges`. Only
normalisation and pre-tokenization are delegated to the ``tokenizers`` library, because matching its
ids requires its exact Unicode tables. Neither operation shuffles, and both limit batches by bytes.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tickfold.llm import arrays
from tickfold.llm.merges import BpeMerges
from tickfold.llm.staging import ship_package
from tickfold.llm.tokenizer import (
    BATCH_BYTES,
    BYTE_OF_CHARACTER,
    TOKEN_ID,
    encoder,
    entry_bytes,
    get_pre_tokenizer,
    find_safe_delimiters,
)

# Model and added-token options that must be disabled in the vocabulary file.
_UNSUPPORTED_OPTIONS = (
    *("dropout", "continuing_subword_prefix", "ignore_merges"),
    *("single_word", "lstrip", "rstrip", "normalized"),
)

# Added token n uses this code point plus n as its placeholder, outside the byte-level alphabet.
_FIRST_PLACEHOLDER_ID = 0x200


def encode_texts(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the ``text`` column with ``ids``, the token ids of the full text.

    ``tokenizer`` is the path to a byte-level BPE ``.json`` file; other types are rejected. The ids
    match the ``tokenizers`` library's output without truncation, padding or added special tokens. A
    special token that appears literally in a text is encoded as that token.

    Returns one row per input row, including duplicates, so empty input gives empty output. Null or
    empty text has no ids. Runtime is linear in text length, even if the text is a single word.
    """
    _read_vocabulary(tokenizer)

    def encode_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        for chunk in arrays.split_by_bytes(texts, BATCH_BYTES):
            ids, offsets = encoder(tokenizer, model=PrefixModel).ids(texts[chunk])
            yield chunk, pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )

    ids_field = StructField("ids", ArrayType(IntegerType()))
    return _derive_column(docs_df, "text", ids_field, encode_chunks, keep=False)


def decode_ids(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids`` into a new ``text`` column as ``tokenizers`` would, keeping special tokens.

    A byte-level decoder restores the bytes and replaces invalid UTF-8 with U+FFFD. If the vocabulary
    has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null list
    decodes to an empty string. Returns one row per input row.
    """
    _read_vocabulary(tokenizer)

    def decode_chunks(id_lists: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy() * np.int64(
            TOKEN_ID.itemsize
        )
        for chunk in arrays.split_by_weight(sizes + arrays.ROW_BYTES, BATCH_BYTES):
            yield chunk, _get_decoder(tokenizer).decode(id_lists[chunk])

    return _derive_column(
        df, "ids", StructField("text", StringType()), decode_chunks, keep=True
    )


class PrefixModel:
    """Byte-level BPE model for :class:`tickfold.llm.tokenizer.Encoder`.

    The base symbols are the bytes, their end-of-word variants if the vocabulary has them, and the
    added tokens, which are never merged.
    """

    before = b""

    def __init__(self, path: str):
        config = _read_vocabulary(path)
        model = config["model"]
        added_tokens = _get_added_token_ids(config)
        suffix = model.get("end_of_word_suffix") or ""
        symbols = dict.fromkeys(
            [*BYTE_OF_CHARACTER, *(c + suffix for c in BYTE_OF_CHARACTER)]
        )
        token_indices = {
            token: index for index, token in enumerate(symbols, len(added_tokens))
        }
        self._merges = BpeMerges(
            len(added_tokens) + len(symbols),
            _index_merges(model, token_indices, len(added_tokens)),
        )
        self._ids = np.array(
            [*added_tokens.values(), *map(model["vocab"].get, token_indices)], TOKEN_ID
        )

        self._stand_ins = {
            token: [chr(code)]
            for code, token in enumerate(added_tokens, _FIRST_PLACEHOLDER_ID)
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({longest_first or '(?!)'})")
        # Lookup tables from code point to symbol, for word-internal and word-final positions.
        alphabet = [*map(chr, range(_FIRST_PLACEHOLDER_ID))]
        self._inner, self._final = (
            np.array(
                [
                    *(token_indices.get(c + ending, 0) for c in alphabet),
                    *range(len(added_tokens)),
                ]
            )
            for ending in ("", suffix)
        )

        minimal_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._pre_tokens = get_pre_tokenizer(
            tokenizers.Tokenizer.from_str(json.dumps(minimal_config))
        )
        self.marks = find_safe_delimiters(self._pre_tokens, added_tokens)

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids, packed into one binary value."""
        segment_words = [
            self._words(text) for text in segments.to_numpy(zero_copy_only=False)
        ]
        words = list(chain.from_iterable(segment_words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = arrays.sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self._inner[code_points]
        word_ends = word_offsets[word_offsets > 0] - 1
        symbols[word_ends] = self._final[code_points[word_ends]]
        tokens, token_offsets = self._merges.encode(symbols, word_offsets)
        segment_offsets = arrays.sizes_to_offsets(
            np.fromiter(map(len, segment_words), np.int64)
        )
        return arrays.pack_values(self._ids[tokens], token_offsets[segment_offsets])

    def _words(self, text: str) -> list[str]:
        if not self._around_added.search(text):
            return self._pre_tokens(text)
        parts = filter(None, self._around_added.split(text))
        return [
            *chain(
                *(self._stand_ins.get(part) or self._pre_tokens(part) for part in parts)
            )
        ]


class Decoder:
    """Decodes lists of token ids to text; see :func:`decode_ids`."""

    def __init__(self, path: str):
        config = _read_vocabulary(path)
        token_to_id = config["model"]["vocab"] | _get_added_token_ids(config)
        to_bytes, self._between = (
            (entry_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in token_to_id.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._is_known = np.array(
            [n in id_to_bytes for n in range(-1, len(self._spellings) + 1)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = pc.list_flatten(id_lists).cast(pa.int64()).fill_null(-1).to_numpy()
        is_known = self._is_known.take(ids + 1, mode="clip")
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets = arrays.sizes_to_offsets(is_known)[offsets].astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids[is_known])
        )
        joined = pc.binary_join(token_bytes, self._between).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=1)
def _get_decoder(path: str) -> Decoder:
    return Decoder(path)


def _read_vocabulary(path: str) -> dict:
    """Load a vocabulary file and validate that it uses only plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    sections = [model, *config["added_tokens"]]
    if unsupported := [
        name
        for name in _UNSUPPORTED_OPTIONS
        if any(section.get(name) for section in sections)
    ]:
        raise ValueError(
            f"{path} uses {', '.join(unsupported)}, which this encoder does not support"
        )
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if (
        (model.get("type"), decoder["type"]) != ("BPE", "ByteLevel")
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(
            byte + suffix not in model["vocab"]
            for byte in BYTE_OF_CHARACTER
            for suffix in suffixes
        )
    ):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    return config


def _get_added_token_ids(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _index_merges(
    model: dict, token_indices: dict[str, int], start_index: int
) -> list[tuple[int, int]]:
    """Return the merges as index pairs, adding each merged token to ``token_indices`` in place.

    The values of ``token_indices`` start at ``start_index``.
    """
    pairs = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_indices
            or right not in token_indices
            or left + right in token_indices
        ):
            raise ValueError(
                f"Merging {left} and {right} does not make a new token of older ones"
            )
        pairs.append((token_indices[left], token_indices[right]))
        token_indices[left + right] = start_index + len(token_indices)
    return pairs


def _derive_column(
    df: DataFrame,
    input_col: str,
    output_field: StructField,
    transform: Callable[[pa.Array], Iterator[tuple[slice, pa.Array]]],
    keep: bool,
) -> DataFrame:
    """Add a column by applying ``transform`` to ``input_col``, which is dropped unless ``keep``.

    Unlike an Arrow UDF, this streams results in chunks instead of buffering a whole batch's output.
    """
    ship_package(df.sparkSession)
    names = [name.lower() for name in df.columns]
    input_index = names.index(input_col)
    retained_indices = [
        n
        for n, name in enumerate(names)
        if name != output_field.name and (keep or n != input_index)
    ]
    renamed_df = df.toDF(*[f"_{n}" for n in range(len(names))])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, values in transform(batch.column(input_index)):
                yield batch[chunk].append_column(output_field.name, values).select(
                    [*retained_indices, len(names)]
                )

    result_df = renamed_df.mapInArrow(
        transform_batches,
        StructType([*(renamed_df.schema[n] for n in retained_indices), output_field]),
    )
    return result_df.select(
        *[col(f"_{n}").alias(df.columns[n]) for n in retained_indices],
        output_field.name,
    )
