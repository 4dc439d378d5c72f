"""Exact batch tokenization using a ``tokenizers`` or ``sentencepiece`` file.

In common tokenizers, no token spans the end of a word and the whitespace after it. Texts are split
at those boundaries, and the library encodes each distinct segment once, in batches of equal byte
size. This avoids most of the work, and its memory use scales with the longest segment rather than
the longest text. A text with no such boundary, such as a single line of Chinese, is one segment.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from operator import itemgetter
from typing import Protocol
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tickfold.llm.arrays import (
    Strings,
    split_by_weight,
    sizes_to_offsets,
    split_by_bytes,
    byte_lengths,
    owners,
    pack_values,
    unpack_values,
)
from tickfold.llm.segment_cache import SegmentCache

TOKEN_ID = np.dtype("<u4")
BATCH_BYTES = 1 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CHARACTER = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
}

_LIBRARY_BATCH_BYTES = 128 << 10
_ROW_SEGMENTS = 64
_REMEMBERED_BYTES = 64 << 20

# The last two bytes of each non-ASCII character that some tokenizer treats as whitespace.
_MULTIBYTE_SPACES = [
    c for c in map(chr, range(0x80, 0x3001)) if c.isspace() or c in "\u180e▁"
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# Splitting is enabled only if the tokenizer gives the same output for this text, whole or split.
_PROBE_TEXT = (
    "  Two  words, it's 12.5,a.\n\n \tÉté \u0301a.,b\u00a0 c?! (d)\r\ne\nf.g  \n"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_safely(
    texts: Strings, delimiters: bytes, prefix: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before ``delimiters`` and return the segments with per-text offsets.

    Whitespace splits only after a non-whitespace character, and other delimiters only after an
    ASCII letter. A text's last character is never split off. ``prefix`` is prepended to each text.
    """
    data, text_offsets = unpack_values(texts, before=prefix)
    after_word = data[:-1] > 0x20
    after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    non_ascii = np.flatnonzero(data[1:-1] >= 0x80) + 1
    suffixes = data[non_ascii - 1].astype(np.uint16) << 8 | data[non_ascii]
    after_word[non_ascii[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False

    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in delimiters:
        is_boundary[1:-1] |= (data[1:] == delimiter) & (
            after_word if delimiter <= 0x20 else after_letter
        )
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_values(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _is_split_invariant(
    tokenize: Callable[[str], list], delimiters: bytes, prefix: bytes = b""
) -> bool:
    segments, _ = split_safely(pa.array([_PROBE_TEXT]), delimiters, prefix)
    return list(chain(*map(tokenize, segments.to_pylist()))) == tokenize(
        prefix.decode() + _PROBE_TEXT
    )


def find_safe_delimiters(
    pre_tokenize: Callable[[str], list], added_tokens: Iterable[str]
) -> bytes:
    """Return the delimiters that the pre-tokenizer splits before and no added token contains."""
    added_bytes = "".join(added_tokens).encode()
    return bytes(
        d
        for d in b" \n.,"
        if d not in added_bytes and _is_split_invariant(pre_tokenize, bytes([d]))
    )


def get_pre_tokenizer(tokenizer: tokenizers.Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into separately encoded words."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    return pre_tokenize


def entry_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    if all(character in BYTE_OF_CHARACTER for character in entry):
        return bytes(map(BYTE_OF_CHARACTER.get, entry))
    return entry.encode()


class Model(Protocol):
    """Encodes segments of texts prefixed with ``before`` and split at the delimiters in ``marks``."""

    marks: bytes
    before: bytes

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed into one binary value per segment."""


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.Array], segments: pa.Array
) -> pa.Array:
    chunks = [
        encode(segments[batch])
        for batch in split_by_bytes(segments, _LIBRARY_BATCH_BYTES)
    ]
    return pa.concat_arrays([pa.array([], pa.binary()), *chunks])


def _flatten_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)
    return ids, sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))


class TokenizersModel:
    """Wraps a ``tokenizers`` JSON file. With ``plain``, special tokens encode as ordinary text."""

    before = b""

    def __init__(self, path: str, plain: bool = False):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = plain
        added_tokens = self._library.get_added_tokens_decoder().values()
        delimiters = find_safe_delimiters(
            get_pre_tokenizer(self._library), (token.content for token in added_tokens)
        )
        self.marks = b"" if any(token.rstrip for token in added_tokens) else delimiters

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed into one binary value per segment."""
        return _encode_in_batches(self._encode_joined, segments)

    def spellings(self) -> pa.Array:
        """Return the raw bytes for each token id in a byte-level vocabulary."""
        entries = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return pa.array([entry_bytes(entry or "") for entry in entries], pa.binary())

    def _encode_joined(self, segments: pa.Array) -> pa.Array:
        """Encode many segments per row, since per-input overhead costs as much as encoding a word.

        Segments are concatenated only at safe split points. Token offsets map the ids back to their
        segments, so a segment that Unicode normalization would change ends its row.
        """
        data, byte_offsets = unpack_values(segments)
        safe_segments, _ = split_safely(
            pack_values(data, byte_offsets[[0, -1]]), self.marks
        )
        is_joined = np.isin(
            byte_offsets[:-1], sizes_to_offsets(byte_lengths(safe_segments))[1:-1]
        )
        texts = segments[:-1].to_numpy(zero_copy_only=False)
        is_joined[1:] &= np.fromiter(map(partial(is_normalized, "NFKC"), texts), bool)
        is_joined[::_ROW_SEGMENTS] = False
        row_offsets = np.append(np.flatnonzero(~is_joined), len(segments))
        rows = (
            pack_values(data, byte_offsets[row_offsets]).view(pa.string()).to_pylist()
        )
        encodings = self._library.encode_batch(rows, add_special_tokens=False)

        ids, id_offsets = _flatten_lists([encoding.ids for encoding in encodings])
        spans = chain.from_iterable(encoding.offsets for encoding in encodings)
        row_ids = owners(id_offsets)
        char_offsets = sizes_to_offsets(pc.utf8_length(segments).to_numpy())
        starts = char_offsets[row_offsets[row_ids]] + np.fromiter(
            map(itemgetter(0), spans), np.int64
        )
        segment_ids = (
            np.minimum(
                np.searchsorted(char_offsets, starts, "right"), row_offsets[row_ids + 1]
            )
            - 1
        )
        return pack_values(
            ids, sizes_to_offsets(np.bincount(segment_ids, minlength=len(segments)))
        )


class SentencePieceModel:
    """Wraps a SentencePiece ``.model`` file. Its dummy prefix replaces a segment's leading space."""

    before = b" "

    def __init__(self, path: str):
        self._library = sentencepiece.SentencePieceProcessor(model_file=path)
        spans_words = any(re.search("[^▁]▁", piece) for piece in self._pieces())
        is_invariant = _is_split_invariant(
            lambda text: self._lists([text])[0], b" ", self.before
        )
        self.marks = b" " if is_invariant and not spans_words else b""

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed into one binary value per segment."""
        return _encode_in_batches(self._encode_each, segments)

    def spellings(self) -> pa.Array:
        """Return the raw bytes for each token id, decoding space markers and byte-fallback pieces."""
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(i)
                else piece.replace("▁", " ")
            )
            for i, piece in enumerate(self._pieces())
        ]
        return pa.array(decoded, pa.binary())

    def _pieces(self) -> list[str]:
        return self._library.id_to_piece(list(range(self._library.get_piece_size())))

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        return pack_values(
            *_flatten_lists(self._lists(segments.to_numpy(zero_copy_only=False)))
        )

    def _lists(self, segments: Iterable[str]) -> list[list[int]]:
        return self._library.encode(
            [segment[1:] for segment in segments], num_threads=1
        )


class Encoder:
    """Caching encoder whose output matches running the model or tokenizer file on whole texts.

    No special tokens are added, and null is treated as empty text. Texts are encoded whole if the
    tokenizer has no safe delimiters. ``cache_bytes`` trades memory for speed without affecting ids.
    """

    def __init__(self, model: Model | str, cache_bytes: int | None = None):
        if isinstance(model, str):
            model = (
                SentencePieceModel if model.endswith(".model") else TokenizersModel
            )(model)
        self._model = model
        self._cache = SegmentCache(
            model.encode, TOKEN_ID, cache_bytes or _REMEMBERED_BYTES
        )

    def lengths(self, texts: Strings, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text without materializing its full id sequence."""
        counts = np.zeros(len(texts), np.int64)
        for batch in split_by_bytes(texts, batch_bytes):
            segments, text_offsets = split_safely(
                texts[batch], self._model.marks, self._model.before
            )
            sizes = [
                byte_lengths(ids)[indices]
                for ids, indices in self._coded(segments, batch_bytes)
            ]
            id_offsets = (
                sizes_to_offsets(np.concatenate([*sizes, [0]])) // TOKEN_ID.itemsize
            )
            counts[batch] = np.diff(id_offsets[text_offsets])
        return counts

    def ids(
        self, texts: Strings, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        segments, text_offsets = split_safely(
            texts, self._model.marks, self._model.before
        )
        chunks = [
            ids.take(indices) for ids, indices in self._coded(segments, BATCH_BYTES)
        ]
        ids, id_offsets = unpack_values(
            pa.chunked_array(chunks, pa.binary()), dtype=TOKEN_ID
        )
        offsets = id_offsets[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _coded(
        self, segments: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the token ids of each chunk's distinct segments and its dictionary indices.

        Multiple chunks occur only for a text much longer than a batch.
        """
        for chunk in split_by_weight(byte_lengths(segments), 2 * batch_bytes):
            dict_array = segments[chunk].dictionary_encode()
            yield self._cache.encode(
                dict_array.dictionary
            ), dict_array.indices.to_numpy()


@lru_cache(maxsize=1)
def encoder(
    *paths: str,
    model: Callable[..., Model] | None = None,
    cache_bytes: int | None = None
) -> Encoder:
    """Return the worker's cached encoder for a tokenizer file, or for ``model(*paths)``.

    The files must be available on every executor.
    """
    return Encoder(model(*paths) if model else paths[0], cache_bytes)
