"""Tokenize text and compute 64-bit hashes of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import xxhash

from tickfold.llm.arrays import (
    GOLDEN_MULTIPLIER,
    Strings,
    sliding_uint64,
    splitmix64,
    unpack_values,
)

# Hashing is vectorized, eight bytes per step; the rare longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    starts: np.ndarray  # Byte offset of each word within its text
    bounds: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count


def split_words(texts: Strings) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, text_offsets = unpack_values(texts, after=b" ")
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    bounds = np.searchsorted(starts, text_offsets)
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(bounds))
    return Words(_hash_words(data, starts, sizes), relative_starts, bounds)


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = splitmix64(chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    pending_idx = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending_idx] - offset
        chunk = (
            chunks[starts[pending_idx] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_idx] = splitmix64(hashes[pending_idx] + chunk)
        pending_idx = pending_idx[remaining_bytes > 8]
    for i in pending_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return splitmix64(hashes + sizes.view(np.uint64))


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the last word."""
    padded = np.concatenate([words, np.zeros(ngram_size, np.uint64)])
    hashes, span = padded, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = hashes[:-span] * pow(GOLDEN_MULTIPLIER, span, 2**64) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_MULTIPLIER + padded[span:]
            span += 1
    return splitmix64(hashes[: len(words)])
