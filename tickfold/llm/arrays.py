"""Vectorized NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Strings = pa.Array | pa.ChunkedArray

# Per-row overhead on top of the text, so that batches of empty texts are also bounded.
ROW_BYTES = 64

# 2 ** 64 divided by the golden ratio: the standard Fibonacci hashing multiplier.
GOLDEN_MULTIPLIER = 0x9E3779B97F4A7C15


def unpack_values(
    values: Strings, before: bytes = b"", after: bytes = b"", dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings or binaries into data and offsets, wrapping each in ``before`` and ``after``.

    Nulls are treated as empty. Offsets are measured in elements of ``dtype``.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(x, pa.large_binary()) for x in (before, after, b"")
        )
        values = pc.binary_join_element_wise(prefix, values, suffix, separator)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_values(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets. The inverse of ``unpack_values``."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_lengths(values: Strings) -> np.ndarray:
    """Return the byte length of each value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices of similar weight, each at most ``limit`` plus one item."""
    offsets = sizes_to_offsets(weights)
    targets = np.linspace(
        0, offsets[-1], max(1, -(-offsets[-1] // limit)), endpoint=False
    )
    split_points = np.unique(np.append(np.searchsorted(offsets, targets), len(weights)))
    return (slice(start, stop) for start, stop in pairwise(split_points.tolist()))


def split_by_bytes(values: Strings, limit: int) -> Iterator[slice]:
    """Split values into slices of similar byte size, even when their lengths are skewed."""
    return split_by_weight(byte_lengths(values) + ROW_BYTES, limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the published SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def iter_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, size: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield the ``size``-byte n-gram at each position as an integer, ``chunk_size`` at a time.

    Each chunk includes the slice of texts it overlaps and their offsets within the chunk. Texts
    must be non-empty. The last ``size - 1`` n-grams of a text extend into the next text.
    """
    for start in range(0, len(data), chunk_size):
        stop = min(start + chunk_size, len(data))
        ngrams = sliding_uint64(data[start : stop + size])[: stop - start] & (
            256**size - 1
        )
        first, last = np.searchsorted(offsets, [start + 1, stop])
        chunk_offsets = np.clip(offsets[first - 1 : last + 1], start, stop) - start
        yield ngrams, slice(first - 1, last), chunk_offsets


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each full window. Keys must fit in 32 bits."""
    minima = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


class KeyIndex:
    """A vectorized hash index over sorted 64-bit keys, with a binary search fallback."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._bits = (4 * len(self._keys)).bit_length()
        self._slots = np.zeros(1 << self._bits, np.int32)
        self._slots[self._slots_of(keys)] = np.arange(len(keys))

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query in the keys, or the number of keys if it is not found."""
        indices = self._slots.take(self._slots_of(queries))
        misses = np.flatnonzero(self._keys.take(indices) != queries)
        found = np.searchsorted(self._keys, queries[misses])
        indices[misses] = np.where(
            self._keys[found] == queries[misses], found, len(self._keys) - 1
        )
        return indices

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )
