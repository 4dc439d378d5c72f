"""Token id cache for recently seen segments, backed by fixed-size arrays that are never copied."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tickfold.llm import arrays

# Keys are the segment bytes padded with 0xFF, which never occurs in UTF-8, so hits are exact.
_KEY_WORDS = 3
_PADDING_MASKS = np.array([2**64 - 256**size for size in range(9)], np.uint64)

# Each entry is a key followed by one 64-bit word that packs the offset and count of its ids.
_COUNT_BITS = 8
_IDS_PER_ENTRY = 4
_BUCKET_ENTRIES = 4


class SegmentCache:
    """Set-associative cache of ``size`` bytes that calls ``encode_fn`` only for cache misses.

    A new segment evicts the oldest entry in its bucket, and its ids overwrite the oldest ids in a
    ring buffer. Long segments are rare and are not cached.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], id_dtype: np.dtype, size: int
    ):
        entry_bytes = 8 * (_KEY_WORDS + 1) + _IDS_PER_ENTRY * id_dtype.itemsize
        n_buckets = max(1, size // (_BUCKET_ENTRIES * entry_bytes))
        self._compute = encode_fn
        self._entries = np.zeros(
            (n_buckets, _KEY_WORDS + 1, _BUCKET_ENTRIES), np.uint64
        )
        self._ring = np.zeros(n_buckets * _BUCKET_ENTRIES * _IDS_PER_ENTRY, id_dtype)
        self._written = 0

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed into one binary value per segment."""
        keys, buckets, fits_key = self._locate(segments)
        entries = self._entries.take(buckets, axis=0)
        spans = entries[:, -1] * (entries[:, :-1] == keys[:, :, None]).all(axis=1)
        spans = spans.max(axis=1).view(np.int64)
        starts, counts = np.divmod(spans, 1 << _COUNT_BITS)
        is_hit = (spans > 0) & (starts >= self._written - len(self._ring))

        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = self._ring[
            arrays.concat_ranges(starts[hits] % len(self._ring), counts[hits])
        ]
        encoded = self._compute(segments.take(misses))
        cacheable = fits_key[misses] & (
            arrays.byte_lengths(encoded) < self._ring.itemsize << _COUNT_BITS
        )
        self._remember(
            keys[misses[cacheable]],
            buckets[misses[cacheable]],
            encoded.filter(cacheable),
        )

        positions = np.empty(len(segments), np.int64)
        positions[np.concatenate([hits, misses])] = np.arange(len(segments))
        cached = arrays.pack_values(cached, arrays.sizes_to_offsets(counts[hits]))
        return pa.concat_arrays([cached, encoded]).take(positions)

    def _locate(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's cache key, its bucket, and whether it fits entirely in the key."""
        data, offsets = arrays.unpack_values(segments)
        words = arrays.sliding_uint64(
            np.append(data, np.zeros(8 * _KEY_WORDS, np.uint8))
        )
        word_offsets = 8 * np.arange(_KEY_WORDS)[:, None]
        sizes = np.diff(offsets)
        keys = words[offsets[:-1] + word_offsets] | _PADDING_MASKS.take(
            sizes - word_offsets, mode="clip"
        )
        hashes = np.zeros(len(sizes), np.uint64)
        for word in keys:
            hashes = arrays.splitmix64(hashes + word)
        buckets = (hashes >> 32) * len(self._entries) >> 32
        return keys.T, buckets.view(np.int64), sizes < 8 * _KEY_WORDS

    def _remember(
        self, keys: np.ndarray, buckets: np.ndarray, encoded: pa.Array
    ) -> None:
        ids, offsets = arrays.unpack_values(encoded, dtype=self._ring.dtype)
        if len(ids) > len(self._ring):
            return
        start = self._written % len(self._ring)
        if start + len(ids) > len(self._ring):
            self._written, start = self._written + len(self._ring) - start, 0
        self._ring[start : start + len(ids)] = ids
        spans = (self._written + offsets[:-1]) << _COUNT_BITS | np.diff(offsets)
        buckets, first_indices = np.unique(buckets, return_index=True)
        oldest = self._entries[buckets, -1].argmin(axis=1)
        self._entries[buckets, :, oldest] = np.column_stack(
            [keys, spans.view(np.uint64)]
        )[first_indices]
        self._written += len(ids)
