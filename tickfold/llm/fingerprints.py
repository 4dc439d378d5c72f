"""Similarity digests built from statistically improbable features (based on Roussev, 2010).

Each 32-byte window is ranked by how far its entropy deviates from that of typical prose. A window
that is the rarest in many of the neighbourhoods containing it becomes a *feature*. Selection is
local, so an edit changes only nearby features. Features are inserted into a sequence of small Bloom
filters, which forms the digest, and two digests are compared by their shared bits.

The number of filters in a digest is a power of two, and features are hash-partitioned across them.
A feature's filter in the longer digest therefore determines its filter in the shorter one, whatever
its position in the texts. Each filter of the longer digest is compared with just one other, and
moved passages still match.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickfold.llm import arrays
from tickfold.llm.staging import ship_package

WINDOW = 32
NEIGHBOURHOOD = 32
MIN_VOTES = 8
TYPICAL_ENTROPY = 3.6
FILTER_BITS = 2048
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5

# Windows below this many bits per byte are padding or separators, which do not distinguish texts.
LOW_ENTROPY_THRESHOLD = 1.5

_STRIDE = 1 << 16
_UNITS_PER_BIT = 1 << 16
_UNRANKED = 2**32 - 1
_NOISE_DEVIATIONS = 4

# Entropy change when a byte enters a window, indexed by that byte's current count in the window.
_PROBABILITIES = np.arange(1, WINDOW + 1) / WINDOW
_ENTROPY_DELTAS = np.diff(
    np.rint(-_PROBABILITIES * np.log2(_PROBABILITIES) * _UNITS_PER_BIT), prepend=0
).astype(np.int32)


def fingerprint(text: Column | str) -> Column:
    """Return the Base64 similarity digest of the full text, about a sixth of its size.

    The digest depends only on the text, so it is deterministic across runs. Null or empty text
    produces an empty digest; any other text has at least one feature.
    """
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(map(base64.b64encode, _iter_digests(texts)), pa.string())

    return digest(text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of features that two fingerprints share, from 0 to 1.

    The score is symmetric, and is 1 for identical fingerprints, including empty ones. Null is
    treated as empty, and overlap explained by chance scores 0. Runtime is linear in the length of
    the two texts.
    """
    ship_package(SparkSession.active())

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        decoded = (
            map(base64.b64decode, column.fill_null("").to_pylist())
            for column in (left, right)
        )
        return pa.array(map(bit_overlap, *decoded), pa.float64())

    return compare(first, second)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return each input's ``fingerprint`` and ``likeness`` to ``text``, starting with ``text``.

    Equivalent to calling :func:`fingerprint` and :func:`likeness`, but uses one Python worker per
    task instead of two.
    """
    ship_package(SparkSession.active())
    result_type = pa.list_(
        pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
    )

    @arrow_udf("array<struct<fingerprint: string, likeness: double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(_iter_digests, columns))
        results = [
            [(base64.b64encode(d), bit_overlap(row[0], d)) for d in row] for row in rows
        ]
        return pa.array(results, result_type)

    return compare(text, *others)


def _iter_digests(texts: pa.Array) -> Iterator[bytes]:
    for chunk in arrays.split_by_bytes(texts, 16 * _STRIDE):
        yield from digests(texts[chunk])


def digests(texts: arrays.Strings) -> list[bytes]:
    """Build each text's sequence of Bloom filters from its deduplicated features."""
    text_indices, hashes = _extract_features(texts)
    unique_indices = np.unique(
        hashes + text_indices.view(np.uint64), return_index=True
    )[1]
    text_indices = text_indices[unique_indices]
    hashes = hashes[unique_indices]

    min_filters = -(-np.bincount(text_indices, minlength=len(texts)) // FILTER_FEATURES)
    filter_counts = np.sign(min_filters) << np.frexp(min_filters - 1)[1]
    filter_offsets = arrays.sizes_to_offsets(filter_counts)
    filter_indices = filter_offsets[text_indices] + (
        arrays.splitmix64(hashes).view(np.int64) & (filter_counts[text_indices] - 1)
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return arrays.pack_values(
        np.packbits(bits), filter_offsets * (FILTER_BITS // 8)
    ).to_pylist()


def bit_overlap(first: bytes, second: bytes) -> float:
    """Estimate the fraction of features that two digests share from the bits set in both."""
    if first == second or not first or not second:
        return float(first == second)
    filter_dtype = np.dtype((np.uint64, FILTER_BITS // 64))
    shorter, longer = (
        np.frombuffer(digest, filter_dtype)
        for digest in sorted((first, second), key=len)
    )
    longer = longer.reshape(-1, *shorter.shape)
    short_fill = _compute_fill_ratios(shorter)
    long_fill = _compute_fill_ratios(longer)
    common_fill = _compute_fill_ratios(shorter & longer)

    expected_fill = short_fill * long_fill
    stddev = np.sqrt(
        (expected_fill * (1 - short_fill) * (1 - long_fill)).sum() * FILTER_BITS
    )
    excess_bits = (common_fill - expected_fill).sum() * FILTER_BITS
    if excess_bits <= _NOISE_DEVIATIONS * stddev + BITS_PER_FEATURE / 2:
        return 0.0
    shared_load = (
        _estimate_filter_load(short_fill)
        + _estimate_filter_load(long_fill)
        - _estimate_filter_load(short_fill + long_fill - common_fill)
    ).sum()
    return min(
        1.0,
        max(
            0.0,
            float(
                2
                * shared_load
                / (
                    _estimate_filter_load(short_fill).sum()
                    + _estimate_filter_load(long_fill).sum()
                )
            ),
        ),
    )


def _compute_fill_ratios(filters: np.ndarray) -> np.ndarray:
    """Return the fraction of bits set in each Bloom filter."""
    return np.bitwise_count(filters).sum(axis=-1) / FILTER_BITS


def _estimate_filter_load(fill_ratios: np.ndarray) -> np.ndarray:
    """Estimate each Bloom filter's feature count from its fill ratio, up to a constant factor."""
    return -np.log(np.maximum(1 - fill_ratios, 1 / FILTER_BITS))


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the rolling entropy of every complete window, in units of 1/65,536 bit."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :]


def _extract_features(texts: arrays.Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature, in order.

    Texts shorter than one window are zero-padded.
    """
    padding = max(WINDOW, NEIGHBOURHOOD)
    data, text_offsets = arrays.unpack_values(
        texts, bytes(NEIGHBOURHOOD), bytes(2 * padding)
    )
    lengths = arrays.byte_lengths(texts)
    range_starts = text_offsets[:-1] + NEIGHBOURHOOD
    range_ends = range_starts + np.maximum(lengths - WINDOW + 1, lengths > 0)
    boundaries = np.column_stack([range_starts, range_ends]).ravel()

    selected = [np.zeros(0, np.int64)]
    for start in range(NEIGHBOURHOOD, len(data) - 2 * padding, _STRIDE):
        base_offset = start - NEIGHBOURHOOD
        entropy = window_entropies(data[base_offset : start + _STRIDE + 2 * padding])
        rarity = np.abs(entropy - int(TYPICAL_ENTROPY * _UNITS_PER_BIT))
        rarity[entropy < LOW_ENTROPY_THRESHOLD * _UNITS_PER_BIT] = 0
        ranks = np.uint32(_UNRANKED - 1) - rarity.view(np.uint32)

        first, last = np.searchsorted(
            boundaries, [base_offset, base_offset + len(ranks)]
        )
        span_lengths = np.diff(
            boundaries[first:last], prepend=base_offset, append=base_offset + len(ranks)
        )
        ranks[np.repeat(np.arange(first, last + 1) % 2 == 0, span_lengths)] = _UNRANKED

        min_positions = arrays.sliding_argmin(ranks, NEIGHBOURHOOD)
        run_offsets = arrays.find_run_offsets(min_positions)
        candidates = min_positions[run_offsets[:-1][np.diff(run_offsets) >= MIN_VOTES]]
        candidates = candidates[ranks[candidates] != _UNRANKED] + base_offset
        selected.append(
            candidates[(candidates >= start) & (candidates < start + _STRIDE)]
        )

    positions = np.concatenate(selected)
    uint64_values = arrays.sliding_uint64(data)
    hashes = np.ones(len(positions), np.uint64)
    for offset in range(0, WINDOW, 8):
        hashes = arrays.splitmix64(hashes + uint64_values[positions + offset])
    return np.searchsorted(text_offsets, positions, "right") - 1, hashes
