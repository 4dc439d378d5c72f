"""Set similarity signatures: similar sets always share one, and dissimilar sets rarely do.

A Jaccard threshold bounds the symmetric difference of two sets. When hash-partitioned into enough
*parts*, similar sets differ by at most three shingles in some part. Each shingle is also assigned a
4-bit vector, and a part has one signature for each of the 15 masks: the sum of its shingles whose
vector has odd parity under that mask. Any three vectors all have even parity under some mask, so
that signature matches in both sets (a covering family; see Pagh, 2016).

A signature encodes the presence of ten to twenty shingles and the absence of all others. It stays
selective even when every individual shingle is common, as in templated text.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tickfold.llm import arrays

# Below this threshold a signature covers too few shingles to be selective.
MIN_THRESHOLD = Fraction(7, 10)
RING_PARTS = 4

_VECTOR_BITS = 4
_MASKS = np.arange(1, 1 << _VECTOR_BITS, dtype=np.uint64)
_IS_ODD = (np.bitwise_count(_MASKS[:, None] & _MASKS) % 2).astype(np.uint64)

# Part counts are quantized so that sets of similar size are partitioned the same way.
_PART_COUNTS = np.unique(np.floor(1.25 ** np.arange(96)).astype(np.int64))


class PartSignatures(NamedTuple):
    """One row per part. ``rings`` holds 64 parity bits for the part and each of the next three."""

    owners: np.ndarray
    counts: np.ndarray
    rings: np.ndarray
    signatures: np.ndarray


def max_symmetric_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    numerator, denominator = threshold.as_integer_ratio()
    return total_size * (denominator - numerator) // (denominator + numerator)


def compute_part_signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> PartSignatures:
    """Compute each set's signatures at every part count that it or a larger similar set may use."""
    sizes = np.diff(offsets)
    min_level, max_level = (
        np.searchsorted(
            _PART_COUNTS,
            max_symmetric_difference(2 * size, threshold) // _VECTOR_BITS + 1,
        )
        for size in (sizes, sizes * threshold.denominator // threshold.numerator)
    )
    set_ids = np.repeat(np.arange(len(sizes)), max_level - min_level + 1)
    part_counts = _PART_COUNTS[
        arrays.concat_ranges(min_level, max_level - min_level + 1)
    ]
    part_offsets = arrays.sizes_to_offsets(part_counts)

    hashes = arrays.splitmix64(
        shingles[arrays.concat_ranges(offsets[set_ids], sizes[set_ids])]
    )
    scheme_ids = np.repeat(np.arange(len(set_ids)), sizes[set_ids])
    part_ids = (
        part_offsets[scheme_ids]
        + (hashes >> 32).view(np.int64) % part_counts[scheme_ids]
    )
    sums = np.zeros((part_offsets[-1], len(_MASKS)), np.uint64)
    np.add.at(sums, (part_ids, (hashes >> 6 & 0xFFFFFF) % len(_MASKS)), hashes)
    parities = np.zeros(part_offsets[-1], np.uint64)
    np.bitwise_xor.at(parities, part_ids, np.uint64(1) << (hashes & 63))

    scheme_ids = arrays.owners(part_offsets)
    first_part = part_offsets[scheme_ids, None]
    n_parts = part_counts[scheme_ids, None]
    position = np.arange(len(scheme_ids))[:, None] - first_part
    rings = parities[first_part + (position + np.arange(RING_PARTS)) % n_parts]
    salts = arrays.splitmix64(
        arrays.splitmix64((n_parts << 32 | position).view(np.uint64)) + _MASKS
    )
    return PartSignatures(
        set_ids[scheme_ids],
        part_counts[scheme_ids],
        rings,
        (sums @ _IS_ODD + salts).view(np.int64),
    )


def find_candidate_groups(
    signatures: np.ndarray,
    sizes: np.ndarray,
    part_counts: np.ndarray,
    rings: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Label each row with the lowest row index reachable through candidate pairs.

    Rows must be sorted by signature. By the pigeonring principle (Qin and Xiao, 2018), two similar
    sets have a starting part from which no cyclic run of parts exceeds its proportional share of
    the differences. Parity bits never overcount differences, so a pair that fails this filter in
    one part is either dissimilar or passes it in another part.
    """
    labels = np.arange(len(signatures))
    n_following = np.searchsorted(signatures, signatures, "right") - labels - 1
    run_lengths = np.arange(1, RING_PARTS + 1)
    for distance in range(1, n_following.max(initial=0) + 1):
        rows = np.flatnonzero(n_following >= distance)
        rows = rows[labels[rows] != labels[rows + distance]]
        bit_diffs = np.bitwise_count(rings[rows] ^ rings[rows + distance]).cumsum(
            1, dtype=np.int64
        )
        max_diffs = max_symmetric_difference(
            sizes[rows] + sizes[rows + distance], threshold
        )
        rows = rows[
            (
                bit_diffs * part_counts[rows, None] <= max_diffs[:, None] * run_lengths
            ).all(axis=1)
        ]
        labels = _union_labels(labels, rows, rows + distance)
    return labels


def _union_labels(
    labels: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left := labels[left_rows], right := labels[right_rows]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels
