"""Tests that covering signatures have no false negatives, even at the similarity threshold."""

from fractions import Fraction

import numpy as np
import pytest

from tickfold.llm.arrays import sizes_to_offsets
from tickfold.llm.signatures import find_candidate_groups, compute_part_signatures


def are_in_same_group(rng, num_shared, num_left_only, num_right_only, threshold):
    """Return whether two random shingle sets with the given overlap share a candidate group."""
    shingles = rng.integers(
        0, 2**64, num_left_only + num_shared + num_right_only, np.uint64
    )
    shingle_sets = [shingles[: num_left_only + num_shared], shingles[num_left_only:]]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    parts = compute_part_signatures(
        np.concatenate(shingle_sets), sizes_to_offsets(sizes), threshold
    )
    sort_order = np.argsort(parts.signatures, axis=None)
    part_indices = sort_order // parts.signatures.shape[1]
    set_ids = parts.owners[part_indices]
    columns = (
        parts.signatures.ravel()[sort_order],
        sizes[set_ids],
        parts.counts[part_indices],
        parts.rings[part_indices],
    )
    return (set_ids[find_candidate_groups(*columns, threshold)] != set_ids).any()


@pytest.mark.parametrize("percent", [70, 80, 90, 100])
def test_sets_at_similarity_threshold_are_grouped(percent):
    rng = np.random.default_rng(percent)
    for num_shared in [*range(1, 200), 999, 20_000]:
        max_difference = num_shared * 100 // percent - num_shared
        for num_left_only in {0, max_difference // 3, max_difference // 2}:
            assert are_in_same_group(
                rng,
                num_shared,
                num_left_only,
                max_difference - num_left_only,
                Fraction(percent, 100),
            )


def test_sets_sharing_half_their_shingles_are_not_grouped():
    rng = np.random.default_rng(0)

    assert not any(
        are_in_same_group(rng, n, n, n, Fraction(9, 10)) for n in range(10, 300)
    )
