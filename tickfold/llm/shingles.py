"""Word shingle sets and task-local Jaccard similarity via incidence matrix multiplication."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from tickfold.llm import arrays
from tickfold.llm.words import hash_ngrams, split_words

_CHUNK_BYTES = 1 << 20
_COLUMN_BLOCK = 1024


def build_shingle_sets(
    texts: arrays.Strings, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields an empty set.
    """
    shingles = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for chunk in arrays.split_by_bytes(texts, _CHUNK_BYTES):
        words = split_words(pc.ascii_lower(texts[chunk]))
        word_counts = np.diff(words.bounds)
        padded_counts = np.where(word_counts, np.maximum(word_counts, shingle_size), 0)
        padded_offsets = arrays.sizes_to_offsets(padded_counts)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes

        n_windows = np.maximum(padded_counts - shingle_size + 1, 0)
        hashes = hash_ngrams(padded, shingle_size)[
            arrays.concat_ranges(padded_offsets[:-1], n_windows)
        ]
        offsets = arrays.sizes_to_offsets(n_windows)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        shingles.append(hashes[is_run_start[:-1]])
        sizes.append(np.diff(arrays.sizes_to_offsets(is_run_start)[offsets]))
    return np.concatenate(shingles), arrays.sizes_to_offsets(np.concatenate(sizes))


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix length for prefix filtering.

    Under any global shingle order, a prefix of this length overlaps every similar set.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes, sizes - min_overlap + 1)


def build_jaccard_adjacency(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the adjacency matrix of set pairs that meet the Jaccard threshold.

    Overlaps are the incidence matrix times its transpose, accumulated over column blocks. Columns
    are sorted by their first row so that each block has few nonzero rows, and only those rows are
    multiplied. A pair is rejected if its overlap is below the minimum required for its set sizes.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles, kind="stable")
    rows = arrays.owners(offsets)[order]
    col_offsets = arrays.find_run_offsets(shingles[order])
    shared_cols = np.flatnonzero(np.diff(col_offsets) > 1)
    shared_cols = shared_cols[np.argsort(rows[col_offsets[shared_cols]], kind="stable")]

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(shared_cols), _COLUMN_BLOCK):
        block = shared_cols[start : start + _COLUMN_BLOCK]
        col_counts = col_offsets[block + 1] - col_offsets[block]
        block_rows = rows[arrays.concat_ranges(col_offsets[block], col_counts)]
        is_used = np.bincount(block_rows, minlength=len(sizes)) > 0
        incidence = np.zeros((np.count_nonzero(is_used), len(block)), np.float32)
        incidence[
            np.cumsum(is_used)[block_rows] - 1,
            np.repeat(np.arange(len(block)), col_counts),
        ] = 1
        overlaps[np.ix_(is_used, is_used)] += (incidence @ incidence.T).astype(np.int64)

    min_ratio = threshold / (1 + threshold)
    return (
        overlaps * min_ratio.denominator
        >= np.add.outer(sizes, sizes) * min_ratio.numerator
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(labels, new_labels)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
