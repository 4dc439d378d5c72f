"""Passage-level deduplication using a sparse suffix array over words.

A *window* is ``min_words`` consecutive words. A word is removed if it falls in a window that
occurred earlier. A window's *minimiser* is its short n-gram with the smallest hash. This depends
only on the window's content, so every occurrence of a window selects the same minimiser.

1. Keep only the suffixes that start at a minimiser, about one in eighteen.
2. Sort them by prefix. Suffixes that share a prefix with a neighbour are *seeds*.
3. Fetch each seed's context and extend the match with its neighbour in both directions.
4. A neighbour is not necessarily the longest match, so deduplicate the windows not covered by any
   extension (mostly first occurrences) by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct
from pyspark.sql.types import StructType

from tickfold.llm import arrays
from tickfold.llm.blocks import Block, Blocks, make_table_factory
from tickfold.llm.staging import StagingArea
from tickfold.llm.words import Words, hash_ngrams, split_words
from tickfold.operators.joins import salted_join
from tickfold.sources.frames import union_by_name

_CHUNK_BYTES = 1 << 20
_SORT_COLUMNS = ["prefix", "seniority", "row", "at"]
_WINDOWS_SCHEMA = "hash bigint, seniority bigint, row bigint, first int, last int"
_REMOVED_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, removed_words bigint"
)

# Seeds are extended in contiguous suffix array ranges of 2 ** _RANGE_BITS ranks each.
_RANGE_BITS = 6


@dataclass(frozen=True)
class _WindowSizes:
    window: int
    prefix: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its minimiser."""
        return self.window - self.prefix


class _Suffixes(NamedTuple):
    """Sampled suffixes, each with the start offsets of the first and last window selecting it."""

    prefix: np.ndarray
    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    prefix_words: int = 16,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Deduplicate ``text`` passages of at least ``min_words`` words, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on whitespace and
    compared by hash. ``prefix_words`` affects only performance. Adds ``removed_spans`` (half-open
    UTF-8 byte ranges in the original text) and ``removed_words``.

    Null, empty and short texts are unchanged. Null ids sort last; among rows with the same id, one
    is treated as first. A fully duplicated document loses all its words but keeps its row. Very
    long texts are searched in full, in an oversized block. Empty input yields empty output.
    """
    if not 0 < prefix_words < min_words:
        raise ValueError("prefix_words must be positive and less than min_words")
    spark = docs.sparkSession
    sizes = _WindowSizes(min_words, prefix_words)
    blocks = Blocks(docs, block_bytes)
    with StagingArea(spark, "suffixes") as staging:
        schema = "prefix bigint, seniority bigint, row bigint, at int"
        suffixes = staging.store(
            blocks.map(partial(_extract_suffixes, sizes=sizes), schema)
        ).frame
        # The sort key includes the document, so a very common passage is spread across tasks.
        sorted_df = suffixes.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        seeds = staging.store(
            sorted_df.mapInArrow(_find_seeds, "row bigint, at int, rank bigint")
        ).frame

        schema = f"rank bigint, {schema}, first int, last int, context binary"
        seeds_with_context = blocks.visit(
            seeds, partial(_add_seed_context, sizes=sizes), schema
        )
        partitioned = seeds_with_context.repartition(shiftright("rank", _RANGE_BITS))
        extend_fn = partial(
            _extend_seeds, sizes=sizes, as_table=make_table_factory(_WINDOWS_SCHEMA)
        )
        windows = staging.store(
            partitioned.sortWithinPartitions("rank").mapInArrow(
                extend_fn, _WINDOWS_SCHEMA
            )
        )

        is_covered = col("hash").isNull()
        repeats = [
            windows.frame.where(is_covered),
            _find_duplicate_windows(staging, windows.frame.where(~is_covered)),
        ]
        repeats = StagingArea(spark, "repeats").store(
            union_by_name(repeats).select("row", "first", "last")
        )
    return blocks.rewrite(
        repeats.frame,
        partial(_remove_spans, sizes=sizes),
        StructType.fromDDL(_REMOVED_SCHEMA),
    )


def _find_duplicate_windows(staging: StagingArea, windows: DataFrame) -> DataFrame:
    """Return all windows except the first occurrence of each hash."""
    duplicate_hashes = staging.store(
        windows.groupBy("hash").count().where("count > 1").select("hash")
    )
    windows = salted_join(
        windows, duplicate_hashes.frame, ["hash"], "left_semi", never_broadcast=True
    )
    windows = staging.store(windows).frame
    position = struct("seniority", "row", "first")
    earliest = (
        windows.groupBy("hash").agg(F.min(position).alias("place")).select("place.*")
    )
    return windows.join(earliest.hint("merge"), ["row", "first"], "left_anti")


def _iter_word_chunks(
    block: Block, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, Words]]:
    texts = block.texts.take(indices)
    for chunk in arrays.split_by_bytes(texts, _CHUNK_BYTES):
        yield indices[chunk], split_words(texts[chunk])


def _select_minimisers(
    words: Words, sizes: _WindowSizes
) -> tuple[_Suffixes, np.ndarray]:
    """Return the sampled suffixes and the start offsets of windows repeated within a document.

    Those windows need no suffix, which avoids emitting one per word for highly repetitive text.
    """
    window_counts = np.maximum(np.diff(words.bounds) - sizes.window + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    text_idx = arrays.owners(words.bounds)
    prefixes = hash_ngrams(words.hashes, sizes.prefix)
    minimisers = arrays.sliding_argmin(prefixes >> 32, sizes.reach + 1)[starts]

    run_offsets = arrays.find_run_offsets(minimisers)
    positions = minimisers[run_offsets[:-1]]
    text_prefix_keys = prefixes[positions] + text_idx[positions].view(np.uint64)
    _, inverse, key_counts = np.unique(
        text_prefix_keys, return_inverse=True, return_counts=True
    )
    is_repeat = np.repeat(key_counts[inverse] > 1, np.diff(run_offsets))
    if len(candidates := np.flatnonzero(is_repeat)):
        hashes = (hash_ngrams(words.hashes, sizes.window) + text_idx.view(np.uint64))[
            starts[candidates]
        ]
        is_repeat[candidates[np.unique(hashes, return_index=True)[1]]] = False

    unique_starts = starts[~is_repeat]
    minimisers = minimisers[~is_repeat]
    run_offsets = arrays.find_run_offsets(minimisers)
    positions = minimisers[run_offsets[:-1]]
    base = words.bounds[text_idx[positions]]
    offsets = (
        positions - base,
        unique_starts[run_offsets[:-1]] - base,
        unique_starts[run_offsets[1:] - 1] - base,
    )
    return (
        _Suffixes(prefixes[positions].view(np.int64), text_idx[positions], *offsets),
        starts[is_repeat],
    )


def _extract_suffixes(block: Block, sizes: _WindowSizes) -> list:
    doc_order = block.seniority
    rows = block.rows
    results = []
    for indices, words in _iter_word_chunks(block, np.arange(len(rows))):
        suffixes, _ = _select_minimisers(words, sizes)
        row_idx = indices[suffixes.text]
        results.append(
            [suffixes.prefix, doc_order[row_idx], rows[row_idx], suffixes.at]
        )
    return [np.concatenate(column) for column in zip(*results)]


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sorted suffixes that share a prefix with a neighbour or lie on a batch boundary."""
    rank = TaskContext.get().partitionId() << 40
    for batch in batches:
        prefixes = batch["prefix"].to_numpy()
        matches_previous = np.concatenate(
            [[True], prefixes[1:] == prefixes[:-1], [True]]
        )
        seeds = batch.select(["row", "at"]).filter(
            matches_previous[:-1] | matches_previous[1:]
        )
        yield seeds.append_column("rank", pa.array(rank + np.arange(len(seeds))))
        rank += len(seeds)


def _add_seed_context(block: Block, seeds: pa.Table, sizes: _WindowSizes) -> list:
    """Add the ``sizes.reach`` words before and after each seed's prefix, as 32-bit symbols."""
    seeds = seeds.sort_by([("row", "ascending"), ("at", "ascending")])
    seed_row_idx = block.places(seeds["row"])
    ranks = seeds["rank"].to_numpy()
    seed_keys = seed_row_idx << 32 | seeds["at"].to_numpy()
    context_offsets = np.r_[-sizes.reach : 0, sizes.prefix : sizes.window]
    doc_order = block.seniority
    rows = block.rows
    results = []
    for indices, words in _iter_word_chunks(block, np.unique(seed_row_idx)):
        suffixes, _ = _select_minimisers(words, sizes)
        suffix_keys = indices[suffixes.text] << 32 | suffixes.at
        _, seed_idx, suffix_idx = np.intersect1d(
            seed_keys, suffix_keys, assume_unique=True, return_indices=True
        )
        prefix, text_idx, positions, first, last = (
            column[suffix_idx] for column in suffixes
        )

        start = words.bounds[text_idx, None]
        end = words.bounds[text_idx + 1, None]
        context_idx = start + positions[:, None] + context_offsets
        symbols = words.hashes.take(context_idx, mode="clip").astype(np.uint32) | 1
        symbols[(context_idx < start) | (context_idx >= end)] = 0
        context = arrays.pack_values(
            symbols.ravel(), np.arange(len(positions) + 1) * len(context_offsets)
        )
        row_idx = indices[text_idx]
        results.append(
            [
                ranks[seed_idx],
                prefix,
                doc_order[row_idx],
                rows[row_idx],
                positions,
                first,
                last,
                context,
            ]
        )
    return [pa.chunked_array(column) for column in zip(*results)]


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], sizes: _WindowSizes, as_table
) -> Iterator[pa.RecordBatch]:
    """Yield the range of windows that each seed shares with the preceding seed.

    Each unmatched window is then emitted as a separate row with its hash.
    """
    radius = sizes.reach
    weights = arrays.splitmix64(np.arange(1, 2 * radius + 1, dtype=np.uint64)) | 1
    for batch in batches:
        names = ["prefix", "seniority", "row", "at", "first", "last"]
        prefix, doc_order, row, positions, first, last = (
            batch[name].to_numpy() for name in names
        )
        context = arrays.unpack_values(batch["context"], dtype=np.uint32)[0].reshape(
            -1, 2 * radius
        )

        matches = np.zeros(context.shape, bool)
        matches[1:] = (context[1:] == context[:-1]) & (prefix[1:] == prefix[:-1])[
            :, None
        ]
        left = np.logical_and.accumulate(matches[:, radius - 1 :: -1], axis=1).sum(
            axis=1
        )
        right = np.logical_and.accumulate(matches[:, radius:], axis=1).sum(axis=1)
        low, high = np.maximum(first, positions - left), np.minimum(
            last, positions - radius + right
        )
        covered = [column[low <= high] for column in (doc_order, row, low, high)]
        yield from as_table(
            [pa.nulls(len(covered[0]), pa.int64()), *covered]
        ).to_batches()

        seed_idx = np.repeat(np.arange(len(positions)), last - first + 1)
        start = arrays.concat_ranges(first, last - first + 1)
        is_unmatched = (start < low[seed_idx]) | (start > high[seed_idx])
        seed_idx = seed_idx[is_unmatched]
        start = start[is_unmatched]
        sums = np.pad(np.cumsum(context * weights, axis=1), [(0, 0), (1, 0)])
        column = radius - (positions[seed_idx] - start)
        hashes = (sums[seed_idx, column + radius] - sums[seed_idx, column]).view(
            np.int64
        ) ^ prefix[seed_idx]
        yield from as_table(
            [hashes, doc_order[seed_idx], row[seed_idx], start, start]
        ).to_batches()


def _remove_spans(block: Block, repeats: pa.Table, sizes: _WindowSizes) -> list:
    """Remove duplicate windows; return the cleaned texts, removed spans and removed word counts."""
    repeat_row_idx = block.places(repeats["row"])
    first_starts = repeats["first"].to_numpy()
    last_starts = repeats["last"].to_numpy()
    texts = block.texts.cast(pa.large_binary()).to_pylist()
    spans = [[] for _ in texts]
    removed_words = np.zeros(len(texts), np.int64)
    for indices, words in _iter_word_chunks(block, np.arange(len(texts))):
        _, intra_doc_starts = _select_minimisers(words, sizes)
        in_chunk = (repeat_row_idx >= indices[0]) & (repeat_row_idx <= indices[-1])
        base = words.bounds[repeat_row_idx[in_chunk] - indices[0]]
        starts = np.concatenate([intra_doc_starts, base + first_starts[in_chunk]])
        ends = (
            np.concatenate([intra_doc_starts, base + last_starts[in_chunk]])
            + sizes.window
        )
        size = len(words.hashes) + 1
        coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
            ends, minlength=size
        )
        is_removed = np.cumsum(coverage_deltas) > 0

        for text_idx in np.unique(np.searchsorted(words.bounds, starts, "right") - 1):
            row_idx, word_slice = indices[text_idx], slice(
                *words.bounds[text_idx : text_idx + 2]
            )
            boundaries = np.flatnonzero(
                np.diff(is_removed[word_slice], prepend=False, append=False)
            )
            boundaries = np.append(words.starts[word_slice], len(texts[row_idx]))[
                boundaries
            ].tolist()
            spans[row_idx] = list(zip(boundaries[::2], boundaries[1::2]))
            removed_words[row_idx] = np.count_nonzero(is_removed[word_slice])
            retained_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], None])
            texts[row_idx] = b"".join(
                texts[row_idx][start:end] for start, end in retained_spans
            )
    return [pa.array(texts, pa.binary()).cast(pa.string()), spans, removed_words]
