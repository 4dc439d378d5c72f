"""An interpolated modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998).

Bytes need no tokenizer and are never out of vocabulary, so one model handles any script.
An n-gram is encoded as an integer: its bytes in little-endian order, below a length marker bit.

The model is a table that grows with the training corpus and is never broadcast. For scoring, each
block of documents emits its distinct n-grams, these are joined to the model table, and the block
interpolates the results. A common n-gram thus costs one row per block, not one per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
)

from tickfold.llm import arrays
from tickfold.llm.arrays import KeyIndex, Strings
from tickfold.llm.blocks import Block, Blocks
from tickfold.llm.copies import select_representatives
from tickfold.llm.staging import StagingArea, ship_package
from tickfold.sources.files import scratch_scope
from tickfold.sources.frames import union_by_name

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_BEGIN, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 256
_STRIDE = 1 << 19
_TRAINING_BLOCK_BYTES = 16 << 20

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Surprisal is summed in fixed point, so that identical texts get exactly equal totals.
_UNITS_PER_BIT = 1 << 24

# An n-gram is a repeat if it recurs in a text within this many bytes: a word or a short phrase.
REPEAT_WINDOW_BYTES = 32

_SCORE_SCHEMA = "row bigint, label string, bytes bigint, perplexity double, echo double"


@dataclass(frozen=True)
class KneserNeyModel:
    """A table of each ``gram``, its discounted probability (``share``) and ``backoff`` weight."""

    grams: DataFrame
    order: int


def train_kneser_ney(trusted_docs: DataFrame, order: int = 5) -> KneserNeyModel:
    """Train the model on every non-empty text in full. If there are none, the model is uniform.

    Each group of duplicates and near-duplicates is counted through one representative text.
    An n-gram that occurs only in the other texts is still included, with a count of 1.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must lie between 2 and 7")
    spark = trusted_docs.sparkSession
    ship_package(spark)
    texts = trusted_docs.select(col("text").alias("text")).where(col("text") != "")
    with StagingArea(spark, "counts") as staging:
        with scratch_scope(spark):
            blocks = Blocks(texts.withColumn("doc_id", lit(0)), _TRAINING_BLOCK_BYTES)
            count_block = partial(_count_block_ngrams, order=order)
            block_counts = blocks.visit(
                select_representatives(blocks), count_block, "gram bigint, count bigint"
            )
            total = greatest(F.sum("count"), lit(1)).alias("count")
            full_ngrams = staging.store(block_counts.groupBy("gram").agg(total)).frame
        counts = union_by_name(
            [
                full_ngrams.withColumn("size", lit(order)),
                _count_continuations(full_ngrams, order),
            ]
        )
        counts = staging.store(counts).frame
        ngrams = _estimate_probabilities(counts, _estimate_discounts(counts, order))
        return KneserNeyModel(StagingArea(spark, "model").store(ngrams).frame, order)


def compute_perplexities(
    blocks: Blocks, model: KneserNeyModel, label: str
) -> DataFrame:
    """Return each ``row`` with its ``label``, ``bytes`` and per-byte ``perplexity`` (null if empty).

    The context is only a few bytes long, so a common word repeated many times scores like prose.
    ``echo`` detects this: it is the fraction of total surprisal due to recently repeated n-grams.
    """
    order = model.order
    requests = blocks.map(
        partial(_build_ngram_requests, order=order), "block bigint, gram bigint"
    )
    responses = requests.join(model.grams.hint("merge"), "gram")
    return blocks.visit(
        responses, partial(_score_block, order=order, label=label), _SCORE_SCHEMA
    )


def _count_continuations(full_ngrams: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    dropped = explode(sequence(lit(0), lit(order - 2))).alias("dropped")
    suffixes = full_ngrams.select("gram", dropped).selectExpr(
        "shiftright(gram, 8 * dropped) AS longer", f"{order - 1} - dropped AS size"
    )
    return (
        suffixes.distinct()
        .groupBy(shiftright("longer", 8).alias("gram"), "size")
        .count()
    )


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    """Estimate the discounts for counts of 1, 2 and 3+ at each n-gram order."""
    histogram = (
        counts.where(col("count") <= 4)
        .groupBy("size", col("count").alias("times"))
        .count()
    )
    counts_of_counts = {
        (size, count): n_ngrams for size, count, n_ngrams in histogram.collect()
    }
    discounts = []
    for size in range(1, order + 1):
        n = [counts_of_counts.get((size, count), 0) for count in range(5)]
        estimated = []
        if all(n[1:]):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimated = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
        discounts.append(
            estimated if estimated and min(estimated) > 0 else list(_DEFAULT_DISCOUNTS)
        )
    return discounts


def _estimate_probabilities(
    counts: DataFrame, discounts: list[list[float]]
) -> DataFrame:
    discount = lit(discounts)[col("size") - 1][least("count", lit(3)) - 1]
    context = expr("gram % shiftleft(1L, 8 * size - 8) + shiftleft(1L, 8 * size - 8)")
    # A context has at most one n-gram per byte value, which bounds the window partition size.
    total = F.sum("count").over(Window.partitionBy("context"))
    discounted = counts.withColumn("context", context).select(
        "gram",
        "context",
        ((col("count") - discount) / total).alias("share"),
        (discount / total).alias("freed"),
    )
    unpivot_expr = expr(
        "stack(2, gram, share, NULL, context, 0D, freed) AS (gram, share, freed)"
    )
    return (
        discounted.select(unpivot_expr)
        .groupBy("gram")
        .agg(
            F.sum("share").cast("float").alias("share"),
            coalesce(F.sum("freed"), lit(1)).cast("float").alias("backoff"),
        )
    )


def _iter_highest_order_ngrams(
    texts: Strings, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Run ``iter_byte_ngrams`` over the marker-padded texts, copying one small chunk at a time."""
    for chunk in arrays.split_by_bytes(texts, _STRIDE - _STRIDE // 8):
        data, offsets = arrays.unpack_values(
            texts[chunk], bytes([_BEGIN] * (order - 1)), bytes([_END])
        )
        for ngrams, chunk_rows, ngram_offsets in arrays.iter_byte_ngrams(
            data, offsets, order, _STRIDE
        ):
            row_slice = slice(
                chunk.start + chunk_rows.start, chunk.start + chunk_rows.stop
            )
            yield ngrams.view(np.int64), row_slice, ngram_offsets


def _is_within_text(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return whether each n-gram lies within one text, making its last byte a prediction target."""
    has_end = (ngrams.view(np.uint8) == _END).view(np.int64)
    return has_end & (256 ** (order - 1) - 1) == 0


def _count_ngrams(texts: Strings, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct highest-order n-grams of the texts, sorted ascending, and their counts."""
    distinct, totals = np.zeros((2, 0), np.int64)
    for ngrams, _, _ in _iter_highest_order_ngrams(texts, order):
        ngrams.sort()
        run_offsets = arrays.find_run_offsets(ngrams)
        merged = np.concatenate([distinct, ngrams[run_offsets[:-1]]])
        sort_indices = np.argsort(merged, kind="stable")
        run_starts = arrays.find_run_offsets(merged[sort_indices])[:-1]
        totals = np.add.reduceat(
            np.concatenate([totals, np.diff(run_offsets)])[sort_indices], run_starts
        )
        distinct = merged[sort_indices[run_starts]]
    is_valid = _is_within_text(distinct, order)
    return distinct[is_valid] | 256**order, totals[is_valid]


def _backoff_chain(
    full_ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of the n-grams with their contexts, shortest first."""
    for size in range(1, order + 1):
        suffixes = full_ngrams >> 8 * (order - size)
        marker = 256 ** (size - 1)
        yield suffixes, suffixes % marker + marker


def _count_block_ngrams(block: Block, chosen: pa.Table, order: int) -> list:
    """Count the n-grams of the ``chosen`` rows, and emit those of other rows with a count of 0."""
    is_representative = np.zeros(len(block.table), bool)
    is_representative[block.places(chosen["row"])] = True
    ngrams, counts = _count_ngrams(block.texts.filter(is_representative), order)
    duplicate_ngrams, _ = _count_ngrams(block.texts.filter(~is_representative), order)
    return [
        np.concatenate([ngrams, duplicate_ngrams]),
        np.concatenate([counts, np.zeros_like(duplicate_ngrams)]),
    ]


def _build_ngram_requests(block: Block, order: int) -> list:
    full_ngrams, _ = _count_ngrams(block.texts, order)
    lookup_keys = [
        pc.unique(ngrams)
        for pair in _backoff_chain(full_ngrams, order)
        for ngrams in pair
    ]
    lookup_keys = pc.unique(pa.chunked_array(lookup_keys)).sort()
    return [np.full(len(lookup_keys), block.number), lookup_keys]


def _score_block(block: Block, answers: pa.Table, order: int, label: str) -> list:
    answers = answers.sort_by("gram")
    model_index = KeyIndex(answers["gram"].to_numpy())
    discounted_probs = np.append(answers["share"].to_numpy().astype(np.float64), 0)
    backoff = np.append(answers["backoff"].to_numpy().astype(np.float64), 1)

    full_ngrams, _ = _count_ngrams(block.texts, order)
    probs = 1 / _ALPHABET_SIZE
    for ngrams, contexts in _backoff_chain(full_ngrams, order):
        probs = (
            discounted_probs[model_index.places(ngrams)]
            + backoff[model_index.places(contexts)] * probs
        )
    surprisal = np.append(np.rint(-np.log2(probs) * _UNITS_PER_BIT), 0).astype(np.int64)

    totals, repeat_totals = _sum_surprisal(
        block.texts, order, KeyIndex(full_ngrams - 256**order), surprisal
    )
    sizes = arrays.byte_lengths(block.texts)
    metrics = [
        np.exp2(totals / _UNITS_PER_BIT / (sizes + 1)),
        repeat_totals / np.maximum(totals, 1),
    ]
    return [
        block.rows,
        block.table[label],
        sizes,
        *(pa.array(x, mask=sizes == 0) for x in metrics),
    ]


def _sum_surprisal(
    texts: Strings, order: int, ngram_index: KeyIndex, surprisal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's surprisal summed over all its n-grams, and over its repeats only."""
    totals, repeat_totals = np.zeros((2, len(texts)), np.int64)
    recent = np.full(REPEAT_WINDOW_BYTES, -1)
    for ngrams, row_slice, ngram_offsets in _iter_highest_order_ngrams(texts, order):
        # Tag the unused high byte with the row index so n-grams of nearby texts do not match.
        tagged = ngrams | (arrays.owners(ngram_offsets) + row_slice.start) % 128 << 56
        recent = np.concatenate([recent[-REPEAT_WINDOW_BYTES:], tagged])
        is_repeat = np.zeros(len(ngrams), bool)
        for shift in range(REPEAT_WINDOW_BYTES):
            is_repeat |= recent[shift : shift + len(ngrams)] == tagged
        chunk_surprisal = surprisal[ngram_index.places(ngrams)]
        totals[row_slice] += np.add.reduceat(chunk_surprisal, ngram_offsets[:-1])
        repeat_totals[row_slice] += np.add.reduceat(
            chunk_surprisal * is_repeat, ngram_offsets[:-1]
        )
    return totals, repeat_totals
