"""Exact top-k search by inner product, using branch and bound over a columnar layout.

Queries and candidates are hash-partitioned into blocks, and each task processes one block of each.
It stores its candidates by dimension and accumulates the scores of a batch of queries a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the
two residual norms. Pairs that can no longer reach their query's k-th best score are pruned, and
once few remain, they are compacted and scored pairwise.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickfold.llm import arrays
from tickfold.llm.blocks import make_table_factory
from tickfold.llm.staging import StagingArea, ship_package

_EXACT_DOUBLE_LIMIT = 2.0**52
_DIMENSION_BLOCKS = 8
_GROUP_QUERIES = 32

# Scoring one pair individually costs about as much as this many pairs in a matrix product.
_COMPACTING_RATIO = 16

# Residual norms are padded by this fraction of the full norm to absorb rounding error.
_TOLERANCE = 1e-5


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with each component x quantized to floor(scale * x).

    Components are integers of any magnitude, stored as doubles. Rows are dropped if the id or
    vector is null, or if any component is null or not finite after scaling.
    """

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < _EXACT_DOUBLE_LIMIT, floor(x).cast("double")).otherwise(
            x
        )

    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & forall(scaled, lambda x: F.abs(x) < math.inf)
    columns = col("vec_id").cast("bigint"), transform(scaled, safe_floor)
    return vectors.where(is_valid).select(*columns).toDF("vec_id", "embedding")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 1.0,
    query_rows: int = 4096,
    candidate_rows: int = 16384,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs go through :func:`quantize_vectors`, so scores are exact integers. Ties go to the
    smaller ``vec_id``, and self-matches are excluded. Each task holds about ``query_rows`` queries
    and ``candidate_rows`` candidates, and emits ``k`` rows per query.

    Shorter vectors are zero-padded. Ids are deduplicated by keeping the greatest vector. Other
    columns are ignored. A query with fewer than ``k`` candidates returns fewer rows. Vectors of
    large magnitude are supported; the job fails only if a returned score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    staging = StagingArea(queries.sparkSession, "vectors")

    def assign_blocks(
        df: DataFrame, block_rows: int, block_col: str
    ) -> tuple[DataFrame, Column]:
        by_id = quantize_vectors(df, scale).groupBy("vec_id")
        staged = staging.store(by_id.agg(F.max("embedding").alias("embedding")))
        num_blocks = max(1, -(-staged.rows // block_rows))
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias(block_col)
        return staged.frame.withColumn(block_col, block_id), all_blocks

    query_df, all_query_blocks = assign_blocks(queries, query_rows, "query_block")
    candidate_df, all_candidate_blocks = assign_blocks(
        candidates, candidate_rows, "candidate_block"
    )
    tile_keys = ["query_block", "candidate_block"]
    tiles = query_df.select("*", all_candidate_blocks).groupBy(*tile_keys)
    tiles = tiles.cogroup(
        candidate_df.select("*", all_query_blocks).groupBy(*tile_keys)
    )

    schema = "query_id bigint, vec_id bigint, score bigint, overflow bigint"
    as_table = make_table_factory(schema)
    matches_df = tiles.applyInArrow(
        lambda left, right: as_table(_search_top_k(left, right, k)), schema
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("overflow"), "vec_id"
    )
    top_k_df = matches_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )
    error_message = format_string(
        "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = when(col("overflow") != 0, raise_error(error_message)).otherwise(
        col("score")
    )
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


class _BlockedVectors:
    """Vectors split into blocks of dimensions, with the residual norm after each block."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.blocks = np.array_split(np.ascontiguousarray(vectors.T), _DIMENSION_BLOCKS)
        squared_norms = [
            np.square(block).sum(axis=0) for block in reversed(self.blocks)
        ]
        self.norms, *residual_norms = np.sqrt(
            np.cumsum([np.zeros(len(vectors)), *squared_norms], axis=0)
        )[::-1]
        self.remaining = np.array(residual_norms) + _TOLERANCE * self.norms


def _find_candidate_pairs(
    queries: _BlockedVectors, candidates: _BlockedVectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of pairs that may be in the top ``k``."""
    scores = np.zeros((len(queries.norms), len(candidates.norms)))
    thresholds = np.full(len(scores), -np.inf)
    steps = iter(range(_DIMENSION_BLOCKS))
    for step in steps:
        scores += queries.blocks[step].T @ candidates.blocks[step]
        thresholds = np.fmax(
            thresholds, _compute_score_thresholds(queries, candidates, scores, k)
        )
        upper_bounds = scores + np.outer(
            queries.remaining[step], candidates.remaining[step]
        )
        keep_mask = ~(upper_bounds < thresholds[:, None])
        if np.count_nonzero(keep_mask) * _COMPACTING_RATIO < keep_mask.size:
            break
    (query_idx, candidate_idx), scores = np.nonzero(keep_mask), scores[keep_mask]
    for step in steps:
        scores += (
            queries.blocks[step][:, query_idx]
            * candidates.blocks[step][:, candidate_idx]
        ).sum(axis=0)
        upper_bounds = (
            scores
            + queries.remaining[step][query_idx]
            * candidates.remaining[step][candidate_idx]
        )
        keep_mask = ~(upper_bounds < thresholds[query_idx])
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores


def _compute_score_thresholds(
    queries: _BlockedVectors, candidates: _BlockedVectors, scores: np.ndarray, k: int
) -> np.ndarray:
    """Lower-bound each query's k-th best score by fully scoring each stripe's top candidate."""
    num_stripes = min(4 * k, scores.shape[1])
    if num_stripes < k:
        return np.full(len(scores), -np.inf)
    width = scores.shape[1] // num_stripes
    striped = scores[:, : num_stripes * width].reshape(-1, num_stripes, width)
    top_idx = striped.argmax(axis=2) + width * np.arange(num_stripes)
    full_scores = np.einsum("qd,qld->ql", queries.vectors, candidates.vectors[top_idx])
    error_bounds = queries.remaining[-1][:, None] * candidates.remaining[-1][top_idx]
    return np.sort(np.fmax(full_scores - error_bounds, -np.inf))[:, -k]


def _compute_exact_scores(
    queries: _BlockedVectors,
    candidates: _BlockedVectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Convert scores to integers, recomputing any that may have lost precision as doubles."""
    is_exact = (
        queries.norms[query_idx] * candidates.norms[candidate_idx] < _EXACT_DOUBLE_LIMIT
    )
    exact_scores = np.where(is_exact, scores, 0).astype(np.int64)
    exact_scores = exact_scores if is_exact.all() else exact_scores.astype(object)
    for pair_idx in np.flatnonzero(~is_exact):
        components = zip(
            queries.vectors[query_idx[pair_idx]],
            candidates.vectors[candidate_idx[pair_idx]],
        )
        exact_scores[pair_idx] = sum(int(a) * int(b) for a, b in components)
    return exact_scores


def _search_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> list:
    """Return each query's top ``k``, with scores clipped to 64 bits and the overflow's sign."""
    if not len(queries) or not len(candidates):
        return []
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    chunks = queries["embedding"].chunks + candidates["embedding"].chunks
    vectors = _to_matrix(pa.chunked_array(chunks))
    results = []
    with np.errstate(over="ignore", invalid="ignore"):
        # Process the highest-magnitude dimensions first to tighten the bounds early.
        vectors = vectors[:, np.argsort(-np.square(vectors).sum(axis=0))]
        candidate_vectors = _BlockedVectors(vectors[len(queries) :])
        for batch in arrays.split_by_weight(
            np.ones(len(queries), np.int64), _GROUP_QUERIES
        ):
            query_vectors = _BlockedVectors(vectors[batch])
            query_idx, candidate_idx, approx_scores = _find_candidate_pairs(
                query_vectors, candidate_vectors, k + 1
            )
            scores = _compute_exact_scores(
                query_vectors,
                candidate_vectors,
                query_idx,
                candidate_idx,
                approx_scores,
            )
            results.append(
                _select_top_k(
                    query_ids[batch][query_idx], ids[candidate_idx], scores, k
                )
            )
    return [np.concatenate(column) for column in zip(*results)]


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list:
    order = np.argsort(-scores, kind="stable")
    order = order[np.argsort(query_ids[order], kind="stable")]
    order = order[query_ids[order] != ids[order]]
    offsets = arrays.find_run_offsets(query_ids[order])
    top_idx = order[arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    clipped = np.clip(scores[top_idx], -(2**63), 2**63 - 1)
    overflow_signs = np.sign(scores[top_idx] - clipped)
    return [
        query_ids[top_idx],
        ids[top_idx],
        clipped.astype(np.int64),
        overflow_signs.astype(np.int64),
    ]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
