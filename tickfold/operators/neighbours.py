"""Approximate k-nearest-neighbour search by cosine similarity, using NN-Descent.

Initial candidates come from probing the nearest cells of an inverted file (IVF) index and from
random projection trees. Each later iteration compares a vector with the neighbours of its
neighbours (Dong, Charikar and Li, WWW 2011), at a bounded number of comparisons per vector.
Recall is estimated against the exact neighbours of a small sample to decide when to stop or widen
the search.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    xxhash64,
)

from tickfold.concurrency import run_in_parallel
from tickfold.operators.joins import salted_join
from tickfold.operators.ranking import with_global_rank
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.sources.frames import create_local_dataframe, union_by_name

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "id bigint, peer_id bigint, similarity double"
_SAMPLE_SIZE = 256
_TREES = 4
_PLANES = 40
_BATCH_ROWS = 1024

# Cell centroids are fitted on a bounded sample. Every vector is then assigned to its nearest cells.
_CELL_ROWS = 2048
_PROBES = 8
_KMEANS_SAMPLES_PER_CELL = 64
_KMEANS_SAMPLE_BYTES = 32 << 20
_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 21

# Approximate bytes a task holds in memory for one cell, or for each of two blocks.
_GROUP_BYTES = 64 << 20
_MIN_BLOCKS = 4

# The search has stalled if an iteration improves recall by less than this factor.
_MIN_GAIN = 1.02

Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(
    vectors: DataFrame, width: int, k: int, target_recall: float = 0.9
) -> DataFrame:
    """Return ``k`` neighbours per ``id``, with ``peer_id``, ``similarity`` and rank (``place``).

    ``vectors`` must be sparse and non-zero, with ``values`` at ``positions`` below ``width``. The
    search runs until estimated recall reaches ``target_recall``. Ties are broken by the lower id.
    """
    scratch = ScratchSpace(vectors.sparkSession, "neighbours")
    unit_vectors = vectors.mapInArrow(
        lambda rows: _to_unit_vectors(rows, width), "id bigint, unit binary"
    )
    unit_vectors = scratch.store(unit_vectors.withColumn("digest", md5("unit")))

    # Duplicate vectors tie, so only the first k + 1 copies can be selected as neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    candidates = unit_vectors.frame.withColumn("copy", duplicate_rank).where(
        col("copy") <= k + 1
    )
    candidates = scratch.store(candidates, {"bytes_each": F.max(length("unit"))})
    neighbours = _search(scratch, candidates, k, target_recall)
    if candidates.rows < unit_vectors.rows:
        excess_duplicates = unit_vectors.frame.join(
            candidates.frame, "id", "left_anti"
        ).select("id", "digest")
        representatives = candidates.frame.select("digest", col("id").alias("peer_id"))
        duplicate_pairs = salted_join(excess_duplicates, representatives, ["digest"])
        neighbours = union_by_name(
            [
                neighbours,
                duplicate_pairs.select("id", "peer_id", lit(1.0).alias("similarity")),
            ]
        )
    return _select_top_k(neighbours, k)


def _search(
    scratch: ScratchSpace, vectors: MaterializedResult, k: int, target_recall: float
) -> DataFrame:
    """Refine each vector's neighbours until estimated recall reaches ``target_recall``."""
    spark = vectors.frame.sparkSession
    neighbours = create_local_dataframe(spark, [], _PAIR_SCHEMA)
    if vectors.rows < 2:
        return neighbours
    sample = vectors.frame.orderBy(xxhash64("id")).limit(_SAMPLE_SIZE).toArrow()
    thresholds, *seed_pairs = run_in_parallel(
        spark,
        lambda: _compute_recall_thresholds(vectors.frame, sample, k),
        lambda: _projection_tree_pairs(scratch, vectors, sample, k),
        lambda: _probe_nearest_cells(scratch, vectors, k),
    )
    pairs = union_by_name(seed_pairs)
    scored_dfs = []
    pool_size = 2 * k + 2
    recall = 0.0
    while True:
        scored_dfs.append(
            scratch.store(_scored(_filter_new_pairs(pairs, scored_dfs), vectors)).frame
        )
        neighbours = _select_top_k(
            union_by_name([neighbours, _symmetrize_pairs(scored_dfs[-1])]), pool_size
        ).drop("place")
        neighbours = scratch.store(neighbours).frame
        previous_recall = recall
        recall = _estimate_recall(neighbours, thresholds, k)
        if recall >= target_recall:
            return neighbours
        second_hop = _select_top_k(
            _symmetrize_pairs(neighbours).distinct(), 2 * pool_size
        ).toDF("peer_id", "next", "s", "place")
        pairs = neighbours.join(second_hop, "peer_id").select(
            "id", col("next").alias("peer_id")
        )
        if recall <= previous_recall * _MIN_GAIN:
            pool_size += pool_size // 2
            pairs = union_by_name(
                [pairs, _projection_tree_pairs(scratch, vectors, sample, pool_size)]
            )


def _probe_nearest_cells(
    scratch: ScratchSpace, vectors: MaterializedResult, k: int
) -> DataFrame:
    """Pair each vector with the most similar members of its nearest cells, using half precision.

    Oversized cells are split by hash. Later iterations compensate for the pairs this separates.
    """
    centroids = _fit_centroids(vectors)
    num_candidates = k + 2
    num_probes = min(_PROBES, len(centroids))

    def assign_cells(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            unit_vectors = _to_matrix(batch["unit"])
            nearest = np.argsort(-unit_vectors @ centroids.T, axis=1)[
                :, :num_probes
            ].ravel()
            cells = pa.ListArray.from_arrays(
                np.arange(0, len(nearest) + 1, num_probes), nearest
            )
            quantized = [vector.tobytes() for vector in unit_vectors.astype(np.float16)]
            yield pa.record_batch(
                {"id": batch["id"], "coarse": quantized, "cells": cells}
            )

    def search_cell(probes: pa.Table) -> pa.Table:
        ids = probes["id"].to_numpy()
        is_member = probes["probe"].to_numpy() == 0
        unit_vectors = _to_matrix(probes["coarse"], np.float16).astype(np.float32)
        # Request one extra candidate because each cell member also matches itself.
        indices, scores = _top_k_products(
            unit_vectors, unit_vectors[is_member], num_candidates + 1
        )
        pair_ids = {
            "id": np.repeat(ids, indices.shape[1]),
            "peer_id": ids[is_member][indices.ravel()],
        }
        return pa.table(pair_ids | {"similarity": scores.ravel()})

    schema = "id bigint, coarse binary, cells array<bigint>"
    assignments = scratch.keep(
        vectors.frame.select("id", "unit").mapInArrow(assign_cells, schema)
    )
    probes = assignments.select(
        "id", "coarse", posexplode("cells").alias("probe", "cell")
    )
    num_splits = ceil(F.sum(length("coarse")) / _GROUP_BYTES).alias("parts")
    probes = probes.join(broadcast(probes.groupBy("cell").agg(num_splits)), "cell")
    probes = probes.withColumn("part", pmod(xxhash64("id", "cell"), col("parts")))
    candidates = probes.groupBy("cell", "part").applyInArrow(search_cell, _PAIR_SCHEMA)
    return _select_top_k(
        candidates.where(col("id") != col("peer_id")), num_candidates
    ).select("id", "peer_id")


def _fit_centroids(vectors: MaterializedResult) -> np.ndarray:
    """Fit unit-length cell centroids with spherical k-means on a sample."""
    num_cells = -(-vectors.rows // _CELL_ROWS)
    sample_size = min(
        num_cells * _KMEANS_SAMPLES_PER_CELL,
        -(-_KMEANS_SAMPLE_BYTES // vectors.tallies["bytes_each"]),
    )
    is_sampled = pmod(xxhash64("digest"), lit(vectors.rows)) < sample_size
    sample = vectors.frame.where(is_sampled).select("unit").toArrow()["unit"]
    sample = _to_matrix(
        sample if len(sample) else vectors.frame.limit(1).toArrow()["unit"]
    )
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :num_cells
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _top_k_products(sample, centroids, 1)[0].ravel(), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _top_k_products(
    rows: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and scores of up to ``k`` top candidates per row, by dot product."""
    k = min(k, len(candidates))
    indices = np.zeros((len(rows), k), np.int64)
    scores = np.zeros((len(rows), k))
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(candidates)))
    for start in range(0, len(rows) if k else 0, batch_size):
        batch = slice(start, start + batch_size)
        products = rows[batch] @ candidates.T
        indices[batch] = np.argpartition(products, -k, axis=1)[:, -k:]
        scores[batch] = np.take_along_axis(products, indices[batch], axis=1)
    return indices, scores


def _projection_tree_pairs(
    scratch: ScratchSpace,
    vectors: MaterializedResult,
    sample: pa.Table,
    window_size: int,
) -> DataFrame:
    """Pair each vector with the next ``window_size`` in each random projection tree's leaf order.

    Multiple trees are needed for neighbour-of-neighbour expansion to discover new candidates.
    """
    sample_vectors = _to_matrix(sample["unit"])
    weights = np.random.default_rng(window_size).normal(
        size=(_TREES * _PLANES, len(sample_vectors))
    )
    hyperplanes = weights @ (sample_vectors - sample_vectors.mean(axis=0))

    @arrow_udf("array<bigint>")
    def compute_leaf_codes(unit_vectors: pa.Array) -> pa.Array:
        sign_bits = (_to_matrix(unit_vectors) @ hyperplanes.T).round(9).reshape(
            -1, _PLANES
        ) > 0
        codes = sign_bits @ (1 << np.arange(_PLANES))
        return pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, _TREES), codes)

    assignments = vectors.frame.select(
        "id", posexplode_outer(compute_leaf_codes("unit")).alias("tree", "leaf")
    )
    ranked = with_global_rank(scratch, assignments, "tree", "leaf", "id")
    windows = ranked.withColumn(
        "rank", explode(sequence("rank", col("rank") + window_size))
    )
    position = (col("rank") % vectors.rows).alias("spot")
    peers = ranked.select("tree", position, col("id").alias("peer_id"))
    return (
        windows.select("tree", position, "id")
        .join(peers, ["tree", "spot"])
        .select("id", "peer_id")
    )


def _filter_new_pairs(pairs: DataFrame, scored_dfs: list[DataFrame]) -> DataFrame:
    """Deduplicate unordered pairs, dropping self-pairs and pairs that were already scored."""
    ordered_ids = [
        least("id", "peer_id").alias("id"),
        greatest("id", "peer_id").alias("peer_id"),
    ]
    unique_pairs = (
        pairs.where(col("id") != col("peer_id")).select(*ordered_ids).distinct()
    )
    return (
        unique_pairs.join(union_by_name(scored_dfs), ["id", "peer_id"], "left_anti")
        if scored_dfs
        else unique_pairs
    )


def _scored(pairs: DataFrame, vectors: MaterializedResult) -> DataFrame:
    """Compute the cosine similarity of each pair, rounded so that equal vectors tie.

    Vectors are hashed into blocks, and the pairs between two blocks form a *tile*. Each vector is
    shuffled once per tile that needs it, rather than once per pair.
    """

    def score_tile(tile_pairs: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        unit_vectors = _to_matrix(tile_vectors["unit"])
        products = np.zeros(len(tile_pairs))
        left_idx, right_idx = (
            pc.index_in(tile_pairs[id_col], tile_vectors["id"]).to_numpy()
            for id_col in ("id", "peer_id")
        )
        for start in range(0, len(tile_pairs), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            products[batch] = np.einsum(
                "ij,ij->i",
                unit_vectors[left_idx[batch]],
                unit_vectors[right_idx[batch]],
            )
        return tile_pairs.select(["id", "peer_id"]).append_column(
            "similarity", [products.round(12)]
        )

    num_blocks = max(
        _MIN_BLOCKS, -(-vectors.rows * vectors.tallies["bytes_each"] // _GROUP_BYTES)
    )
    block_ids = [
        pmod(xxhash64(id_col), lit(num_blocks)) for id_col in ("id", "peer_id")
    ]
    tile = (least(*block_ids) * num_blocks + greatest(*block_ids)).alias("tile")
    pairs = vectors.scratch.keep(pairs)
    required_ids = pairs.select(
        tile, explode(array("id", "peer_id")).alias("end")
    ).distinct()
    required_vectors = required_ids.toDF("tile", "id").join(
        vectors.frame.select("id", "unit").hint("merge"), "id"
    )
    tiles = pairs.select(tile, "id", "peer_id").groupBy("tile")
    return tiles.cogroup(required_vectors.groupBy("tile")).applyInArrow(
        score_tile, _PAIR_SCHEMA
    )


def _compute_recall_thresholds(
    vectors: DataFrame, sample: pa.Table, k: int
) -> dict[int, float]:
    """Return the similarity of the exact ``k``-th nearest neighbour of each sampled id."""
    ids = sample["id"].to_numpy()
    queries = _to_matrix(sample["unit"])

    def compute_top_scores(batches: Batches) -> Batches:
        top_scores = np.full((len(ids), k), -np.inf)
        for batch in _slice_batches(batches):
            scores = queries @ _to_matrix(batch["unit"]).T
            scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
        yield pa.record_batch(
            {"id": np.repeat(ids, k), "similarity": top_scores.ravel()}
        )

    candidates = vectors.select("id", "unit").mapInArrow(
        compute_top_scores, "id bigint, similarity double"
    )
    candidates = candidates.where(col("similarity") >= -2).withColumn("peer_id", lit(0))
    return dict(_select_top_k(candidates, k).groupBy("id").min("similarity").collect())


def _estimate_recall(
    neighbours: DataFrame, thresholds: dict[int, float], k: int
) -> float:
    sampled = _select_top_k(
        neighbours.where(col("id").isin(list(thresholds))), k
    ).collect()
    return sum(row.similarity >= thresholds[row.id] - 1e-9 for row in sampled) / len(
        sampled
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("peer_id", "id", "similarity"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per id. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy("id").orderBy(desc("similarity"), "peer_id")
    return candidates.withColumn("place", row_number().over(window)).where(
        col("place") <= k
    )


def _to_unit_vectors(batches: Batches, width: int) -> Batches:
    """Convert sparse vectors to dense, L2-normalized vectors serialized as bytes."""
    for batch in _slice_batches(batches):
        dense = np.zeros((len(batch), width))
        row_indices = pc.list_parent_indices(batch["positions"]).to_numpy()
        dense[row_indices, batch["positions"].flatten().to_numpy()] = (
            batch["values"].flatten().to_numpy()
        )
        dense /= np.linalg.norm(dense, axis=1, keepdims=True)
        yield pa.record_batch(
            {"id": batch["id"], "unit": [vector.tobytes() for vector in dense]}
        )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(offset, _BATCH_ROWS)
            for offset in range(0, len(batch), _BATCH_ROWS)
        )


def _to_matrix(
    unit_vectors: pa.Array | pa.ChunkedArray, kind: type = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(unit_vectors.to_pylist()), kind).reshape(
        len(unit_vectors), -1
    )
