"""Compare top-k inner product search with a brute-force reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_row_counts
from tickfold.llm.top_k import top_inner_products
from tickfold.sources.frames import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k, scale):
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector in vectors
    }
    hits = Counter()
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        ]
        hits.update(
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(sorted(scores)[:k])
        )
    return hits


@pytest.mark.parametrize(
    "spread", [0.02, 1.0, 3e6], ids=["many ties", "usual", "beyond doubles"]
)
def test_blockwise_search_with_pruning_matches_brute_force(spark, spread):
    rng = random.Random(2)
    vectors = [
        (vec_id, [rng.gauss(0, spread) for _ in range(18)])
        for vec_id in range(-20, 400)
    ]
    vectors += [(vec_id, vectors[20][1]) for vec_id in range(400, 600)]
    df = create_local_dataframe(spark, vectors, SCHEMA)

    result_df = top_inner_products(
        df.where("vec_id % 20 = 0"), df, 7, scale=64, query_rows=10, candidate_rows=250
    )

    assert collect_row_counts(result_df) == brute_force_top_k(
        vectors, range(-20, 600, 20), 7, 64
    )


def test_skips_invalid_vectors_and_keeps_valid_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.5, 1.0, 9.0]),
        (5, [0.0, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf]),
        (None, [5.0, 5.0]),
    ]
    df = create_local_dataframe(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [1.0])], SCHEMA
    )
    df = with_conflicting_columns(df, "score", "rank", "query_block")

    assert collect_row_counts(top_inner_products(df, df, 20)) == brute_force_top_k(
        valid_rows, range(1, 6), 20, 1
    )


@pytest.mark.parametrize("large", [1e8, 1e30, 1e300])
def test_scores_are_exact_for_large_magnitude_vectors(spark, large):
    vectors = [
        (1, [large, large, 1.0]),
        (2, [large, -large, 2.0]),
        (3, [0.0, 0.0, 3.0]),
    ]
    vectors += [(4, [-large, -large, 0.0]), (5, [0.0, 0.0, -1e9])]
    df = create_local_dataframe(spark, vectors, SCHEMA)

    assert collect_row_counts(top_inner_products(df, df, 3, 64)) == brute_force_top_k(
        vectors, range(1, 6), 3, 64
    )


def test_score_overflow_fails_the_job(spark):
    df = create_local_dataframe(spark, [(1, [1e10]), (2, [1e10]), (3, [1.0])], SCHEMA)

    with pytest.raises(Exception, match="score of 1 and 2 does not fit"):
        top_inner_products(df.where("vec_id = 1"), df, 1).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = create_local_dataframe(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_local_dataframe(spark, [], SCHEMA)

    assert (
        top_inner_products(df, empty_df, 3).count()
        == top_inner_products(empty_df, df, 3).count()
        == 0
    )
