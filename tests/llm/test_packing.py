"""Tests for sequence packing: lossless round trip and placements against a sequential reference."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, count
from math import ceil

import numpy as np
import pytest

from tests.llm.corpus import make_edge_case_rows, documents, with_conflicting_columns
from tests.llm.test_token_counts import library
from tests.support import collect_row_counts
from tickfold.llm.best_fit import place_pieces
from tickfold.llm.packing import assemble_sequences, pack_documents
from tickfold.llm.tokenizer import TOKEN_ID, tokenizer_file
from tickfold.sources.frames import create_local_dataframe


def group_and_check_sequences(pieces, capacity):
    """Group pieces by sequence and assert that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for parts in sequences.values():
        *offsets, total_length = [0, *accumulate(part.length for part in parts)]
        assert [part.offset for part in parts] == offsets and total_length <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def simulate_packing_rounds(lengths, capacity):
    """Simulate the packing rounds sequentially and return each piece's (sequence_id, offset)."""
    placements = {
        piece_id: (piece_id, 0)
        for piece_id, size in enumerate(lengths)
        if 2 * size > capacity
    }
    free_space, new_ids = {
        piece_id: capacity - lengths[piece_id] for piece_id in placements
    }, count(len(lengths))
    while pending := sorted(
        {*range(len(lengths))} - {*placements}, key=lambda i: (-lengths[i], i)
    ):
        sizes = [lengths[piece_id] for piece_id in pending]
        shortfall = max(
            sum(s for s in sizes if s >= min_size)
            - sum(free for free in free_space.values() if free >= min_size)
            for min_size in set(sizes)
        )
        free_space |= {
            next(new_ids): capacity for _ in range(ceil(shortfall / capacity))
        }
        gaps = sorted(
            (size, sequence_id)
            for sequence_id, size in free_space.items()
            if size >= sizes[-1]
        )
        max_slots = ceil(len(pending) / len(gaps))
        slots = [
            gap
            for gap in gaps
            for _ in range(max(1, min(max_slots, gap[0] // sizes[0])))
        ]
        assignments = {}
        for piece_id, size in zip(pending, sizes):
            if (slot_index := bisect_left(slots, (size,))) < len(slots):
                assignments[piece_id] = slots.pop(slot_index)[1]
        for piece_id, sequence_id in sorted(assignments.items()):
            placements[piece_id] = sequence_id, capacity - free_space[sequence_id]
            free_space[sequence_id] -= lengths[piece_id]
    return placements


def make_pieces_df(spark, lengths):
    rows = [(index, index, 0, length) for index, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, "row bigint, doc_id bigint, piece int, length bigint"
    )


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    rows = make_edge_case_rows()
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    docs_df = with_conflicting_columns(
        documents(spark, rows), "piece", "length", "item", "sequence_id"
    )

    packed_df = pack_documents(docs_df, tokenizer_path, end_id=0, capacity=512)

    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*library(tokenizer_path)(text or ""), 0], TOKEN_ID)
        for piece, start in enumerate(range(0, len(token_ids), 512)):
            chunk = token_ids[start : start + 512]
            expected[doc_id, piece, start, len(chunk), chunk.tobytes()] += 1
    assert (
        collect_row_counts(
            packed_df.select("doc_id", "piece", "start", "length", "ids")
        )
        == expected
    )
    sequences = group_and_check_sequences(packed_df.collect(), 512)
    assembled = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: (row.ids, row.doc_ids) for row in assembled} == {
        sequence_id: (
            b"".join(part.ids for part in parts),
            [part.doc_id for part in parts],
        )
        for sequence_id, parts in sequences.items()
    }


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 200),
        lambda rng: min(200, 1 + int(rng.lognormvariate(3.3, 0.9))),
        lambda rng: 70,
        lambda rng: 1,
    ],
    ids=["uniform", "long tail", "all over a third", "all tiny"],
)
def test_distributed_packing_is_nearly_as_dense_as_best_fit_decreasing(
    spark, settings, draw
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(6000)]
    pieces_df = make_pieces_df(spark, lengths)

    placements = place_pieces(pieces_df, 200).join(pieces_df, "row").collect()

    assert sorted(piece.doc_id for piece in placements) == list(range(6000))
    assert {
        p.doc_id: (p.sequence_id, p.offset) for p in placements
    } == simulate_packing_rounds(lengths, 200)
    assert (
        len(group_and_check_sequences(placements, 200))
        <= 1.002 * best_fit_decreasing(lengths, 200) + 1
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, [1 + n * 7 % 40 for n in range(300)])

    assert collect_row_counts(place_pieces(pieces_df, 64)) == collect_row_counts(
        place_pieces(pieces_df.repartition(5), 64)
    )


def test_repeats_of_a_document_are_packed_into_different_sequences(spark):
    rows = [
        (doc_id, "word " * (doc_id % 9))
        for doc_id in range(90)
        for _ in range(1 + doc_id % 3)
    ]
    tokenizer_path = tokenizer_file("word_bpe_49k.json")

    placements = pack_documents(
        documents(spark, rows), tokenizer_path, 0, capacity=64, most_uses=3
    ).collect()

    assert len({(piece.doc_id, piece.sequence_id) for piece in placements}) == len(rows)
    assert (
        len(group_and_check_sequences(placements, 64))
        < sum(piece.length for piece in placements) / 64 + 3
    )


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file("word_bpe_49k.json"), 0
        ).count()
        == 0
    )
