"""Best-fit bin packing in bulk-synchronous rounds, using only the DataFrame API.

Each round range-sorts the pending pieces together with the gaps (free space) of open sequences,
largest first. Each piece is matched to its *successor*, the smallest gap it fits in. On a conflict
the earlier piece takes priority and the other moves to the next successor. This is equivalent to
bracket matching: a running count of gaps minus pieces, carried across partition boundaries,
assigns a piece and its gap the same *depth*, within which they are adjacent. Gaps then shrink
by the length assigned to them, and unmatched pieces carry over to the next round.

New sequences are opened only when the pending tokens require them. A gap that fits the longest
pending piece several times offers that many *slots*, so short pieces also need few rounds.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from tickfold.llm.staging import StagingArea
from tickfold.operators.ranking import with_global_rank, with_running_total
from tickfold.sources.frames import union_by_name

# A state row is either a piece (non-null ``item``) or a gap. Both have a ``size``.
_IS_GAP = "item IS NULL"
_IS_PENDING = "sequence_id IS NULL"
_IS_PLACED = "item IS NOT NULL AND sequence_id IS NOT NULL"


class _BatchDemand(NamedTuple):
    """A batch's demand in one round: pending length range, new sequences and max slots per gap."""

    longest: int = 1
    shortest: int = 2**31 - 1
    openings: int = 0
    seats: int = 1


def place_pieces(pieces: DataFrame, capacity: int, lots: int = 1) -> DataFrame:
    """Assign each ``row`` a ``sequence_id`` and ``offset`` based only on its ``length``.

    ``doc_id`` and ``piece`` break ties. In that order, pieces are distributed round-robin across
    ``lots`` batches, which never share a sequence. Lengths must not exceed ``capacity``.
    """
    with StagingArea(pieces.sparkSession, "packing") as staging:
        # Identify pieces by rank from here on, since it does not depend on how they were read.
        staged = staging.store(pieces)
        items = with_global_rank(
            staging, staged.frame, "doc_id", "piece", "length"
        ).selectExpr(
            "row",
            f"int(rank % {lots}) AS lot",
            "rank AS item",
            "length AS size",
            "0L AS offset",
        )
        # Two pieces longer than half the capacity cannot share a sequence, so each opens its own.
        items = items.withColumn(
            "sequence_id", expr(f"if(2 * size > {capacity}, item, NULL)")
        )
        gap_size = (capacity - col("size")).alias("size")
        state = union_by_name(
            [items, items.where(_IS_PLACED).select("lot", "sequence_id", gap_size)]
        )
        states = _iter_packing_rounds(
            staging, staging.store(state).frame, capacity, lots, next_id=staged.rows
        )
        placements = (
            union_by_name(states)
            .where(_IS_PLACED)
            .select("row", "sequence_id", "offset")
        )
        return StagingArea(pieces.sparkSession, "places").store(placements).frame


def _iter_packing_rounds(
    staging: StagingArea, state: DataFrame, capacity: int, lots: int, next_id: int
) -> Iterator[DataFrame]:
    """Yield the initial state, then one per round. Terminates as the longest piece always fits."""
    yield state
    while demands := _compute_demands(state, capacity):
        gaps = [state.where(_IS_GAP)]
        for batch, demand in sorted(demands.items()):
            ids = state.sparkSession.range(
                next_id, next_id := next_id + demand.openings
            )
            gaps.append(
                ids.selectExpr(
                    f"{batch} AS lot", "id AS sequence_id", f"{capacity} AS size"
                )
            )
        slots = _expand_gaps_to_slots(
            union_by_name(gaps),
            [demands.get(batch, _BatchDemand()) for batch in range(lots)],
        )
        with StagingArea(state.sparkSession, "sweep") as round_staging:
            matched = _match_pieces_to_slots(
                round_staging, union_by_name([state.where(_IS_PENDING), slots])
            )
            state = staging.store(_update_state(matched, capacity)).frame
        yield state


def _compute_demands(state: DataFrame, capacity: int) -> dict[int, _BatchDemand]:
    """Compute demand per batch with pending pieces. Each has at most ``capacity`` unique sizes."""
    counts = [count_if(expr(predicate)) for predicate in (_IS_PENDING, _IS_GAP)]
    size_counts = state.where(~expr(_IS_PLACED)).groupBy("lot", "size").agg(*counts)
    histograms, demands = defaultdict(list), {}
    for batch, *entry in sorted(size_counts.collect(), reverse=True):
        histograms[batch].append(entry)
    for batch, histogram in histograms.items():
        if lengths := [size for size, pieces, _ in histogram if pieces]:
            # Pieces of a given size or larger can only use gaps of at least that size.
            deficit = max(
                accumulate(
                    (size * (n - gaps) for size, n, gaps in histogram), initial=0
                )
            )
            new_sequences = -(-deficit // capacity)
            usable_gaps = new_sequences + sum(
                gaps for size, _, gaps in histogram if size >= lengths[-1]
            )
            max_slots = -(-sum(pieces for _, pieces, _ in histogram) // usable_gaps)
            demands[batch] = _BatchDemand(
                lengths[0], lengths[-1], new_sequences, max_slots
            )
    return demands


def _expand_gaps_to_slots(gaps: DataFrame, demands: list[_BatchDemand]) -> DataFrame:
    """Explode each gap that can hold a piece into one row per slot, numbered by ``seat``."""
    longest, shortest, _, max_slots = (
        lit(list(values))[col("lot")] for values in zip(*demands)
    )
    num_slots = greatest(lit(1), least(max_slots, floor(col("size") / longest)))
    usable_gaps = gaps.where(col("size") >= shortest)
    return usable_gaps.withColumn("seat", explode(sequence(lit(1), num_slots)))


def _match_pieces_to_slots(staging: StagingArea, candidates: DataFrame) -> DataFrame:
    """Return pending pieces and slots, giving each matched piece its slot's ``sequence_id``."""
    candidates = candidates.withColumn("change", expr(f"if({_IS_GAP}, 1, -1)"))
    order = [desc("size"), asc_nulls_first("item"), desc("sequence_id"), "seat"]
    with_totals = with_running_total(staging, candidates, "change", "lot", *order)
    # Slots and pieces alternate at each depth, at most once per size, which bounds the window.
    depth = greatest("total", col("total") - col("change"))
    matched_id = lag("sequence_id").over(
        Window.partitionBy("lot", depth).orderBy(*order)
    )
    return with_totals.withColumn(
        "sequence_id", coalesce("sequence_id", when(~expr(_IS_GAP), matched_id))
    )


def _update_state(matched: DataFrame, capacity: int) -> DataFrame:
    """Build the next state: matched pieces with offsets, unmatched pieces and the reduced gaps."""
    sequence_window = Window.partitionBy(coalesce("sequence_id", -1 - col("item")))
    preceding = sequence_window.orderBy("item").rowsBetween(
        Window.unboundedPreceding, -1
    )
    length = expr(f"if({_IS_GAP}, 0, size)")
    gap_size = F.max(col("size") - length).over(sequence_window)
    new_size = when(
        expr(_IS_GAP), gap_size - F.sum(length).over(sequence_window)
    ).otherwise(col("size"))
    offset = capacity - gap_size + F.sum(length).over(preceding)
    updated = matched.withColumns({"size": new_size, "offset": offset}).where(
        "coalesce(seat, 1) = 1"
    )
    return updated.select("row", "lot", "item", "size", "offset", "sequence_id")
