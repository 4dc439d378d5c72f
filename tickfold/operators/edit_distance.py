"""An exact edit-distance similarity join that avoids a cross join.

Each string is split into equal-length segments. k edits affect at most k segments and only shift
the spans between them. One side therefore generates a *signature* for every choice of k segments to
omit, and the other side generates one for every such choice and shift. Only strings that share a
signature, and hence most of their characters, are compared. The number of signatures does not grow
with string length.
"""

from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, levenshtein, xxhash64

from tickfold.functions.constants import array_literal

_SEGMENTS = 12
_MAX_EDITS = 3
_SIGNATURES_PER_TASK = 1_000_000


def edit_distance_join(
    texts: DataFrame, other_texts: DataFrame, edits: int
) -> DataFrame:
    """Return every pair of ``text`` and ``other`` whose ``distance`` is at most ``edits``.

    Each input is a single column of distinct strings. The distance is the Levenshtein distance
    over code points. Nulls never match.
    """
    distance = levenshtein("text", "other", edits).alias("distance")
    return (
        find_candidate_pairs(texts, other_texts, edits)
        .select("*", distance)
        .where("distance >= 0")
    )


def find_candidate_pairs(
    texts: DataFrame, other_texts: DataFrame, edits: int
) -> DataFrame:
    """Return the pairs of ``text`` and ``other`` that share a signature.

    Signatures are shuffled with a hash of the string instead of the string itself.
    """
    if not 0 <= edits <= _MAX_EDITS:
        raise ValueError(f"edits must lie between 0 and {_MAX_EDITS}")
    texts = texts.toDF("text").dropna().withColumn("digest", xxhash64("text"))
    other_texts = (
        other_texts.toDF("text").dropna().withColumn("digest", xxhash64("text"))
    )
    index = _generate_signatures(other_texts, edits, growths=[0]).toDF(
        "other_digest", "signature"
    )
    matches = _generate_signatures(texts, edits, growths=[-1, 0, 1]).join(
        index.hint("merge"), "signature"
    )
    pairs = matches.select("digest", "other_digest").distinct().join(texts, "digest")
    return pairs.join(other_texts.toDF("other", "other_digest"), "other_digest").select(
        "text", "other"
    )


def _generate_signatures(texts: DataFrame, edits: int, growths: list[int]) -> DataFrame:
    """Generate each string's signatures, varying each omitted segment's length by ``growths``.

    A pattern holds the start segment, end segment and shift of each retained span. A string has
    hundreds of signatures, so partitions are sized by signature count rather than input bytes.
    All signatures of a string stay in one partition, so deduplicating them needs no shuffle.
    """
    patterns = set()
    for omitted in combinations(range(_SEGMENTS), edits):
        starts = [0, *(n + 1 for n in omitted)]
        ends = [*omitted, _SEGMENTS]
        for length_deltas in product(growths, repeat=edits):
            patterns.add(tuple(zip(starts, ends, accumulate(length_deltas, initial=0))))

    # Segment boundaries are based on the string's length before the edits.
    original_length = f"(characters - pattern[{edits}][2])"
    span_exprs = []
    for span in (f"pattern[{n}]" for n in range(edits + 1)):
        start, stop = (
            f"int({span}[{n}] * {original_length} DIV {_SEGMENTS})" for n in (0, 1)
        )
        span_exprs += [
            start,
            f"substring(text, {start} + {span}[2] + 1, {stop} - {start})",
        ]
    pattern_column = explode(
        array_literal(sorted(patterns), "array<array<array<int>>>")
    ).alias("pattern")
    num_partitions = texts.count() * len(patterns) // _SIGNATURES_PER_TASK + 1
    texts = texts.repartition(num_partitions, "digest")
    exploded = texts.withColumn("characters", length("text").cast("bigint")).select(
        "*", pattern_column
    )
    signature = f"xxhash64({original_length}, {', '.join(span_exprs)}) AS signature"
    return exploded.selectExpr("digest", signature).distinct()
