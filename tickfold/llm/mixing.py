"""Temperature-based source mixing using only DataFrame functions.

A source's weight is its token share raised to an exponent: 1 preserves the natural distribution
and 0 makes it uniform. Each source is hash-partitioned into blocks of roughly equal token count.
Each epoch reads the blocks in a new permutation until the source's token budget is exhausted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickfold.llm.staging import StagingArea, null_safe_join_key

_BISECTION_ITERATIONS = 50
_BYTES_PER_TOKEN = 4
_ADDED_COLUMNS = ("n_tokens", "epoch", "mix_position")

# Each epoch's running total is split into 2 ** 10 ranges so that no task processes a whole source.
_RANGE_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Size and balance constraints for a source mixture.

    ``budget`` is the mixture size as a multiple of the corpus token count. ``entropy`` is the
    minimum entropy of the weights, as a fraction of uniform entropy. ``levelling`` is the fraction
    of the gap between natural and maximum entropy to close, so it also affects near-uniform
    sources. ``most_epochs`` caps the epochs per source and takes precedence in a conflict.
    """

    budget: float = 1.0
    entropy: float = 0.95
    most_epochs: float = 4.0
    levelling: float = 0.0

    def __post_init__(self):
        if not 0 < self.budget <= self.most_epochs:
            raise ValueError("need 0 < budget <= most_epochs")
        if not (0 <= self.entropy <= 1 and 0 <= self.levelling <= 1):
            raise ValueError("entropy and levelling must lie between 0 and 1")

    def exponent(self, sizes: Sequence[tuple[int, int]]) -> float:
        """Solve for the sampling exponent, given (token count, number of sources) pairs."""
        num_sources = sum(count for _, count in sizes)
        min_tokens = min(tokens for tokens, _ in sizes)
        budget = self.budget * _power_sum(sizes, 1)
        base_entropy = _entropy(sizes, 1)
        max_entropy = math.log(num_sources)
        target = max(
            self.entropy * max_entropy,
            base_entropy + self.levelling * (max_entropy - base_entropy),
        )

        def is_below_target_entropy(exponent: float) -> bool:
            return _entropy(sizes, exponent) < target - 1e-12

        def is_within_epoch_limit(exponent: float) -> bool:
            epochs = budget * min_tokens ** (exponent - 1) / _power_sum(sizes, exponent)
            return epochs <= self.most_epochs

        return max(
            _bisect_min_exponent(is_below_target_entropy),
            _bisect_min_exponent(is_within_epoch_limit),
        )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-delimited words, the default proxy for token count."""
    return regexp_count(text, lit(r"\S+"))


def estimate_token_count(text: Column | str = "text") -> Column:
    """Estimate one token per word, with at least one per four bytes to handle unspaced text."""
    return greatest(word_count(text), ceil(octet_length(text) / _BYTES_PER_TOKEN))


def compute_source_budgets(totals: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``weight`` and ``budget`` columns to per-source ``tokens`` totals.

    Only distinct totals are collected to the driver: fewer than sqrt(2 T) for T tokens overall.
    """
    sizes = sorted(map(tuple, totals.groupBy("tokens").count().collect())) or [(1, 1)]
    exponent = mixture.exponent(sizes)
    weight = F.pow("tokens", exponent) / _power_sum(sizes, exponent)
    budget = F.round(weight * (mixture.budget * _power_sum(sizes, 1))).cast("bigint")
    return totals.withColumns({"weight": weight, "budget": budget})


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the mixture, adding ``n_tokens``, ``epoch`` and ``mix_position``.

    ``tokens`` is the per-document token count and defaults to the word count. Each ``source`` meets
    its budget to within half a document and is sampled without replacement within each epoch.
    ``mix_position`` ranges from 0 to 1 per source, so sorting by it interleaves sources evenly.

    Null is treated as its own source. Documents with no tokens contribute nothing and are dropped.
    Duplicate rows count as separate documents, long texts are never truncated, and empty input
    yields empty output. The result is deterministic given the rows and ``seed``.
    """
    staging = StagingArea(docs.sparkSession, "mix")
    tokens = (word_count() if tokens is None else tokens).cast("bigint")
    sized_docs = docs.select(
        struct("*").alias("own"),
        null_safe_join_key("source").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        greatest(tokens, lit(0)).alias("size"),
    )
    sizes = staging.store(sized_docs.drop("own")).frame.where("size > 0")
    totals = staging.store(
        sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    ).frame
    source_budgets = staging.store(
        compute_source_budgets(totals, mixture).drop("weight")
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        # Blocks are sized by token count, so spread out zero-token rows to avoid skew.
        block = pmod("draw", ceil(col("tokens") / block_tokens))
        block = when(col("size") > 0, block).otherwise(col("draw"))
        return source_budgets.look_up(df, ["source"]).withColumn("block", block)

    blocks = assign_blocks(sizes).groupBy("source", "block", "tokens", "budget")
    schedule = _schedule_blocks(staging, blocks.agg(F.sum("size").alias("size")), seed)

    assigned = assign_blocks(sized_docs).withColumn(
        "within", _exclusive_running_size(["source", "block"], ["draw"])
    )
    midpoint = col("start") + col("within") + col("size") / 2
    # Blocks are bounded in size and scheduled once per epoch, so this join has no hot keys.
    sampled = assigned.join(schedule.hint("merge"), ["source", "block"])
    # A separate size predicate would be pushed down to the scan, computing token counts twice.
    sampled = sampled.where(when(col("size") > 0, midpoint < col("budget")))
    input_cols = [
        col("own")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    added_cols = (col("size"), col("epoch"), midpoint / col("budget"))
    return sampled.select(
        *input_cols,
        *[column.alias(name) for column, name in zip(added_cols, _ADDED_COLUMNS)]
    )


def _schedule_blocks(staging: StagingArea, blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch within budget, with its token offset in the source."""
    last_epoch = floor((col("budget") - 1) / col("tokens")).cast("int")
    epochs = explode(sequence(lit(0), last_epoch))
    schedule = blocks.where("budget > 0").withColumn("epoch", epochs)
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    schedule = schedule.withColumns(
        {"slot": sort_key, "stretch": shiftright(sort_key, 64 - _RANGE_BITS)}
    )

    range_keys = ["source", "epoch", "stretch"]
    ranges = schedule.groupBy(range_keys).agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        *range_keys,
        _exclusive_running_size(range_keys[:2], ["stretch"]).alias("earlier")
    )
    offset_in_epoch = col("earlier") + _exclusive_running_size(
        range_keys, ["slot", "block"]
    )
    start = col("epoch") * col("tokens") + offset_in_epoch
    schedule = schedule.join(ranges.hint("merge"), range_keys).withColumn(
        "start", start
    )
    schedule = schedule.where("start < budget").select(
        "source", "block", "epoch", "start"
    )
    return staging.store(schedule).frame


def _exclusive_running_size(partition_cols: list[str], order: list[str]) -> Column:
    """Return the running total of ``size`` per window partition, excluding the current row."""
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("size").over(window), lit(0))


def _power_sum(sizes: Sequence[tuple[int, int]], exponent: float) -> float:
    return sum(count * tokens**exponent for tokens, count in sizes)


def _entropy(sizes: Sequence[tuple[int, int]], exponent: float) -> float:
    total = _power_sum(sizes, exponent)
    weights = [(tokens**exponent / total, count) for tokens, count in sizes]
    return -sum(count * weight * math.log(weight) for weight, count in weights)


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
