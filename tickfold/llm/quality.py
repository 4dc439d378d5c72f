"""Quality classifier that rejects text with high repetition or high reference-model perplexity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2

from tickfold.llm.blocks import Blocks
from tickfold.llm.copies import select_representatives
from tickfold.llm.kneser_ney import KneserNeyModel, compute_perplexities
from tickfold.llm.staging import StagingArea, null_safe_join_key
from tickfold.operators.joins import lookup_join

# Quantiles use document histograms with this many bins per unit of log2 perplexity or ``echo``.
_HISTOGRAM_RESOLUTION = 512


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled with ``quality`` 1 and not flagged as ``toxic``."""
    trusted_labels = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return lookup_join(docs, trusted_labels.select("doc_id"), ["doc_id"], "left_semi")


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.75,
    margin: float = 2.0,
    allowance_bits: float = 256.0,
    repetition_margin: float = 0.5,
    block_bytes: int = 40 << 20,
) -> DataFrame:
    """Add ``perplexity`` (per byte, over the full text), ``echo``, their thresholds and ``keep``.

    The perplexity threshold is ``margin`` times the perplexity ``quantile`` for the same ``lang``.
    A margin of 1 rejects a fixed fraction of each language; a larger margin rejects only outliers,
    leaving a clean corpus intact. Each document is also allowed ``allowance_bits`` of extra total
    surprisal, so a single address or rare name does not cause a short text to be rejected.

    ``echo`` is the fraction of surprisal due to immediately repeated words or phrases. Its threshold
    is interpolated from the language's quantile to 1 by ``repetition_margin``; 1 disables the check.

    Every row is scored, but each group of exact and near-duplicates counts once toward its
    language's quantiles, so group size does not skew the thresholds.

    Null or empty text has no perplexity and is rejected. Null is treated as its own language.
    Identical texts in the same language get the same result, and duplicate rows are preserved.
    Texts of any length are scored in full, in chunks. Empty input yields empty output.
    """
    if not 0 < quantile <= 1 or not 0 <= repetition_margin <= 1:
        raise ValueError("need 0 < quantile <= 1, and echo_margin between 0 and 1")
    blocks = Blocks(docs, block_bytes, reading=["lang"])
    staging = StagingArea(docs.sparkSession, "quality")
    representatives = select_representatives(blocks, "lang").hint("merge")
    scored = compute_perplexities(blocks, model, "lang").withColumn(
        "label", null_safe_join_key("label")
    )
    scored = staging.store(scored).frame
    quantiles = staging.store(
        _approximate_quantiles(
            scored.join(representatives, "row", "left_semi"), quantile
        )
    )
    perplexity_limit = margin * F.pow(
        lit(2), col("usual_bits") + allowance_bits / (col("bytes") + 1)
    )
    repetition_limit = col("usual_echo") + repetition_margin * (1 - col("usual_echo"))
    keep = (col("perplexity") <= perplexity_limit) & (col("echo") <= repetition_limit)
    results = quantiles.look_up(scored, ["label"], "left").select(
        "row",
        "perplexity",
        perplexity_limit.alias("perplexity_limit"),
        "echo",
        repetition_limit.alias("echo_limit"),
        keep.eqNullSafe(True).alias("keep"),
    )
    return blocks.annotated(results)


def _approximate_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return, per label, the upper edges of the histogram bins containing the quantiles.

    Spark's exact percentile counts distinct values in each task, so binning keeps that state small.
    """

    def quantile_upper_edge(name: str) -> Column:
        bin_idx = expr(
            f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY {name})"
        )
        return ((bin_idx + 1) / _HISTOGRAM_RESOLUTION).alias(f"usual_{name}")

    metrics = {"bits": log2("perplexity"), "echo": col("echo")}
    binned = scored.withColumns(
        {name: floor(x * _HISTOGRAM_RESOLUTION) for name, x in metrics.items()}
    )
    return binned.groupBy("label").agg(*map(quantile_upper_edge, metrics))
