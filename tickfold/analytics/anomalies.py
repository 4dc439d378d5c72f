"""Rank stored observations by anomaly score.

Two distributions are learned from each attribute's history: its value formats, and how far its
numbers deviate from neighbouring days. A value's ``score`` is its surprisal under either, in nats:
a score of ``s`` means that such values are about ``e ** s`` times rarer than typical ones. This
makes scores comparable across formats, jumps and attributes.

Both are learned on aggregated data: distinct values for formats and daily levels for jumps. Only
the few values and days flagged as anomalous are joined back to the long table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    lead,
    lit,
    log,
    log2,
    max_by,
    regexp_replace,
    sinh,
    struct,
    translate,
    when,
    xxhash64,
)

from tickfold.concurrency import run_in_parallel
from tickfold.functions.parsing import NUMERIC_TYPES, is_number, parse_date
from tickfold.model import DAY_KEY
from tickfold.operators.ranking import with_group_rank
from tickfold.operators.registry import (
    attribute_names,
    attribute_types,
    join_attributes,
)
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.frames import union_by_name

_CELL_KEY = [*DAY_KEY, "attribute_id"]
_BUCKETS_PER_DOUBLING = 4

# An attribute is categorical if it averages at least this many rows per ``wording`` pattern.
_MIN_ROWS_PER_CATEGORY = 20


def rank_anomalies(
    observations: DataFrame, registry: DataFrame, min_score: float = 4.0
) -> DataFrame:
    """Return values scoring at least ``min_score``, with their per-attribute rank in ``place``.

    ``reason`` is ``unusual_format`` or ``unusual_jump``, and ``expected`` is the most common format
    or the level of the neighbouring days. Duplicates are scored once and counted in ``copies``.
    """
    scratch = ScratchSpace(observations.sparkSession, "anomalies")
    anomaly_cols = ["score", "reason", "expected"]
    formats_df, jumps_df = run_in_parallel(
        observations.sparkSession,
        lambda: _find_format_anomalies(observations, registry, min_score, scratch),
        lambda: _find_jump_anomalies(observations, registry, min_score, scratch),
    )
    anomalies_df = (
        union_by_name(
            df.select(*_CELL_KEY, "value", *anomaly_cols)
            for df in (formats_df, jumps_df)
        )
        .groupBy(*_CELL_KEY, "value", *anomaly_cols)
        .agg(count(lit(1)).alias("copies"))
        .groupBy(*_CELL_KEY, "value")
        .agg(F.max(struct(*anomaly_cols, "copies")).alias("worst"))
        .select(*_CELL_KEY, "value", "worst.*")
    )
    anomalies_df = scratch.store(anomalies_df).frame
    ranked_df = with_group_rank(
        scratch, anomalies_df, "attribute_id", desc("score"), *DAY_KEY, "value"
    )
    ranked_df = ranked_df.withColumn("place", col("rank") + 1)
    return join_attributes(ranked_df, attribute_names(registry), "left").select(
        "attribute_id", "name", "place", *DAY_KEY, "value", "copies", *anomaly_cols
    )


def _find_format_anomalies(
    observations: DataFrame,
    registry: DataFrame,
    min_score: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return observations whose format is much rarer than is typical for their attribute.

    The format of a categorical attribute includes its words, so misspellings are detected.
    For any other attribute, such as free text, words are masked and only the shape is compared.
    """
    counts_df = observations.groupBy("attribute_id", "value").count()
    typed_df = join_attributes(counts_df, attribute_types(registry), "left")
    # Use a hash as the join key, since the value itself may be too long for a lookup.
    digest = xxhash64("attribute_id", "value").alias("digest")
    patterns_df = scratch.store(
        typed_df.select("attribute_id", digest, "count", *_format_patterns())
    ).frame
    is_categorical = F.sum("count") >= _MIN_ROWS_PER_CATEGORY * count_distinct(
        "wording"
    )
    flags_df = patterns_df.groupBy("attribute_id").agg(
        is_categorical.alias("is_categorical")
    )
    format_col = when(col("is_categorical"), col("wording")).otherwise(col("shape"))
    patterns_df = join_attributes(patterns_df, flags_df).withColumns(
        {"format": format_col, "key": xxhash64(format_col)}
    )

    frequency = col("uses")
    formats_df = patterns_df.groupBy("attribute_id", "key", "format").agg(
        F.sum("count").alias("uses")
    )
    baseline_df = formats_df.groupBy("attribute_id").agg(
        (F.sum(frequency * log(frequency)) / F.sum(frequency)).alias("typical"),
        max_by("format", struct("uses", "format")).alias("expected"),
    )
    scored_df = join_attributes(formats_df, baseline_df).select(
        "attribute_id", "key", "expected", _round_score(col("typical") - log(frequency))
    )
    rare_formats = scratch.store(scored_df.where(col("score") >= min_score))
    flagged_values = rare_formats.look_up(patterns_df, ["attribute_id", "key"])
    flagged_values = scratch.store(flagged_values.select("digest", "expected", "score"))
    anomalies_df = flagged_values.look_up(observations.select("*", digest), ["digest"])
    return anomalies_df.withColumn("reason", lit("unusual_format"))


def _format_patterns() -> list[Column]:
    """Return the ``wording`` and ``shape`` patterns of the entire ``value``.

    Both mask digits as 9 and collapse those before a decimal point to one, so 7.50 and 1234.00
    share the pattern 9.99. The shape also replaces each run of words with a single ``a``.
    """
    value = col("value")
    wording = translate(value, "012345678", "9" * 9)
    wording = regexp_replace(wording, r"\A(-?9)9{0,19}(?=[.,E]|\z)", "$1")
    shape = regexp_replace(
        regexp_replace(wording, r"[\p{L}\p{M}]+", "a"), "a[a ]*a", "a"
    )
    invalid_date_suffix = when(
        (col("type_name") == "DATE") & parse_date(value).isNull(), "(no date)"
    )
    patterns = {"wording": wording, "shape": shape}
    return [
        concat_ws(" ", pattern, invalid_date_suffix).alias(name)
        for name, pattern in patterns.items()
    ]


def _find_jump_anomalies(
    observations: DataFrame,
    registry: DataFrame,
    min_score: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return numbers whose jump from neighbouring days is unusually large for their attribute.

    Each instrument-day counts once, so instruments with many rows do not skew the distribution.
    """
    numeric_attributes = attribute_names(
        registry.where(col("type_name").isin(*NUMERIC_TYPES))
    )
    numeric_df = join_attributes(observations, numeric_attributes).where(
        is_number(col("value"))
    )
    numeric_df = numeric_df.withColumn("level", asinh(col("value").try_cast("double")))
    jumps_df = scratch.store(_compute_daily_jumps(numeric_df)).frame

    # The jump size histogram has only about a hundred bins, so the window partitions stay small.
    attribute_window = Window.partitionBy("attribute_id")
    tail_count = F.sum("count").over(attribute_window.orderBy(desc("size")))
    score = _round_score(log(F.sum("count").over(attribute_window) / tail_count))
    histogram_df = jumps_df.groupBy("attribute_id", "size").count()
    scored_df = histogram_df.select("attribute_id", "size", score)
    rare_buckets = scratch.store(scored_df.where(col("score") >= min_score))
    flagged_days = scratch.store(
        rare_buckets.look_up(jumps_df, ["attribute_id", "size"], "left_semi")
    )

    level = col("level")
    binned_df = flagged_days.look_up(numeric_df, _CELL_KEY).withColumn(
        "size", _jump_bucket(level)
    )
    expected = sinh(_nearest_level(level)).cast("float").cast("string")
    anomalies_df = rare_buckets.look_up(binned_df, ["attribute_id", "size"])
    return anomalies_df.withColumns(
        {"reason": lit("unusual_jump"), "expected": expected}
    )


def _compute_daily_jumps(numeric_df: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` levels and largest jump for each day of a series."""
    series_window = Window.partitionBy("instrument_id", "attribute_id").orderBy(
        "trade_date"
    )

    def level_at(offset: int) -> Column:
        return lead((col("low") + col("high")) / 2, offset).over(series_window)

    # At either end of a series, replace the missing neighbour with the day two rows inwards.
    neighbour_cols = {
        "before": coalesce(level_at(-1), level_at(2)),
        "after": coalesce(level_at(1), level_at(-2)),
    }
    max_bucket = greatest(_jump_bucket(col("low")), _jump_bucket(col("high")))
    return (
        numeric_df.groupBy(_CELL_KEY)
        .agg(F.min("level").alias("low"), F.max("level").alias("high"))
        .withColumns(neighbour_cols)
        .dropna()
        .select(*_CELL_KEY, *neighbour_cols, max_bucket.alias("size"))
    )


def _nearest_level(level: Column) -> Column:
    """Return whichever of ``before`` and ``after`` is closer to ``level``.

    Measuring from the closer one avoids flagging a permanent level shift, such as a split, or
    the day after a typo. Levels are on a signed logarithmic scale.
    """
    before, after = col("before"), col("after")
    return when(F.abs(level - before) <= F.abs(level - after), before).otherwise(after)


def _jump_bucket(level: Column) -> Column:
    return floor(
        log2(F.abs(level - _nearest_level(level)) + 1e-6) * _BUCKETS_PER_DOUBLING
    )


def _round_score(score: Column) -> Column:
    return F.round(score, 6).alias("score")
