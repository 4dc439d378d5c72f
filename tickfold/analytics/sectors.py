"""Predict each equity's sector from the similarity of its returns to those of other equities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    lower,
    max_by,
    nullif,
    signum,
    sqrt,
    struct,
    trim,
    when,
)

from tickfold.analytics.prices import get_close_prices, log_return
from tickfold.operators.scratch import ScratchSpace

# Returns are scaled to thousandths of the equity's typical absolute return and clipped at three
# times that return, so splits and data entry errors carry no more weight than a volatile day.
_RETURN_SCALE = 1000
_MAX_SCALED_RETURN = 3 * _RETURN_SCALE
_MAX_TYPICAL_RETURN = 0.1


def predict_sectors(
    daily: DataFrame, equities: DataFrame, min_days: int = 60
) -> DataFrame:
    """Return ``label`` and ``predicted_sector`` for equities with at least ``min_days`` closes.

    This is a nearest-centroid classifier: it predicts the sector whose mean daily returns have the
    highest cosine similarity to the equity's returns. Each equity is excluded from its own sector's
    centroid to prevent label leakage, so a mismatch suggests that the label may be wrong. Returns
    are scaled to integers, making the leave-one-out step exact and the result deterministic.
    """
    label = nullif(lower(trim("sector")), lit(""))
    labels = equities.select(col("id").alias("instrument_id"), label.alias("label"))
    scratch = ScratchSpace(daily.sparkSession, "sectors")
    returns = scratch.store(_compute_scaled_returns(daily, labels, min_days)).frame
    eligible_equities = returns.where(col("move").isNull()).select(
        "instrument_id", "label"
    )
    nearest_sectors = _find_nearest_sectors(
        returns.where(col("move").isNotNull()), scratch
    )
    predicted = coalesce("sector", _fallback_label(eligible_equities))
    return eligible_equities.join(nearest_sectors, "instrument_id", "left").select(
        "instrument_id", "label", predicted.alias("predicted_sector")
    )


def _fallback_label(eligible_equities: DataFrame) -> Column:
    """Return the most common label among the other equities, or null if there is none.

    Used when an equity has no dates in common with another labelled equity.
    """
    label_counts = eligible_equities.dropna().groupBy("label").count()
    candidates = []
    for sector, count in label_counts.orderBy(desc("count"), desc("label")).take(2):
        peer_count = count - col("label").eqNullSafe(sector).cast("int")
        candidates.append(
            when(peer_count > 0, struct(peer_count, lit(sector).alias("sector")))
        )
    return array_max(array(candidates))["sector"] if candidates else lit(None)


def _clip_magnitude(value: Column, limit: float) -> Column:
    return signum(value) * least(F.abs(value), lit(limit))


def _compute_scaled_returns(
    daily: DataFrame, labels: DataFrame, min_days: int
) -> DataFrame:
    """Compute each eligible equity's scaled daily return as ``move`` (null on its first day)."""
    equity_window = Window.partitionBy("instrument_id")
    abs_return = F.abs(_clip_magnitude(col("return"), _MAX_TYPICAL_RETURN))
    scaled_return = _clip_magnitude(
        col("return") * _RETURN_SCALE / greatest("usual", lit(1e-12)),
        _MAX_SCALED_RETURN,
    )
    return (
        get_close_prices(daily)
        .join(labels, "instrument_id")
        .withColumn("return", log_return())
        .withColumns(
            {
                "days": F.count(lit(1)).over(equity_window),
                "usual": avg(abs_return).over(equity_window),
            }
        )
        .where(col("days") >= min_days)
        .select(
            "instrument_id",
            "label",
            "trade_date",
            scaled_return.cast("bigint").alias("move"),
        )
    )


def _find_nearest_sectors(returns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the nearest ``sector`` for each equity sharing a date with another labelled equity."""
    daily_sector_totals = scratch.store(
        returns.where(col("label").isNotNull())
        .groupBy(col("label").alias("sector"), "trade_date")
        .agg(F.sum("move").alias("total"), F.count(lit(1)).alias("equities"))
    )
    is_own_sector = col("label").eqNullSafe(col("sector")).cast("int")
    peer_count = col("equities") - is_own_sector
    # Adding 1 to the denominator shrinks the mean towards zero on days with few equities.
    centroid = ((col("total") - is_own_sector * col("move")) / (peer_count + 1)).cast(
        "bigint"
    )
    score = F.sum(col("move") * centroid) / sqrt(F.sum(centroid * centroid) + 1)
    scores = (
        daily_sector_totals.look_up(returns, ["trade_date"])
        .where(peer_count > 0)
        .groupBy("instrument_id", "sector")
        .agg(score.alias("score"))
    )
    best_sector = max_by("sector", struct("score", "sector"))
    return scores.groupBy("instrument_id").agg(best_sector.alias("sector"))
