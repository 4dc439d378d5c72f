"""Monthly aggregates of the numeric observations.

Only values in plain numeric format are included. If an attribute has multiple values for one
instrument-day, the maximum is used, so duplicate rows do not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickfold.functions.dates import trade_month
from tickfold.functions.parsing import NUMBER_TYPE, is_number
from tickfold.model import DAY_KEY
from tickfold.operators.registry import attribute_slots, join_attributes

SECTOR_HIERARCHY = ("sector", "sub_sector", "segment")


def pivot_daily_numeric_values(
    observations: DataFrame, registry: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Pivot the requested attributes to one row per instrument-day that has a numeric value."""
    value = col("value")
    numeric_df = (
        join_attributes(observations, attribute_slots(registry, names))
        .where(is_number(value))
        .select(*DAY_KEY, "slot", value.try_cast(NUMBER_TYPE).alias("number"))
    )
    agg_exprs = [
        F.max(when(col("slot") == slot, col("number"))).alias(name)
        for slot, name in enumerate(names)
    ]
    return numeric_df.groupBy(*DAY_KEY).agg(*agg_exprs)


def compute_ohlcv_bars(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute open, high, low, close, volume and trading day count per instrument and month."""

    def date_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("trade_date"))

    names = ("open_price", "high_price", "low_price", "close_price", "volume")
    return (
        pivot_daily_numeric_values(observations, registry, names)
        .groupBy("instrument_id", trade_month())
        .agg(
            min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
            F.sum("volume").alias("volume"),
            count(lit(1)).alias("trading_days"),
        )
    )


def aggregate_turnover_by_sector(
    observations: DataFrame, registry: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Sum monthly turnover overall (``depth`` 0) and by sector, sub-sector and segment (1 to 3).

    An equity with multiple dimension rows is counted once, under the classification that sorts
    first (ascending, nulls last).
    """
    sort_key = [
        expr
        for level in SECTOR_HIERARCHY
        for expr in (col(level).isNull().alias(f"no_{level}"), col(level))
    ]
    classifications_df = (
        dimension.groupBy(col("id").alias("instrument_id"))
        .agg(F.min(struct(*sort_key)).alias("least"))
        .select("instrument_id", *[f"least.{level}" for level in SECTOR_HIERARCHY])
    )
    monthly_turnover_df = (
        pivot_daily_numeric_values(observations, registry, ["turnover"])
        .groupBy("instrument_id", trade_month())
        .agg(F.sum("turnover").alias("turnover"))
    )
    grouping_sets = [
        ["trade_month", *SECTOR_HIERARCHY[:depth]]
        for depth in range(len(SECTOR_HIERARCHY) + 1)
    ]
    depth = len(SECTOR_HIERARCHY) - bit_count(grouping_id())
    return (
        monthly_turnover_df.join(classifications_df, "instrument_id", "left")
        .groupingSets(grouping_sets, "trade_month", *SECTOR_HIERARCHY)
        .agg(
            depth.alias("depth"),
            F.sum("turnover").alias("turnover"),
            count(lit(1)).alias("instruments"),
        )
        .select("trade_month", "depth", *SECTOR_HIERARCHY, "turnover", "instruments")
    )
