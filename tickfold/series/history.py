"""Time-series operations on the stored observations.

If a series has multiple values on one day, the lexicographic maximum is used. Every function
aggregates to one row per day before applying a window, so window partition size is bounded by
the number of trading days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from tickfold.model import DAY_KEY
from tickfold.operators.asof import as_of_join
from tickfold.operators.calendar import trading_calendar
from tickfold.operators.dimension import RECORD_ORDER, filter_records_with_id
from tickfold.operators.grouping import get_latest_per_key
from tickfold.operators.registry import with_names

SERIES_KEY = ["instrument_id", "name"]


def _aggregate_daily_values(named_observations: DataFrame) -> DataFrame:
    return named_observations.groupBy(*SERIES_KEY, "trade_date").agg(
        F.max("value").alias("value")
    )


def get_snapshot_as_of(
    observations: DataFrame, registry: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each series' latest value on or before a date, however old, with its age in days."""
    history_df = with_names(
        observations.where(col("trade_date") <= as_of_date), registry
    )
    latest_df = history_df.groupBy(*SERIES_KEY).agg(
        F.max(struct("trade_date", "value")).alias("last")
    )
    age_days = datediff(lit(as_of_date), "last.trade_date")
    return latest_df.select(*SERIES_KEY, "last.*", age_days.alias("age_days"))


def compute_change_intervals(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Collapse each series into intervals with the same string value, ignoring date gaps."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("trade_date")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts_df = (
        _aggregate_daily_values(with_names(observations, registry))
        .select(
            "*",
            col("value")
            .eqNullSafe(lag("value").over(series_window))
            .alias("unchanged"),
            row_number().over(series_window).alias("position"),
            lag("trade_date").over(series_window).alias("date_before"),
            count(lit(1)).over(unbounded_window).alias("length"),
            F.max("trade_date").over(unbounded_window).alias("final_date"),
        )
        .where(~col("unchanged"))
    )
    end_position = coalesce(lead("position").over(series_window), col("length") + 1)
    return interval_starts_df.select(
        *SERIES_KEY,
        col("trade_date").alias("first_date"),
        coalesce(lead("date_before").over(series_window), "final_date").alias(
            "last_date"
        ),
        lead("trade_date").over(series_window).alias("next_date"),
        "value",
        (end_position - col("position")).alias("observed_days"),
    )


def forward_fill(
    observations: DataFrame, registry: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Forward-fill the requested attributes over the trading calendar.

    A series runs from its first observation to the instrument's last observation of any attribute.
    Each observation is exploded into only the days it covers, so no surplus rows are generated.
    """
    calendar_df = trading_calendar(observations).lookup
    end_positions_df = (
        observations.groupBy("instrument_id")
        .agg(F.max("trade_date").alias("trade_date"))
        .join(calendar_df, "trade_date")
        .select("instrument_id", col("position").alias("end"))
    )
    daily_df = _aggregate_daily_values(with_names(observations, registry, names)).join(
        calendar_df, "trade_date"
    )
    next_position = lead("position").over(
        Window.partitionBy(*SERIES_KEY).orderBy("position")
    )
    intervals_df = daily_df.join(end_positions_df, "instrument_id").withColumn(
        "end", coalesce(next_position - 1, "end")
    )
    filled_df = intervals_df.select(
        *SERIES_KEY,
        col("trade_date").alias("observed_on"),
        "value",
        explode(sequence("position", "end")).alias("position"),
    )
    return filled_df.join(calendar_df, "position").select(
        *SERIES_KEY, "trade_date", "observed_on", "value"
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each instrument's observed dates."""
    calendar_df = trading_calendar(observations).lookup
    previous_position = lag("position").over(
        Window.partitionBy("instrument_id").orderBy("position")
    )
    gaps_df = (
        observations.select(*DAY_KEY)
        .distinct()
        .join(calendar_df, "trade_date")
        .withColumns({"first": previous_position + 1, "last": col("position") - 1})
        .where(col("first") <= col("last"))
    )
    return (
        gaps_df.join(calendar_df.toDF("first", "first_missing"), "first")
        .join(calendar_df.toDF("last", "last_missing"), "last")
        .select(
            "instrument_id",
            "first_missing",
            "last_missing",
            (col("last") - col("first") + 1).cast("bigint").alias("missing_days"),
        )
    )


def label_days(
    observations: DataFrame,
    records: DataFrame,
    fields: Sequence[str] = ("ticker", "name", "sector"),
) -> DataFrame:
    """Count rows per instrument-day and join fields from the latest record sent by that day."""
    daily_counts_df = observations.groupBy(*DAY_KEY).agg(
        count(lit(1)).alias("observations")
    )
    dated_records_df = filter_records_with_id(records).select(
        col("id").alias("instrument_id"),
        col("sent_at").cast("date").alias("trade_date"),
        *RECORD_ORDER,
        *fields,
    )
    return as_of_join(
        daily_counts_df,
        get_latest_per_key(dated_records_df, DAY_KEY, RECORD_ORDER).drop("sent_at"),
        "instrument_id",
    )
