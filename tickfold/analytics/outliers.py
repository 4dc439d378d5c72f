"""Detect mistyped prices by iterative sigma clipping of each equity's open-to-close returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    stddev_samp,
)

from tickfold.model import DAY_KEY
from tickfold.operators.extract import filter_by_members
from tickfold.operators.joins import lookup_join
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.sources.frames import union_by_name


def clip_outliers(
    daily: DataFrame,
    members: DataFrame,
    num_stddevs: float = 4.0,
    min_distance: float = 1e-6,
) -> DataFrame:
    """Return the clipped rows, each with its price ``ratio`` and iteration (``removed_in``).

    ``move`` is the log return from open to close. Each iteration removes returns further from
    their equity's mean than both ``num_stddevs`` standard deviations and ``min_distance``, until
    an iteration removes nothing.

    An equity's remaining returns always form an interval, so each iteration only aggregates and
    stores its bounds, without gathering the equity's rows in one place. Converged equities drop
    out, and the working set is rematerialized without them whenever that at least halves it.
    """
    scratch = ScratchSpace(daily.sparkSession, "outliers")
    all_returns = working_set = scratch.store(_compute_intraday_returns(daily, members))
    remaining_df = all_returns.frame
    bounds_history: list[MaterializedResult] = []
    while True:
        bounds_df = _compute_clipping_bounds(remaining_df, num_stddevs, min_distance)
        bounds = scratch.store(bounds_df, {"moves": F.sum("moves")})
        bounds_history.append(bounds)
        if not bounds.rows:
            break
        remaining_df = _filter_within_bounds(working_set.frame, bounds)
        if bounds.tallies["moves"] * 2 <= working_set.rows:
            working_set = scratch.store(remaining_df)
            remaining_df = working_set.frame
    return _find_clipped_rows(all_returns.frame, bounds_history)


def _compute_intraday_returns(daily: DataFrame, members: DataFrame) -> DataFrame:
    open_price = col("open_price")
    close_price = col("close_price")
    ratio = close_price.cast("double") / open_price.cast("double")
    ratios_df = daily.where((open_price > 0) & (close_price > 0)).select(
        "id", *DAY_KEY, ratio.alias("ratio")
    )
    return (
        filter_by_members(ratios_df, members)
        .distinct()
        .withColumn("move", log("ratio"))
    )


def _compute_clipping_bounds(
    returns_df: DataFrame, num_stddevs: float, min_distance: float
) -> DataFrame:
    """Return the range of returns to keep for each equity with an outlier in this iteration."""
    threshold = greatest(num_stddevs * stddev_samp("move"), lit(min_distance))
    stats_df = returns_df.groupBy("instrument_id").agg(
        greatest(avg("move") - threshold, F.min("move")).alias("low"),
        least(avg("move") + threshold, F.max("move")).alias("high"),
        F.min("move").alias("least"),
        F.max("move").alias("greatest"),
        count(lit(1)).alias("moves"),
    )
    has_outliers = (col("least") < col("low")) | (col("greatest") > col("high"))
    return stats_df.where(has_outliers).drop("least", "greatest")


def _filter_within_bounds(
    returns_df: DataFrame, bounds: MaterializedResult
) -> DataFrame:
    joined_df = bounds.look_up(returns_df, ["instrument_id"])
    return joined_df.where(col("move").between(col("low"), col("high"))).select(
        "instrument_id", "move"
    )


def _find_clipped_rows(
    returns_df: DataFrame, bounds_history: list[MaterializedResult]
) -> DataFrame:
    """Return rows outside their equity's bounds, with the first iteration that excluded them."""
    bounds_df = union_by_name(
        bounds.frame.withColumn("number", lit(iteration))
        for iteration, bounds in enumerate(bounds_history, 1)
    )
    return (
        lookup_join(
            returns_df,
            bounds_df,
            ["instrument_id"],
            "inner",
            sum(b.rows for b in bounds_history),
        )
        .where(~col("move").between(col("low"), col("high")))
        .groupBy("id", *DAY_KEY, "ratio")
        .agg(F.min("number").alias("removed_in"))
    )
