"""Daily close prices and the metrics derived from them.

Inputs are first deduplicated to the current row per instrument and date, so frequently updated
instruments do not skew downstream windows or joins.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    log,
    product,
    stddev_samp,
    try_divide,
    when,
)

from tickfold.functions.dates import trade_month
from tickfold.model import DAY_KEY
from tickfold.operators.asof import as_of_join
from tickfold.operators.grouping import get_current_rows
from tickfold.operators.joins import lookup_join, salted_join
from tickfold.operators.scratch import ScratchSpace


def instrument_date_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by trade date."""
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def log_return() -> Column:
    """Compute the log return since the instrument's previous close, regardless of date gaps."""
    close = col("close_price").cast("double")
    return log(close / lag(close).over(instrument_date_window()))


def get_close_prices(daily: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return current daily rows with a positive ``close_price``, limited to ``members`` if set."""
    current = get_current_rows(daily.select("id", *DAY_KEY, "close_price")).drop("id")
    positive = current.where(col("close_price") > 0)
    return (
        positive
        if members is None
        else positive.join(members, "instrument_id", "left_semi")
    )


def adjust_for_splits(
    daily: DataFrame, company_daily: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute split-adjusted closes and their ``growth`` relative to the previous close.

    Each close is divided by the cumulative ``factor`` of all later splits, including splits on
    dates with no close.
    """
    splits = get_current_rows(
        company_daily.select("id", *DAY_KEY, "split_factor")
    ).drop("id")
    closes_and_splits = get_close_prices(daily, members).unionByName(
        splits.where(col("split_factor") > 0), allowMissingColumns=True
    )
    # Sort each close before any split on the same date, since the close already reflects it.
    desc_window = Window.partitionBy("instrument_id").orderBy(
        desc("trade_date"), asc_nulls_first("split_factor")
    )
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    factor = coalesce(product("split_factor").over(cumulative_window), lit(1.0))
    adjusted_close = try_divide(col("close_price").cast("double"), col("factor"))
    growth = try_divide("adjusted_close", lead("adjusted_close").over(desc_window))
    return (
        closes_and_splits.withColumn("factor", factor)
        .where(col("close_price").isNotNull())
        .withColumn("adjusted_close", adjusted_close)
        .select(
            *DAY_KEY, "close_price", "factor", "adjusted_close", growth.alias("growth")
        )
    )


def compute_rolling_statistics(
    daily: DataFrame, members: DataFrame, days: int = 20
) -> DataFrame:
    """Compute the rolling mean, rolling volatility and ratio to the running peak for each close.

    Rolling metrics are null until their window contains ``days`` values.
    """
    rolling_window = instrument_date_window().rowsBetween(1 - days, Window.currentRow)
    cumulative_window = instrument_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close = col("close_price").cast("double")
    row_number = F.row_number().over(instrument_date_window())
    return (
        get_close_prices(daily, members)
        .withColumn("return", log_return())
        .select(
            *DAY_KEY,
            "close_price",
            when(row_number >= days, avg(close).over(rolling_window)).alias(
                f"mean_{days}"
            ),
            when(row_number > days, stddev_samp("return").over(rolling_window)).alias(
                f"volatility_{days}"
            ),
            (close / F.max(close).over(cumulative_window)).alias("peak_ratio"),
        )
    )


def rank_by_turnover(
    daily: DataFrame, equities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` equities by turnover per sector and month, breaking ties by lowest id.

    Spark applies the limit within each task before the shuffle, so large sectors do not cause skew.
    """
    monthly_turnover = (
        get_current_rows(daily.select("id", *DAY_KEY, "turnover"))
        .where(col("turnover").isNotNull())
        .groupBy("instrument_id", trade_month())
        .agg(F.sum("turnover").alias("turnover"))
    )
    labels = equities.select(col("id").alias("instrument_id"), "sector", "ticker")
    sector_month_window = Window.partitionBy("trade_month", "sector")
    rank_window = sector_month_window.orderBy(desc("turnover"), "instrument_id")
    return (
        monthly_turnover.join(labels, "instrument_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("trade_month", "sector", "place", "instrument_id", "ticker", "turnover")
    )


def compute_futures_basis(
    daily: DataFrame, futures: DataFrame, equities: DataFrame
) -> DataFrame:
    """Compute the basis of each equity future's close against its underlying's last known close.

    The as-of lookup runs once per equity and date, regardless of how many futures the equity has.
    """
    equity_ids = equities.select(col("id").alias("equity_id"))
    pairs = futures.select(col("id").alias("future_id"), "equity_id")
    pairs = lookup_join(pairs, equity_ids, ["equity_id"], "left_semi")
    instrument_ids = pairs.select(
        explode(array(*pairs.columns)).alias("instrument_id")
    ).distinct()
    closes = (
        ScratchSpace(daily.sparkSession, "closes")
        .store(get_close_prices(daily, instrument_ids))
        .frame
    )

    future_closes = closes.toDF("future_id", "trade_date", "future_close").join(
        pairs, "future_id"
    )
    equity_closes = closes.toDF("equity_id", "trade_date", "equity_close")
    as_of_closes = as_of_join(
        future_closes.select("equity_id", "trade_date").distinct(),
        equity_closes.withColumn("equity_date", col("trade_date")),
        "equity_id",
    )
    return salted_join(future_closes, as_of_closes, ["equity_id", "trade_date"]).select(
        "future_id",
        "trade_date",
        "equity_id",
        "future_close",
        "equity_date",
        "equity_close",
        (col("future_close") - col("equity_close")).alias("basis"),
    )
