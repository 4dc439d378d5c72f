"""Find the equities with the most similar daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, size, struct

from tickfold.analytics.prices import get_close_prices, log_return
from tickfold.operators.calendar import trading_calendar
from tickfold.operators.neighbours import nearest_neighbours


def find_similar_series(
    daily: DataFrame, members: DataFrame, num_peers: int = 5, min_returns: int = 60
) -> DataFrame:
    """Find the ``num_peers`` nearest neighbours of each member with enough returns, not all zero.

    Uses cosine similarity of daily returns, treating missing returns as zero. Scores are exact,
    but the search is approximate: about one peer in ten may not be a true nearest neighbour.
    """
    calendar = trading_calendar(daily)
    series_df = (
        get_close_prices(daily, members)
        .withColumn("return", log_return())
        .where(col("return").isNotNull())
        .join(calendar.lookup, "trade_date")
        .groupBy(col("instrument_id").cast("bigint").alias("id"))
        .agg(
            collect_list(struct("position", "return")).alias("returns"),
            bool_or(col("return") != 0).alias("moved"),
        )
        .where((size("returns") >= min_returns) & col("moved"))
    )
    vectors_df = series_df.select(
        "id",
        col("returns.position").alias("positions"),
        col("returns.return").alias("values"),
    )
    neighbours_df = nearest_neighbours(vectors_df, calendar.rows, num_peers)
    return neighbours_df.withColumnRenamed("id", "instrument_id")
