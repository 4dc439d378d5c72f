"""Derive a trading calendar from the dates present in a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode, sort_array

from tickfold.operators.scratch import ScratchSpace, MaterializedResult


def trading_calendar(df: DataFrame) -> MaterializedResult:
    """Return each distinct ``trade_date`` with its zero-based ``position``.

    A century of trading has about 25,000 dates regardless of row count, so a single task can index
    them. The result is materialized because callers join it more than once.
    """
    dates_df = (
        df.select("trade_date")
        .distinct()
        .agg(collect_list("trade_date").alias("dates"))
    )
    calendar_df = dates_df.select(
        posexplode(sort_array("dates")).alias("position", "trade_date")
    )
    return ScratchSpace(df.sparkSession, "calendar").store(calendar_df)
