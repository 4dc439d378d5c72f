"""As-of join by date that avoids a range join against all earlier dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, date_col: str = "trade_date"
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    Right-side columns are null if there is no match. Both sides are unioned and ordered by date,
    and the right rows are forward-filled. Deduplicate both inputs by key and date first: each
    window partition then has at most two rows per date, regardless of key skew.
    """
    value_cols = [name for name in right_df.columns if name not in (join_key, date_col)]
    lookup_df = right_df.select(
        join_key, date_col, struct(*value_cols).alias("_known"), lit(0).alias("_wanted")
    )
    combined_df = left_df.withColumn("_wanted", lit(1)).unionByName(
        lookup_df, allowMissingColumns=True
    )
    window = Window.partitionBy(join_key).orderBy(date_col, "_wanted")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_df = combined_df.withColumn(
        "_known", last("_known", ignorenulls=True).over(window)
    )
    return filled_df.where(col("_wanted") == 1).select(*left_df.columns, "_known.*")
