"""Skew-tolerant aggregations that return one row per key.

All use partial aggregation before the shuffle, so a hot key contributes only one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct
from pyspark.sql.types import StringType

from tickfold.functions.text import quoted
from tickfold.model import DAY_KEY


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Tied rows must be exact duplicates.

    Aggregating fixed-width columns individually allows hash aggregation. String columns force
    sort aggregation anyway, and then it is cheaper to aggregate the row as a single struct.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    grouped = df.groupBy(*keys)
    if len(order) == 1 and not any(
        isinstance(f.dataType, StringType) for f in value_fields
    ):
        latest = grouped.agg(
            *[max_by(quoted(f.name), order[0]).alias(f.name) for f in value_fields]
        )
    else:
        row_struct = struct([quoted(field.name) for field in value_fields])
        latest = grouped.agg(max_by(row_struct, struct(*order)).alias("row")).select(
            *keys, "row.*"
        )
    return latest.select(*map(quoted, df.columns))


def get_current_rows(daily_df: DataFrame) -> DataFrame:
    """Deduplicate by day key, keeping the last row to arrive (highest ``id``). Drops null keys."""
    has_day_key = col("instrument_id").isNotNull() & col("trade_date").isNotNull()
    return get_latest_per_key(daily_df.where(has_day_key), DAY_KEY, ["id"])


def find_missing_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``source_df`` but not in ``target_df``, using a single shuffle."""
    source_keys = source_df.select(*keys, lit(False).alias("_found"))
    target_keys = target_df.select(*keys, lit(True).alias("_found"))
    all_keys = (
        source_keys.union(target_keys)
        .groupBy(*keys)
        .agg(bool_or("_found").alias("_found"))
    )
    return all_keys.where(~col("_found")).drop("_found")
