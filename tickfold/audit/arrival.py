"""Profile late-arriving source rows to determine the lookback window for period reloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    get,
    lit,
    unix_date,
    when,
)

from tickfold.model import Feed, WideSource
from tickfold.operators.extract import filter_dated_rows
from tickfold.sources.frames import union_by_name


def profile_lateness(feed: Feed) -> DataFrame:
    """Count rows per source and ``days_late``, along with the rows that exceed that lateness.

    Rows arrive in id order. Lateness is the number of days between a row's trade date and the
    latest trade date seen when it arrived. Duplicate deliveries are counted once.
    """
    lateness_window = Window.partitionBy("source").orderBy(desc("days_late"))
    lateness_window = lateness_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name(map(_compute_days_late, filter_dated_rows(feed)))
        .groupBy("source", "days_late")
        .agg(count_distinct("id").alias("row_count"))
        .withColumn(
            "rows_later", coalesce(F.sum("row_count").over(lateness_window), lit(0))
        )
    )


def _compute_days_late(source: WideSource) -> DataFrame:
    """Compute each row's lateness without a global sort.

    The watermark (running maximum date) can only advance when the first row for a date arrives.
    It therefore changes at most once per calendar date, and each row can look it up by id.
    """
    rows = source.rows.select("id", unix_date("trade_date").alias("day"))
    first_ids, watermarks = [], []
    for day, first_id in sorted(
        rows.groupBy("day").min("id").collect(), key=lambda row: row[1]
    ):
        if not watermarks or day > watermarks[-1]:
            first_ids.append(first_id)
            watermarks.append(day)
    watermark = get(
        _bigint_array_literal(watermarks), _binary_search_floor(first_ids, col("id"))
    )
    days_late = (watermark - col("day")).cast("int")
    return rows.select(
        lit(source.name).alias("source"), "id", days_late.alias("days_late")
    )


def _bigint_array_literal(numbers: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, numbers))})").cast("array<bigint>")


def _binary_search_floor(boundaries: list[int], value: Column) -> Column:
    """Binary search ascending ``boundaries`` for the index of the last element <= ``value``."""
    strides = [
        1 << power for power in reversed(range(len(boundaries).bit_length()))
    ] or [1]
    boundary_array = _bigint_array_literal(boundaries)

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(boundary_array, next_index) <= value, next_index).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), advance)
