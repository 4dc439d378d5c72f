"""Row numbers and running totals using range partitioning, so one group can span many tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.frames import create_local_dataframe

# Number of low bits that ``monotonically_increasing_id`` uses for the row number in a partition.
_ROW_NUMBER_BITS = 33


def with_global_rank(
    scratch: ScratchSpace, df: DataFrame, *order: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` column in the given order, without gaps or ties.

    Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = scratch.store(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    ).frame
    materialized = materialized.withColumn(
        "_range", shiftright("rank", _ROW_NUMBER_BITS)
    )
    offsets, preceding_rows = [], 0
    for partition_id, count in sorted(materialized.groupBy("_range").count().collect()):
        offsets.append(
            (partition_id, preceding_rows - (partition_id << _ROW_NUMBER_BITS))
        )
        preceding_rows += count
    offsets = create_local_dataframe(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )
    joined = materialized.join(broadcast(offsets), "_range")
    return joined.withColumn("rank", col("rank") + col("_shift")).drop(
        "_range", "_shift"
    )


def with_group_rank(
    scratch: ScratchSpace, df: DataFrame, group_col: str, *order: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null group, and the group size as ``group_rows``.

    Ties are broken by input partition id, so even identical rows can be spread across tasks.
    """
    tagged = df.withColumn("_task", spark_partition_id())
    ranked = with_global_rank(scratch, tagged, group_col, *order, "_task").drop("_task")
    group_aggs = [F.min("rank").alias("_first"), F.count(lit(1)).alias("group_rows")]
    joined = scratch.store(ranked.groupBy(group_col).agg(*group_aggs)).look_up(
        ranked, [group_col]
    )
    return joined.withColumn("rank", col("rank") - col("_first")).drop("_first")


def with_running_total(
    scratch: ScratchSpace, df: DataFrame, amount_col: str, *order: Column | str
) -> DataFrame:
    """Add ``total``, the inclusive cumulative sum of an integer column in the given order.

    Each range partition is summed independently. Only its sum is collected, to offset later ones.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = scratch.store(partitioned).frame
    offsets, prefix_sum = [], 0
    for partition_id, partition_sum in sorted(
        materialized.groupBy("_range").sum(amount_col).collect()
    ):
        offsets.append((partition_id, prefix_sum))
        prefix_sum += partition_sum
    offsets = broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _carry bigint")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_carry") + F.sum(amount_col).over(window)
    return (
        materialized.join(offsets, "_range")
        .withColumn("total", total)
        .drop("_range", "_carry")
    )
