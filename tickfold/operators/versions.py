"""Build an SCD Type 2 history from a log of records, with one version per change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tickfold.market import DESCRIPTION_COLUMNS
from tickfold.operators.dimension import filter_records_with_id
from tickfold.operators.grouping import get_latest_per_key
from tickfold.operators.scratch import ScratchSpace

_SLICE_KEY = ["id", "slice"]


def build_version_history(
    records_df: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Version each equity's descriptions from 1, each valid until the next one was sent.

    A record starts a new version if its description differs from the previous record's. Records
    with the same id and ``sent_at`` are deduplicated, keeping the one delivered last.

    A skewed equity may have too many records to sort in one task, so the log is range-partitioned
    into ``num_slices`` even slices (Spark picks the number by default). Changes are detected within
    each slice, and a summary row per slice reconciles them with the preceding slices.
    """
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("sent_at")
    previous_description = lag("description").over(slice_window)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = (
        _range_partition_log(records_df, num_slices)
        .withColumn("closing", last("description").over(full_slice_window))
        .withColumn("changed", ~col("description").eqNullSafe(previous_description))
        .where("changed")
        .withColumn("number", row_number().over(slice_window))
        .withColumn("next_start", lead("sent_at").over(slice_window))
        .withColumn("starts", count(lit(1)).over(full_slice_window))
    )
    joined_df = changes_df.join(
        _resolve_slice_boundaries(changes_df.where(col("number") == 1)), _SLICE_KEY
    )
    return joined_df.where(~(col("continued") & (col("number") == 1))).select(
        "id",
        (col("number") + col("offset")).cast("int").alias("version"),
        col("sent_at").alias("valid_from"),
        coalesce("next_start", "next_slice_start").alias("valid_to"),
        "description.*",
    )


def _range_partition_log(records_df: DataFrame, num_slices: int | None) -> DataFrame:
    """Deduplicate by equity and timestamp, and add a ``slice`` number that increases with time.

    The range boundaries are sampled, so the log is materialized to give every downstream read the
    same slices.
    """
    descriptions_df = filter_records_with_id(records_df).select(
        "id", "sent_at", "record_id", struct(*DESCRIPTION_COLUMNS).alias("description")
    )
    log_df = get_latest_per_key(descriptions_df, ["id", "sent_at"], ["record_id"]).drop(
        "record_id"
    )
    partitioned_df = log_df.repartitionByRange(
        *([num_slices] if num_slices else []), "id", "sent_at"
    )
    sliced_df = partitioned_df.withColumn("slice", spark_partition_id())
    return ScratchSpace(records_df.sparkSession, "versions").store(sliced_df).frame


def _resolve_slice_boundaries(first_records_df: DataFrame) -> DataFrame:
    """Compute each slice's continuation flag, version offset and the next version's start time."""
    equity_window = Window.partitionBy("id").orderBy("slice")
    earlier_slices = equity_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("description").eqNullSafe(lag("closing").over(equity_window))
    duplicate_count = col("continued").cast("int")
    first_start = when(col("continued"), col("next_start")).otherwise(col("sent_at"))
    reverse_window = Window.partitionBy("id").orderBy(desc("slice"))
    later_slices = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_versions = coalesce(
        F.sum(col("starts") - duplicate_count).over(earlier_slices), lit(0)
    )
    return first_records_df.withColumn("continued", is_continuation).select(
        *_SLICE_KEY,
        "continued",
        (earlier_versions - duplicate_count).alias("offset"),
        F.min(first_start).over(later_slices).alias("next_slice_start"),
    )
