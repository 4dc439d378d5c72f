"""Report undated rows awaiting repair and repairs that match no quarantined row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tickfold.model import Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.grouping import get_latest_per_key
from tickfold.operators.joins import lookup_join, salted_join
from tickfold.sources.frames import create_local_dataframe, union_by_name

_PENDING_STATES = ("ready", "withdrawn", "unrepaired")


def compute_repair_backlog(
    feed: Feed, repairs: Mapping[str, DataFrame], reloaded: DataFrame
) -> DataFrame:
    """Count members' undated rows by source and ``state``, and list unmatched repairs.

    A row is ``ready`` if its latest repair has a date, ``withdrawn`` if that date is null, and
    ``unrepaired`` if it has no repair. Rows whose ``source`` and ``id`` are in ``reloaded`` are no
    longer pending. Unmatched repairs are classified as ``no_row_id``, ``unknown_row``,
    ``already_dated`` or ``not_equity``. ``row_count`` includes duplicates.
    """

    def compute_source_backlog(source: WideSource) -> DataFrame:
        source_repairs = repairs[source.name].select(
            "repair_id", "row_id", "trade_date"
        )
        rows = source.rows.select(
            col("id").alias("row_id"), "instrument_id", "trade_date"
        )
        undated = extract.filter_by_members(
            rows.where("trade_date IS NULL"), feed.members
        )
        quarantined = undated.groupBy("row_id").agg(count(lit(1)).alias("row_count"))
        reloaded_ids = reloaded.where(col("source") == source.name).select(
            col("id").alias("row_id")
        )
        pending_counts = _count_pending_by_state(
            quarantined.join(reloaded_ids, "row_id", "left_anti"), source_repairs
        )
        return union_by_name(
            [pending_counts, _strays(source_repairs, quarantined, rows)]
        ).select(
            lit(source.name).alias("source"),
            "state",
            "repair_id",
            "row_id",
            "row_count",
        )

    return union_by_name(map(compute_source_backlog, feed))


def _count_pending_by_state(pending: DataFrame, repairs: DataFrame) -> DataFrame:
    state = when(col("trade_date").isNotNull(), "ready")
    state = state.when(col("repair_id").isNotNull(), "withdrawn").otherwise(
        "unrepaired"
    )
    joined = pending.join(
        get_latest_per_key(repairs, ["row_id"], ["repair_id"]), "row_id", "left"
    )
    zero_counts = [(name, 0) for name in _PENDING_STATES]
    zero_counts = create_local_dataframe(
        pending.sparkSession, zero_counts, "state string, row_count bigint"
    )
    counts = union_by_name(
        [joined.select(state.alias("state"), "row_count"), zero_counts]
    )
    return counts.groupBy("state").agg(F.sum("row_count").alias("row_count"))


def _strays(repairs: DataFrame, quarantined: DataFrame, rows: DataFrame) -> DataFrame:
    """Classify unmatched repairs, filtering the source scan to rows referenced by a repair."""
    repair_counts = repairs.groupBy("repair_id", "row_id").agg(
        count(lit(1)).alias("row_count")
    )
    referenced = lookup_join(
        rows, repairs.select("row_id").distinct(), ["row_id"], "left_semi"
    )
    referenced = referenced.groupBy("row_id").agg(
        expr("bool_or(trade_date IS NOT NULL) AS is_dated")
    )
    referenced = referenced.join(
        quarantined.select("row_id", lit(True).alias("is_aside")), "row_id", "left"
    )
    state = (
        when(col("row_id").isNull(), "no_row_id")
        .when(col("is_dated").isNull(), "unknown_row")
        .when(col("is_dated"), "already_dated")
        .otherwise("not_equity")
    )
    unmatched = salted_join(repair_counts, referenced, ["row_id"], "left").where(
        "is_aside IS NULL"
    )
    return unmatched.withColumn("state", state)
