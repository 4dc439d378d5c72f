"""Delete the rows of given equities from the warehouse or a database.

Both steps count the matching rows first and are no-ops if there are none. A database deletes the
rows in place. The warehouse uses copy-on-write, rewriting the remaining rows.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickfold.functions.dates import trade_month
from tickfold.market import DIMENSION, OBSERVATIONS
from tickfold.model import Period
from tickfold.operators.joins import lookup_join
from tickfold.operators.scratch import MaterializedResult
from tickfold.plans.clustering import Layout
from tickfold.plans.steps import rewrite_months
from tickfold.sources.tables import TargetTransaction, Target
from tickfold.sources.warehouse import Warehouse


def surviving_observations(
    stored: DataFrame, ids: MaterializedResult, period: Period | None
) -> DataFrame:
    """Filter out the observations for ``ids`` in ``period``, or on all dates if it is None."""
    if period is None:
        return ids.look_up(stored, ["instrument_id"], "left_anti")
    keyed_df = stored.withColumn(
        "_in_period", when(period.covers(), col("instrument_id"))
    )
    delete_keys = replace(ids, frame=ids.frame.toDF("_in_period"))
    return delete_keys.look_up(keyed_df, ["_in_period"], "left_anti").drop("_in_period")


def delete_observations(
    txn: TargetTransaction,
    target: Target,
    ids: MaterializedResult,
    period: Period | None,
) -> int:
    """Delete the rows that :func:`surviving_observations` filters out and return their count."""
    if isinstance(target, Warehouse) and (layout := Layout(target)).has_blocks:
        return _delete_from_blocks(txn, layout, ids, period)
    stored = target.read_period(OBSERVATIONS, period)
    equity_counts_df = stored.groupBy("instrument_id", trade_month()).count()
    matched_df = equity_counts_df.join(ids.lookup, "instrument_id", "left_semi")
    counts_by_month = dict(matched_df.groupBy("trade_month").sum("count").collect())
    if counts_by_month and isinstance(target, Warehouse):
        retained_df = surviving_observations(
            target.read(OBSERVATIONS, counts_by_month), ids, period
        )
        rewrite_months(txn, retained_df, counts_by_month, ids.is_small)
    elif counts_by_month:
        txn.delete(OBSERVATIONS, ids.frame, period)
    return sum(counts_by_month.values())


def _delete_from_blocks(
    txn: TargetTransaction,
    layout: Layout,
    ids: MaterializedResult,
    period: Period | None,
) -> int:
    """Prune blocks by their min/max bounds and rewrite only those with rows to delete."""
    stored = layout.enclosing(ids, period)
    stored = stored.where(period.covers()) if period else stored
    month = when(col("block").isNull(), trade_month()).alias("month")
    equity_counts_df = stored.groupBy("instrument_id", "block", month).count()
    matched_df = equity_counts_df.join(ids.lookup, "instrument_id", "left_semi")
    if partition_counts := matched_df.groupBy("block", "month").sum("count").collect():
        block_ids, months = (
            {row[n] for row in partition_counts} - {None} for n in (0, 1)
        )
        row_filter = partial(surviving_observations, ids=ids, period=period)
        layout.thin_out(txn, block_ids, months, row_filter)
    return sum(count for *_, count in partition_counts)


def surviving_equities(stored: DataFrame, ids: MaterializedResult) -> DataFrame:
    """Return the dimension rows whose id is not in ``ids``."""
    return lookup_join(stored, ids.frame.toDF("id"), ["id"], "left_anti", ids.rows)


def delete_equities(
    txn: TargetTransaction, target: Target, ids: MaterializedResult
) -> int:
    """Delete the rows that :func:`surviving_equities` filters out and return their count."""
    stored = target.read(DIMENSION)
    delete_count = lookup_join(
        stored, ids.frame.toDF("id"), ["id"], "left_semi", ids.rows
    ).count()
    if delete_count and isinstance(target, Warehouse):
        txn.replace(DIMENSION, surviving_equities(stored, ids))
    elif delete_count:
        txn.delete(DIMENSION, ids.frame.toDF("id"))
    return delete_count
