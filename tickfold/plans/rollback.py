"""Roll back a bad delivery from the long table, using the load journal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import trade_month
from tickfold.market import OBSERVATIONS, QUARANTINE
from tickfold.model import DAY_KEY
from tickfold.operators.scratch import ScratchSpace
from tickfold.operators.sieve import MembershipFilter
from tickfold.plans.journal import JOURNAL
from tickfold.plans.ledger import (
    SOURCE_FILES,
    UNDATED_ROWS,
    withdraw,
    get_withdrawn_deliveries,
)
from tickfold.plans.maintenance import PURGED_OBSERVATIONS
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import rewrite_months
from tickfold.sources.warehouse import Warehouse


def find_days_loaded_from(journal: DataFrame, source: str, delivery: int) -> DataFrame:
    """Return the instrument-days whose latest load included cells from the delivery."""
    is_from_delivery = (col("source") == source) & (col("delivery") == delivery)
    latest_run_aggs = [
        F.max("run").alias("last"),
        F.max(when(is_from_delivery, col("run"))).alias("own"),
    ]
    return (
        journal.groupBy(*DAY_KEY)
        .agg(*latest_run_aggs)
        .where("own = last")
        .select(*DAY_KEY)
    )


def roll_back_delivery(warehouse: Warehouse, source: str, delivery: int) -> RunReport:
    """Delete the instrument-days loaded from a delivery, and its quarantined undated rows.

    Each day is deleted in full, since any remaining cells from other sources would mark it as
    loaded. The next load backfills it from the remaining files and any replacement, so deliver the
    replacement first. Ledger-based loads skip the delivery's files from now on; other jobs still
    read every file in the directory.

    No source file is read, and only the affected month partitions are rewritten, in one commit.
    Deleted cells are archived in ``purged_observation``. The operation is idempotent.
    """
    with reporting("roll_back_delivery") as report, ScratchSpace(
        warehouse.spark, "undo"
    ) as scratch:
        report.add(days_removed=0, observations_removed=0, undated_rows_withdrawn=0)
        if delivery in get_withdrawn_deliveries(warehouse).get(source, []):
            return report

        files = warehouse.read(SOURCE_FILES).where(col("source") == source)
        files = files.where(col("delivery") == delivery).select("file_id")
        loaded_days = find_days_loaded_from(warehouse.read(JOURNAL), source, delivery)
        with warehouse.transaction(report.job) as txn:
            withdraw(txn, source, delivery)
            affected_days = scratch.store(
                loaded_days, {"months": collect_set(trade_month())}
            )
            undated_rows = scratch.store(files).look_up(
                warehouse.read(UNDATED_ROWS), ["file_id"]
            )
            months = affected_days.tallies["months"]
            quarantined_rows = warehouse.read(QUARANTINE)
            observations = warehouse.read(OBSERVATIONS, months)
            day_filter = MembershipFilter(affected_days, DAY_KEY, [observations])
            purged_rows = day_filter.matched(observations).withColumn(
                "reason", lit("rolled_back")
            )
            purge_result, quarantine_result, previous_quarantine_count, _ = (
                run_in_parallel(
                    warehouse.spark,
                    lambda: txn.append(PURGED_OBSERVATIONS, purged_rows),
                    lambda: txn.replace(
                        QUARANTINE,
                        quarantined_rows.exceptAll(QUARANTINE.conform(undated_rows)),
                    ),
                    quarantined_rows.count,
                    lambda: rewrite_months(
                        txn,
                        day_filter.unmatched(observations),
                        months,
                        day_filter.in_place,
                    ),
                )
            )
        report.written["removed"] = purge_result
        report.add(
            days_removed=affected_days.rows,
            observations_removed=purge_result.rows,
            undated_rows_withdrawn=previous_quarantine_count - quarantine_result.rows,
        )
    return report
