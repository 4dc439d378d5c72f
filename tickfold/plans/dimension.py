"""Jobs that maintain the equity dimension. An id may have several rows, one per index code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickfold.concurrency import run_in_parallel
from tickfold.market import DIMENSION, daily_feed
from tickfold.model import Feed, Period
from tickfold.operators import dimension, extract
from tickfold.operators.joins import salted_join
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.plans.deletes import delete_equities, surviving_equities
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import quarantine_rows
from tickfold.sources.tables import Catalog, TargetTransaction, Target
from tickfold.sources.warehouse import Warehouse


def load_dimension(catalog: Catalog, target: Target) -> RunReport:
    """Append equities missing from the dimension. Existing rows are unchanged, even if stale."""
    with reporting("load_dimension") as report:
        stored_df = _validate_dimension(target.read(DIMENSION))
        with target.transaction(report.job) as txn:
            added = txn.append(DIMENSION, dimension.flatten(catalog, stored_df))
        report.written["added"] = added
        report.add(dimension_added=added.rows)
    return report


def delete_active_equities(feed: Feed, target: Target, period: Period) -> RunReport:
    """Delete all dimension rows for the equities that were active in the period."""
    with reporting("delete_dimension_rows") as report, ScratchSpace(
        target.spark, "ids"
    ) as scratch:
        active_ids = scratch.store(extract.active_instruments(feed, period))
        with target.transaction(report.job) as txn:
            deleted_count = delete_equities(txn, target, active_ids)
        report.add(dimension_deleted=deleted_count)
    return report


def refresh_period(catalog: Catalog, target: Target, period: Period) -> RunReport:
    """Reload the equities that were active in the period and append all missing ones."""
    with reporting("refresh_dimension") as report, ScratchSpace(
        target.spark, "ids"
    ) as scratch:
        active_ids = scratch.store(
            extract.active_instruments(daily_feed(catalog), period)
        )
        with target.transaction(report.job) as txn:
            counts = refresh(txn, catalog, target, active_ids)
        report.add(**counts)
    return report


def refresh(
    txn: TargetTransaction,
    catalog: Catalog,
    target: Target,
    active_ids: MaterializedResult,
) -> dict[str, int]:
    """Delete the active equities, then reload; the reverse order would leave them missing."""
    stored_df = _validate_dimension(target.read(DIMENSION))
    deleted_count = delete_equities(txn, target, active_ids)
    added = txn.append(
        DIMENSION, dimension.flatten(catalog, surviving_equities(stored_df, active_ids))
    )
    return {"dimension_deleted": deleted_count, "dimension_added": added.rows}


def append_records(records_df: DataFrame, target: Target) -> RunReport:
    """Append caller-supplied records as is, selecting the ten dimension columns by name.

    Not idempotent: there is no check for existing equities, so a rerun appends duplicates.
    """
    with reporting("append_dimension_records") as report:
        valid_df = dimension.filter_records_with_id(DIMENSION.conform(records_df))
        with target.transaction(report.job) as txn:
            added, quarantined_count = run_in_parallel(
                target.spark,
                lambda: txn.append(DIMENSION, valid_df),
                lambda: quarantine_rows(
                    txn, target, dimension.reject_records_without_id(records_df)
                ),
            )
        report.add(dimension_added=added.rows, rows_set_aside=quarantined_count)
    return report


def upsert_records(records_df: DataFrame, warehouse: Warehouse) -> RunReport:
    """Upsert each equity's latest record, replacing all its rows. Nulls overwrite stored values."""
    with reporting("upsert_dimension_records") as report:
        latest_df = DIMENSION.conform(dimension.get_latest_records(records_df))
        retained_df = salted_join(
            warehouse.read(DIMENSION), latest_df.select("id"), ["id"], "left_anti"
        )
        with warehouse.transaction(report.job) as txn:
            retained, upserted, quarantined_count = run_in_parallel(
                warehouse.spark,
                lambda: txn.replace(DIMENSION, retained_df),
                lambda: txn.append(DIMENSION, latest_df),
                lambda: quarantine_rows(
                    txn, warehouse, dimension.reject_records_without_id(records_df)
                ),
            )
        report.add(
            rows_kept=retained.rows,
            rows_upserted=upserted.rows,
            rows_set_aside=quarantined_count,
        )
    return report


def _validate_dimension(stored_df: DataFrame) -> DataFrame:
    if not stored_df.where(col("id").isNull()).isEmpty():
        raise ValueError("The equity dimension holds a row without an id")
    return stored_df
