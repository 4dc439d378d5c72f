"""Load successive CSV exports of a wide table, handling schema drift between them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickfold.concurrency import run_in_parallel
from tickfold.market import QUARANTINE, daily_source
from tickfold.model import Feed
from tickfold.operators import extract
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import append_cells, register_source_columns
from tickfold.sources.csv import ERROR_COLUMN, RAW_RECORD_COLUMN, Delivery
from tickfold.sources.warehouse import Warehouse


def load_delivery(
    delivery: Delivery,
    table: str,
    schema: StructType | str,
    members: DataFrame | None,
    warehouse: Warehouse,
) -> RunReport:
    """Append the cells of one delivery of ``table``, skipping it if already loaded.

    Columns are matched by header name, in any order, and new ones are registered. Records that do
    not match the header or schema, or that have no date, are quarantined in the same commit.
    """
    marker_key = f"delivery {table}/{delivery.name}"
    with reporting("load_delivery") as report, ScratchSpace(
        warehouse.spark, "delivery"
    ) as scratch:
        if warehouse.mark(marker_key):
            report.add(deliveries_skipped=1)
            return report

        records_df = scratch.store(
            delivery.read(warehouse.spark, schema, scratch)
        ).frame
        valid_df = records_df.where(col(ERROR_COLUMN).isNull()).drop(
            ERROR_COLUMN, RAW_RECORD_COLUMN
        )
        malformed_df = records_df.where(col(ERROR_COLUMN).isNotNull()).select(
            lit(table), ERROR_COLUMN, RAW_RECORD_COLUMN
        )
        feed = Feed([daily_source(table, valid_df)], members)
        rejected_df = (
            extract.find_unloadable_records(feed).union(malformed_df).hint("rebalance")
        )

        registration = register_source_columns(feed, warehouse)
        with warehouse.transaction(report.job) as txn:
            cells, quarantined = run_in_parallel(
                warehouse.spark,
                lambda: append_cells(
                    txn, extract.filter_loadable_rows(feed), registration.ids
                ),
                lambda: txn.append(QUARANTINE, rejected_df),
            )
            txn.mark(marker_key, True)
        report.add(
            attributes_added=len(registration.added), rows_set_aside=quarantined.rows
        )
        report.add_cells(delivery.name, cells)
    return report
