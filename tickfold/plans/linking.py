"""Resolve missing equity ids by record linkage and append the linked records to the dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickfold.market import DIMENSION, QUARANTINE
from tickfold.operators import dimension, linkage
from tickfold.operators.joins import salted_join
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import quarantine_rows
from tickfold.sources.tables import Catalog, Table
from tickfold.sources.warehouse import Warehouse

RECORD_LINKS = Table(
    "record_link",
    "record_id bigint, candidates bigint, equity_id bigint, agreeing int, distance int,"
    " linked boolean",
)
LINKED_RECORDS = Table("linked_record")
ADMITTED_RECORDS = Table("admitted_record", "record_id bigint")

# The fields to compare, with the maximum edit distance allowed for each.
MAX_EDIT_DISTANCES = {"ticker": 1, "isin": 1, "name": 2}


def link_records(
    records_df: DataFrame, catalog: Catalog, warehouse: Warehouse
) -> RunReport:
    """Match all records against the master data, regardless of their id, and write ``record_link``.

    Matched records that had no id are written in full to ``linked_record`` with the resolved id and
    released from quarantine. Unmatched records without an id enter or remain in quarantine. Each
    run overwrites both link tables, so records are retried as the master data grows.
    """
    with reporting("link_records") as report, ScratchSpace(
        warehouse.spark, "links"
    ) as scratch:
        equities_df = dimension.describe_equities(catalog)
        links_df = linkage.link_records(
            scratch, records_df, equities_df, MAX_EDIT_DISTANCES
        )
        with warehouse.transaction(report.job) as txn:
            links_result = txn.replace(
                RECORD_LINKS, links_df.withColumnRenamed("entity_id", "equity_id")
            )
            resolved_ids_df = (
                warehouse.read_back(links_result)
                .where("linked")
                .select("record_id", "equity_id")
            )
            missing_id_df = salted_join(
                records_df.where("id IS NULL"), resolved_ids_df, ["record_id"], "left"
            )
            matched_df = missing_id_df.where("equity_id IS NOT NULL")
            resolved_df = matched_df.withColumn("id", col("equity_id")).select(
                records_df.columns
            )
            records_result = txn.replace(LINKED_RECORDS, resolved_df)
            if records_result.rows and warehouse.has(QUARANTINE):
                released_df = dimension.reject_records_without_id(
                    matched_df.drop("equity_id")
                )
                remaining_df = warehouse.read(QUARANTINE).join(
                    released_df, released_df.columns, "left_anti"
                )
                txn.replace(QUARANTINE, remaining_df)
            unmatched_df = missing_id_df.where("equity_id IS NULL").drop("equity_id")
            quarantined_count = quarantine_rows(
                txn, warehouse, dimension.reject_records_without_id(unmatched_df)
            )
        report.add(
            records=links_result.rows,
            records_linked=records_result.rows,
            rows_set_aside=quarantined_count,
        )
    return report


def admit_linked_records(warehouse: Warehouse) -> RunReport:
    """Append each linked record to the dimension exactly once, even if redelivered or relinked."""
    with reporting("admit_linked_records") as report:
        records_df = warehouse.read(LINKED_RECORDS).distinct()
        new_records_df = records_df.join(
            warehouse.read(ADMITTED_RECORDS), "record_id", "left_anti"
        )
        with warehouse.transaction(report.job) as txn:
            result = txn.append(DIMENSION, new_records_df)
            txn.append(ADMITTED_RECORDS, new_records_df)
        report.add(dimension_added=result.rows)
    return report
