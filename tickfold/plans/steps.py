"""Steps shared by several jobs."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get_json_object,
    least,
    lit,
    sequence,
    when,
)

from tickfold.market import DAILY_TABLES, OBSERVATIONS, REGISTRY, QUARANTINE
from tickfold.model import Feed, WideSource
from tickfold.operators.registry import Registration, assign_ids
from tickfold.operators.reshape import to_observations
from tickfold.sources.frames import create_local_dataframe, union_by_name
from tickfold.sources.tables import BY_MONTH, TargetTransaction, Target, WriteResult
from tickfold.sources.warehouse import Transaction

_MAX_FILES_PER_TASK = 12


def register_source_columns(
    sources: Iterable[WideSource], target: Target
) -> Registration:
    """Assign attribute ids to new source columns, in a separate transaction.

    The ids are committed before any observation references them, and persist if the load fails.
    """
    registration = assign_ids(target.read(REGISTRY), sources)
    if registration.added or not target.has(REGISTRY):
        with target.transaction("register_attributes") as txn:
            txn.append(
                REGISTRY,
                create_local_dataframe(
                    target.spark, registration.added, REGISTRY.columns
                ),
            )
    return registration


def append_cells(
    change: TargetTransaction, rows: Feed, ids: Mapping[str, int]
) -> WriteResult:
    """Unpivot the rows, append the resulting cells and count them as ``<source>_cells``.

    The rows are repartitioned by date before the unpivot, which shuffles several times fewer
    bytes than repartitioning the cells would.
    """
    cells = to_observations(rows.transform(BY_MONTH.gather), ids)
    source_metrics = {
        f"{name}_cells": count_if(col("source") == name) for name in rows.names
    }
    return change.append(OBSERVATIONS, cells, source_metrics)


def rewrite_months(
    change: Transaction, rows: DataFrame, months: Collection[date], in_place: bool
) -> WriteResult:
    """Overwrite month partitions of the long table with ``rows``, which retain most of their data.

    Rows that still have their scan partitioning (``in_place``) are written without a shuffle.
    Each task then writes one file per month it read, so this is done only when tasks span few
    months: files written by the warehouse hold one month each, but adopted files may hold many.
    """
    has_adopted_files = any(
        part.adopted for part in change.warehouse.parts(OBSERVATIONS)
    )
    if not in_place or (has_adopted_files and len(months) > _MAX_FILES_PER_TASK):
        rows = BY_MONTH.gather(rows)
    return change.replace(OBSERVATIONS, rows, months)


def quarantine_rows(
    change: TargetTransaction, target: Target, records: DataFrame
) -> int:
    """Quarantine unloadable rows for review, and return the number of rows added.

    These rows remain in the sources, and later runs do not quarantine them again. ``records`` must
    therefore include every duplicate of a row; the table ends up with as many as the source has.
    """
    if target.has(QUARANTINE):
        records = _exclude_stored_records(records, target.read(QUARANTINE))
    return change.append(QUARANTINE, records.hint("rebalance")).rows


def _exclude_stored_records(records: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Subtract stored records as a multiset. Daily rows match on id, even if their JSON differs."""
    signed_dfs = [
        df.withColumn("more", lit(sign))
        for df, sign in ((records, 1), (stored_records, -1))
    ]
    count_diffs = (
        union_by_name(signed_dfs)
        .groupBy(*stored_records.columns)
        .agg(F.sum("more").alias("more"))
    )
    row_id = when(col("source").isin(*DAILY_TABLES), get_json_object("record", "$.id"))
    record_window = Window.partitionBy("source", "reason", coalesce(row_id, "record"))
    missing_count = least(
        "more", F.sum("more").over(record_window.orderBy("more", "record"))
    )
    new_records = (
        count_diffs.where("more != 0")
        .withColumn("more", missing_count)
        .where("more > 0")
    )
    return new_records.withColumn("more", explode(sequence(lit(1), "more"))).drop(
        "more"
    )
