"""Maintenance jobs for days already in the long table, which incremental loads skip.

Each job finds the rows that must change, then rewrites only the affected monthly partitions. The
jobs are idempotent: a second run finds no changes and commits nothing.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import trade_month
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.model import DAY_KEY, Feed, Period, WideSource
from tickfold.operators import extract, repair
from tickfold.operators.registry import alias_ids
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans.clustering import BLOCKS
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import append_cells, register_source_columns, rewrite_months
from tickfold.sources.tables import Table, Target
from tickfold.sources.warehouse import Warehouse

ATTRIBUTE_ALIASES = Table("attribute_alias", "attribute_id bigint, surviving_id bigint")
PURGED_OBSERVATIONS = Table(
    "purged_observation", OBSERVATIONS.columns + ", reason string"
)
NORMALIZED_OBSERVATIONS = Table(
    "respelt_observation", OBSERVATIONS.columns + ", old_value string"
)

_TRADING_DAYS_PER_MONTH = 21


def backfill_missing_cells(feed: Feed, target: Target) -> RunReport:
    """Backfill measures missing from loaded days, such as new columns, without updating any value."""
    with reporting("backfill_missing_cells") as report:
        registration = register_source_columns(feed, target)
        missing_cells = repair.find_missing_cells(
            feed, target.read(OBSERVATIONS), target.read(REGISTRY)
        )
        with target.transaction(report.job) as txn:
            result = append_cells(txn, missing_cells, registration.ids)
        report.add(attributes_added=len(registration.added))
        report.add_cells("backfilled", result)
    return report


def merge_corrections(
    feed: Feed,
    warehouse: Warehouse,
    period: Period | None = None,
    stored: DataFrame | None = None,
) -> RunReport:
    """Upsert each current source value as the only stored value for its day and attribute name.

    Source nulls never delete stored values. ``period`` limits the comparison to those dates. For a
    feed of only a few days, pass their ``stored`` observations to avoid a full table scan.
    """
    spark = warehouse.spark
    replaced_count = size("_replaced")
    with reporting("merge_corrections") as report, ScratchSpace(
        spark, "corrections"
    ) as scratch:
        registration = register_source_columns(feed, warehouse)
        registry_df = warehouse.read(REGISTRY)
        stored = (
            warehouse.read_period(OBSERVATIONS, period) if stored is None else stored
        )
        mismatched_df = repair.find_mismatched_days(
            feed.within(period), stored, registry_df, registration.ids
        )
        corrections = WideSource("current", mismatched_df, ignore=["_replaced"])
        changed_days = scratch.store(
            corrections.rows,
            {
                "cells": F.sum(extract.cell_count(corrections)),
                "updates": F.sum(replaced_count),
                "months": collect_set(when(replaced_count > 0, trade_month())),
            },
        )
        cell_count, update_count = (
            changed_days.tallies[name] or 0 for name in ("cells", "updates")
        )
        months, corrections = changed_days.tallies["months"], replace(
            corrections, rows=changed_days.frame
        )
        stored = warehouse.read(OBSERVATIONS, months)
        retained_df, in_place = repair.drop_replaced_observations(
            stored, registry_df, changed_days, update_count
        )
        with warehouse.transaction(report.job) as txn:
            run_in_parallel(
                spark,
                lambda: rewrite_months(txn, retained_df, months, in_place),
                lambda: append_cells(txn, Feed([corrections]), registration.ids),
            )
        report.add(
            attributes_added=len(registration.added),
            cells_updated=update_count,
            cells_inserted=cell_count - update_count,
        )
    return report


def merge_attribute_aliases(warehouse: Warehouse) -> RunReport:
    """Merge attributes whose names differ only in case or padding into the one with the highest id.

    The mapping is stored in ``attribute_alias``. The alias ids are removed from the registry in a
    second commit, once no observation references them.
    """
    with reporting("merge_attribute_aliases") as report, ScratchSpace(
        warehouse.spark, "ids"
    ) as scratch:
        aliases = scratch.store(alias_ids(warehouse.read(REGISTRY)))
        counts_df = (
            warehouse.read(OBSERVATIONS).groupBy("attribute_id", trade_month()).count()
        )
        affected_df = counts_df.join(aliases.lookup, "attribute_id", "left_semi")
        counts_by_month = dict(
            affected_df.groupBy("trade_month").sum("count").collect()
        )
        if aliases.rows:
            observations_df = warehouse.read(OBSERVATIONS, counts_by_month)
            observations_df = aliases.look_up(observations_df, ["attribute_id"], "left")
            observations_df = observations_df.withColumn(
                "attribute_id", coalesce("surviving_id", "attribute_id")
            )
            with warehouse.transaction(report.job) as txn:
                txn.append(
                    ATTRIBUTE_ALIASES,
                    aliases.frame.subtract(warehouse.read(ATTRIBUTE_ALIASES)),
                )
                rewrite_months(txn, observations_df, counts_by_month, aliases.is_small)
            is_alias = col("id") == col("attribute_id")
            with warehouse.transaction(report.job) as txn:
                remaining_df = warehouse.read(REGISTRY).join(
                    aliases.lookup, is_alias, "left_anti"
                )
                txn.replace(REGISTRY, remaining_df)
        report.add(
            attributes_folded=aliases.rows,
            observations_repointed=sum(counts_by_month.values()),
        )
    return report


def purge_withdrawn_days(feed: Feed, warehouse: Warehouse) -> RunReport:
    """Delete observations for instruments and days that are no longer in the sources.

    The rows are first archived in ``purged_observation`` with the reason for their deletion.
    """
    with reporting("purge_withdrawn_days") as report, ScratchSpace(
        warehouse.spark, "purge"
    ) as scratch:
        withdrawn_days = scratch.store(
            repair.find_withdrawn_days(feed, warehouse.read(OBSERVATIONS)),
            {"months": collect_set(trade_month())},
        )
        months = withdrawn_days.tallies["months"]
        observations_df = warehouse.read(OBSERVATIONS, months)
        with warehouse.transaction(report.job) as txn:
            archive_result = txn.append(
                PURGED_OBSERVATIONS,
                withdrawn_days.look_up(observations_df, DAY_KEY).hint("rebalance"),
            )
            rewrite_months(
                txn,
                withdrawn_days.look_up(observations_df, DAY_KEY, "left_anti"),
                months,
                withdrawn_days.is_small,
            )
        report.written["purged"] = archive_result
        report.add(
            days_purged=withdrawn_days.rows, observations_purged=archive_result.rows
        )
    return report


def normalize_value_formats(feed: Feed, warehouse: Warehouse) -> RunReport:
    """Convert values in legacy formats, such as ``12,5`` or ``31/01/2024``, to the format loads use.

    Only the formatting changes, and no rows are dropped. The changed rows are first archived in
    ``respelt_observation`` with their original text.
    """
    with reporting("respell_values") as report:
        registry_df = warehouse.read(REGISTRY)
        normalized_df = repair.reformat_values(
            feed, warehouse.read(OBSERVATIONS), registry_df
        )
        changed_df = normalized_df.where(col("value") != col("old_value")).hint(
            "rebalance"
        )
        with warehouse.transaction(report.job) as txn:
            archive_result = txn.append(
                NORMALIZED_OBSERVATIONS,
                changed_df,
                {"months": collect_set(trade_month())},
            )
            months = archive_result.tallies["months"]
            normalized_df = repair.reformat_values(
                feed, warehouse.read(OBSERVATIONS, months), registry_df
            )
            rewrite_months(txn, normalized_df, months, in_place=True)
        report.add(values_rewritten=archive_result.rows)
    return report


def compact_observations(warehouse: Warehouse) -> RunReport:
    """Compact the long table to one folder per month, dropping exact duplicates.

    Rows are sorted by attribute within each file to improve compression and enable data skipping
    for queries on a few attributes. Months unchanged since their last compaction are skipped. Any
    blocks from an earlier clustering are dropped.
    """
    with reporting("compact_observations") as report:
        uncompacted_parts = [
            part for part in warehouse.parts(OBSERVATIONS) if part.job != report.job
        ]
        months = (
            None
            if any(p.adopted for p in uncompacted_parts)
            else {p.partition for p in uncompacted_parts}
        )
        observations_df = warehouse.read(OBSERVATIONS, months)
        # A single shuffle co-locates duplicates and partitions by date, with several buckets per date.
        num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets_per_date = -(
            -num_partitions // (_TRADING_DAYS_PER_MONTH * len(months or [None]))
        )
        salted_df = observations_df.withColumn(
            "slice", pmod(xxhash64(*observations_df.columns), lit(buckets_per_date))
        )
        deduplicated_df = (
            salted_df.repartition("trade_date", "slice").distinct().drop("slice")
        )
        sorted_df = deduplicated_df.sortWithinPartitions(
            trade_month(), "attribute_id", *DAY_KEY
        )
        with warehouse.transaction(report.job) as txn:
            result, input_count = run_in_parallel(
                warehouse.spark,
                lambda: txn.replace(OBSERVATIONS, sorted_df, months),
                observations_df.count,
            )
            if warehouse.parts(BLOCKS):
                txn.drop(BLOCKS)
        report.add(
            rows_written=result.rows, duplicates_removed=input_count - result.rows
        )
    return report
