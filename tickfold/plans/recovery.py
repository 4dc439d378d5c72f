"""Reload rows quarantined for a missing date once their source provides one."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    from_json,
    inline,
    lit,
    regexp_extract,
    to_json,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tickfold.concurrency import run_in_parallel
from tickfold.functions.text import TIMESTAMP_FORMAT_OPTIONS, as_text, quoted
from tickfold.market import QUARANTINE
from tickfold.model import Feed, WideSource
from tickfold.operators.grouping import get_latest_per_key
from tickfold.operators.joins import lookup_join
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans.report import RunReport, reporting
from tickfold.plans.steps import append_cells, register_source_columns
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import Table, Target

REPAIRED_ROWS = Table("repaired_row", "source string, id bigint, trade_date date")


def get_pending_quarantined_rows(source: WideSource, target: Target) -> DataFrame:
    """Return the source's quarantined undated rows, excluding those already reloaded."""
    matches_source = col("source") == source.name
    quarantined_df = target.read(QUARANTINE).where(
        matches_source & (col("reason") == "no_date")
    )
    row = parsed = from_json(
        "record", source.rows.schema, {**TIMESTAMP_FORMAT_OPTIONS, "mode": "FAILFAST"}
    )
    for field in source.measures:
        if len(data_types := source.types_of(field)) > 1:
            original_value = coalesce(
                _extract_decimal_text(field.name, data_types), parsed[field.name]
            )
            row = row.withField(quoted(field.name), original_value)
    reloaded_ids_df = target.read(REPAIRED_ROWS).where(matches_source).select("id")
    return lookup_join(
        quarantined_df.select(inline(array(row))), reloaded_ids_df, ["id"], "left_anti"
    )


def _extract_decimal_text(field_name: str, data_types: Sequence[DataType]) -> Column:
    """Extract a decimal from ``record`` as text, preserving the scale it had in its source file.

    Parsing the JSON would lose that scale, so the number is extracted from the raw string.
    """
    key_pattern = re.escape(json.dumps(field_name, ensure_ascii=False))
    raw_text = regexp_extract("record", rf"[{{,]{key_pattern}:([^,}}]*)", 1)
    candidates = [lit(None)]
    for decimal_type in (
        data_type for data_type in data_types if isinstance(data_type, DecimalType)
    ):
        value = raw_text.try_cast(decimal_type)
        round_trips = to_json(array(value)) == format_string("[%s]", raw_text)
        candidates.append(when(round_trips, as_text(value, decimal_type)))
    return coalesce(*candidates)


def reload_quarantined_rows(
    feed: Feed, repairs: Mapping[str, DataFrame], target: Target
) -> RunReport:
    """Append the cells of each pending quarantined row using its latest repair's date, if not null.

    ``repairs`` maps each source to a table of ``repair_id``, ``row_id`` and ``trade_date``. Cells
    are appended even if their day is already loaded. The row ids are recorded in ``repaired_row``
    in the same commit, so no later load or repair can load them twice.
    """
    with reporting("reload_set_aside") as report, ScratchSpace(
        target.spark, "repairs"
    ) as scratch:

        def apply_repairs(source: WideSource) -> WideSource:
            repairs_df = repairs[source.name].selectExpr(
                "repair_id", "row_id AS id", "trade_date"
            )
            dates_df = get_latest_per_key(repairs_df, ["id"], ["repair_id"]).drop(
                "repair_id"
            )
            undated_df = get_pending_quarantined_rows(source, target).drop("trade_date")
            joined_df = lookup_join(undated_df, dates_df, ["id"], "left")
            materialized = scratch.store(joined_df, {"dated": count("trade_date")})
            loaded_count = materialized.tallies["dated"]
            report.add(**{f"{source.name}_rows_loaded": loaded_count})
            report.add(
                **{f"{source.name}_rows_waiting": materialized.rows - loaded_count}
            )
            return source.transform(
                lambda _: materialized.frame.where(col("trade_date").isNotNull())
            )

        registration = register_source_columns(feed, target)
        repaired_feed = feed.map(apply_repairs)
        repaired_ids_df = union_by_name(
            s.rows.select(lit(s.name).alias("source"), "id", "trade_date")
            for s in repaired_feed
        )
        with target.transaction(report.job) as txn:
            cells_result, _ = run_in_parallel(
                target.spark,
                lambda: append_cells(txn, repaired_feed, registration.ids),
                lambda: txn.append(REPAIRED_ROWS, repaired_ids_df.distinct()),
            )
        report.add(attributes_added=len(registration.added))
        report.add_cells("repaired", cells_result)
    return report
