"""Streaming jobs that maintain current-state tables and accept arbitrarily late data.

Each stream is an aggregation in update mode, without a watermark. Spark's state store holds a
maximum per key, so duplicates, arrival order and batch boundaries do not affect the result. Each
micro-batch emits the keys it updated, and only those are written to the stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import on_dates
from tickfold.market import DAILY_TABLES, DIMENSION
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators import dimension, extract, reshape
from tickfold.operators.consolidate import source_label
from tickfold.operators.grouping import get_current_rows, get_latest_per_key
from tickfold.plans.steps import quarantine_rows
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import BY_MONTH, Table
from tickfold.sources.warehouse import Transaction, Warehouse
from tickfold.streaming import batches
from tickfold.streaming.results import ChangelogTable

_TRADING_SCHEMA = "instrument_id bigint, trade_date date, id bigint, volume bigint, turnover decimal(20,2)"
_TOTAL_COLUMNS = ("equities", "volume", "turnover")

LATEST_VALUES = ChangelogTable(
    Table(
        "latest_value",
        "instrument_id bigint, name string, trade_date date, source_id bigint, value string",
    ),
    ["instrument_id", "name"],
)
CURRENT_TRADING = ChangelogTable(
    Table("current_trading", f"{_TRADING_SCHEMA}, sector string", BY_MONTH), DAY_KEY
)
DAILY_TOTALS = ChangelogTable(
    Table(
        "daily_sector_total",
        "trade_date date, sector string, equities bigint, volume bigint, turnover decimal(30,2)",
    ),
    ["trade_date", "sector"],
)
MATCHED_DAYS = ChangelogTable(
    Table(
        "matched_day",
        "instrument_id bigint, trade_date date,"
        " instrument_daily_id bigint, equity_daily_id bigint, state string",
    ),
    DAY_KEY,
)
CURRENT_EQUITIES = ChangelogTable(
    Table(
        "current_equity",
        DIMENSION.columns + ", record_id bigint, sent_at timestamp_ntz",
    ),
    ["id"],
)


def start_latest_values_stream(
    source: WideSource,
    members: DataFrame | None,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest value of every measure per member. Nulls never overwrite a value.

    State is keyed by measure name, so it stays valid when a source column is added or widened.
    """

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        LATEST_VALUES.update(txn, Feed([source], members).keep_members(updates_df))

    # Repartition first: each task sorts all its cells, which are many times larger than the input
    # file. Including the partition id keeps a skewed instrument spread across tasks.
    repartitioned = source.transform(
        lambda df: df.repartition("instrument_id", spark_partition_id())
    )
    cells_df = reshape.to_cells(repartitioned, ["id", *DAY_KEY]).withColumnRenamed(
        "id", "source_id"
    )
    cells_df = LATEST_VALUES.table.conform(cells_df.dropna(subset=DAY_KEY))
    latest_df = get_latest_per_key(
        cells_df, LATEST_VALUES.keys, ["trade_date", "source_id"]
    )
    return batches.start_in_update_mode(
        latest_df, warehouse, "latest_values", upsert_batch, trigger_interval
    )


def start_daily_totals_stream(
    trading_df: DataFrame,
    equities_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain trading totals per date and sector, with corrections replacing earlier rows.

    State holds the current row per instrument and date. Totals are recomputed from those rows for
    the dates in each batch, and only changed totals are written. If all of a sector's equities for
    a date move to other sectors, its totals are set to zero.
    """
    sectors_df = equities_df.select(col("id").alias("instrument_id"), "sector")

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        enriched_df = updates_df.join(sectors_df, "instrument_id")
        dates = updates_df.agg(collect_set("trade_date")).first()[0]
        stored_df = CURRENT_TRADING.read(
            warehouse, {day.replace(day=1) for day in dates}
        )
        merged_df = union_by_name(
            [
                stored_df.where(on_dates(dates)).join(updates_df, DAY_KEY, "left_anti"),
                enriched_df,
            ]
        )
        old_totals_df = DAILY_TOTALS.read(warehouse).where(on_dates(dates))
        agg_input_df = union_by_name(
            [
                merged_df.withColumn("equities", lit(1)),
                old_totals_df.select(*DAILY_TOTALS.keys),
            ]
        )
        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in _TOTAL_COLUMNS
        ]
        totals_df = DAILY_TOTALS.table.conform(
            agg_input_df.groupBy(*DAILY_TOTALS.keys).agg(*sum_exprs)
        )
        run_in_parallel(
            updates_df.sparkSession,
            lambda: CURRENT_TRADING.update(txn, enriched_df),
            lambda: DAILY_TOTALS.update(txn, totals_df.subtract(old_totals_df)),
        )

    current_df = get_current_rows(Table("trading", _TRADING_SCHEMA).conform(trading_df))
    return batches.start_in_update_mode(
        current_df, warehouse, "daily_totals", upsert_batch, trigger_interval
    )


def start_matched_days_stream(
    feed: Feed, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track which daily sources have arrived, and their latest row ids, per member and date."""

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        matched_df = feed.keep_members(updates_df).withColumn(
            "state", source_label(DAILY_TABLES)
        )
        MATCHED_DAYS.update(txn, matched_df)

    keys = [col("instrument_id").cast("bigint"), "trade_date"]
    source_ids_df = union_by_name(
        source.rows.select(*keys, col("id").cast("bigint").alias(f"{source.name}_id"))
        for source in extract.filter_dated_rows(feed)
    )
    max_id_exprs = [F.max(f"{name}_id").alias(f"{name}_id") for name in DAILY_TABLES]
    latest_ids_df = source_ids_df.groupBy(*DAY_KEY).agg(*max_id_exprs)
    return batches.start_in_update_mode(
        latest_ids_df, warehouse, "match_sources", upsert_batch, trigger_interval
    )


def start_current_equities_stream(
    records: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the most recently sent record per equity. Records without an id are quarantined."""

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        copy_index = explode(sequence(lit(1), "deliveries"))
        rejected_df = (
            updates_df.where(col("id").isNull())
            .withColumn("copy", copy_index)
            .select("aside.*")
        )
        run_in_parallel(
            updates_df.sparkSession,
            lambda: CURRENT_EQUITIES.update(
                txn, dimension.filter_records_with_id(updates_df).select("last.*")
            ),
            lambda: quarantine_rows(txn, warehouse, rejected_df),
        )

    # Records without an id use their quarantine record as the grouping key.
    quarantine_key = when(
        col("id").isNull(), dimension.to_missing_id_record(records)
    ).alias("aside")
    fields = [
        col(f.name).cast(f.dataType).alias(f.name)
        for f in CURRENT_EQUITIES.table.schema
    ]
    latest_df = records.groupBy(
        col("id").cast("bigint").alias("id"), quarantine_key
    ).agg(
        max_by(struct(fields), struct(*dimension.RECORD_ORDER)).alias("last"),
        count(lit(1)).alias("deliveries"),
    )
    return batches.start_in_update_mode(
        latest_df, warehouse, "current_equities", upsert_batch, trigger_interval
    )
