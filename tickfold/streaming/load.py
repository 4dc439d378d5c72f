"""Stream the daily sources into the long-format observations table."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tickfold.concurrency import run_in_parallel
from tickfold.functions.dates import trade_month
from tickfold.functions.text import column
from tickfold.market import OBSERVATIONS, QUARANTINE, daily_source
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.joins import salted_join
from tickfold.plans.report import RunReport, log, reporting
from tickfold.plans.steps import append_cells, register_source_columns, quarantine_rows
from tickfold.sources.frames import create_local_dataframe, union_by_name
from tickfold.sources.parquet import read_schema_generations
from tickfold.sources.tables import BY_MONTH, Table
from tickfold.sources.warehouse import Transaction, Warehouse
from tickfold.streaming import batches
from tickfold.streaming.inbox import Inbox

BASELINE_DAYS = Table(
    "days_before_streaming", "instrument_id bigint, trade_date date", BY_MONTH
)
UNLOADABLE_ROWS = Table("streamed_unloadable", QUARANTINE.columns)

Members = DataFrame | Callable[[], DataFrame] | None


def load_continuously(
    inboxes: Mapping[str, Inbox],
    members: Members,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> RunReport:
    """Append the cells of every incoming row exactly once, across stops and restarts.

    ``inboxes`` is keyed by daily table name. Only days loaded before the first streaming run are
    skipped. Deduplicating against the live table instead would drop any of a day's rows that
    arrive after its first batch. ``members`` may be a callable, which is evaluated for every batch
    so that newly listed equities are loaded from then on.

    A file with a new column or a wider type initially fails its batch. The streams then restart
    with the wider schema, register any new columns, and resume from that file.
    """

    def open_sources() -> list[WideSource]:
        return [
            daily_source(name, inbox.stream(warehouse.spark))
            for name, inbox in inboxes.items()
        ]

    with reporting("load_continuously") as report:
        _snapshot_loaded_days(warehouse)
        sources = open_sources()
        while True:
            try:
                _run_streams(sources, members, warehouse, report, trigger_interval)
                return report
            except StreamingQueryException:
                previous_sources, sources = sources, open_sources()
                if [s.rows.schema for s in sources] == [
                    s.rows.schema for s in previous_sources
                ]:
                    raise
                log.info("The columns of the sources have changed; restarting")


def read_streamed_observations(
    warehouse: Warehouse, sources: Iterable[str]
) -> DataFrame:
    """Read observations streamed from these sources in any run, excluding those since rewritten."""
    jobs = set(map(_stream_name, sources))
    parts = [part for part in warehouse.parts(OBSERVATIONS) if part.job in jobs]
    return warehouse.read_parts(OBSERVATIONS, parts)


def _stream_name(source: str) -> str:
    return f"load_{source}"


def _snapshot_loaded_days(warehouse: Warehouse) -> None:
    if not warehouse.has(BASELINE_DAYS):
        loaded_days_df = warehouse.read(OBSERVATIONS).select(*DAY_KEY).distinct()
        with warehouse.transaction("remember_loaded_days") as txn:
            txn.append(BASELINE_DAYS, BY_MONTH.gather(loaded_days_df))


def _run_streams(
    sources: list[WideSource],
    members: Members,
    warehouse: Warehouse,
    report: RunReport,
    trigger_interval: str | None,
) -> None:
    """Register the source columns, start one stream per source, and await termination."""
    registration = register_source_columns(sources, warehouse)
    report.add(attributes_added=len(registration.added))

    def load_batch(source: WideSource, txn: Transaction, batch_df: DataFrame) -> None:
        months, files = batch_df.agg(
            collect_set(trade_month()), collect_set("_file")
        ).first()
        batch_sources = [
            daily_source(source.name, df)
            for df in _split_by_file_schema(source, batch_df, files)
        ]
        feed = Feed(batch_sources, members() if callable(members) else members)
        baseline_df = warehouse.read(BASELINE_DAYS, months)
        # Broadcasting the baseline, or a filter built from it, would go through the driver every batch.
        new_feed = extract.filter_loadable_rows(feed).transform(
            lambda df: salted_join(
                df, baseline_df, DAY_KEY, "left_anti", never_broadcast=True
            )
        )
        append_result, num_quarantined = run_in_parallel(
            batch_df.sparkSession,
            lambda: append_cells(txn, new_feed, registration.ids),
            lambda: _quarantine_streamed_rows(
                txn, source.name, extract.find_unloadable_records(feed)
            ),
        )
        report.add(
            batches=1,
            cells=append_result.rows,
            rows_set_aside=num_quarantined,
            **append_result.tallies,
        )

    def start_query(source: WideSource) -> StreamingQuery:
        stream_df = source.rows.withColumn("_file", col("_metadata.file_path"))
        name = _stream_name(source.name)
        return batches.start(
            stream_df, warehouse, name, partial(load_batch, source), trigger_interval
        )

    batches.await_queries(*map(start_query, sources))


def _quarantine_streamed_rows(txn: Transaction, source: str, records: DataFrame) -> int:
    """Quarantine occurrences not already quarantined by a batch load, using the full stream history."""
    warehouse = txn.warehouse
    append_result = txn.append(UNLOADABLE_ROWS, records.hint("rebalance"))
    if not append_result.rows:
        return 0
    history_df = warehouse.read(UNLOADABLE_ROWS).where(col("source") == source)
    return quarantine_rows(
        txn, warehouse, union_by_name([history_df, warehouse.read_back(append_result)])
    )


def _split_by_file_schema(
    source: WideSource, batch_df: DataFrame, files: list[str]
) -> list[DataFrame]:
    """Split the batch by file schema and restore the file types. Reject files wider than the stream."""
    if not files:
        return [batch_df.drop("_file")]
    spark = source.rows.sparkSession
    stream_schema_df = create_local_dataframe(spark, [], source.rows.schema)
    generations = read_schema_generations(spark, [*map(unquote, files)])
    merged_df = union_by_name([stream_schema_df, *generations])
    if changed_columns := sorted(
        name for name, _ in set(merged_df.dtypes) - set(stream_schema_df.dtypes)
    ):
        raise ValueError(
            f"The stream of {source.name} cannot read {', '.join(changed_columns)}"
        )

    def select_generation_rows(generation: DataFrame) -> DataFrame:
        df = batch_df
        file_types = {field.name.lower(): field.dataType for field in generation.schema}
        if len(generations) > 1:
            paths_df = generation.select(
                col("_metadata.file_path").alias("_file")
            ).distinct()
            df = df.join(broadcast(paths_df), "_file", "left_semi")
        target_types = {
            field.name: file_types.get(field.name.lower(), field.dataType)
            for field in stream_schema_df.schema
        }
        return df.select(
            [
                column(name).cast(data_type).alias(name)
                for name, data_type in target_types.items()
            ]
        )

    return [select_generation_rows(generation) for generation in generations]
