"""Apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.warehouse import Transaction, Warehouse

ApplyBatch = Callable[[Transaction, DataFrame], None]

# How many of its own versions a running stream retains, so in-flight readers can finish.
RETAINED_VERSIONS_SETTING = "spark.tickfold.streamVersionsKept"
DEFAULT_RETAINED_VERSIONS = 100


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch`` in its own transaction.

    On restart, Spark replays the last batch it has not recorded as complete. The batch ID is
    committed with the data, so a replay of an already committed batch is detected and skipped.

    The query stops once it has caught up, unless ``trigger_interval`` is set (e.g. ``5 minutes``).
    """
    writer = stream_df.writeStream.foreachBatch(
        _make_idempotent(warehouse, name, apply_batch)
    )
    return _start_query(writer, warehouse, name, trigger_interval)


def start_in_update_mode(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but for an aggregation whose batches contain only the updated keys.

    Spark updates the state store as a batch is read. Each batch is therefore materialized first,
    so it is fully consumed exactly once, even if it is a replay that is then skipped.
    """
    apply_once = _make_idempotent(warehouse, name, apply_batch)

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(batch_df.sparkSession, "batch") as scratch:
            apply_once(scratch.keep(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_apply
    )
    return _start_query(writer, warehouse, name, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _make_idempotent(
    warehouse: Warehouse, name: str, apply_batch: ApplyBatch
) -> Callable[[DataFrame, int], None]:
    progress_key = f"stream {name}"
    retained_versions = int(
        warehouse.spark.conf.get(
            RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
        )
    )

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(progress_key, -1):
            with warehouse.transaction(name) as transaction:
                apply_batch(transaction, batch_df)
                transaction.mark(progress_key, batch_id)
            warehouse.retire(retained_versions)

    return apply_once


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
