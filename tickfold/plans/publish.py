"""Jobs that write derived datasets: validated tables, quarantined rows and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tickfold.audit.quality import with_validation_errors
from tickfold.concurrency import run_in_parallel
from tickfold.market import DIMENSION, OBSERVATIONS, REGISTRY
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans.report import RunReport, reporting
from tickfold.series import shapes
from tickfold.sources.frames import union_by_name, observe_metrics
from tickfold.sources.tables import Partitioning, Table
from tickfold.sources.warehouse import Transaction, Warehouse

ACCEPTED, QUARANTINED = "accepted", "quarantined"

TYPED_OBSERVATIONS = Table(
    "typed_observation",
    partitioning=Partitioning(
        "verdict", lambda: when(col("state") == "ok", ACCEPTED).otherwise(QUARANTINED)
    ),
)

DOCUMENT_SCHEMA = (
    "instrument_id bigint, trade_date date, ticker string, b3_codes array<string>,"
    " observations array<struct<name: string, value: string>>"
)
PAGE_SCHEMA = (
    "instrument_id bigint, page bigint, page_count bigint, entries"
    " array<struct<trade_date: date, attribute_id: bigint, name: string, value: string>>"
)


def publish(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a derived table with ``df`` and return the stored table."""
    table = Table(name)
    with reporting(f"publish {name}") as report:
        with warehouse.transaction(report.job) as txn:
            result = txn.replace(table, df)
        report.add(rows_written=result.rows)
    return warehouse.read(table)


def get_validated_table(source: str) -> Table:
    """Return the table that partitions all of a source's rows into ``accepted`` and ``quarantined``."""
    partitioning = Partitioning(
        "verdict", lambda: when(col("faults").isNull(), ACCEPTED).otherwise(QUARANTINED)
    )
    return Table(f"checked_{source}", partitioning=partitioning)


def validate_sources(
    feed: Feed, known_instruments_df: DataFrame, warehouse: Warehouse
) -> RunReport:
    """Validate each source in one pass, writing valid and invalid rows to separate partitions."""

    def validate_source(txn: Transaction, source: WideSource) -> dict[str, int]:
        metrics = {
            f"{source.name}_{ACCEPTED}": count_if(col("faults").isNull()),
            f"{source.name}_{QUARANTINED}": count("faults"),
        }
        validated_df = with_validation_errors(source, known_instruments_df)
        return txn.replace(
            get_validated_table(source.name), validated_df, tallies=metrics
        ).tallies

    with reporting("validate_sources") as report:
        with warehouse.transaction(report.job) as txn:
            source_counts = run_in_parallel(
                warehouse.spark, *[partial(validate_source, txn, s) for s in feed]
            )
        for counts in source_counts:
            report.add(**counts)
    return report


def summarise_quarantine(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Group quarantined rows by source, keys and validation errors, with the count in ``copies``."""
    quarantined_df = union_by_name(
        warehouse.read(get_validated_table(name), [QUARANTINED]).select(
            lit(name).alias("source"), "id", *DAY_KEY, "faults"
        )
        for name in feed.names
    )
    return quarantined_df.groupBy(*quarantined_df.columns).agg(
        count(lit(1)).alias("copies")
    )


def type_observations(warehouse: Warehouse) -> RunReport:
    """Write the long table with typed values, quarantining unparseable and unregistered rows."""
    with reporting("type_observations") as report:
        typed_df = shapes.cast_to_registered_types(
            warehouse.read(OBSERVATIONS), warehouse.read(REGISTRY)
        )
        metrics = {
            s: count_if(col("state") == s) for s in ("ok", "unreadable", "unregistered")
        }
        with warehouse.transaction(report.job) as txn:
            result = txn.replace(TYPED_OBSERVATIONS, typed_df, tallies=metrics)
        report.add(**result.tallies)
    return report


def export_documents(warehouse: Warehouse, output_dir: str) -> RunReport:
    """Write one JSON line per stored day to ``output_dir``, which must not exist yet."""
    with reporting("export_documents") as report:
        tables = map(warehouse.read, (OBSERVATIONS, REGISTRY, DIMENSION))
        documents_df, observation = observe_metrics(shapes.documents(*tables))
        documents_df.write.json(output_dir, ignoreNullFields=False)
        report.add(documents=observation.get["rows"])
    return report


def export_pages(warehouse: Warehouse, output_dir: str, page_size: int) -> RunReport:
    """Write one JSON line per page of history to ``output_dir``, which must not exist yet."""
    with reporting("export_pages") as report, ScratchSpace(
        warehouse.spark, "pages"
    ) as scratch:
        tables = map(warehouse.read, (OBSERVATIONS, REGISTRY))
        pages_df, observation = observe_metrics(
            shapes.paginate_history(scratch, *tables, page_size)
        )
        pages_df.write.json(output_dir, ignoreNullFields=False)
        report.add(pages=observation.get["rows"])
    return report


def read_documents(
    spark: SparkSession, input_dir: str, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read exported documents or pages, failing on any line that does not match the schema."""
    return spark.read.json(input_dir, schema, mode="FAILFAST")
