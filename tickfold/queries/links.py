"""Discovery of undeclared table relationships, and linkage of supplied records to equities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tickfold.market import DAILY_TABLES, DIMENSION
from tickfold.operators.candidate_keys import find_candidate_keys
from tickfold.operators.denormalize import denormalize
from tickfold.operators.discovery import discover_relationships
from tickfold.operators.references import find_references
from tickfold.plans import linking
from tickfold.workspace import Workspace

MASTER_TABLES = (
    "equity",
    "instrument",
    "fin_element",
    "equity_future",
    "index_future",
    "market_index",
)
SOURCE_TABLES = (*MASTER_TABLES, *DAILY_TABLES, "equity_record")

# The join path from the equity table to the other master tables, and the dimension's columns.
DIMENSION_STEPS = (
    "equity:instrument",
    "instrument:fin_element",
    "equity:equity_future",
    "equity_future:index_future",
    "index_future:market_index",
)
DIMENSION_COLUMNS = (
    "equity.id",
    "instrument.isin",
    "equity.ticker",
    "fin_element.name",
    "market_index.b3_code",
    "equity.bloomberg_code",
    "equity.share_type",
    "equity.sector",
    "equity.sub_sector",
    "equity.segment",
)


def discover_table_links(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (*MASTER_TABLES, *DAILY_TABLES),
) -> DataFrame:
    """Discover table keys and the foreign keys that reference them, with coverage and fan-out."""
    workspace = Workspace(spark, data_dir)
    return discover_relationships(
        {name: workspace.table(name) for name in tables}
    ).links


def discover_candidate_keys(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (*MASTER_TABLES, *DAILY_TABLES),
    widest: int = 2,
    least_percent: int = 80,
) -> DataFrame:
    """Find minimal column sets, including strings and dates, that are unique or nearly unique."""
    workspace = Workspace(spark, data_dir)
    return find_candidate_keys(
        {name: workspace.table(name) for name in tables}, widest, least_percent
    )


def discover_text_links(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = SOURCE_TABLES,
    widest: int = 2,
    least_percent: int = 50,
) -> DataFrame:
    """Find references to string or composite keys, with match counts and fan-out on both sides."""
    workspace = Workspace(spark, data_dir)
    tables_by_name = {name: workspace.table(name) for name in tables}
    return find_references(tables_by_name, widest, least_percent).summary()


def list_dangling_values(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = SOURCE_TABLES,
    widest: int = 2,
    least_percent: int = 50,
) -> DataFrame:
    """List orphaned values, with row counts, that a join on each discovered text link would drop."""
    workspace = Workspace(spark, data_dir)
    tables_by_name = {name: workspace.table(name) for name in tables}
    orphaned_df = find_references(tables_by_name, widest, least_percent).dangling()
    return orphaned_df.withColumn("value", array_join("value", ","))


def flatten_discovered_links(
    spark: SparkSession,
    data_dir: str,
    steps: tuple[str, ...] = DIMENSION_STEPS,
    columns: tuple[str, ...] = DIMENSION_COLUMNS,
) -> DataFrame:
    """Denormalize tables into a dimension using inferred join keys.

    Each step, given as ``table:other``, joins on the relationship with the most matching values.
    The first table is the root, and columns are given as ``table.column``.
    """
    workspace = Workspace(spark, data_dir)
    table_pairs = [step.split(":") for step in steps]
    tables = {name: workspace.table(name) for pair in table_pairs for name in pair}
    relationships = discover_relationships(tables)
    columns_by_alias = {
        qualified_name.partition(".")[2]: qualified_name for qualified_name in columns
    }
    return denormalize(
        tables,
        table_pairs[0][0],
        [relationships.between(*pair) for pair in table_pairs],
        columns_by_alias,
    )


def link_records_to_equities(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Link each supplied record to an equity, using fuzzy matching to tolerate typos."""
    workspace = Workspace(spark, data_dir, target_dir, adopt=False)
    linking.link_records(
        workspace.table("equity_record"), workspace, workspace.warehouse
    )
    return workspace.warehouse.read(linking.RECORD_LINKS)


def append_linked_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append records that lack an id but match an equity to the dimension, and return it."""
    workspace = Workspace(spark, data_dir, target_dir)
    linking.link_records(
        workspace.table("equity_record"), workspace, workspace.warehouse
    )
    linking.admit_linked_records(workspace.warehouse)
    return workspace.warehouse.read(DIMENSION)
