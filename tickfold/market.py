"""Source and target table definitions for the market data schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickfold.model import Feed, WideSource
from tickfold.sources.parquet import ParquetFolder
from tickfold.sources.tables import BY_MONTH, Catalog, Table

DAILY_TABLES = ("equity_daily", "instrument_daily")

# Price columns duplicated in equity_daily. They are loaded only from instrument_daily.
SHARED_PRICE_COLUMNS = ("open_price", "close_price")

# Descriptive string columns of the equity dimension.
DESCRIPTION_COLUMNS = (
    "isin",
    "ticker",
    "name",
    "b3_code",
    "bloomberg_code",
    "share_type",
    "sector",
    "sub_sector",
    "segment",
)

REGISTRY = Table("target_attribute", "id bigint, name string, type_name string")
DIMENSION = Table(
    "target_equity",
    "id bigint, " + ", ".join(f"{f} string" for f in DESCRIPTION_COLUMNS),
)
OBSERVATIONS = Table(
    "target_observation",
    "instrument_id bigint, attribute_id bigint, trade_date date, value string",
    BY_MONTH,
)
QUARANTINE = Table("set_aside", "source string, reason string, record string")


def daily_source(name: str, df: DataFrame) -> WideSource:
    """Wrap a daily table as a source, excluding the shared prices from ``equity_daily``."""
    return WideSource(
        name, df, exclude=SHARED_PRICE_COLUMNS if name == "equity_daily" else ()
    )


def equity_ids(catalog: Catalog) -> DataFrame:
    """Return the ``instrument_id`` of every equity. Only these instruments are loaded."""
    return catalog.table("equity").select(col("id").alias("instrument_id"))


def daily_sources(catalog: Catalog) -> Feed:
    """Return a feed of the catalog's daily tables for all instruments."""
    return Feed([daily_source(name, catalog.table(name)) for name in DAILY_TABLES])


def daily_feed(catalog: Catalog) -> Feed:
    """Return a feed of the catalog's daily tables with its equities as members."""
    return Feed(daily_sources(catalog).sources, equity_ids(catalog))


def read_delivered_feed(
    folder: ParquetFolder,
    members: DataFrame | None,
    tables: Iterable[str] = DAILY_TABLES,
) -> Feed:
    """Read daily tables for a load, preserving the column types declared by each file."""
    sources = [
        daily_source(name, df) for name in tables for df in folder.generations(name)
    ]
    return Feed(sources, members)
