"""Data quality checks within the source tables or within the target tables."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tickfold.market import SHARED_PRICE_COLUMNS
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators.extract import any_not_null
from tickfold.operators.grouping import get_current_rows
from tickfold.operators.joins import lookup_join
from tickfold.operators.registry import with_names
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import Catalog

_PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")


class ForeignKey(NamedTuple):
    """A column that references the ``id`` of the ``parent`` table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("equity", "id", "instrument"),
    ForeignKey("instrument", "id", "fin_element"),
    ForeignKey("equity_future", "equity_id", "equity"),
    ForeignKey("index_future", "index_id", "market_index"),
    ForeignKey("instrument_daily", "instrument_id", "instrument"),
    ForeignKey("equity_daily", "instrument_id", "equity"),
    ForeignKey("target_equity", "id", "equity"),
    ForeignKey("target_observation", "instrument_id", "target_equity"),
    ForeignKey("target_observation", "attribute_id", "target_attribute"),
)


def get_known_instruments(catalog: Catalog) -> DataFrame:
    """Return every distinct ``instrument_id`` in the master data, including non-equities."""
    ids = union_by_name(
        catalog.table(name).select("id") for name in ("instrument", "equity")
    )
    return ids.distinct().withColumnRenamed("id", "instrument_id")


def with_validation_errors(
    source: WideSource, known_instruments: DataFrame
) -> DataFrame:
    """Add ``faults`` to a daily source: comma-separated failed checks, or null for valid rows."""
    rows = source.rows
    if "id" not in rows.columns or not isinstance(
        rows.schema["id"].dataType, IntegralType
    ):
        raise ValueError(f"{source.name} needs an integer column id")

    def col_or_null(name: str) -> Column:
        return col(name) if name in rows.columns else lit(None).cast("int")

    instrument_id = col("instrument_id")
    checks = {
        "no_instrument": instrument_id.isNull(),
        "unknown_instrument": instrument_id.isNotNull() & col("_known").isNull(),
        "no_date": col("trade_date").isNull(),
        "no_values": ~any_not_null([field.name for field in source.attributes]),
        "bad_price": least(*map(col_or_null, _PRICE_COLUMNS)) <= 0,
        "high_below_low": col_or_null("high_price") < col_or_null("low_price"),
        "negative_volume": col_or_null("volume") < 0,
    }
    errors = concat_ws(",", *[when(failed, error) for error, failed in checks.items()])
    instrument_lookup = known_instruments.withColumn("_known", lit(True))
    joined = lookup_join(rows, instrument_lookup, ["instrument_id"], "left")
    return joined.withColumn("faults", nullif(errors, lit(""))).drop("_known")


def find_orphaned_keys(
    catalog: Catalog, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values missing from their parent table, with a row count for each."""

    def union_child_and_parent_keys(fk: ForeignKey) -> DataFrame:
        name = lit(f"{fk.table}.{fk.column}")
        child_keys = catalog.table(fk.table).select(name, fk.column, lit(True))
        parent_keys = catalog.table(fk.parent).select(name, "id", lit(False))
        return (
            child_keys.union(parent_keys)
            .toDF("link", "id", "used")
            .where(col("id").isNotNull())
        )

    return (
        union_by_name(map(union_child_and_parent_keys, foreign_keys))
        .groupBy("link", col("id").alias("missing_id"))
        .agg(count(lit(1)).alias("row_count"), bool_and("used").alias("orphaned"))
        .where("orphaned")
        .drop("orphaned")
    )


def find_price_mismatches(
    feed: Feed, price_columns: Sequence[str] = SHARED_PRICE_COLUMNS
) -> DataFrame:
    """Find prices that differ between the two daily sources' current rows, by member and date."""
    instrument_daily, equity_daily = (
        get_current_rows(feed[name].rows.select("id", *DAY_KEY, *price_columns)).alias(
            name
        )
        for name in ("instrument_daily", "equity_daily")
    )
    price_pairs = [
        struct(
            lit(price_column).alias("name"),
            col(f"instrument_daily.{price_column}").alias("instrument_price"),
            col(f"equity_daily.{price_column}").alias("equity_price"),
        )
        for price_column in price_columns
    ]
    mismatches = (
        instrument_daily.join(equity_daily, DAY_KEY)
        .select(*DAY_KEY, inline(array(price_pairs)))
        .where(col("equity_price") != col("instrument_price"))
        .withColumn("difference", col("equity_price") - col("instrument_price"))
    )
    return feed.keep_members(mismatches)


def find_observation_conflicts(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find (instrument, date, name) keys with more than one distinct value in the long table."""
    return (
        with_names(observations, registry)
        .groupBy(*DAY_KEY, "name", "value")
        .count()
        .groupBy(*DAY_KEY, "name")
        .agg(
            F.sum("count").alias("row_count"),
            count(lit(1)).alias("value_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .where(col("value_count") > 1)
    )
