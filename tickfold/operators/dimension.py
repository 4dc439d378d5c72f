"""Build the denormalized equity dimension from the master tables or caller-supplied records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tickfold.market import DESCRIPTION_COLUMNS
from tickfold.operators.grouping import get_latest_per_key
from tickfold.operators.joins import salted_join
from tickfold.operators.reshape import to_quarantine_records, quarantine_columns
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import Catalog

RECORD_ORDER = ["sent_at", "record_id"]

_MISSING_ID_REJECTION = {"source": "equity_record", "reason": "no_id"}


def describe_equities(catalog: Catalog) -> DataFrame:
    """Return one row per equity with its ``isin`` and ``name``.

    The name is joined through the instrument, so it is null for an equity without an instrument row.
    """
    names = catalog.table("fin_element").select("id", "name")
    instruments = (
        catalog.table("instrument").select("id", "isin").join(names, "id", "left")
    )
    equity_columns = [
        name for name in DESCRIPTION_COLUMNS if name not in ("isin", "name", "b3_code")
    ]
    return (
        catalog.table("equity")
        .select("id", *equity_columns)
        .join(instruments, "id", "left")
    )


def future_codes(catalog: Catalog) -> DataFrame:
    """Return each future's equity ``id`` and index ``b3_code`` (null if it has no index)."""
    indexes = catalog.table("market_index").select(
        col("id").alias("index_id"), "b3_code"
    )
    index_futures = (
        catalog.table("index_future").select("id", "index_id").join(indexes, "index_id")
    )
    futures = (
        catalog.table("equity_future")
        .select("id", "equity_id")
        .join(index_futures, "id", "left")
    )
    return futures.select(col("equity_id").alias("id"), "b3_code")


def join_master_tables(catalog: Catalog) -> DataFrame:
    """Return the dimension columns with one row per future, plus one per equity without futures."""
    equities = describe_equities(catalog)
    codes = future_codes(catalog)
    joined = union_by_name(
        [salted_join(codes, equities, ["id"]), find_missing_equities(equities, codes)]
    )
    return joined.select("id", *DESCRIPTION_COLUMNS)


def find_missing_equities(equities: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the equities whose id is not in ``existing``."""
    return equities.join(existing.select("id").distinct(), "id", "left_anti")


def flatten(catalog: Catalog, known: DataFrame | None = None) -> DataFrame:
    """Build one dimension row per equity and distinct index code, excluding ids in ``known``.

    Codes are deduplicated before the join to the descriptions, so an equity with many futures
    costs no more than one with a single future per index.
    """
    equities = describe_equities(catalog)
    if known is not None:
        equities = find_missing_equities(equities, known)
    return equities.join(future_codes(catalog).distinct(), "id", "left").select(
        "id", *DESCRIPTION_COLUMNS
    )


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null equity id."""
    return records.where(col("id").isNotNull())


def to_missing_id_record(records: DataFrame) -> Column:
    """Build the quarantine struct for a record with a missing id."""
    return struct(quarantine_columns(records, **_MISSING_ID_REJECTION))


def reject_records_without_id(records: DataFrame) -> DataFrame:
    """Return the records with a null equity id, formatted for quarantine."""
    return to_quarantine_records(
        records.where(col("id").isNull()), **_MISSING_ID_REJECTION
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently sent record for each equity, regardless of arrival order."""
    return get_latest_per_key(filter_records_with_id(records), ["id"], RECORD_ORDER)
