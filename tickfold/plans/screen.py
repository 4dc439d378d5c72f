"""Identify most new instrument-days with a Bloom filter, without scanning the long table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64

from tickfold.market import OBSERVATIONS
from tickfold.model import DAY_KEY, Feed
from tickfold.operators import bloom
from tickfold.operators.extract import source_days
from tickfold.operators.joins import broadcast_if_small
from tickfold.plans.report import RunReport, reporting
from tickfold.sources.tables import Table
from tickfold.sources.warehouse import Warehouse

LOADED_DAYS_BLOOM_FILTER = Table("loaded_day_summary", "word bigint, bits bigint")


def build_loaded_days_bloom_filter(warehouse: Warehouse) -> RunReport:
    """Build and store a Bloom filter of the loaded days, using about two bytes per key."""
    with reporting("summarise_loaded_days") as report:
        observations = warehouse.read(OBSERVATIONS)
        estimated_days = observations.agg(
            approx_count_distinct(xxhash64(*DAY_KEY))
        ).first()[0]
        num_words = bloom.required_words(estimated_days)
        with warehouse.transaction(report.job) as txn:
            write_result = txn.replace(
                LOADED_DAYS_BLOOM_FILTER, bloom.build(observations, num_words)
            )
            covered_paths = [part.path for part in warehouse.parts(OBSERVATIONS)]
            txn.mark(
                LOADED_DAYS_BLOOM_FILTER.name,
                {
                    "words": num_words,
                    "rows": write_result.rows,
                    "covers": covered_paths,
                },
            )
        report.add(estimated_days=estimated_days, words_stored=write_result.rows)
    return report


def screen_days(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Return the feed members' source days, flagged ``surely_new`` if not in the Bloom filter.

    Only unflagged days need checking against the long table. Raises ``LookupError`` if the filter
    is missing or predates the last load, since a stale filter would flag that load's days as new.
    """
    metadata = warehouse.mark(LOADED_DAYS_BLOOM_FILTER.name)
    current_paths = {part.path for part in warehouse.parts(OBSERVATIONS)}
    if metadata is None or not current_paths <= set(metadata["covers"]):
        raise LookupError("The summary of loaded days is missing or out of date")
    bloom_filter = broadcast_if_small(
        warehouse.read(LOADED_DAYS_BLOOM_FILTER), metadata["rows"]
    )
    return bloom.probe(
        feed.keep_members(source_days(feed).distinct()), bloom_filter, metadata["words"]
    )
