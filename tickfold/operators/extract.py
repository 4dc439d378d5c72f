"""Select the wide-format source rows for a job to process."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, xxhash64

from tickfold.functions.dates import in_months, trade_month
from tickfold.functions.text import quoted
from tickfold.model import DAY_KEY, Feed, Period, WideSource
from tickfold.operators.grouping import find_missing_keys
from tickfold.operators.joins import lookup_join
from tickfold.operators.reshape import to_quarantine_records
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.frames import union_by_name

_MAX_CHAIN_LENGTH = 16


def any_not_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is non-null. Unlike in ``dropna``, NaN counts as a value."""
    return expr(
        _combine_balanced([f"{quoted(name)} IS NOT NULL" for name in columns], " OR ")
        or "false"
    )


def cell_count(source: WideSource) -> Column:
    """Count the non-null measures in each source row."""
    indicators = [f"int({quoted(field.name)} IS NOT NULL)" for field in source.measures]
    return expr(_combine_balanced(indicators, " + ") or "0")


def _combine_balanced(terms: Sequence[str], operator: str) -> str:
    """Combine SQL terms into a balanced tree. A chain of thousands is too deep for the optimizer."""
    if len(terms) <= _MAX_CHAIN_LENGTH:
        return operator.join(terms)
    halves = terms[: len(terms) // 2], terms[len(terms) // 2 :]
    return operator.join(f"({_combine_balanced(half, operator)})" for half in halves)


def with_cells(source: WideSource) -> WideSource:
    """Drop the source rows in which every measure is null."""
    measure_columns = [field.name for field in source.measures]
    return source.transform(lambda df: df.where(any_not_null(measure_columns)))


def filter_dated_rows(feed: Feed) -> Feed:
    """Return the rows with a non-null trade date."""
    return feed.where(col("trade_date").isNotNull())


def filter_by_members(df: DataFrame, members: DataFrame | None) -> DataFrame:
    """Filter to member instruments, or to any non-null instrument if ``members`` is None.

    The join tolerates skew, since a single instrument may be a hot key.
    """
    if members is None:
        return df.where(col("instrument_id").isNotNull())
    return lookup_join(df, members, ["instrument_id"], "left_semi")


def filter_member_rows(feed: Feed) -> Feed:
    """Filter the feed to its member instruments."""
    return feed.transform(lambda df: filter_by_members(df, feed.members))


def filter_loadable_rows(feed: Feed) -> Feed:
    """Return the rows that belong to a member instrument and have a trade date."""
    return filter_member_rows(filter_dated_rows(feed))


def filter_period_rows(feed: Feed, period: Period) -> Feed:
    """Return the member rows in a period, including those whose measures are all null."""
    return filter_member_rows(feed.within(period))


def source_days(feed: Feed) -> DataFrame:
    """Return the day key of every dated row, including duplicates and non-members."""
    return union_by_name(
        source.rows.select(*DAY_KEY) for source in filter_dated_rows(feed)
    )


def pending_days(feed: Feed, observations: DataFrame) -> DataFrame:
    """Find member day keys of any age with a non-null measure in some source but no observation."""
    return feed.keep_members(
        find_missing_keys(source_days(feed.map(with_cells)), observations, DAY_KEY)
    )


class Backlog:
    """The days in a feed that are missing from the long table, computed once from the keys alone.

    Computing them before reading the wide rows speeds up incremental runs: only months with pending
    days are scanned, and a small backlog is broadcast, so already loaded rows are never shuffled.
    """

    def __init__(self, scratch: ScratchSpace, feed: Feed, observations: DataFrame):
        self._feed = feed
        day_hash = _day_hash()
        metrics = {
            "months": collect_set(trade_month()),
            "low": F.min(day_hash),
            "high": F.max(day_hash),
        }
        self._days = scratch.store(pending_days(feed, observations), metrics)
        self.months: list[date] = sorted(self._days.tallies["months"])

    @property
    def days(self) -> DataFrame:
        """The pending day keys."""
        return self._days.frame

    def rows(self, months: Collection[date] | None = None) -> Feed:
        """Return the source rows for the pending days, optionally limited to ``months``."""
        pruned_feed = self._feed.where(
            in_months(self.months if months is None else months)
        )
        return pruned_feed.transform(
            lambda df: self._days.look_up(df, DAY_KEY, "left_semi")
        )

    def divided(self, num_batches: int) -> list[Backlog]:
        """Split the backlog into batches of whole days, by month if there are enough, else by hash.

        The last batch is never empty, and neither is the first unless only one day is pending.
        An empty backlog is returned unsplit.
        """
        if num_batches < 1:
            raise ValueError(f"A backlog needs at least one share, not {num_batches}")
        if num_batches == 1 or not self.months:
            return [self]
        if len(self.months) >= num_batches:
            bounds = [
                len(self.months) * n // num_batches for n in range(num_batches + 1)
            ]
            month_groups = [self.months[start:end] for start, end in pairwise(bounds)]
            return [self._share(months, in_months(months)) for months in month_groups]
        low = self._days.tallies["low"]
        high = self._days.tallies["high"]
        bounds = [
            high - (high - low) * n // num_batches for n in range(num_batches, 0, -1)
        ] + [high + 1]
        return [
            self._share(self.months, _day_hash().between(a, b - 1))
            for a, b in pairwise(bounds)
        ]

    def _share(self, months: list[date], condition: Column) -> Backlog:
        batch = copy(self)
        batch.months, batch._days = months, replace(
            self._days, frame=self.days.where(condition)
        )
        return batch


def _day_hash() -> Column:
    """Hash the day key to distribute days evenly."""
    return xxhash64(*DAY_KEY)


def find_new_rows(feed: Feed, observations: DataFrame) -> Feed:
    """Find member rows with a non-null measure whose day has no observation for any attribute.

    A row with a null trade date matches no loaded day, so it counts as new.
    """
    backlog = Backlog(
        ScratchSpace(observations.sparkSession, "backlog"), feed, observations
    )
    undated = filter_member_rows(feed.where(col("trade_date").isNull()))

    def append_undated_rows(source: WideSource) -> WideSource:
        return source.transform(lambda df: df.unionByName(undated[source.name].rows))

    return backlog.rows().map(append_undated_rows).map(with_cells)


def active_instruments(feed: Feed, period: Period) -> DataFrame:
    """Return the members with a row in any source during the period, even if all measures are null."""
    instruments = source_days(feed.within(period)).select("instrument_id").distinct()
    return feed.keep_members(instruments)


def active_months(feed: Feed) -> DataFrame:
    """Return the distinct pairs of member and ``trade_month`` across all sources."""
    return feed.keep_members(
        source_days(feed).select("instrument_id", trade_month()).distinct()
    )


def undated_records(feed: Feed) -> DataFrame:
    """Return the member rows with a null trade date, formatted for quarantine."""
    undated = filter_member_rows(feed.where(col("trade_date").isNull()))
    return union_by_name(
        to_quarantine_records(source.rows, source.name, "no_date") for source in undated
    )


def find_unloadable_records(feed: Feed) -> DataFrame:
    """Return the in-scope rows with a null key column, formatted for quarantine.

    A row with a null instrument id matches no member, so it is in scope only if the feed has no
    member list.
    """
    if feed.members is not None:
        return undated_records(feed)
    missing_id = feed.where(col("instrument_id").isNull())
    records = [
        to_quarantine_records(source.rows, source.name, "no_instrument")
        for source in missing_id
    ]
    return union_by_name([undated_records(feed), *records])


def union_sources(feed: Feed) -> DataFrame:
    """Union all sources into one DataFrame: ``source``, the key columns, then the remaining columns.

    An existing ``source`` column is renamed by appending underscores until its name is unique.
    """
    existing_names, alias = {
        name.lower() for s in feed for name in s.rows.columns
    }, "source_"
    while alias in existing_names:
        alias += "_"
    feed = feed.transform(lambda df: df.withColumnRenamed("source", alias))
    combined = union_by_name(
        s.rows.withColumn("source", lit(s.name)) for s in reversed(feed.sources)
    )
    leading = [name for name in ("source", "id", *DAY_KEY) if name in combined.columns]
    return combined.select(
        *leading, *[quoted(name) for name in combined.columns if name not in leading]
    )
