"""Data model shared by the jobs: periods, wide sources and feeds.

A *measure* is a loaded column of a wide source, and a *cell* is a non-null measure value.
An *observation* is a cell stored in the long table. A *day* is an (instrument, trade date) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tickfold.functions.dates import in_date_range
from tickfold.functions.text import column, is_text_serializable

DAY_KEY = ["instrument_id", "trade_date"]


def as_date(value: date | str | None, label: str) -> date:
    """Convert a date, datetime or ISO date string to a date, or raise ``ValueError``."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(
            f"{label} must be a date such as 2024-01-31, not {value!r}"
        ) from None


@dataclass(frozen=True, init=False)
class Period:
    """An inclusive range of trade dates."""

    start: date
    end: date

    def __init__(self, start: date | str | None, end: date | str | None):
        object.__setattr__(self, "start", as_date(start, "The start of a period"))
        object.__setattr__(self, "end", as_date(end, "The end of a period"))
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    def covers(self) -> Column:
        """Return a predicate that is true when ``trade_date`` is within the period."""
        return in_date_range(self.start, self.end)


@dataclass(frozen=True)
class WideSource:
    """A wide table with ``instrument_id``, ``trade_date`` and arbitrary additional columns.

    Columns in ``ignore``, such as a row number, are not attributes. Columns in ``exclude`` are
    attributes but are not loaded from this source. Both may list columns the table does not have.
    These and the key columns are matched case-insensitively; measures keep their original names.
    ``declared`` holds the original types, oldest first, of measures already converted to strings.
    """

    name: str
    rows: DataFrame
    ignore: Sequence[str] = ("id",)
    exclude: Sequence[str] = ()
    declared: Mapping[str, Sequence[DataType]] | None = None

    def __post_init__(self):
        canonical_names = {name.lower(): name for name in (*DAY_KEY, *self.ignore)}
        names = [canonical_names.get(name.lower(), name) for name in self.rows.columns]
        if names != self.rows.columns:
            object.__setattr__(self, "rows", self.rows.toDF(*names))
        types = {field.name: field.dataType for field in self.rows.schema}
        if not isinstance(types.get("instrument_id"), IntegralType):
            raise ValueError(f"{self.name} needs an integer column instrument_id")
        if not isinstance(types.get("trade_date"), DateType):
            raise ValueError(f"{self.name} needs a date column trade_date")
        unsupported = [
            field.name
            for field in self.attributes
            if not is_text_serializable(field.dataType)
        ]
        if unsupported:
            raise ValueError(
                f"{self.name} has nested or binary columns: {', '.join(unsupported)}"
            )

    @classmethod
    def keyed_by(
        cls,
        name: str,
        df: DataFrame,
        entity_col: str,
        date_col: str,
        ignore: Sequence[str] = (),
    ) -> WideSource:
        """Create a source from a table with custom key column names.

        If ``date_col`` is a timestamp, it supplies the trade date and is also kept as a measure
        to preserve the time of day.
        """
        missing = [key for key in (entity_col, date_col) if key not in df.columns]
        if missing:
            raise ValueError(f"{name} has no column {', '.join(missing)}")
        is_timestamp = isinstance(
            df.schema[date_col].dataType, (TimestampType, TimestampNTZType)
        )
        dropped = (
            {entity_col, *ignore} if is_timestamp else {entity_col, date_col, *ignore}
        )
        measures = [col_name for col_name in df.columns if col_name not in dropped]
        if {measure.lower() for measure in measures} & set(DAY_KEY):
            raise ValueError(
                f"The measures of {name} cannot be called {' or '.join(DAY_KEY)}"
            )
        trade_date = column(date_col).cast("date") if is_timestamp else column(date_col)
        keys = [
            column(entity_col).alias("instrument_id"),
            trade_date.alias("trade_date"),
        ]
        return cls(name, df.select(*keys, *map(column, measures)), ignore=())

    @property
    def attributes(self) -> list[StructField]:
        """All columns except keys and ignored columns, whether or not they are loaded."""
        return [
            field
            for field in self.rows.schema
            if field.name not in (*DAY_KEY, *self.ignore)
        ]

    @property
    def measures(self) -> list[StructField]:
        """The columns whose values are loaded."""
        excluded = {name.lower() for name in self.exclude}
        return [
            field for field in self.attributes if field.name.lower() not in excluded
        ]

    def types_of(self, field: StructField) -> Sequence[DataType]:
        """Return the types declared for a column by the source files, oldest first."""
        return (self.declared or {}).get(field.name.lower(), [field.dataType])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> WideSource:
        """Return a copy of the source with ``func`` applied to its DataFrame."""
        return replace(self, rows=func(self.rows))


@dataclass(frozen=True)
class Feed:
    """A group of wide sources loaded together, with an optional instrument filter.

    ``members`` has a single ``instrument_id`` column; if omitted, all instruments are loaded.
    A new column present in several sources is registered with its type in the first source.
    When values are merged, the last source takes precedence. For a load, a table whose column
    types have changed may be passed as several sources with the same name.
    """

    sources: Sequence[WideSource]
    members: DataFrame | None = None

    def __iter__(self) -> Iterator[WideSource]:
        return iter(self.sources)

    def __getitem__(self, name: str) -> WideSource:
        for source in self.sources:
            if source.name == name:
                return source
        raise ValueError(
            f"Unknown source {name!r}; choose from {', '.join(self.names)}"
        )

    @property
    def names(self) -> list[str]:
        """The distinct source names, in order."""
        return list(dict.fromkeys(source.name for source in self.sources))

    @property
    def measure_names(self) -> list[str]:
        """The distinct measure names across all sources, sorted."""
        return sorted(
            {field.name for source in self.sources for field in source.measures}
        )

    def only(self, names: Iterable[str]) -> Feed:
        """Return a feed with only the named sources, in the order given."""
        valid_names = [self[name].name for name in names]
        return replace(
            self,
            sources=[s for name in valid_names for s in self.sources if s.name == name],
        )

    def map(self, func: Callable[[WideSource], WideSource]) -> Feed:
        """Return a feed with ``func`` applied to each source."""
        return replace(self, sources=[func(source) for source in self.sources])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a feed with ``func`` applied to each source's DataFrame."""
        return self.map(lambda source: source.transform(func))

    def where(self, condition: Column) -> Feed:
        """Return a feed with each source filtered by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def within(self, period: Period | None) -> Feed:
        """Return the feed filtered to ``period``, or unchanged if it is ``None``."""
        return self.where(period.covers()) if period else self

    def keep_members(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``instrument_id`` is a member of the feed.

        Intended for data already reduced to a few rows per day. For raw source rows, which may be
        skewed by instrument, see :func:`tickfold.operators.extract.filter_by_members`.
        """
        if self.members is None:
            return df.where(col("instrument_id").isNotNull())
        return df.join(self.members, "instrument_id", "left_semi")
