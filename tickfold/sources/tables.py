"""Table definitions and the source and target protocols used by jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickfold.functions.dates import in_months, outside_months, trade_month
from tickfold.model import Period
from tickfold.sources.frames import Metrics


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme whose ``name=value`` folders are read and replaced independently.

    ``condition`` optionally builds a predicate for the given partitions that supports data
    skipping, and ``complement`` does the same for all other rows.
    ``cluster_by`` optionally names a column to cluster by within each partition.
    """

    name: str
    value: Callable[[], Column]
    condition: Callable[[Collection], Column] | None = None
    cluster_by: str | None = None
    complement: Callable[[Collection], Column] | None = None

    def selects(self, partitions: Collection) -> Column:
        """Return a predicate matching rows in the given partitions."""
        if self.condition:
            return self.condition(partitions)
        return self.value().isin(list(partitions))

    def excludes(self, partitions: Collection) -> Column:
        """Return a predicate matching rows outside the given partitions."""
        if self.complement:
            return self.complement(partitions)
        return ~self.value().isin(list(partitions)).eqNullSafe(True)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the clustering or partition key to produce well-sized output files.

        Adaptive query execution coalesces small shuffle partitions and splits large ones.
        """
        rebalance_key = col(self.cluster_by) if self.cluster_by else self.value()
        return (
            df.withColumn("_group", rebalance_key)
            .hint("rebalance", "_group")
            .drop("_group")
        )


# Clustering by date lets many tasks write one month, and lets a reader skip files within it.
BY_MONTH = Partitioning(
    "trade_month",
    trade_month,
    in_months,
    cluster_by="trade_date",
    complement=outside_months,
)


@dataclass(frozen=True)
class Table:
    """A target table. If ``columns`` is omitted, the schema comes from the data written to it."""

    name: str
    columns: str | None = None
    partitioning: Partitioning | None = None

    @cached_property
    def schema(self) -> StructType | None:
        """The declared schema, if any."""
        return StructType.fromDDL(self.columns) if self.columns else None

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema by column name, raising if a column is missing."""
        if self.schema is None:
            return df
        input_columns = {name.lower() for name in df.columns}
        if missing_columns := [
            name for name in self.schema.names if name not in input_columns
        ]:
            raise ValueError(
                f"Rows for {self.name} lack the columns {', '.join(missing_columns)}"
            )
        return df.to(self.schema)


@dataclass(frozen=True)
class TablePart:
    """A folder of Parquet files that belongs to a warehouse table.

    ``without`` lists the partitions of an adopted (external) folder that have since been replaced.
    """

    path: str
    partition: str | None = None
    job: str = ""
    adopted: bool = False
    without: list[str] = field(default_factory=list)

    @property
    def folder(self) -> str:
        """The output folder of the write that created this part. It may hold other partitions."""
        return self.path if self.partition is None else self.path.rpartition("/")[0]


@dataclass(frozen=True)
class WriteResult:
    """The row count, metrics and output locations of a single write."""

    table: Table
    schema: StructType
    rows: int
    tallies: dict[str, Any]
    parts: tuple[TablePart, ...] = ()

    def only(self, partition: object) -> WriteResult:
        """Return a copy limited to one partition. Its metrics still describe the whole write."""
        return replace(
            self, parts=tuple(p for p in self.parts if p.partition == str(partition))
        )


class Catalog(Protocol):
    """A catalog of source tables."""

    def table(self, name: str) -> DataFrame:
        """Read the named table with its current schema."""


class TargetTransaction(Protocol):
    """An open transaction on a target."""

    def append(
        self, table: Table, rows: DataFrame, tallies: Metrics | None = None
    ) -> WriteResult:
        """Append rows to a table. They become visible when the transaction commits."""


class Target(Protocol):
    """A destination for job output: the warehouse or a database schema."""

    spark: SparkSession

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""

    def read_period(self, table: Table, period: Period | None) -> DataFrame:
        """Read the rows dated within ``period``, or all rows if it is None."""

    def transaction(self, job: str) -> AbstractContextManager[TargetTransaction]:
        """Open a transaction whose changes are committed atomically."""
