"""Access to the source tables and target warehouse used by a job or report."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tickfold.concurrency import run_in_parallel
from tickfold.market import (
    DIMENSION,
    OBSERVATIONS,
    REGISTRY,
    daily_feed,
    read_delivered_feed,
    equity_ids,
)
from tickfold.model import Feed
from tickfold.operators.reshape import union_preserving_format
from tickfold.sources.files import create_scratch_folder
from tickfold.sources.parquet import ParquetFolder
from tickfold.sources.warehouse import Warehouse

_TARGET_TABLES = {table.name: table for table in (REGISTRY, DIMENSION, OBSERVATIONS)}


class Workspace:
    """A directory of source tables and the warehouse in ``target_dir`` that is loaded from it.

    Unless ``adopt`` is false, a new warehouse starts as a shallow clone of the ``target_*`` tables
    in the source directory. The clone references their files and never modifies them. Without a
    ``target_dir``, a new warehouse is created in scratch space, which makes any job a dry run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target_dir: str | None = None,
        adopt: bool = True,
    ):
        self.spark = spark
        self.sources = ParquetFolder(spark, data_dir, fixed=_TARGET_TABLES)
        self._adopt = adopt
        self._warehouse = Warehouse(spark, target_dir) if target_dir else None

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse, initialized for writing on first access."""
        if self._warehouse is None:
            self._warehouse = Warehouse(
                self.spark, create_scratch_folder(self.spark, "target").path
            )
        if self._adopt and not self.holds_target():
            existing_tables = [
                table
                for name, table in _TARGET_TABLES.items()
                if self.sources.has(name)
            ]
            with self._warehouse.transaction("adopt") as txn:
                clone_tasks = [
                    partial(txn.adopt, t, self.sources.path(t.name))
                    for t in existing_tables
                ]
                run_in_parallel(self.spark, *clone_tasks)
        return self._warehouse

    def table(self, name: str) -> DataFrame:
        """Read a source table or the current state of a target table, without writing anything."""
        if name in _TARGET_TABLES and self.holds_target():
            return self._warehouse.read(_TARGET_TABLES[name])
        return self.sources.table(name)

    def holds_target(self) -> bool:
        """Return whether a warehouse exists and contains any target table."""
        return bool(self._warehouse) and any(
            map(self._warehouse.has, _TARGET_TABLES.values())
        )

    @cached_property
    def feed(self) -> Feed:
        """Both daily tables and the equities, with each column in its widest type."""
        return daily_feed(self)

    @cached_property
    def deliveries(self) -> Feed:
        """The feed with each file's original column types, for append-only loads."""
        return read_delivered_feed(self.sources, self.members)

    @cached_property
    def spelt(self) -> Feed:
        """The feed with values formatted as in a load, for other jobs that write or compare strings."""
        return union_preserving_format(self.deliveries)

    @property
    def members(self) -> DataFrame:
        """The equity ids."""
        return equity_ids(self)

    @property
    def registry(self) -> DataFrame:
        """The attribute registry."""
        return self.table(REGISTRY.name)

    @property
    def dimension(self) -> DataFrame:
        """The equity dimension."""
        return self.table(DIMENSION.name)

    @property
    def observations(self) -> DataFrame:
        """The long-format observations table."""
        return self.table(OBSERVATIONS.name)
