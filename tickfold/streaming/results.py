"""Changelog storage for the output of update-mode streams."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickfold.operators.grouping import get_latest_per_key
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import Table
from tickfold.sources.warehouse import Transaction, Warehouse

# After this many writes, the table is compacted to one row per key.
MAX_WRITES_BEFORE_COMPACTION_SETTING = "spark.tickfold.streamWritesBeforeRewrite"
DEFAULT_MAX_WRITES_BEFORE_COMPACTION = 100


@dataclass(frozen=True)
class ChangelogTable:
    """A merge-on-read table: each batch appends its changed rows, and the latest per key is current."""

    table: Table
    keys: Sequence[str]

    def read(
        self, warehouse: Warehouse, partitions: Collection | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to the given partitions."""
        return self._current(warehouse.read(self._versioned, partitions)).drop(
            "version"
        )

    def update(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key."""
        table, warehouse = self._versioned, txn.warehouse
        df = table.conform(df.withColumn("version", lit(warehouse.version)))
        max_writes = int(
            warehouse.spark.conf.get(
                MAX_WRITES_BEFORE_COMPACTION_SETTING,
                str(DEFAULT_MAX_WRITES_BEFORE_COMPACTION),
            )
        )
        if len({part.folder for part in warehouse.parts(table)}) >= max_writes:
            df = self._current(union_by_name([df, warehouse.read(table)]))
            txn.drop(table)
        txn.append(table, table.partitioning.gather(df) if table.partitioning else df)

    @property
    def _versioned(self) -> Table:
        return replace(self.table, columns=f"{self.table.columns}, version bigint")

    def _current(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, ["version"])
