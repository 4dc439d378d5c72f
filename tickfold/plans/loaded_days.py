"""Track which days are loaded in a target without reading every observation."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from tickfold.market import OBSERVATIONS
from tickfold.model import DAY_KEY
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import (
    BY_MONTH,
    TargetTransaction,
    TablePart,
    Table,
    Target,
    WriteResult,
)
from tickfold.sources.warehouse import Transaction, Warehouse

LOADED_DAYS = Table("loaded_day", "instrument_id bigint, trade_date date", BY_MONTH)

_INDEXED_FOLDERS_KEY = "folders in loaded_day"


class LoadedDays:
    """A target's loaded days, exposed as ``rows``. Deduplication is pushed down to database targets.

    A warehouse maintains an index table of loaded days, which each load updates in the same commit
    as its cells. That commit also records which folders of the long table are indexed. Appends and
    deletes by other jobs are never missed: their folders are read directly until a load indexes them.
    """

    def __init__(self, target: Target):
        self._is_kept = isinstance(target, Warehouse)
        if not self._is_kept:
            self.rows = target.read_distinct(OBSERVATIONS, DAY_KEY)
            return
        self._parts = target.parts(OBSERVATIONS)
        indexed_parts = [
            TablePart(**fields) for fields in target.mark(_INDEXED_FOLDERS_KEY, [])
        ]
        self._replaced = find_replaced_months(indexed_parts, self._parts)
        if self._replaced is None:
            indexed_parts = []
        indexed_paths = {part.path for part in indexed_parts}
        loaded_day_parts = target.parts(LOADED_DAYS) if indexed_parts else []
        valid_parts = [
            part for part in loaded_day_parts if part.partition not in self._replaced
        ]
        unindexed_parts = [
            part for part in self._parts if part.path not in indexed_paths
        ]
        self._is_behind = bool(unindexed_parts)
        self._recorded = target.read_parts(LOADED_DAYS, valid_parts)
        self._uncovered = target.read_parts(OBSERVATIONS, unindexed_parts).select(
            *DAY_KEY
        )
        self.rows = union_by_name([self._recorded, self._uncovered])

    def catch_up(self, txn: Transaction) -> None:
        """Index the days of unindexed folders now, so that their cells are scanned only once.

        Afterwards, ``rows`` and :meth:`extend` rely on the days written by the transaction.
        """
        if self._is_behind:
            result = txn.append(
                LOADED_DAYS, BY_MONTH.gather(self._uncovered.distinct())
            )
            self.rows = union_by_name([self._recorded, txn.warehouse.read_back(result)])
            self._uncovered, self._is_behind = self._uncovered.limit(0), False

    def extend(self, txn: TargetTransaction, days_df: DataFrame) -> None:
        """Refresh the index and add the days loaded by this transaction."""
        if self._is_kept:
            new_days_df = BY_MONTH.gather(
                union_by_name([self._uncovered.distinct(), days_df])
            )
            txn.replace(LOADED_DAYS, new_days_df, self._replaced)

    def cover(self, txn: TargetTransaction, *write_results: WriteResult) -> None:
        """Mark all observation folders as indexed, including those written by this transaction."""
        if self._is_kept:
            parts = [
                *self._parts,
                *(part for result in write_results for part in result.parts),
            ]
            txn.mark(_INDEXED_FOLDERS_KEY, [asdict(part) for part in parts])


def find_replaced_months(
    previous_parts: list[TablePart], current_parts: list[TablePart]
) -> set[str] | None:
    """Return the months with deletions between two table snapshots, or None if undeterminable."""
    current_by_path = {part.path: part for part in current_parts}
    months = set()
    for part in previous_parts:
        if part.path in current_by_path:
            months |= set(current_by_path[part.path].without) - set(part.without)
        elif part.adopted:
            return None
        else:
            months.add(part.partition)
    return months
