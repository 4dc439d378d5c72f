"""Cluster the long table into blocks to enable data skipping for lookups and deletes.

Monthly partitions suit date range queries, but one equity's history spans all of them. Clustering
rewrites the table into the blocks of :mod:`tickfold.operators.tiling`, records their min/max
bounds, and registers them as the long table's parts. This is not a second copy: all jobs keep using
the same table. Rows they append or rewrite go to monthly partitions until the next clustering run.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickfold.functions.dates import on_dates, trade_month
from tickfold.market import OBSERVATIONS
from tickfold.model import DAY_KEY, Period
from tickfold.operators.scratch import MaterializedResult
from tickfold.operators.tiling import bucketize, assign_blocks
from tickfold.plans.report import RunReport, reporting
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import (
    BY_MONTH,
    TablePart,
    Partitioning,
    Table,
    WriteResult,
)
from tickfold.sources.warehouse import Transaction, Warehouse

BLOCKS = Table(
    "observation_block",
    f"{OBSERVATIONS.columns}, block int",
    Partitioning("number", lambda: col("block")),
)
BOUNDS = Table(
    "observation_block_bound",
    "block int, first_instrument bigint, last_instrument bigint, first_date date, last_date date",
)

MAX_BLOCKS = 1024

_MAX_BLOCKS_KEY = "most blocks"

Dates = Period | Collection[date] | None


def cluster_observations(
    warehouse: Warehouse, most_blocks: int = MAX_BLOCKS
) -> RunReport:
    """Rewrite the long table into at most ``most_blocks`` blocks, in one shuffle and one commit.

    Row contents are unchanged. No-op if the table is already fully clustered with the same limit.
    """
    with reporting("cluster_observations") as report:
        if (
            Layout(warehouse).is_whole
            and warehouse.mark(_MAX_BLOCKS_KEY) == most_blocks
        ):
            return report
        df = assign_blocks(warehouse.read(OBSERVATIONS), most_blocks)
        # With more shuffle partitions than blocks, salt the key so several tasks write each block.
        num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        salt = pmod(
            xxhash64(*OBSERVATIONS.schema.names), lit(-(-num_partitions // most_blocks))
        )
        clustered_df = df.repartition(
            num_partitions, "block", salt
        ).sortWithinPartitions("block", *DAY_KEY)
        with warehouse.transaction(report.job) as txn:
            blocks = txn.replace(BLOCKS, clustered_df)
            txn.replace(BOUNDS, _bounds(warehouse.read_back(blocks)))
            _set_layout(txn, blocks.parts, without=[], monthly=[])
            txn.mark(_MAX_BLOCKS_KEY, most_blocks)
        report.add(blocks=len(blocks.parts), rows_written=blocks.rows)
    return report


def find_observations(
    warehouse: Warehouse, ids: MaterializedResult | None, dates: Dates = None
) -> DataFrame:
    """Return the observations for the given instrument ids and dates. None disables a filter."""
    df = Layout(warehouse).enclosing(ids, dates).drop("block")
    if dates is not None:
        df = df.where(dates.covers() if isinstance(dates, Period) else on_dates(dates))
    return df if ids is None else ids.look_up(df, ["instrument_id"], "left_semi")


class Layout:
    """The long table's current physical layout: its blocks, if any, and its unclustered parts."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        blocks_by_path = {
            f"{warehouse.root}/{part.path}": part for part in warehouse.parts(BLOCKS)
        }
        clustered_parts = [
            part
            for part in warehouse.parts(OBSERVATIONS)
            if part.path in blocks_by_path
        ]
        self._others = [
            part
            for part in warehouse.parts(OBSERVATIONS)
            if part.path not in blocks_by_path
        ]
        self._blocks = {
            int(blocks_by_path[part.path].partition): blocks_by_path[part.path]
            for part in clustered_parts
        }
        # An overwritten month is excluded from every block, so all blocks share the same list.
        self._without = clustered_parts[0].without if clustered_parts else []

    @property
    def has_blocks(self) -> bool:
        """Whether any rows are stored in blocks."""
        return bool(self._blocks)

    @property
    def is_whole(self) -> bool:
        """Whether the table is fully clustered, with no unclustered parts or excluded months."""
        return self.has_blocks and not self._others and not self._without

    def enclosing(
        self, ids: MaterializedResult | None = None, dates: Dates = None
    ) -> DataFrame:
        """Read all rows, with their ``block`` if any, of parts that may match the ids and dates."""
        if dates is None or isinstance(dates, Period):
            date_ranges = [(dates.start, dates.end) if dates else (date.min, date.max)]
        else:
            date_ranges = [(day, day) for day in dates]
        blocks = [
            b for b in self._bounds if _overlaps(b.first_date, b.last_date, date_ranges)
        ]
        if ids is not None and blocks:
            id_ranges = _compute_id_ranges(ids.frame, blocks)
            blocks = [
                b
                for b in blocks
                if _overlaps(b.first_instrument, b.last_instrument, id_ranges)
            ]
        month_ranges = [
            (str(start.replace(day=1)), str(end)) for start, end in date_ranges
        ]
        unclustered_parts = [
            part
            for part in self._others
            if part.adopted or _overlaps(part.partition, part.partition, month_ranges)
        ]
        return self._read([bounds.block for bounds in blocks], unclustered_parts)

    def thin_out(
        self,
        txn: Transaction,
        block_ids: Collection[int],
        months: Collection[date],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given blocks and months with ``row_filter`` applied. Bounds remain valid."""
        retained_df = row_filter(self._read(block_ids, [])).sortWithinPartitions(
            "block", *DAY_KEY
        )
        block_parts = [
            part for block_id, part in self._blocks.items() if block_id not in block_ids
        ]
        block_parts += txn.replace(BLOCKS, retained_df, block_ids).parts
        replaced_parts = [
            part for part in self._others if part.partition in set(map(str, months))
        ]
        _set_layout(
            txn,
            block_parts,
            self._without,
            [p for p in self._others if p not in replaced_parts],
        )
        if replaced_parts:
            txn.append(
                OBSERVATIONS,
                BY_MONTH.gather(row_filter(self._read([], replaced_parts))),
            )

    @cached_property
    def _bounds(self) -> list[Row]:
        all_bounds = self._warehouse.read(BOUNDS).collect() if self._blocks else []
        return [bounds for bounds in all_bounds if bounds.block in self._blocks]

    def _read(
        self, block_ids: Collection[int], unclustered_parts: Sequence[TablePart]
    ) -> DataFrame:
        df = self._warehouse.read_parts(BLOCKS, map(self._blocks.get, block_ids))
        if self._without:
            df = df.where(~trade_month().isin(self._without))
        return union_by_name(
            [df, self._warehouse.read_parts(OBSERVATIONS, unclustered_parts)]
        )


def _bounds(df: DataFrame) -> DataFrame:
    min_max_exprs = [agg_fn(key) for key in DAY_KEY for agg_fn in (F.min, F.max)]
    return df.groupBy("block").agg(*min_max_exprs).toDF(*BOUNDS.schema.names)


def _set_layout(
    txn: Transaction,
    blocks: Sequence[TablePart],
    without: list[str],
    monthly: Sequence[TablePart],
) -> None:
    """Set the long table's parts to ``blocks`` (minus the ``without`` months) and ``monthly``."""
    paths = [f"{txn.warehouse.root}/{block.path}" for block in blocks]
    clustered_parts = [TablePart(path, adopted=True, without=without) for path in paths]
    txn.drop(OBSERVATIONS)
    txn.add(
        WriteResult(
            OBSERVATIONS, OBSERVATIONS.schema, 0, {}, (*clustered_parts, *monthly)
        )
    )


def _compute_id_ranges(ids: DataFrame, blocks: Sequence[Row]) -> list[tuple[int, int]]:
    """Return the min and max id between each pair of adjacent block boundaries.

    Regardless of the number of ids, these few ranges determine exactly which blocks cover an id.
    """
    boundaries = {(b.first_instrument, 0) for b in blocks} | {
        (b.last_instrument, 1) for b in blocks
    }
    bucketed_df = bucketize(
        ids, "span", [col("instrument_id"), lit(0)], sorted(boundaries)
    )
    ranges_df = bucketed_df.groupBy("span").agg(
        F.min("instrument_id"), F.max("instrument_id")
    )
    return [(low, high) for _, low, high in ranges_df.collect() if low is not None]


def _overlaps(start: object, end: object, ranges: Sequence[tuple]) -> bool:
    return any(start <= high and low <= end for low, high in ranges)
