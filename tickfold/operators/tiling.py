"""Partition rows by instrument and date into blocks with equal row counts.

Rows are split by instrument into equal *slabs*, and each slab by date into equal blocks
(sort-tile-recursive packing; Leutenegger, Lopez and Edgington, 1997). Unlike Z-order ranges, these
blocks have bounding boxes that overlap only at their boundaries, for any data distribution. With
n slabs of n blocks, the blocks covering an instrument or a date therefore contain its rows plus at
most 2/n of all other rows. Ties are broken by the other key and then by a salt, so even a single
day of one instrument can span many blocks.
"""

from collections.abc import Sequence
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

# As in Spark's range partitioning, boundaries are sampled. They affect balance, not correctness.
_SAMPLES_PER_BLOCK = 200
_MAX_BLOCKS = 1 << 14
_MIN_BLOCK_ROWS = 48


def assign_blocks(df: DataFrame, max_blocks: int) -> DataFrame:
    """Add a ``block`` number below ``max_blocks`` to materialized rows, without a shuffle."""
    if max_blocks < 1:
        raise ValueError(f"A table needs at least one block, not {max_blocks}")
    row_count = df.count()
    num_blocks = min(max_blocks, _MAX_BLOCKS, row_count // _MIN_BLOCK_ROWS)
    if num_blocks < 2:
        return df.withColumn("block", lit(0))
    num_slabs = isqrt(num_blocks)
    blocks_per_slab = num_blocks // num_slabs

    salted_df = df.withColumn("_lot", xxhash64(monotonically_increasing_id()))
    instrument = col("instrument_id")
    day = unix_date("trade_date")
    salt = col("_lot")
    sample = salted_df.select(instrument, day.alias("day"), salt).dropna()
    sample = sample.sample(
        min(1.0, _SAMPLES_PER_BLOCK * num_blocks / row_count), seed=0
    ).toArrow()
    slab_samples = _split_evenly(np.column_stack(sample.columns), num_slabs)
    block_samples = [
        _split_evenly(slab[:, [1, 0, 2]], blocks_per_slab) for slab in slab_samples
    ]

    slab_boundaries = [slab[0] for slab in slab_samples[1:]]
    block_boundaries = [block[0] for slab in block_samples for block in slab[1:]]
    search_range = col("_slab") * (blocks_per_slab - 1), blocks_per_slab - 1
    bucketed_df = bucketize(
        salted_df, "_slab", [instrument, day, salt], slab_boundaries
    )
    bucketed_df = bucketize(
        bucketed_df, "_place", [day, instrument, salt], block_boundaries, search_range
    )
    return bucketed_df.selectExpr(
        *df.columns, f"_slab * {blocks_per_slab} + _place AS block"
    )


def bucketize(
    df: DataFrame,
    output_column: str,
    key_columns: Sequence[Column],
    boundaries: Sequence[Sequence[int]],
    search_range: tuple[Column, int] | None = None,
) -> DataFrame:
    """Add ``output_column``, the number of boundaries at or below the row's composite integer key.

    Uses binary search, so ``boundaries`` must be ascending. ``search_range`` optionally restricts
    each row to a slice of the boundaries, given as (offset, length).
    """
    offset, length = search_range or (lit(0), len(boundaries))
    boundary_arrays = [
        expr(f"array({', '.join(f'{n}L' for n in values)})")
        for values in zip(*boundaries)
    ]
    df = df.withColumn(output_column, lit(0))
    bucket = col(output_column)
    for power in reversed(range(length.bit_length())):
        candidate = bucket + (1 << power)
        boundary = _to_struct(
            [get(values, offset + candidate - 1) for values in boundary_arrays]
        )
        should_advance = (candidate <= length) & (boundary <= _to_struct(key_columns))
        df = df.withColumn(
            output_column, when(should_advance, candidate).otherwise(bucket)
        )
    return df


def _to_struct(columns: Sequence[Column]) -> Column:
    return struct(
        [column.cast("bigint").alias(f"_{n}") for n, column in enumerate(columns)]
    )


def _split_evenly(points: np.ndarray, num_splits: int) -> list[np.ndarray]:
    return np.array_split(points[np.lexsort(points.T[::-1])], num_splits)
