"""Unpivot very wide, sparse tables, generating rows only for non-null cells.

Spark's built-in unpivot emits a row for every column and relies on a filter to drop the nulls.
Here each row first gets a bitmap of its non-null measures. A byte's eight measures are converted
to strings only if that byte is nonzero, and its set bits then select the cells to emit.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tickfold.functions.constants import array_literal
from tickfold.functions.text import quoted

_BITS = 8

# Lookup table from each byte value to the positions of its set bits.
_SET_BITS = [[n for n in range(_BITS) if byte >> n & 1] for byte in range(1 << _BITS)]


class Cell(NamedTuple):
    """The ``name`` and ``text`` value to emit for rows whose ``measure`` column is not null."""

    measure: str
    name: str
    text: Column


def sparse_unpivot(
    df: DataFrame, id_columns: Sequence[str], cells: Sequence[Cell]
) -> DataFrame:
    """Return one row per non-null cell, with its ``name`` and ``value``, without a shuffle."""

    def encode_chunk(offset: int) -> Column:
        chunk_cells = cells[offset : offset + _BITS]
        bit_exprs = [
            f"if({quoted(cell.measure)} IS NULL, 0, {1 << n})"
            for n, cell in enumerate(chunk_cells)
        ]
        bitmask = expr(" | ".join(bit_exprs) or "0")
        values = array([cell.text for cell in chunk_cells]).cast("array<string>")
        chunk = struct(
            lit(offset).alias("first"), bitmask.alias("bits"), values.alias("texts")
        )
        return when(bitmask != 0, chunk)

    def decode_chunk(chunk: Column) -> Column:
        return transform(
            array_literal(_SET_BITS, "array<array<int>>")[chunk["bits"]],
            lambda n: struct(
                (chunk["first"] + n).alias("_slot"), chunk["texts"][n].alias("value")
            ),
        )

    bitmap = array(
        [encode_chunk(offset) for offset in range(0, len(cells) or 1, _BITS)]
    )
    bitmap_df = df.select(*id_columns, bitmap.alias("_bitmap"))
    non_null_cells = flatten(transform(array_compact("_bitmap"), decode_chunk))
    name = array_literal([cell.name for cell in cells], "array<string>")[col("_slot")]
    return bitmap_df.select(*id_columns, inline(non_null_cells)).select(
        *id_columns, name.alias("name"), "value"
    )
