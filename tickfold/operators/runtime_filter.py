"""A runtime filter on join keys that prunes rows during the scan, before any shuffle.

Intended for lookups that are too large to broadcast. Min/max bounds on each key let the reader skip
row groups. A size-capped split-block Bloom filter, using two bytes per key, is broadcast instead of
the lookup and rejects most rows that have no match.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType

from tickfold.functions.bits import WORD_BITS, one_bit

FILTER_BYTES_SETTING = "spark.tickfold.maxFilterBytes"
DEFAULT_FILTER_BYTES = 128 << 20

# A key sets one bit in each word of its block. At 32 keys per block, the false positive rate is
# about 0.1%. Above 128, it exceeds one third and the Bloom filter is not worth building.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128

PersistFn = Callable[[DataFrame], DataFrame]


class RuntimeFilter:
    """Separates rows that may match one of ``row_count`` lookup rows from those that cannot.

    ``keep`` optionally persists the Bloom filter. Otherwise every action that uses it rebuilds it.
    """

    def __init__(
        self,
        lookup: DataFrame,
        join_keys: Sequence[str],
        row_count: int,
        keep: PersistFn | None = None,
    ):
        self._hash = xxhash64(
            *[col(key).try_cast(lookup.schema[key].dataType) for key in join_keys]
        )
        self._in_bounds = _bounds(lookup, join_keys)
        max_bytes = lookup.sparkSession.conf.get(
            FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES)
        )
        self._size = min(
            -(-row_count // _KEYS_PER_BLOCK), int(max_bytes) // (8 * _BLOCK_WORDS)
        )
        self._blocks = None
        if 0 < row_count <= _MAX_KEYS_PER_BLOCK * self._size:
            words = [
                bit_or(_key_bit(n)).alias(f"_word_{n}") for n in range(_BLOCK_WORDS)
            ]
            hashed = lookup.select(self._hash.alias("_hash"))
            blocks = hashed.groupBy(self._block().alias("_block")).agg(*words)
            self._blocks = broadcast(keep(blocks) if keep else blocks)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match the lookup, plus possible false positives."""
        df = df.where(self._in_bounds)
        return df if self._blocks is None else self._probe(df, "left_semi")

    def failing(self, df: DataFrame, *extra_conditions: Column) -> DataFrame:
        """Return the rows that :meth:`passing` rejects or that fail any of ``extra_conditions``."""
        is_eligible = reduce(and_, extra_conditions, self._in_bounds)
        if self._blocks is None:
            return df.where(~is_eligible.eqNullSafe(True))
        return self._probe(df, "left_anti", is_eligible)

    def _probe(self, df: DataFrame, how: str, *extra_conditions: Column) -> DataFrame:
        bit_checks = [
            col(f"_word_{n}").bitwiseAND(_key_bit(n)) != 0 for n in range(_BLOCK_WORDS)
        ]
        join_condition = reduce(
            and_, [self._block() == col("_block"), *bit_checks, *extra_conditions]
        )
        return (
            df.withColumn("_hash", self._hash)
            .join(self._blocks, join_condition, how)
            .drop("_hash")
        )

    def _block(self) -> Column:
        return pmod(xxhash64("_hash"), lit(self._size))


def _key_bit(word_index: int) -> Column:
    """Return the key's bit mask for one word of its block, derived from one byte of its hash."""
    return one_bit(
        shiftright("_hash", 8 * word_index).bitwiseAND(WORD_BITS - 1).cast("int")
    )


def _bounds(lookup: DataFrame, join_keys: Sequence[str]) -> Column:
    """Build a predicate for non-null keys, with integers and dates within the lookup's min/max."""
    types = {key: lookup.schema[key].dataType for key in join_keys}
    range_keys = [
        key for key in join_keys if isinstance(types[key], IntegralType | DateType)
    ]
    # Collect the bounds as strings so that dates of any year round-trip through Python.
    min_max_exprs = [
        array(F.min(key), F.max(key)).cast("array<string>") for key in range_keys
    ]
    range_checks = [
        col(key).between(*[lit(bound).cast(types[key]) for bound in bounds])
        for key, bounds in zip(
            range_keys, lookup.select(min_max_exprs).first() if range_keys else []
        )
    ]
    return reduce(and_, [*(col(key).isNotNull() for key in join_keys), *range_checks])
