"""Skew-tolerant joins between a large DataFrame and a lookup table.

The lookup must have few rows per key. Inner, left, semi and anti joins are supported.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from tickfold.functions.text import column
from tickfold.operators.runtime_filter import PersistFn, RuntimeFilter
from tickfold.sources.frames import create_local_dataframe

BROADCAST_ROWS_SETTING = "spark.tickfold.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_filters: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], RuntimeFilter]] = (
    WeakKeyDictionary()
)


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit.

    Unless ``row_count`` is given, the count is computed once and cached. Row count is used instead
    of file size because key columns compress too well for file size to predict memory usage.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return _get_row_count(df, row_count) <= int(limit)


def _get_row_count(df: DataFrame, row_count: int | None) -> int:
    if row_count is None and df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df] if row_count is None else row_count


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if the narrow DataFrame is small enough, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df, row_count) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    persist_fn: PersistFn | None = None,
) -> DataFrame:
    """Broadcast a narrow lookup if it fits, to avoid shuffling ``df``. Otherwise use a salted join.

    Semi and anti joins with a lookup too large to broadcast use :func:`runtime_filtered_join`.
    """
    if fits_broadcast(lookup, lookup_rows):
        return df.join(broadcast(lookup), list(join_keys), how)
    if how in ("left_semi", "left_anti"):
        return runtime_filtered_join(
            df, lookup, join_keys, how, _get_row_count(lookup, lookup_rows), persist_fn
        )
    return salted_join(df, lookup, join_keys, how, never_broadcast=True)


def runtime_filtered_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    lookup_rows: int,
    persist_fn: PersistFn | None = None,
) -> DataFrame:
    """Run a semi or anti join, shuffling only the rows that pass the lookup's runtime filter.

    The filter is cached per lookup and join keys, and persisted if ``persist_fn`` is given.
    """
    cache = _filters.setdefault(lookup, {})
    if (runtime_filter := cache.get(tuple(join_keys))) is None:
        runtime_filter = cache[tuple(join_keys)] = RuntimeFilter(
            lookup, join_keys, lookup_rows, persist_fn
        )
    joined = salted_join(
        runtime_filter.passing(df), lookup, join_keys, how, never_broadcast=True
    )
    return (
        joined.unionByName(runtime_filter.failing(df)) if how == "left_anti" else joined
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    never_broadcast: bool = False,
) -> DataFrame:
    """Join to a lookup of any size, salting hot keys to spread their rows across tasks.

    Only the lookup rows for hot keys are replicated, once per salt value.
    """
    key_hash = xxhash64(
        *[col(key).try_cast(lookup.schema[key].dataType) for key in join_keys]
    )
    if hot_keys := _find_hot_keys(df, key_hash):
        hot_keys_df = broadcast(
            create_local_dataframe(
                df.sparkSession, hot_keys, "_digest bigint, _tasks int"
            )
        )
        num_salts = coalesce("_tasks", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side.join(
                hot_keys_df, key_hash == col("_digest"), "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop("_digest", "_tasks")

        df = add_salt(df, pmod(_deterministic_salt(df), num_salts))
        lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
        join_keys = [*join_keys, "_salt"]
    if never_broadcast:
        lookup = lookup.hint("merge")
    return df.join(lookup, list(join_keys), how).drop("_salt")


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that varies across the rows of a key and is stable across task retries.

    It hashes the first few numeric and date columns, plus the partition id to spread duplicate rows.
    """
    hash_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, DateType))
    ]
    return xxhash64(spark_partition_id(), *map(column, hash_columns[:3]))


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[Row]:
    """Return the hash and salt count of each key estimated to exceed a quarter of a shuffle partition.

    A key gets one salt per quarter it fills. This threshold yields fewer than four hot keys per
    partition, regardless of the row count.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("digest")).count()
    )
    num_salts = ceil(
        col("count") * num_buckets / key_counts.agg(F.sum("count")).scalar()
    )
    frequent_keys = key_counts.where(col("count") >= _MIN_SAMPLE_COUNT)
    return (
        frequent_keys.select("digest", num_salts.alias("tasks"))
        .where(col("tasks") > 1)
        .collect()
    )
