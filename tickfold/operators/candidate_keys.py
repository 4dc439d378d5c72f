"""Discover minimal candidate keys among the scalar columns of arbitrary tables.

Column sets grow by one column per pass, and each pass profiles all sets in one job. A set is pruned
if the profiles of its subsets rule it out as a key. The bounds are exact, so no key is missed.

Rows that match on a column set also match on each of its columns. A large table is therefore
partitioned by one *anchor* column, and all sets containing it are profiled from a single shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    VariantType,
)

from tickfold.functions.constants import array_literal
from tickfold.functions.text import column
from tickfold.sources.frames import create_local_dataframe, union_by_name

_RESULT_SCHEMA = (
    "table_name string, key_columns string, width int, table_rows bigint, filled_rows bigint,"
    " distinct_values bigint, largest_group bigint, is_exact boolean"
)

# Target rows per bucket. Rows with the same anchor value always share a bucket, so sizes may vary.
_BUCKET_ROWS = 100_000
_MAX_ANCHOR_FREQUENCY = 1_000_000
_MAX_ANCHOR_FRACTION = 0.02

Columns = tuple[str, ...]


class Profile(NamedTuple):
    """Statistics for a column set. All but ``rows`` exclude rows with a null in the set."""

    rows: int
    filled: int
    distinct: int
    largest_group: int


def find_candidate_keys(
    tables: Mapping[str, DataFrame], max_width: int = 2, min_distinct_pct: int = 80
) -> DataFrame:
    """Find minimal sets of up to ``max_width`` columns at least ``min_distinct_pct`` % distinct.

    A threshold below 100 also finds keys obscured by duplicate deliveries or nulls; ``is_exact``
    marks keys with neither. Values are compared exactly. An empty table has no key.
    """
    keys = [
        (
            name,
            ",".join(columns),
            len(columns),
            *profile,
            profile.distinct == profile.rows,
        )
        for name, columns, profile in find_minimal_keys(
            tables, max_width, min_distinct_pct
        )
    ]
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession, keys, _RESULT_SCHEMA
    )


def find_minimal_keys(
    tables: Mapping[str, DataFrame], max_width: int, min_distinct_pct: int
) -> list[tuple[str, Columns, Profile]]:
    """Return the table name, columns and profile of each key. See :func:`find_candidate_keys`."""
    if not tables or max_width < 1 or not 0 < min_distinct_pct <= 100:
        raise ValueError(
            "Give a table, a positive width and a percentage from 1 to 100"
        )
    keys, non_keys = [], {name: {} for name in tables}
    candidates = [
        (name, (col_name,))
        for name, df in tables.items()
        for col_name in _scalar_columns(df)
    ]
    for width in range(1, max_width + 1):
        for name, columns, profile in (
            _compute_profiles(tables, candidates, non_keys) if candidates else ()
        ):
            if 100 * profile.distinct >= min_distinct_pct * profile.rows:
                keys.append((name, columns, profile))
            elif 100 * profile.filled >= min_distinct_pct * profile.rows:
                non_keys[name][columns] = profile
        candidates = []
        for name, profiles in non_keys.items() if width < max_width else ():
            for columns, upper_bound in list(
                _generate_wider_candidates(profiles, width + 1)
            ):
                if 100 * upper_bound.distinct >= min_distinct_pct * upper_bound.rows:
                    candidates.append((name, columns))
                else:
                    profiles[columns] = upper_bound
    return keys


def value_counts(
    tables: Mapping[str, DataFrame], column_sets: Sequence[tuple[str, Columns]]
) -> DataFrame:
    """Return the ``count`` of each ``value`` per column set, with the set's index as ``number``.

    A value is an array of one string per column, or null if any column is null. Sets with the same
    types are aggregated together in those types, so only distinct values are cast to strings. Each
    task pre-aggregates its counts before the shuffle.
    """
    by_types = defaultdict(lambda: defaultdict(list))
    for set_id, (name, columns) in enumerate(column_sets):
        types = tuple(_comparison_type(tables[name], col_name) for col_name in columns)
        is_complete = _all_not_null(columns)
        parts = [
            when(is_complete, column(col_name).cast(dtype))
            for col_name, dtype in zip(columns, types)
        ]
        parts = [part.alias(f"part_{n}") for n, part in enumerate(parts)]
        by_types[types][name].append(struct(lit(set_id).alias("number"), *parts))

    def count_values(structs_by_table: Mapping[str, list[Column]]) -> DataFrame:
        values_df = union_by_name(
            tables[name].select(inline(array(structs)))
            for name, structs in structs_by_table.items()
        )
        parts = values_df.columns[1:]
        value = when(
            _all_not_null(parts), array([col(part).cast("string") for part in parts])
        )
        counts_df = values_df.groupBy("number", *parts).count()
        return counts_df.select("number", value.alias("value"), "count")

    return union_by_name(map(count_values, by_types.values()))


def _comparison_type(df: DataFrame, col_name: str) -> DataType:
    """Return a type in which the column's values are equal if and only if their strings are."""
    dtype = df.schema[col_name].dataType
    if isinstance(dtype, IntegralType):
        return LongType()
    return (
        dtype
        if isinstance(dtype, DateType | DecimalType | BooleanType)
        else StringType()
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [column(col_name).isNotNull() for col_name in columns])


def _scalar_columns(df: DataFrame) -> list[str]:
    atomic_fields = [f for f in df.schema if isinstance(f.dataType, AtomicType)]
    return [
        f.name
        for f in atomic_fields
        if not isinstance(f.dataType, BinaryType | VariantType)
    ]


def _generate_wider_candidates(
    non_keys: Mapping[Columns, Profile], width: int
) -> Iterator[tuple[Columns, Profile]]:
    """Yield sets of ``width`` columns whose subsets are all in ``non_keys``, with upper bounds."""
    for columns in combinations(
        sorted({col_name for column_set in non_keys for col_name in column_set}), width
    ):
        splits = [
            (columns[:n] + columns[n + 1 :], (col_name,))
            for n, col_name in enumerate(columns)
        ]
        if all(subset in non_keys for subset, _ in splits):
            max_distinct = min(
                non_keys[subset].distinct * non_keys[omitted].distinct
                for subset, omitted in splits
            )
            yield columns, non_keys[columns[1:]]._replace(distinct=max_distinct)


def _compute_profiles(
    tables: Mapping[str, DataFrame],
    candidates: list[tuple[str, Columns]],
    profiles: Mapping[str, Mapping[Columns, Profile]],
) -> list[tuple[str, Columns, Profile]]:
    """Profile all candidates in one job, using value counts for those with no shared anchor."""
    pending = dict(enumerate(candidates))
    partials = []
    while choice := _choose_anchor(list(pending.values()), profiles):
        name, anchor = choice
        set_ids = [
            n
            for n, (table, columns) in pending.items()
            if table == name and anchor in columns
        ]
        column_sets = {set_id: pending.pop(set_id)[1] for set_id in set_ids}
        partials.append(
            _profile_by_anchor(
                tables[name], profiles[name][anchor,].rows, anchor, column_sets
            )
        )
    if pending:
        non_null_count = when(col("value").isNotNull(), col("count")).otherwise(0)
        set_id = array_literal(list(pending), "array<bigint>")[col("number")]
        metrics = [
            "count",
            non_null_count,
            col("value").isNotNull().cast("bigint"),
            non_null_count,
        ]
        counts_df = value_counts(tables, list(pending.values()))
        partials.append(
            counts_df.select(set_id, *metrics).toDF("number", *Profile._fields)
        )
    metrics = [
        F.sum("rows"),
        F.sum("filled"),
        F.sum("distinct"),
        F.max("largest_group"),
    ]
    profiles_df = union_by_name(partials).groupBy("number").agg(*metrics)
    return [
        (*candidates[set_id], Profile(*stats))
        for set_id, *stats in profiles_df.collect()
    ]


def _choose_anchor(
    column_sets: Sequence[tuple[str, Columns]],
    profiles: Mapping[str, Mapping[Columns, Profile]],
) -> tuple[str, str] | None:
    """Return the most shared (table, column) that partitions a large table evenly, if any."""
    usage_counts = Counter(
        (name, col_name)
        for name, columns in column_sets
        for col_name in columns
        if (profile := profiles[name].get((col_name,)))
        and profile.rows > _BUCKET_ROWS
        and profile.largest_group
        <= min(_MAX_ANCHOR_FREQUENCY, profile.rows * _MAX_ANCHOR_FRACTION)
    )
    return next(
        (choice for choice, count in usage_counts.most_common(1) if count > 1), None
    )


def _profile_by_anchor(
    df: DataFrame, row_count: int, anchor: str, column_sets: Mapping[int, Columns]
) -> DataFrame:
    """Bucket ``df`` by ``anchor`` and return partial profiles to aggregate per column set."""
    aliases = {
        col_name: f"part_{n}"
        for n, col_name in enumerate(sorted(set().union(*column_sets.values())))
    }
    aliased_sets = {
        set_id: [aliases[col_name] for col_name in columns]
        for set_id, columns in column_sets.items()
    }
    fields = ["number", *Profile._fields]

    def profile_bucket(bucket: pa.Table) -> pa.Table:
        partials = []
        for set_id, key_cols in aliased_sets.items():
            groups = (
                bucket.select(key_cols)
                .drop_null()
                .group_by(key_cols, use_threads=False)
            )
            counts = groups.aggregate([([], "count_all")])["count_all"].to_numpy()
            partials.append(
                (set_id, 0, counts.sum(), len(counts), counts.max(initial=0))
            )
        return pa.table(
            [pa.array(metrics, pa.int64()) for metrics in zip(*partials)], names=fields
        )

    projection = [
        column(col_name).cast(_comparison_type(df, col_name)).alias(alias)
        for col_name, alias in aliases.items()
    ]
    bucket = pmod(xxhash64(aliases[anchor]), lit(-(-row_count // _BUCKET_ROWS)))
    bucketed_df = (
        df.where(column(anchor).isNotNull())
        .select(projection)
        .withColumn("bucket", bucket)
    )
    schema = ", ".join(f"`{field}` bigint" for field in fields)
    totals_df = create_local_dataframe(
        df.sparkSession,
        [(set_id, row_count, 0, 0, 0) for set_id in column_sets],
        schema,
    )
    return (
        bucketed_df.groupBy("bucket")
        .applyInArrow(profile_bucket, schema)
        .union(totals_df)
    )
