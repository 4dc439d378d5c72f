"""Infer foreign keys that reference string, date or composite keys, using only the data values.

Such keys are rarely fully unique, so they come from :mod:`tickfold.operators.candidate_keys`.
Single integer columns, which overlap by chance, are handled by :mod:`tickfold.operators.discovery`.

The first pass compares individual columns with all key columns. A row can match a composite key
only if every column matches, which prunes most column sets without false negatives. The second pass
checks the rest. Each pass deduplicates every column set and groups by value, so a group has at most
one entry per set regardless of the value's frequency, and no two tables are ever joined.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    collect_list,
    count,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tickfold.operators.candidate_keys import Columns, find_minimal_keys, value_counts
from tickfold.sources.frames import create_local_dataframe

# A column can only reference one in the same type family. Amounts and flags are never foreign keys.
_KEY_TYPES = (IntegralType, StringType, DateType)

_REFERENCE_SCHEMA = (
    "from_table string, from_columns string, key_table string, key_columns string"
)


class ColumnSet(NamedTuple):
    """Columns of a table, in comparison order."""

    table: str
    columns: Columns

    @property
    def singles(self) -> list["ColumnSet"]:
        """One single-column set per column."""
        return [ColumnSet(self.table, (name,)) for name in self.columns]


class Reference(NamedTuple):
    """A foreign key relationship between equally sized column sets of two tables."""

    referring: ColumnSet
    key: ColumnSet

    @property
    def ends(self) -> list[str]:
        """The table name and comma-separated columns of each side, formatted for output."""
        return [text for side in self for text in (side.table, ",".join(side.columns))]


class ReferenceStats(NamedTuple):
    """Match statistics for a reference. ``filled_rows`` counts rows with no null in the foreign key.

    A matched value occurs in at most ``fan_out`` referencing and ``key_copies`` referenced rows.
    Unless ``key_copies`` is 1, joining on the reference duplicates rows.
    """

    table_rows: int
    filled_rows: int
    distinct_values: int
    matched_rows: int
    matched_values: int
    fan_out: int
    key_copies: int


@dataclass(frozen=True)
class References:
    """The foreign key references discovered between ``tables``."""

    tables: Mapping[str, DataFrame]
    found: Mapping[Reference, ReferenceStats]

    def summary(self) -> DataFrame:
        """Return one row per reference, with its :class:`ReferenceStats`."""
        rows = [(*reference.ends, *stats) for reference, stats in self.found.items()]
        return self._listed(
            rows, ", ".join(f"{name} bigint" for name in ReferenceStats._fields)
        )

    def dangling(self) -> DataFrame:
        """Return each orphaned foreign key ``value`` (one string per column) and its row count."""
        if not self.found:
            return self._listed([], "value array<string>, dangling_rows bigint")
        column_sets, entries = _entries(self.tables, self.found)
        unmatched_key = explode(array_except("keys", map_keys("holders")))
        orphans = entries.where(F.col("value").isNotNull()).withColumn(
            "key", unmatched_key
        )
        tables = lit([column_set.table for column_set in column_sets])
        columns = lit([",".join(column_set.columns) for column_set in column_sets])
        return orphans.select(
            tables[F.col("number")].alias("from_table"),
            columns[F.col("number")].alias("from_columns"),
            tables[F.col("key")].alias("key_table"),
            columns[F.col("key")].alias("key_columns"),
            "value",
            F.col("count").alias("dangling_rows"),
        )

    def _listed(self, rows: list[tuple], extra_schema: str) -> DataFrame:
        spark = next(iter(self.tables.values())).sparkSession
        return create_local_dataframe(
            spark, rows, f"{_REFERENCE_SCHEMA}, {extra_schema}"
        )


def find_references(
    tables: Mapping[str, DataFrame],
    widest: int = 2,
    least_percent: int = 50,
    min_unique_percent: int = 80,
) -> References:
    """Find references where at least ``least_percent`` of a table's rows match another table's key.

    A key is a minimal set of up to ``widest`` columns with ``min_unique_percent`` uniqueness.
    Column names are ignored, values are compared exactly, and nulls never match.
    """
    if not 0 < least_percent <= 100:
        raise ValueError("Give a percentage from 1 to 100")
    column_types = {
        ColumnSet(name, (field.name,)): key_type
        for name, df in tables.items()
        for field, key_type in product(df.schema, _KEY_TYPES)
        if isinstance(field.dataType, key_type)
    }
    tables = {
        name: df.drop(
            *(col for col in df.columns if (name, (col,)) not in column_types)
        )
        for name, df in tables.items()
    }
    keys = [
        ColumnSet(name, columns)
        for name, columns, _ in find_minimal_keys(tables, widest, min_unique_percent)
    ]
    keys = [key for key in keys if column_types.get(key) is not IntegralType]

    def filter_by_match_rate(
        candidates: Collection[Reference],
    ) -> dict[Reference, ReferenceStats]:
        candidate_stats = _compute_reference_stats(tables, candidates).items()
        return {
            ref: stats
            for ref, stats in candidate_stats
            if 100 * stats.matched_rows >= least_percent * stats.table_rows
        }

    key_cols = {key_col for key in keys for key_col in key.singles}
    compatible_pairs = [
        (col, key_col)
        for col, key_col in product(column_types, key_cols)
        if column_types[col] is column_types[key_col]
    ]
    single_column_refs = filter_by_match_rate(
        [
            Reference(col, key_col)
            for col, key_col in compatible_pairs
            if col.table != key_col.table
        ]
    )
    key_refs = {
        reference: stats
        for reference, stats in single_column_refs.items()
        if reference.key in keys
    }
    return References(
        tables,
        key_refs | filter_by_match_rate(_wider_candidates(single_column_refs, keys)),
    )


def _wider_candidates(
    single_column_refs: Collection[Reference], keys: list[ColumnSet]
) -> list[Reference]:
    """Generate candidate references to composite keys whose columns all match individually."""
    matching_columns = defaultdict(list)
    for foreign_key, key_col in single_column_refs:
        matching_columns[foreign_key.table, key_col] += foreign_key.columns
    return [
        Reference(ColumnSet(table, columns), key)
        for table, key in product({table for table, _ in matching_columns}, keys)
        for columns in product(
            *(matching_columns.get((table, key_col), ()) for key_col in key.singles)
        )
        if len(set(columns)) == len(columns) > 1
    ]


def _compute_reference_stats(
    tables: Mapping[str, DataFrame], candidates: Collection[Reference]
) -> dict[Reference, ReferenceStats]:
    """Compute statistics for all candidates with at least one match, in a single job.

    Each column set is also compared with itself to get its row and distinct value counts.
    """
    if not candidates:
        return {}
    column_sets, entries = _entries(tables, candidates)

    def zero_if_value_null(metric: Column) -> Column:
        return when(F.col("value").isNotNull(), metric).otherwise(0)

    matched_set_ids = array_append(
        array_intersect("keys", map_keys("holders")), F.col("number")
    )
    row_count = zero_if_value_null(F.col("count"))
    key_count = zero_if_value_null(F.col("holders")[F.col("key")])
    agg_exprs = [
        F.sum("count"),
        F.sum(row_count),
        count("value"),
        F.max(row_count),
        F.max(key_count),
    ]
    aggregated = (
        entries.withColumn("key", explode(matched_set_ids))
        .groupBy("number", "key")
        .agg(*agg_exprs)
    )
    pair_stats = {
        (column_sets[set_id], column_sets[key_id]): stats
        for set_id, key_id, *stats in aggregated.collect()
    }
    return {
        reference: ReferenceStats(
            *pair_stats[reference.referring, reference.referring][:3], *match_stats[1:]
        )
        for reference in candidates
        if (match_stats := pair_stats.get(reference))
    }


def _entries(
    tables: Mapping[str, DataFrame], references: Collection[Reference]
) -> tuple[list[ColumnSet], DataFrame]:
    """Return the column sets involved and one row per set id (``number``) and distinct ``value``.

    ``keys`` lists the referenced sets. ``holders`` maps each set with the value to its ``count``.
    """
    column_sets = sorted({side for reference in references for side in reference})
    set_ids = {column_set: set_id for set_id, column_set in enumerate(column_sets)}
    key_ids = [[] for _ in column_sets]
    for foreign_key, key in references:
        key_ids[set_ids[foreign_key]].append(set_ids[key])
    key_ids_by_set = from_json(lit(str(key_ids)), "array<array<int>>")
    entry = struct("number", "count")
    # Spark sorts these groups, which is much faster when the grouping key starts with a number.
    counts = value_counts(tables, column_sets).withColumn("digest", F.hash("value"))
    grouped = counts.groupBy("digest", "value").agg(collect_list(entry).alias("all"))
    entries = grouped.withColumn("holders", map_from_entries("all"))
    entries = entries.select("value", "holders", inline("all"))
    return column_sets, entries.withColumn("keys", key_ids_by_set[F.col("number")])
