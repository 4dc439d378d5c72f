"""Infer the unique keys and foreign keys of unknown tables from their values alone.

Each table is scanned once and reduced to value counts for its integer columns. A value then has at
most one row per column, regardless of its frequency. A single join on value can therefore compare
all columns with all keys, without a separate join for each pair.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substring_index,
)
from pyspark.sql.types import IntegralType

from tickfold.functions.text import column
from tickfold.operators.denormalize import Field, Link
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.frames import union_by_name

# A link is proposed if the key contains more than this fraction of the column's distinct values.
_MIN_COVERAGE = 0.5


@dataclass(frozen=True)
class DiscoveryResult:
    """The discovered ``keys`` (unique, non-null columns) and candidate foreign key ``links``.

    A column is linked to every key of another table that shares a value with it, even by chance.
    ``matched_values`` is how many of the column's ``distinct_values`` occur in the key, and
    ``coverage`` is their ratio. ``matched_rows`` counts the rows with a matched value, and
    ``fan_out`` is the maximum row count for any one of those values.
    """

    keys: list[Field]
    links: DataFrame

    def between(self, table: str, other_table: str) -> Link:
        """Return the link between two tables, in either direction, with the most matched values.

        Proposed links take priority. Raises ``LookupError`` if the tables share no key value.
        """
        link_tables = array(
            [substring_index(name, ".", 1) for name in ("from_column", "key_column")]
        )
        candidates = self.links.where(
            sort_array(link_tables) == lit(sorted([table, other_table]))
        )
        sort_order = map(desc, ("proposed", "matched_values", "coverage"))
        best = candidates.orderBy(*sort_order, "from_column", "key_column").first()
        if best is None:
            raise LookupError(
                f"No column of {table} or {other_table} refers to a key of the other"
            )
        return Link.of(best.from_column, best.key_column)


def discover_relationships(tables: Mapping[str, DataFrame]) -> DiscoveryResult:
    """Profile every integer column to find keys and links. Counts are exact and exclude nulls."""
    integer_columns = {
        name: [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
        for name, df in tables.items()
    }
    fields = [
        Field(table, name) for table, names in integer_columns.items() for name in names
    ]
    if not fields:
        raise ValueError("None of the tables has an integer column")

    def unpivot_table(table: str) -> DataFrame:
        field_values = [
            struct(
                lit(fields.index(Field(table, name))).alias("field"),
                column(name).cast("bigint").alias("value"),
            )
            for name in integer_columns[table]
        ]
        return tables[table].select(inline(array(field_values)))

    values = union_by_name(
        unpivot_table(table) for table in tables if integer_columns[table]
    )
    with ScratchSpace(values.sparkSession, "values") as scratch:
        value_counts = scratch.keep(values.groupBy("field", "value").count())
        is_key = bool_and(col("value").isNotNull() & (col("count") == 1))
        profiles = sorted(
            value_counts.groupBy("field").agg(F.count("value"), is_key).collect()
        )
        key_indices = [index for index, _, is_unique in profiles if is_unique]
        distinct_counts = {index: count for index, count, _ in profiles}
        links = _describe_overlaps(
            _compute_overlaps(value_counts, key_indices), fields, distinct_counts
        )
        links = ScratchSpace(values.sparkSession, "links").keep(links)
    return DiscoveryResult([fields[index] for index in key_indices], links)


def _compute_overlaps(value_counts: DataFrame, key_indices: list[int]) -> DataFrame:
    """Compute overlap metrics per ``field`` and ``key``, pre-aggregating by key set before exploding."""
    keys_by_value = value_counts.where(col("field").isin(key_indices)).groupBy("value")
    keys_by_value = keys_by_value.agg(sort_array(collect_list("field")).alias("keys"))
    aggregations = [
        F.sum("matched_values").alias("matched_values"),
        F.sum("matched_rows").alias("matched_rows"),
        F.max("fan_out").alias("fan_out"),
    ]
    return (
        value_counts.join(keys_by_value.hint("merge"), "value")
        .selectExpr(
            "*", "1L AS matched_values", "count AS matched_rows", "count AS fan_out"
        )
        .groupBy("field", "keys")
        .agg(*aggregations)
        .withColumn("key", explode("keys"))
        .groupBy("field", "key")
        .agg(*aggregations)
    )


def _describe_overlaps(
    overlaps: DataFrame, fields: list[Field], distinct_counts: dict[int, int]
) -> DataFrame:
    def lookup(values: list, index_column: str) -> Column:
        return lit(values)[col(index_column)]

    names = [str(field) for field in fields]
    tables = [field.table for field in fields]
    distinct_values = lookup(
        [distinct_counts.get(n, 0) for n in range(len(fields))], "field"
    ).cast("bigint")
    coverage = col("matched_values") / distinct_values
    return overlaps.where(lookup(tables, "field") != lookup(tables, "key")).select(
        lookup(names, "field").alias("from_column"),
        lookup(names, "key").alias("key_column"),
        distinct_values.alias("distinct_values"),
        "matched_values",
        coverage.alias("coverage"),
        "matched_rows",
        "fan_out",
        (coverage > _MIN_COVERAGE).alias("proposed"),
    )
