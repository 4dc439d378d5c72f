"""Denormalize a tree of related tables into a single dimension table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickfold.functions.text import column
from tickfold.operators.joins import salted_join
from tickfold.sources.frames import union_by_name


class Field(NamedTuple):
    """A qualified column reference, written as ``table.name``."""

    table: str
    name: str

    @classmethod
    def of(cls, qualified_name: str) -> Field:
        """Parse a field from a ``table.name`` string."""
        table, dot, name = qualified_name.partition(".")
        if not dot:
            raise ValueError(f"{qualified_name!r} is not of the form table.column")
        return cls(table, name)

    def __str__(self) -> str:
        return f"{self.table}.{self.name}"


class Link(NamedTuple):
    """A foreign key relationship between two tables."""

    referring: Field
    key: Field

    @classmethod
    def of(cls, foreign_key: str, referenced_key: str) -> Link:
        """Parse a link from two ``table.name`` strings."""
        return cls(Field.of(foreign_key), Field.of(referenced_key))


class _Branch(NamedTuple):
    near: Field
    far: Field
    is_single: bool


def denormalize(
    tables: Mapping[str, DataFrame],
    root: str,
    links: Sequence[Link],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join from ``root`` along ``links`` and return distinct rows of the requested columns.

    Each link must connect a visited table to a new one, in either direction. ``columns`` maps each
    output column name to its source ``table.column``.

    The tree is joined bottom-up, and each branch is deduplicated on its required columns before
    being joined to its parent. This avoids fan-out that would not affect the result, and branches
    with no output columns are never read. Skewed join keys are salted in both directions.
    """
    output_fields = {
        f"_out_{n}": Field.of(qualified_name)
        for n, qualified_name in enumerate(columns.values())
    }
    tree = _build_join_tree(root, links)
    reachable = {
        root,
        *(branch.far.table for branches in tree.values() for branch in branches),
    }
    if unreachable := sorted(
        {field.table for field in output_fields.values()} - reachable
    ):
        raise ValueError(f"No link leads to {', '.join(unreachable)}")

    def get_output_aliases(table: str) -> list[str]:
        aliases = [
            alias for alias, field in output_fields.items() if field.table == table
        ]
        return aliases + [
            alias
            for branch in tree[table]
            for alias in get_output_aliases(branch.far.table)
        ]

    def flatten_subtree(table: str, join_fields: Mapping[str, Field]) -> DataFrame:
        branches = {
            f"_on_{n}": b
            for n, b in enumerate(tree[table])
            if get_output_aliases(b.far.table)
        }
        fields = {
            **output_fields,
            **join_fields,
            **{join_key: branch.near for join_key, branch in branches.items()},
        }
        projection = [
            column(f.name).alias(alias)
            for alias, f in fields.items()
            if f.table == table
        ]
        df = tables[table].select(projection)
        for join_key, branch in branches.items():
            branch_df = flatten_subtree(
                branch.far.table, {"_up": branch.far}
            ).withColumnRenamed("_up", join_key)
            df = _left_join(df, branch_df, join_key, branch.is_single)
        return df.select(*join_fields, *get_output_aliases(table)).distinct()

    return flatten_subtree(root, {}).select(*output_fields).toDF(*columns)


def _build_join_tree(
    root: str, links: Sequence[Link]
) -> defaultdict[str, list[_Branch]]:
    tree, visited = defaultdict(list), {root}
    for link in links:
        parent, child = link if link.referring.table in visited else reversed(link)
        if parent.table not in visited or child.table in visited:
            raise ValueError(
                f"{parent} to {child} does not lead from a table reached to a new one"
            )
        tree[parent.table].append(_Branch(parent, child, is_single=child == link.key))
        visited.add(child.table)
    return tree


def _left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, is_many_to_one: bool
) -> DataFrame:
    """Left join two DataFrames, salting the foreign key side because it may be skewed."""
    if is_many_to_one:
        return salted_join(left_df, right_df, [join_key], "left")
    unmatched_df = left_df.join(
        right_df.select(join_key).distinct(), join_key, "left_anti"
    )
    return union_by_name([salted_join(right_df, left_df, [join_key]), unmatched_df])
