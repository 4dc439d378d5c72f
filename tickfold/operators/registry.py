"""The attribute registry: assign ids to source columns and resolve names for stored observations.

Names are matched exactly, including case and whitespace. Earlier runs may have assigned several ids
to one name. All of them resolve to that name, and new observations use the highest.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, count_if, lit, when

from tickfold.functions.text import normalize_code, type_name
from tickfold.model import WideSource
from tickfold.operators.joins import lookup_join
from tickfold.sources.frames import create_local_dataframe

_MAX_LIST_SIZE = 1000


class SourceColumn(NamedTuple):
    """An entry in the column catalog."""

    source: str
    name: str
    type_name: str


class Attribute(NamedTuple):
    """A row in the attribute registry."""

    id: int
    name: str
    type_name: str


@dataclass(frozen=True)
class Registration:
    """The id of every measure and the new attributes to add to the registry."""

    ids: dict[str, int]
    added: list[Attribute]


def column_catalog(sources: Iterable[WideSource]) -> list[SourceColumn]:
    """List the sources' current non-key columns with their base type names."""
    return [
        SourceColumn(source.name, field.name, type_name(field.dataType))
        for source in sources
        for field in source.attributes
    ]


def assign_ids(registry: DataFrame, sources: Iterable[WideSource]) -> Registration:
    """Look up measure ids, assigning new measures sequential ids after the current maximum.

    New names are numbered in sorted order, so the assignment is deterministic.
    Only one row per source column is collected, regardless of registry size.
    """
    types: dict[str, str] = {}
    for source in sources:
        for field in source.measures:
            types.setdefault(field.name, type_name(source.types_of(field)[0]))

    name = col("name")
    groups = (
        registry.groupBy(when(name.isin(list(types)), name).alias("known"))
        .agg(
            F.max("id").alias("id"),
            count_if(col("id").isNull() | name.isNull()).alias("null_keys"),
        )
        .collect()
    )
    if any(group.null_keys for group in groups):
        raise ValueError("The attribute registry holds a row without an id or a name")

    ids = {group.known: group.id for group in groups if group.known is not None}
    next_id = max((group.id for group in groups), default=0) + 1
    unregistered = enumerate(sorted(types.keys() - ids.keys()), next_id)
    added = [
        Attribute(new_id, new_name, types[new_name])
        for new_id, new_name in unregistered
    ]
    return Registration(
        ids | {attribute.name: attribute.id for attribute in added}, added
    )


def attribute_names(
    registry: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``attribute_id`` and ``name`` for all attributes, optionally filtered by ``names``."""
    if names is not None:
        registry = registry.where(col("name").isin(list(names)))
    return registry.select(col("id").alias("attribute_id"), "name")


def attribute_slots(registry: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map each ``attribute_id`` to ``slot``, the zero-based index of its name in ``names``."""
    names_array = lit(list(names)).cast("array<string>")
    slot = (array_position(names_array, col("name")) - 1).cast("int")
    return attribute_names(registry, names).select("attribute_id", slot.alias("slot"))


def attribute_types(registry: DataFrame) -> DataFrame:
    """Return ``attribute_id`` and ``type_name`` for all attributes."""
    return registry.select(col("id").alias("attribute_id"), "type_name")


def join_attributes(
    df: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join observations to a lookup that is unique on ``attribute_id``, like :func:`attribute_names`.

    With about one attribute per source column, the lookup is usually small enough to broadcast.
    In that case an inner join also pushes down an id filter so the scan can skip other attributes.
    """
    attribute_rows = attributes.take(_MAX_LIST_SIZE + 1)
    if len(attribute_rows) > _MAX_LIST_SIZE:
        return lookup_join(df, attributes, ["attribute_id"], how)
    if how == "inner":
        df = df.where(
            col("attribute_id").isin([row.attribute_id for row in attribute_rows])
        )
    lookup = create_local_dataframe(df.sparkSession, attribute_rows, attributes.schema)
    return df.join(broadcast(lookup), "attribute_id", how)


def with_names(
    observations: DataFrame, registry: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace each attribute id with its ``name``, dropping observations with unregistered ids."""
    joined = join_attributes(observations, attribute_names(registry, names))
    return joined.select("instrument_id", "trade_date", "name", "value")


def current_ids(registry: DataFrame) -> DataFrame:
    """Map each ``attribute_id`` to ``current_id``, the highest id with the same name."""
    return _highest_ids(registry, col("name"), "current_id")


def alias_ids(registry: DataFrame) -> DataFrame:
    """Map alias ids to ``surviving_id``, the highest id for the name, ignoring case and padding."""
    id_mapping = _highest_ids(registry, normalize_code(col("name")), "surviving_id")
    return id_mapping.where(col("attribute_id") != col("surviving_id"))


def _highest_ids(registry: DataFrame, group_key: Column, output_col: str) -> DataFrame:
    keyed = registry.select(
        col("id").alias("attribute_id"), group_key.alias("identity")
    )
    max_ids = keyed.groupBy("identity").agg(F.max("attribute_id").alias(output_col))
    return keyed.join(max_ids, "identity").drop("identity")
