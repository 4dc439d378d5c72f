"""Find missing, incorrect and withdrawn observations for days that are already loaded."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    floor,
    getbit,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from tickfold.functions.bits import WORD_BITS, one_bit
from tickfold.functions.constants import array_literal
from tickfold.functions.parsing import parse_lossless
from tickfold.functions.text import as_text, column, quoted
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators import extract
from tickfold.operators.consolidate import current_values
from tickfold.operators.joins import salted_join
from tickfold.operators.registry import attribute_slots, current_ids, join_attributes
from tickfold.operators.scratch import MaterializedResult
from tickfold.operators.sieve import MembershipFilter
from tickfold.sources.frames import union_by_name

# Aggregate stored cells in fixed-size bands of measures so per-cell cost does not grow with width.
_BAND_MEASURES = 32


def find_missing_cells(
    feed: Feed, observations: DataFrame, registry: DataFrame
) -> Feed:
    """Return source rows for loaded days, keeping only the measures that have no stored value.

    Each stored day is aggregated into a bitmap with one bit per measure. The join then handles one
    row per source row rather than per cell, and fully loaded rows are dropped before the unpivot.
    """
    names = feed.measure_names
    slot_word = floor(col("slot") / WORD_BITS)
    bit_mask = one_bit(col("slot") % WORD_BITS)
    bitmap_words = [
        bit_or(when(slot_word == word, bit_mask).otherwise(0)).alias(f"_held_{word}")
        for word in range(len(names) // WORD_BITS + 1)
    ]
    with_slots = join_attributes(observations, attribute_slots(registry, names), "left")
    bitmaps = feed.keep_members(with_slots.groupBy(*DAY_KEY).agg(*bitmap_words))

    def mask_stored_measures(source: WideSource) -> WideSource:
        measures = []
        for field in source.measures:
            word, position = divmod(names.index(field.name), WORD_BITS)
            is_missing = getbit(f"_held_{word}", lit(position)) == 0
            measures.append(when(is_missing, column(field.name)).alias(field.name))
        return source.transform(
            lambda df: salted_join(df, bitmaps, DAY_KEY).select(*DAY_KEY, *measures)
        )

    return feed.map(mask_stored_measures).map(extract.with_cells)


def find_mismatched_days(
    feed: Feed, observations: DataFrame, registry: DataFrame, ids: Mapping[str, int]
) -> DataFrame:
    """Return, in wide format, current values not stored exactly once under their current id.

    All other values are null, and days without a mismatch are omitted. ``_replaced`` lists the
    attribute ids whose values replace stored rows. Stored cells are aggregated into counts and
    hashes per day, so each side is shuffled once and cells are never shuffled individually.
    """
    names = feed.measure_names
    (current,) = current_values(
        replace(feed, members=None),
        _summarize_stored_days(observations, registry, names),
    )
    value_exprs, replaced_exprs = [], []
    for slot, name in enumerate(names):
        band, offset = divmod(slot, _BAND_MEASURES)
        stored_count, stored_hash = (
            f"_held[{band}].{stat}[{offset}]" for stat in ("copies", "digests")
        )
        is_match = f"{stored_count} = 1 AND {stored_hash} = xxhash64({ids[name]}L, {quoted(name)})"
        value_exprs.append(f"if({is_match}, NULL, {quoted(name)}) AS {quoted(name)}")
        is_stale = (
            f"{quoted(name)} IS NOT NULL AND {stored_count} > 0 AND NOT ({is_match})"
        )
        replaced_exprs.append(f"if({is_stale}, {slot}, -1)")
    replaced_slots = array_remove(
        expr(f"array({', '.join([*replaced_exprs, '-1'])})"), -1
    )
    ids_by_slot = array_literal([ids[name] for name in names], "array<bigint>")
    replaced_ids = transform(replaced_slots, lambda slot: ids_by_slot[slot]).alias(
        "_replaced"
    )
    mismatches = current.rows.select(*DAY_KEY, *map(expr, value_exprs), replaced_ids)
    day = struct(*map(column, mismatches.columns))
    # Avoid a filter here: the optimizer would infer a constraint for every subset of the measures.
    # Avoid a semi join too: it would be pushed down to where the rows are not yet reduced.
    days = mismatches.select(inline(when(extract.any_not_null(names), array(day))))
    return (
        days
        if feed.members is None
        else days.join(feed.members.distinct(), "instrument_id")
    )


def _summarize_stored_days(
    observations: DataFrame, registry: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Summarize each day as ``_held``, a map from band to per-measure ``copies`` and ``digests``."""
    cells = join_attributes(observations, attribute_slots(registry, names)).selectExpr(
        *DAY_KEY,
        f"int(slot DIV {_BAND_MEASURES}) AS band",
        f"slot % {_BAND_MEASURES} AS lane",
        "xxhash64(attribute_id, value) AS digest",
    )
    offsets = range(min(len(names), _BAND_MEASURES) or 1)
    counts_sql = ", ".join(f"count_if(lane = {offset})" for offset in offsets)
    hashes_sql = ", ".join(
        f"bit_xor(if(lane = {offset}, digest, 0L))" for offset in offsets
    )
    stats = expr(
        f"named_struct('copies', array({counts_sql}), 'digests', array({hashes_sql}))"
    )
    if len(names) <= _BAND_MEASURES:
        return cells.groupBy(*DAY_KEY).agg(create_map(lit(0), stats).alias("_held"))
    bands = cells.groupBy(*DAY_KEY, "band").agg(stats.alias("figures"))
    stats_by_band = map_from_entries(collect_list(struct("band", "figures")))
    return bands.groupBy(*DAY_KEY).agg(stats_by_band.alias("_held"))


def reformat_values(
    feed: Feed, observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Reformat ``value`` as a new load would write it, keeping the original as ``old_value``.

    An attribute takes the type of the last source column with its name. A value is left unchanged
    if it has no type, cannot be parsed losslessly, or is already correctly formatted for a type
    that the column has in older files.
    """
    types = {
        f.name: tuple(source.types_of(f)) for source in feed for f in source.rows.schema
    }
    value, format_exprs = col("value"), []
    for declared_types in dict.fromkeys(types.values()):
        slots = [
            slot
            for slot, column_types in enumerate(types.values())
            if column_types == declared_types
        ]
        parsed_values = [
            (parse_lossless(value, data_type), data_type)
            for data_type in declared_types
        ]
        if texts := [
            as_text(*parsed) for parsed in parsed_values if parsed[0] is not None
        ]:
            unchanged = [when(text == value, value) for text in texts[:-1]]
            format_exprs.append(
                when(col("slot").isin(slots), coalesce(*unchanged, texts[-1]))
            )
    with_slots = join_attributes(
        observations, attribute_slots(registry, list(types)), "left"
    )
    reformatted = with_slots.withColumns(
        {"value": coalesce(*format_exprs, value), "old_value": value}
    )
    return reformatted.drop("slot")


def drop_replaced_observations(
    observations: DataFrame,
    registry: DataFrame,
    days: MaterializedResult,
    replaced_count: int,
) -> tuple[DataFrame, bool]:
    """Drop observations superseded by ``replaced_count`` cells from :func:`find_mismatched_days`.

    Also returns whether the remaining rows are still in their input partitions.
    """
    keyed = join_attributes(observations, current_ids(registry), "left")
    cells = days.frame.select(*DAY_KEY, explode("_replaced").alias("current_id"))
    membership_filter = MembershipFilter(
        replace(days, frame=cells, rows=replaced_count), cells.columns, [keyed]
    )
    return (
        membership_filter.unmatched(keyed).drop("current_id"),
        membership_filter.in_place,
    )


def find_withdrawn_days(feed: Feed, observations: DataFrame) -> DataFrame:
    """Return stored days that are no longer backed by the sources, each with a ``reason``.

    The reason is ``not_equity`` if the instrument is not a feed member, or else ``day_withdrawn``
    if no source has a row for the day. A source row with no values still counts as present.
    """
    stored_days = observations.select(*DAY_KEY, lit(True).alias("stored"))
    source_days = extract.source_days(feed).withColumn("stored", lit(False))
    days = (
        stored_days.unionByName(source_days)
        .groupBy(*DAY_KEY)
        .agg(bool_or("stored").alias("stored"), bool_and("stored").alias("only_stored"))
        .where("stored")
    )
    if feed.members is None:
        days = days.withColumn("member", lit(True))
    else:
        members = feed.members.distinct().withColumn("member", lit(True))
        days = days.join(members, "instrument_id", "left")
    reason = when(col("member").isNull(), "not_equity")
    reason = reason.when(col("only_stored"), "day_withdrawn")
    return days.select(*DAY_KEY, reason.alias("reason")).where(
        col("reason").isNotNull()
    )
