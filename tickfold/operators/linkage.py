"""Fuzzy record linkage: match each record to an entity, tolerating typos in its fields.

Distinct values are matched with :mod:`tickfold.operators.edit_distance`. Records with identical
values are deduplicated into one *profile*. Entities that match on a rare value are then compared
individually. A *common* value, such as a placeholder name, would cause a many-to-many join
explosion, so those entities are only counted per combination of common values and totaled by
inclusion-exclusion. The result is equivalent to comparing every record with every entity.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    levenshtein,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tickfold.concurrency import run_in_parallel
from tickfold.functions.text import column, normalize_code
from tickfold.operators.edit_distance import edit_distance_join
from tickfold.operators.joins import salted_join
from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.sources.frames import union_by_name


def link_records(
    scratch: ScratchSpace,
    records: DataFrame,
    entities: DataFrame,
    max_edits: Mapping[str, int],
    min_agreeing_fields: int = 2,
    crowd: int = 32,
) -> DataFrame:
    """Return one row per ``record_id`` with its best-matching entity. Entity ``id`` must be unique.

    A field *agrees* if both values, after trimming and uppercasing ASCII letters, are non-empty and
    within the field's ``max_edits``. ``candidates`` counts the entities with any agreeing field.
    ``entity_id`` is the one with the most ``agreeing`` fields, with ties broken by lowest total
    ``distance``, then lowest id. It is ``linked`` if at least ``min_agreeing_fields`` agree and no
    other entity scores as well.

    Rows with the same ``record_id`` must be exact duplicates. A value is common if more than
    ``crowd`` entities have it. This threshold affects only performance.
    """
    normalized = array(
        [coalesce(normalize_code(column(name)), lit("")) for name in max_edits]
    )
    records = records.select("record_id", normalized.alias("texts")).distinct()
    entities = entities.select("id", normalized.alias("others"))
    profiles, value_counts = run_in_parallel(
        records.sparkSession,
        lambda: scratch.keep(
            records.groupBy("texts").agg(F.min("record_id").alias("profile"))
        ),
        lambda: scratch.keep(
            _explode_fields(entities, "other").groupBy("field", "other").count()
        ),
    )
    profile_values = _explode_fields(profiles, "text")
    edit_limits = list(max_edits.values())

    def match_field(index: int) -> DataFrame:
        left, right = (
            df.where(col("field") == index) for df in (profile_values, value_counts)
        )
        pairs = edit_distance_join(
            left.select("text").distinct(), right.select("other"), edit_limits[index]
        )
        return pairs.withColumn("field", lit(index))

    value_pairs = scratch.keep(union_by_name(map(match_field, range(len(edit_limits)))))
    common_values = scratch.store(
        value_counts.where(col("count") > crowd).drop("count")
    )
    entities = scratch.keep(_with_common_fields(entities, common_values))
    matches = [_match_rare_values(profile_values, value_pairs, entities, edit_limits)]
    if common_values.rows:
        common_pairs = common_values.look_up(
            value_pairs, ["field", "other"], "left_semi"
        )
        matches.append(
            _match_common_values(
                profile_values, common_pairs, entities, len(edit_limits)
            )
        )

    best_matches = profiles.join(
        _select_best_match(union_by_name(matches)), "profile", "left"
    )
    return salted_join(records, best_matches, ["texts"]).select(
        "record_id",
        coalesce("candidates", lit(0)).alias("candidates"),
        col("best.id").alias("entity_id"),
        coalesce("best.agreeing", lit(0)).alias("agreeing"),
        "best.distance",
        expr(
            f"(best.agreeing >= {min_agreeing_fields} AND best.tied = 1) IS TRUE"
        ).alias("linked"),
    )


def _explode_fields(df: DataFrame, name: str) -> DataFrame:
    """Explode a profile's ``texts`` or an entity's ``others`` into one row per non-empty value."""
    return df.select("*", posexplode(f"{name}s").alias("field", name)).where(
        col(name) != ""
    )


def _with_common_fields(
    entities: DataFrame, common_values: MaterializedResult
) -> DataFrame:
    """Add ``common``, a bitmask of the fields in which the entity has a common value."""
    common_fields = common_values.look_up(
        _explode_fields(entities, "other"), ["field", "other"], "left_semi"
    )
    bitmasks = common_fields.groupBy("id").agg(
        expr("bit_or(shiftleft(1, field))").alias("common")
    )
    return entities.join(bitmasks, "id", "left").fillna(0, "common")


def _match_rare_values(
    profile_values: DataFrame,
    value_pairs: DataFrame,
    entities: DataFrame,
    edit_limits: list[int],
) -> DataFrame:
    """Pair profiles with entities that agree on a rare value, deduplicating on the first such field.

    An entity that also agrees on a common value gets ``counted`` = 0 here, because
    :func:`_match_common_values` already counts it.
    """

    def field_distance(index: int) -> Column:
        record_value = col("texts")[index]
        entity_value = col("others")[index]
        non_empty = least(record_value, entity_value) != ""
        return when(
            non_empty, levenshtein(record_value, entity_value, edit_limits[index])
        ).otherwise(-1)

    rare_values = _explode_fields(entities, "other").where("getbit(common, field) = 0")
    candidates = value_pairs.drop("distance").join(rare_values, ["field", "other"])
    indices = range(len(edit_limits))
    agreement_mask = " + ".join(
        f"if(distances[{n}] >= 0, {1 << n}, 0)" for n in indices
    )
    return (
        salted_join(profile_values, candidates, ["field", "text"], never_broadcast=True)
        .withColumn("distances", array([field_distance(index) for index in indices]))
        .withColumn("agreed", expr(agreement_mask))
        .where("agreed & ~common & (shiftleft(1, field) - 1) = 0")
        .selectExpr(
            "profile",
            "id",
            "bit_count(agreed) AS agreeing",
            "aggregate(distances, 0, (total, own) -> total + greatest(own, 0)) AS distance",
            "1L AS entities",
            "if(agreed & common = 0, 1L, 0L) AS counted",
        )
    )


def _match_common_values(
    profile_values: DataFrame,
    value_pairs: DataFrame,
    entities: DataFrame,
    num_fields: int,
) -> DataFrame:
    """Match profiles to combinations of common values, with the entity count and lowest id of each.

    An empty string in a combination is a wildcard.
    """
    keys = [f"other_{n}" for n in range(num_fields)]
    entity_groups = entities.where("common != 0")
    by_profile = salted_join(profile_values, value_pairs, ["field", "text"]).groupBy(
        "profile"
    )
    combinations = by_profile.agg(
        collect_list(struct("field", "other", "distance")).alias("near")
    )
    for n, key in enumerate(keys):
        entity_choices = (
            f"if(getbit(common, {n}) = 1, array('', others[{n}]), array(''))"
        )
        entity_groups = entity_groups.withColumn(key, explode(expr(entity_choices)))
        wildcard = f"named_struct('field', {n}, 'other', '', 'distance', 0)"
        profile_choices = expr(
            f"array_append(filter(near, x -> x.field = {n}), {wildcard})"
        )
        combinations = combinations.select(
            "*", inline(profile_choices).alias(f"field_{n}", key, f"distance_{n}")
        )
    entity_groups = entity_groups.groupBy(keys).agg(
        F.min("id").alias("id"), count("*").alias("entities")
    )
    agreeing = sum((col(key) != "").cast("int") for key in keys).alias("agreeing")
    distance = sum(col(f"distance_{n}") for n in range(num_fields)).alias("distance")
    combinations = combinations.select("profile", *keys, agreeing, distance).where(
        "agreeing > 0"
    )
    signed_count = expr("if(agreeing % 2 = 1, entities, -entities)")
    return (
        salted_join(combinations, entity_groups, keys)
        .withColumn("counted", signed_count)
        .drop(*keys)
    )


def _select_best_match(matches: DataFrame) -> DataFrame:
    """Return the ``candidates`` count and ``best`` match for each profile.

    An entity also appears under subsets of its agreeing fields, but those rows never rank first.
    """
    score_groups = matches.groupBy("profile", "agreeing", "distance").agg(
        F.min("id").alias("id"),
        F.sum("entities").alias("tied"),
        F.sum("counted").alias("counted"),
    )
    best = max_by(struct("*"), struct("agreeing", -col("distance")))
    return score_groups.groupBy("profile").agg(
        F.sum("counted").alias("candidates"), best.alias("best")
    )
