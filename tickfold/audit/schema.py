"""Detect schema drift between the sources and the registry, and profile source columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    getbit,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tickfold.functions.bits import WORD_BITS, one_bit
from tickfold.functions.text import as_text, column
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators.registry import column_catalog, with_names
from tickfold.operators.reshape import measure_texts, unpivot
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.frames import create_local_dataframe, union_by_name


def build_drift_report(
    feed: Feed, registry: DataFrame, observations: DataFrame
) -> DataFrame:
    """Report the types, observation count and state of each name in a source or the registry.

    The state is the first match among ``type_conflict`` (the sources disagree), ``new``,
    ``retired``, ``type_changed`` and ``ok``.
    """
    catalog = create_local_dataframe(
        registry.sparkSession,
        column_catalog(feed),
        "source string, name string, type_name string",
    )
    type_columns = [f"{name}_type" for name in reversed(feed.names)]
    source_columns = catalog.groupBy("name").agg(
        *[
            F.max(when(col("source") == name, col("type_name"))).alias(f"{name}_type")
            for name in feed.names
        ],
        F.max("type_name").alias("source_type"),
        (F.min("type_name") != F.max("type_name")).alias("conflict"),
    )
    observation_counts = observations.groupBy(col("attribute_id").alias("id")).count()
    registered = (
        registry.join(observation_counts, "id", "left")
        .groupBy("name")
        .agg(
            F.max("id").alias("attribute_id"),
            max_by("type_name", "id").alias("registered_type"),
            count("id").alias("id_count"),
            F.sum("count").alias("observations"),
        )
    )
    state = (
        when(col("conflict"), "type_conflict")
        .when(col("attribute_id").isNull(), "new")
        .when(col("source_type").isNull(), "retired")
        .when(col("source_type") != col("registered_type"), "type_changed")
        .otherwise("ok")
    )
    joined = source_columns.join(registered, "name", "full").fillna(
        0, ["id_count", "observations"]
    )
    return joined.select(
        "name", *type_columns, *registered.columns[1:], state.alias("state")
    )


def renamed_attributes(
    feed: Feed,
    registry: DataFrame,
    observations: DataFrame,
    min_match_percent: int = 90,
) -> DataFrame:
    """Find rename candidates: measures that match a retired attribute's values on the same days.

    A pair is flagged ``likely`` if at least ``min_match_percent`` of the old name's days match.
    """
    scratch = ScratchSpace(registry.sparkSession, "retired")
    retired = with_names(
        observations, registry.where(~col("name").isin(feed.measure_names))
    )
    old_values = scratch.store(
        retired.withColumnRenamed("name", "old_name").distinct()
    ).frame
    old_days = old_values.groupBy("old_name").agg(
        count_distinct(*DAY_KEY).alias("old_days")
    )
    matches = _find_candidate_matches(feed, old_values, scratch).join(
        old_values, [*DAY_KEY, "value"]
    )
    match_counts = (
        feed.keep_members(matches.drop("value").distinct())
        .groupBy("old_name", "new_name")
        .agg(count(lit(1)).alias("equal_days"))
    )
    is_likely_rename = col("equal_days") * 100 >= col("old_days") * min_match_percent
    return match_counts.join(old_days, "old_name").select(
        "old_name",
        "new_name",
        "old_days",
        "equal_days",
        is_likely_rename.alias("likely"),
    )


def _find_candidate_matches(
    feed: Feed, old_values: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct cells, with their ``new_name``, that may match ``old_values`` on their day.

    Builds a 64-bit, single-hash Bloom filter per instrument and date. A cell whose bit is unset
    cannot match, which prunes nearly all unrelated columns before any cells are shuffled.
    """
    bit_index = pmod(F.hash("value"), WORD_BITS)
    bitmaps = scratch.store(
        old_values.groupBy(*DAY_KEY).agg(bit_or(one_bit(bit_index)).alias("_bits"))
    )
    cells = union_by_name(
        unpivot(
            bitmaps.look_up(source.rows, DAY_KEY),
            [*DAY_KEY, "_bits"],
            measure_texts(source),
        )
        for source in feed
    )
    candidates = cells.where(getbit("_bits", bit_index) == 1).drop("_bits")
    return candidates.distinct().withColumnRenamed("name", "new_name")


def profile_columns(feed: Feed) -> DataFrame:
    """Profile each source column's completeness, cardinality, instrument count and date range.

    All rows are included, regardless of membership, and all metrics are exact.
    """
    return union_by_name(
        _profile_source(source) for source in feed if source.attributes
    )


def _profile_source(source: WideSource) -> DataFrame:
    """Aggregate usage per instrument in wide format; only distinct counts need a full unpivot."""

    def build_usage_stats(name: str) -> Column:
        date = when(column(name).isNotNull(), col("trade_date"))
        return struct(
            lit(name).alias("name"),
            count(column(name)).alias("filled"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )

    per_instrument = source.rows.groupBy("instrument_id").agg(
        count(lit(1)).alias("rows"),
        array([build_usage_stats(field.name) for field in source.attributes]).alias(
            "usage"
        ),
    )
    totals = (
        per_instrument.select("instrument_id", "rows", inline("usage"))
        .groupBy("name")
        .agg(
            F.sum("filled").alias("filled"),
            F.sum(col("rows") - col("filled")).alias("missing"),
            count(when(col("filled") > 0, col("instrument_id"))).alias("instruments"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    text_columns = {
        f.name: as_text(column(f.name), f.dataType) for f in source.attributes
    }
    values = unpivot(source.rows, [], text_columns).where(col("value").isNotNull())
    cardinality = (
        values.distinct().groupBy("name").agg(count(lit(1)).alias("distinct_values"))
    )

    column_rows = [(source.name, name) for name in text_columns]
    columns = create_local_dataframe(
        source.rows.sparkSession, column_rows, "source string, name string"
    )
    profile = columns.join(totals, "name", "left").join(cardinality, "name", "left")
    count_columns = ["filled", "missing", "distinct_values", "instruments"]
    return profile.fillna(0, count_columns).select(
        "source", "name", *count_columns, "first_date", "last_date"
    )
