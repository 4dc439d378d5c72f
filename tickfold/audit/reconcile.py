"""Source-to-target reconciliation."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, LongType

from tickfold.functions.dates import trade_month
from tickfold.functions.parsing import NUMBER_TYPE, is_number, normalize_value
from tickfold.functions.text import column
from tickfold.market import DESCRIPTION_COLUMNS
from tickfold.model import DAY_KEY, Feed, Period, WideSource
from tickfold.operators import extract
from tickfold.operators.dimension import describe_equities
from tickfold.operators.joins import salted_join
from tickfold.operators.registry import with_names
from tickfold.operators.reshape import to_cells
from tickfold.sources.frames import union_by_name
from tickfold.sources.tables import Catalog

_TOTAL_TYPE = "decimal(38,8)"


def cell_differences(
    feed: Feed, registry: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return values on loaded days whose occurrence counts differ between source and target."""
    return _compute_differences(feed, registry, observations, col("value"))


def value_differences(
    feed: Feed, registry: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the :func:`cell_differences` that remain after normalizing value formats.

    Values are parsed using their measure's source type: number, date or boolean. Strings,
    unparseable values and values of other attributes are compared as is.
    """
    measure_types = {
        f.name: source.types_of(f)[-1] for source in feed for f in source.measures
    }
    names_by_type = defaultdict(list)
    for name, source_type in measure_types.items():
        names_by_type[
            (
                LongType()
                if isinstance(source_type, DecimalType | IntegralType)
                else source_type
            )
        ].append(name)
    value = col("value")
    normalized = [
        when(col("name").isin(names_by_type[dtype]), normalize_value(value, dtype))
        for dtype in names_by_type
    ]
    return _compute_differences(
        feed, registry, observations, coalesce(*normalized, value)
    )


def _compute_differences(
    feed: Feed, registry: DataFrame, observations: DataFrame, value_expr: Column
) -> DataFrame:
    loaded_days = feed.keep_members(observations.select(*DAY_KEY).distinct())
    loaded_feed = feed.transform(
        lambda df: salted_join(df, loaded_days, DAY_KEY, "left_semi")
    )
    source_cells = union_by_name(to_cells(source) for source in loaded_feed).withColumn(
        "in_source", lit(True)
    )
    target_cells = with_names(observations, registry).withColumn(
        "in_source", lit(False)
    )
    group_keys = [*DAY_KEY, "name", "value"]
    # Cells on each side are nearly all distinct, so map-side aggregation would hold a task's whole
    # input in a hash table without reducing the shuffle. Repartition first so that partial and
    # final aggregation both run after it. Each needs its own hash table, so double the partitions.
    num_partitions = 2 * int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        source_cells.unionByName(target_cells)
        .withColumn("value", value_expr)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count_if("in_source").alias("source_count"),
            count_if(~col("in_source")).alias("target_count"),
        )
        .where(col("source_count") != col("target_count"))
    )


def compute_control_totals(
    feed: Feed, registry: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute monthly source and target counts and exact sums for each decimal or integer measure.

    Stored values that are not plain numbers are counted as ``unreadable``.
    """
    sources = [
        source
        for source in extract.filter_loadable_rows(feed)
        if _get_exact_numeric_measures(source)
    ]
    names = sorted(
        {name for source in sources for name in _get_exact_numeric_measures(source)}
    )
    number = when(is_number(col("value")), col("value").try_cast(NUMBER_TYPE))
    target_totals = (
        with_names(observations, registry, names)
        .select(trade_month(), "name", number.alias("number"))
        .groupBy("trade_month", "name")
        .agg(
            count(lit(1)).alias("target_rows"),
            F.sum("number").alias("target_sum"),
            count_if(col("number").isNull()).alias("unreadable"),
        )
        .withColumns({"source_cells": lit(0), "source_sum": lit(0).cast(_TOTAL_TYPE)})
    )
    metrics = ["source_cells", "source_sum", "target_rows", "target_sum", "unreadable"]
    return (
        union_by_name([target_totals, *map(_compute_source_totals, sources)])
        .groupBy("trade_month", "name")
        .agg(*[coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics])
    )


def _get_exact_numeric_measures(source: WideSource) -> list[str]:
    exact_types = (DecimalType, IntegralType)
    return [
        field.name
        for field in source.measures
        if isinstance(field.dataType, exact_types)
    ]


def _compute_source_totals(source: WideSource) -> DataFrame:
    """Aggregate typed columns by month before unpivoting, to avoid casting cells to strings."""
    totals = [
        struct(
            lit(name).alias("name"),
            count(column(name)).alias("source_cells"),
            F.sum(_widen_for_sum(source, name)).cast(_TOTAL_TYPE).alias("source_sum"),
        )
        for name in _get_exact_numeric_measures(source)
    ]
    monthly = source.rows.groupBy(trade_month()).agg(array(totals).alias("totals"))
    return monthly.select("trade_month", inline("totals")).where(
        col("source_cells") > 0
    )


def _widen_for_sum(source: WideSource, name: str) -> Column:
    """Cast integer columns to decimal, since their sum could overflow a bigint."""
    is_integer = isinstance(source.rows.schema[name].dataType, IntegralType)
    return column(name).cast("decimal(20,0)") if is_integer else column(name)


def load_backlog(feed: Feed, observations: DataFrame) -> DataFrame:
    """Summarize each member's load progress and what the next incremental load would add.

    ``late_days`` counts pending days before the last loaded date, which a load based only on a
    high-water mark would miss.
    """
    source_days = [
        source.rows.select(
            *DAY_KEY, extract.cell_count(source).alias("cells"), lit(False)
        )
        for source in extract.filter_dated_rows(feed)
    ]
    target_days = observations.select(*DAY_KEY, lit(0), lit(True))
    days = (
        union_by_name(
            df.toDF(*DAY_KEY, "cells", "loaded") for df in (target_days, *source_days)
        )
        .groupBy(*DAY_KEY)
        .agg(F.sum("cells").alias("cells"), bool_or("loaded").alias("loaded"))
    )
    date = col("trade_date")
    has_cells = col("cells") > 0
    is_pending = has_cells & ~col("loaded")
    last_loaded = F.max(when(col("loaded"), date)).over(
        Window.partitionBy("instrument_id")
    )
    summary = (
        days.withColumn("last_loaded", last_loaded)
        .groupBy("instrument_id")
        .agg(
            count_if(has_cells).alias("source_days"),
            count_if("loaded").alias("loaded_days"),
            F.max("last_loaded").alias("last_loaded"),
            count_if(is_pending).alias("pending_days"),
            F.min(when(is_pending, date)).alias("first_pending"),
            F.sum(when(is_pending, col("cells"))).alias("pending_cells"),
            count_if(is_pending & (date < col("last_loaded"))).alias("late_days"),
        )
    )
    if feed.members is None:
        return feed.keep_members(summary).fillna(0)
    return feed.members.join(summary, "instrument_id", "left").fillna(0)


def preview_delete(
    feed: Feed, dimension: DataFrame, observations: DataFrame, period: Period
) -> DataFrame:
    """Count the rows a delete or reload would remove for each member active in the period."""
    source_count_columns = [f"{name}_rows" for name in reversed(feed.names)]
    flagged_dfs = [
        source.rows.select("instrument_id", lit(True).alias(f"{source.name}_rows"))
        for source in feed.within(period)
    ]
    flagged_dfs += [
        dimension.select(
            col("id").alias("instrument_id"), lit(True).alias("dimension_rows")
        ),
        observations.select(
            "instrument_id",
            period.covers().alias("period_observations"),
            lit(True).alias("all_observations"),
        ),
    ]
    count_columns = [
        *source_count_columns,
        "dimension_rows",
        "period_observations",
        "all_observations",
    ]
    totals = (
        union_by_name(flagged_dfs)
        .groupBy("instrument_id")
        .agg(*[count_if(c).alias(c) for c in count_columns])
    )
    return feed.keep_members(totals.where(sum(map(col, source_count_columns)) > 0))


def detect_dimension_drift(catalog: Catalog, dimension: DataFrame) -> DataFrame:
    """Find equity dimension fields that differ from the master data, using null-safe equality.

    The index code is excluded because an equity can legitimately have several.
    """
    fields = [field for field in DESCRIPTION_COLUMNS if field != "b3_code"]
    stored = dimension.select("id", struct(*fields).alias("stored"))
    master = describe_equities(catalog).select("id", struct(*fields).alias("source"))
    value_pairs = [
        struct(
            lit(field).alias("field"),
            col(f"stored.{field}").alias("stored_value"),
            col(f"source.{field}").alias("source_value"),
        )
        for field in fields
    ]
    return (
        salted_join(stored, master, ["id"])
        .select("id", inline(array(value_pairs)))
        .where(~col("stored_value").eqNullSafe(col("source_value")))
        .distinct()
    )
