"""Merge the sources of a feed into one current row per instrument and trade date."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, get, size, when

from tickfold.functions.text import column
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators.grouping import get_current_rows
from tickfold.operators.reshape import measure_texts


def source_label(source_names: Sequence[str]) -> Column:
    """Return the name of the source whose ``<name>_id`` is non-null, or ``both`` if several are."""
    matched_sources = array_compact(
        array([when(column(f"{n}_id").isNotNull(), n) for n in source_names])
    )
    return when(size(matched_sources) > 1, "both").otherwise(get(matched_sources, 0))


def consolidate(feed: Feed) -> DataFrame:
    """Return one row per member and date, with all source attributes and a ``sources`` label.

    Only each source's current row is used; nulls are never filled from older rows.
    """
    joined_df, value_cols = _join_sources(
        feed, lambda source: {f.name: column(f.name) for f in source.attributes}
    )
    return joined_df.select(
        *DAY_KEY, source_label(feed.names).alias("sources"), *value_cols
    )


def current_values(feed: Feed, extra_df: DataFrame) -> Feed:
    """Return a feed with the current string value of each measure per member and date.

    ``extra_df`` must have at most one row per day key. Its non-key columns are passed through but
    are not treated as measures.
    """
    joined_df, value_cols = _join_sources(feed, measure_texts, extra_df)
    extra_cols = extra_df.drop(*DAY_KEY).columns
    return Feed(
        [
            WideSource(
                "current", joined_df.select(*DAY_KEY, *value_cols), ignore=extra_cols
            )
        ]
    )


def _join_sources(
    feed: Feed,
    get_columns: Callable[[WideSource], Mapping[str, Column]],
    extra_df: DataFrame | None = None,
) -> tuple[DataFrame, list[Column]]:
    """Join the sources' current rows and coalesce each column, preferring later sources.

    Each input is already partitioned by day key, so the join adds no shuffle. The full outer join
    loses that partitioning, so ``extra_df`` is joined to each input rather than to the result.
    """
    source_dfs, candidates = [], defaultdict(list)
    for source in reversed(feed.sources):
        source_cols = [col("id").alias(f"{source.name}_id")]
        for name, value in get_columns(source).items():
            source_cols.append(value.alias(f"{source.name}/{name}"))
            candidates[name].append(column(f"{source.name}/{name}"))
        source_df = get_current_rows(source.rows).select(*DAY_KEY, *source_cols)
        if extra_df is not None:
            extra_aliases = {
                name: f"{source.name}/{name}"
                for name in extra_df.drop(*DAY_KEY).columns
            }
            source_df = source_df.join(
                extra_df.withColumnsRenamed(extra_aliases), DAY_KEY, "left"
            )
            for name, alias in extra_aliases.items():
                candidates[name].append(column(alias))
        source_dfs.append(source_df)
    joined_df = feed.keep_members(
        reduce(lambda a, b: a.join(b, DAY_KEY, "full"), source_dfs)
    )
    return joined_df, [coalesce(*cols).alias(name) for name, cols in candidates.items()]
