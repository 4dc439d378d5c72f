"""Read a large CSV file in parallel, even when quoted fields contain line breaks.

Each task reads one *split* of the file as lines. Whether a line starts a record or continues a
quoted field depends on the parity of all preceding lines that open or close a quoted field, which
is a prefix sum. Each split computes it for both possible initial quote states; a second prefix sum
over one row per split then resolves the actual state. Only multiline records need reassembly.

As in Spark's parser, a quote in the middle of a field is a literal character, so a stray quote
does not invert the quote state for the rest of the file.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    first,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tickfold.operators.scratch import ScratchSpace

_QUOTED_REST = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:"{_QUOTED_REST}|(?!")[^,]*+)'

# Patterns for a line that ends outside quotes: one if it starts outside, one if it starts inside.
_ENDS_OUTSIDE_QUOTES = [
    rf"\A{first_field}(?:,{_FIELD})*+\z" for first_field in (_FIELD, _QUOTED_REST)
]
_QUOTE_STATES = (0, 1)

_SPLIT_KEY = ["file", "split"]


def read_records(
    spark: SparkSession, scratch: ScratchSpace, folder: str, line_sep: str
) -> DataFrame:
    """Return each non-empty raw ``record`` with its source ``file`` and an ``is_header`` flag."""
    lines_df = scratch.keep(
        _scan_lines_within_splits(spark.read.text(folder, lineSep=line_sep))
    )
    lines_df = scratch.store(_entries(lines_df)).look_up(lines_df, _SPLIT_KEY)
    record_start = coalesce(col("firsts")[col("entry")], "carried")
    lines_df = lines_df.withColumns(
        {"first": record_start, "is_header": record_start == col("header")}
    )
    is_single_line = (col("first") == col("line")) & (col("ends")[col("entry")] == 0)

    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    multiline_df = lines_df.where(~is_single_line).groupBy("file", "is_header", "first")
    multiline_df = multiline_df.agg(
        array_join(sorted_lines, line_sep).alias("record")
    ).drop("first")
    single_line_df = lines_df.where(is_single_line & (col("value") != "")).select(
        "file", "is_header", "value"
    )
    return multiline_df.union(single_line_df)


def _scan_lines_within_splits(text_df: DataFrame) -> DataFrame:
    """Add each line's final quote state (``ends``) and the first line of its record (``firsts``).

    Both are arrays indexed by the split's initial state: 1 inside a quoted field, 0 outside.
    """
    value = col("value")
    transitions = [
        when(value.contains('"'), (~value.rlike(pattern)).cast("int")).otherwise(state)
        for state, pattern in zip(_QUOTE_STATES, _ENDS_OUTSIDE_QUOTES)
    ]
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        value,
        array(transitions).alias("turns"),
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("line")
    record_starts = [
        F.max(when(col("begins")[state] == 0, col("line"))).over(split_window)
        for state in _QUOTE_STATES
    ]
    return (
        _add_quote_states(lines_df, split_window)
        .withColumn("firsts", array(record_starts))
        .drop("turns", "begins")
    )


def _entries(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's actual initial quote state (``entry``).

    Also return the first line of the last record started before the split (``carried``) and the
    file's ``header`` line.
    """
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        array([max_by(col("ends")[state], "line") for state in _QUOTE_STATES]).alias(
            "turns"
        ),
        array([F.max(col("firsts")[state]) for state in _QUOTE_STATES]).alias("lasts"),
        F.min(when(col("value") != "", col("line"))).alias("first_filled"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    entry_state = col("begins")[0]
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return _add_quote_states(splits_df, file_window).select(
        *_SPLIT_KEY,
        entry_state.alias("entry"),
        last(col("lasts")[entry_state], ignorenulls=True)
        .over(preceding_window)
        .alias("carried"),
        first("first_filled", ignorenulls=True).over(file_window).alias("header"),
    )


def _add_quote_states(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add each row's ``begins`` and ``ends`` quote states, indexed by the window's initial state.

    ``turns`` holds a row's state transitions. Most rows preserve or flip both states, so the state
    is the parity of the flip count. A row that maps both states to the same one resets the count.
    """
    flip = col("turns")[0]
    df = df.withColumn("_swaps", F.sum(flip).over(order))
    flips_before_reset = F.max(
        when(flip == col("turns")[1], col("_swaps") - flip)
    ).over(order)
    end_states = [
        (col("_swaps") - coalesce(flips_before_reset, lit(-state))) % 2
        for state in _QUOTE_STATES
    ]
    df = df.withColumn("ends", array(end_states).cast("array<int>")).drop("_swaps")
    return df.withColumn(
        "begins", coalesce(lag("ends").over(order), lit(list(_QUOTE_STATES)))
    )
