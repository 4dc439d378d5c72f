"""Measure how a cleaning pipeline's filters overlap and how their order affects each one's counts.

The texts are scanned once. Each document is reduced to a bitmask of the filters it fails, and each
group (``part``) is aggregated to one *cell* of counts per mask. A recursive CTE then builds every
permutation of the filters, one filter at a time. Each level joins the cells and computes its step's
metrics from the filters applied so far. Its cost depends on the filters, not on the corpus size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    sha2,
    size,
    struct,
    unhex,
)

from tickfold.llm.staging import StagingArea
from tickfold.operators.joins import salted_join

# Eight filters already produce 40,320 permutations.
_MAX_FILTERS = 8

# Each metric maps to the count field to sum and a predicate on the cells. ``bit`` is the current
# step's filter, and ``applied`` is the bitmask of the filters from earlier steps.
_IS_REMOVED = "cell.mask & (applied | bit) = bit"
_METRICS = {
    "kept": ("docs", "cell.mask & (applied | bit) = 0"),
    "removed": ("docs", _IS_REMOVED),
    "redundant": ("docs", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
    "unique_fails": ("docs", "cell.mask = bit"),
    "good_lost": ("good", _IS_REMOVED),
    "toxic_lost": ("toxic", _IS_REMOVED),
}
_METRIC_SUM_EXPRS = [
    f"aggregate(cells, 0L, (total, cell) -> total + if({predicate}, cell.{count_field}, 0))"
    for count_field, predicate in _METRICS.values()
]

# Recursion ends once every filter is applied. LIMIT ALL disables Spark's recursion row limit.
_PREFIXES_SQL = f"""
WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(_METRICS)}) AS (
    SELECT part, '', 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit, {", ".join(_METRIC_SUM_EXPRS)}
    FROM prefixes JOIN {{parts}} USING (part) LATERAL VIEW inline(filters) AS letter, bit
    WHERE applied & bit = 0)
SELECT * FROM prefixes LIMIT ALL
"""


def get_common_filters() -> dict[str, Column]:
    """Return the default failure conditions, keyed by filter letter.

    A text fails if it is too short (A), is too repetitive (B), has too much uppercase (C) or
    contains markup characters (D). Words are split on ASCII whitespace and are case-sensitive.
    """
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    word_count, distinct_word_count, uppercase_count, char_count = (
        count.cast("bigint")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count("text", lit("[A-Z]")),
            length("text"),
        )
    )
    return {
        "A": word_count < 100,
        "B": 100 * distinct_word_count < 80 * word_count,
        "C": 100 * uppercase_count > 10 * char_count,
        "D": col("text").rlike("[#$%&*|]"),
    }


def audit_filters(
    docs_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Column] | None = None,
    dedup_letter: str | None = "E",
    group_col: Column | str = "lang",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` maps each filter's letter to its failure condition and defaults to
    :func:`get_common_filters`. ``dedup_letter`` names an additional deduplication filter, which
    fails a document if one with a smaller ``doc_id`` has the same text, even if that one is in
    another group or is filtered out. ``group_col`` supplies the ``part`` column.

    The counts are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this filter but
    were already removed) and ``unique_fails`` (fail only this filter). ``good_lost`` and
    ``toxic_lost`` count removed documents with a ``quality`` or ``toxic`` label of 1, respectively.
    ``shapley`` is the filter's total removals across all permutations: its Shapley value times the
    number of permutations.

    A null text or group is treated as empty, and a null condition as a pass. Texts are never
    truncated. Every row is a document, so duplicate rows count twice but do not flag each other; a
    row with a null id is never a duplicate. Duplicate labels count once, and other columns are
    ignored. Empty input returns no rows.
    """
    filters = get_common_filters() if filters is None else filters
    letters = [*filters, *([dedup_letter] if dedup_letter else [])]
    if not 0 < len(letters) <= _MAX_FILTERS or sorted(letters) != sorted(
        set("".join(letters))
    ):
        raise ValueError(
            f"Need 1 to {_MAX_FILTERS} filters, each with a letter of its own"
        )
    spark = docs_df.sparkSession
    result_staging = StagingArea(spark, "filter-audit")
    with StagingArea(spark, "masks") as staging:
        masks_df = staging.store(
            _compute_failure_masks(docs_df, list(filters.values()), group_col)
        ).frame
        if dedup_letter:
            masks_df = _flag_duplicates(staging, masks_df, 1 << len(filters))
        groups_df = result_staging.store(
            _aggregate_mask_counts(masks_df, labels_df)
        ).frame
    filter_bits = [struct(lit(letter), lit(1 << n)) for n, letter in enumerate(letters)]
    prefixes_df = spark.sql(
        _PREFIXES_SQL, parts=groups_df.withColumn("filters", array(filter_bits))
    )
    return _aggregate_filter_orders(
        result_staging.store(prefixes_df).frame, len(letters)
    )


def _compute_failure_masks(
    docs_df: DataFrame, conditions: Sequence[Column], group_col: Column | str
) -> DataFrame:
    bits = [
        condition.eqNullSafe(True).cast("int") * (1 << n)
        for n, condition in enumerate(conditions)
    ]
    group_col = col(group_col) if isinstance(group_col, str) else group_col
    return docs_df.withColumn("text", coalesce("text", lit(""))).select(
        "doc_id",
        coalesce(group_col.cast("string"), lit("")).alias("part"),
        unhex(sha2("text", 256)).alias("digest"),
        sum(bits, lit(0)).alias("mask"),
    )


def _flag_duplicates(staging: StagingArea, masks_df: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` for documents whose text also appears under a smaller ``doc_id``.

    Map-side aggregation and a salted join handle skew from heavily duplicated texts.
    """
    id_bounds = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    duplicates_df = staging.store(
        masks_df.groupBy("digest").agg(*id_bounds).where("first < last")
    ).frame
    joined_df = salted_join(
        masks_df, duplicates_df, ["digest"], "left", never_broadcast=True
    )
    return joined_df.withColumn("mask", expr(f"mask | if(doc_id > first, {bit}, 0)"))


def _aggregate_mask_counts(masks_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one row per ``part``, with the counts for each distinct mask in ``cells``."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled_df = salted_join(
        masks_df.drop("digest"), doc_labels_df, ["doc_id"], "left", never_broadcast=True
    )
    counts_df = labelled_df.groupBy("part", "mask").agg(
        F.count("*").alias("docs"),
        *[count_if(name).alias(name) for name in ("good", "toxic")],
    )
    cell = struct("mask", "docs", "good", "toxic")
    return counts_df.groupBy("part").agg(collect_list(cell).alias("cells"))


def _aggregate_filter_orders(prefixes_df: DataFrame, num_filters: int) -> DataFrame:
    """Join each full permutation to the metrics of its prefixes, and sum removals per filter."""
    permutations_df = prefixes_df.where(length("prefix") == num_filters).selectExpr(
        "part", "prefix AS filter_order", f"explode(sequence(1, {num_filters})) AS step"
    )
    steps_df = permutations_df.withColumn("prefix", left("filter_order", "step"))
    shapley = F.sum("removed").over(Window.partitionBy("part", right("prefix", lit(1))))
    return steps_df.join(prefixes_df, ["part", "prefix"]).select(
        "part", "filter_order", "step", *_METRICS, shapley.alias("shapley")
    )
