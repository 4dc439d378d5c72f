"""Transformations of the long table into wide, typed, document and paginated formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    size,
    sort_array,
    struct,
    when,
)

from tickfold.functions import parsing
from tickfold.model import DAY_KEY
from tickfold.operators.ranking import with_group_rank
from tickfold.operators.registry import (
    attribute_names,
    attribute_slots,
    attribute_types,
    join_attributes,
    with_names,
)
from tickfold.operators.scratch import ScratchSpace


def pivot_to_wide(
    observations: DataFrame, registry: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per stored instrument-day, with a string column per requested attribute.

    If an attribute has multiple distinct values, the maximum is used. ``conflicts`` counts the
    attributes affected.
    """
    names = list(dict.fromkeys(names))
    value_exprs = [
        when(col("slot") == slot, col("value")) for slot in range(len(names))
    ]
    conflict_flags = array(
        [F.min(value) != F.max(value) for value in value_exprs]
    ).cast("array<boolean>")
    return (
        join_attributes(observations, attribute_slots(registry, names), "left")
        .groupBy(*DAY_KEY)
        .agg(
            *[
                F.max(value).alias(name)
                for name, value in zip(names, value_exprs, strict=True)
            ],
            size(F.filter(conflict_flags, lambda has_conflict: has_conflict)).alias(
                "conflicts"
            ),
        )
    )


def cast_to_registered_types(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse each observation's value as its registered type, accepting legacy formats.

    ``state`` is ``ok``, ``unreadable`` or ``unregistered``. Malformed values never raise an error.
    """
    type_name = col("type_name")
    value = col("value")
    parsed_columns = {
        "number_value": when(
            type_name.isin(*parsing.NUMERIC_TYPES), parsing.parse_number(value)
        ),
        "date_value": when(type_name == "DATE", parsing.parse_date(value)),
        "flag_value": when(type_name == "BOOLEAN", parsing.parse_boolean(value)),
    }
    is_valid = type_name.isin(*parsing.TEXT_TYPES)
    for column_name in parsed_columns:
        is_valid |= col(column_name).isNotNull()
    state = (
        when(type_name.isNull(), "unregistered")
        .when(is_valid, "ok")
        .otherwise("unreadable")
    )
    return (
        join_attributes(observations, attribute_types(registry), "left")
        .withColumns(parsed_columns)
        .select(*observations.columns, *parsed_columns, state.alias("state"))
    )


def documents(
    observations: DataFrame, registry: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build one row per instrument-day with sorted, distinct name-value pairs and equity labels.

    The dimension is first aggregated to one row per equity to avoid join fan-out.
    """
    labels_df = dimension.groupBy(col("id").alias("instrument_id")).agg(
        F.min("ticker").alias("ticker"),
        sort_array(collect_set("b3_code")).alias("b3_codes"),
    )
    sorted_values = sort_array(collect_set(struct("name", "value")))
    daily_df = (
        with_names(observations, registry)
        .groupBy(*DAY_KEY)
        .agg(sorted_values.alias("observations"))
    )
    return daily_df.join(labels_df, "instrument_id", "left").select(
        *DAY_KEY,
        "ticker",
        coalesce("b3_codes", array()).alias("b3_codes"),
        "observations",
    )


def paginate_history(
    scratch: ScratchSpace, observations: DataFrame, registry: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each instrument's observations, ordered by date, attribute and value.

    Each row holds one numbered page of at most ``page_size`` entries. To handle skew, the sort for
    an instrument with many observations is distributed across tasks.
    """
    if page_size < 1:
        raise ValueError(f"A page needs room for at least one entry, not {page_size}")
    sort_columns = ("trade_date", "attribute_id", "value")
    ranked_df = with_group_rank(scratch, observations, "instrument_id", *sort_columns)
    entry = struct("trade_date", "attribute_id", "name", "value")
    return (
        join_attributes(ranked_df, attribute_names(registry), "left")
        .groupBy(
            "instrument_id",
            expr(f"rank DIV {page_size:d} + 1").alias("page"),
            expr(f"(group_rows - 1) DIV {page_size:d} + 1").alias("page_count"),
        )
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
