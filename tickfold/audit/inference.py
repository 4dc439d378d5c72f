"""Infer data types from stored strings, in more detail than the registry's type names provide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    ltrim,
    rtrim,
    substring_index,
    when,
)

from tickfold.functions.parsing import (
    WIDE_NUMBER_TYPE,
    parse_date,
    parse_boolean,
    parse_number,
)
from tickfold.operators.registry import attribute_types


def inferred_types(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits at least 90% of each attribute's rows, in a single pass.

    Legacy formats count as their parsed values. ``misfits`` counts rows of a different type.
    Numeric types include the maximum digits needed before (``whole_digits``) and after (``scale``)
    the decimal point. Attributes for which no type meets the threshold fall back to VARCHAR.
    """
    value, number = col("value"), col("number")
    digits = F.abs(number).try_cast("string")
    integer_part = ltrim(substring_index(digits, ".", 1), lit("0"))
    fractional_part = rtrim(substring_index(digits, ".", -1), lit("0"))
    profiles = (
        observations.withColumn("number", parse_number(value, WIDE_NUMBER_TYPE))
        .groupBy("attribute_id")
        .agg(
            count(lit(1)).alias("row_count"),
            count(number).alias("numbers"),
            count(when(number.isNull(), parse_date(value))).alias("dates"),
            count(when(number.isNull(), parse_boolean(value))).alias("flags"),
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
            F.max(length(integer_part)).alias("whole_digits"),
            F.max(length(fractional_part)).alias("scale"),
        )
    )

    def meets_threshold(match_count: Column) -> Column:
        return 10 * match_count >= 9 * col("row_count")

    def fits_signed_int(bits: int) -> Column:
        in_range = (col("lowest") >= -(2 ** (bits - 1))) & (
            col("highest") <= 2 ** (bits - 1) - 1
        )
        return in_range & (col("scale") == 0)

    is_numeric = meets_threshold(col("numbers"))
    max_matches = greatest("numbers", "dates", "flags")
    numeric_type = (
        when(fits_signed_int(32), "INT")
        .when(fits_signed_int(64), "BIGINT")
        .otherwise("DECIMAL")
    )
    inferred = when(is_numeric, numeric_type).when(
        meets_threshold(col("dates")), "DATE"
    )
    inferred = inferred.when(meets_threshold(col("flags")), "BOOLEAN").otherwise(
        "VARCHAR"
    )
    return profiles.join(attribute_types(registry), "attribute_id", "left").select(
        "attribute_id",
        col("type_name").alias("registered_type"),
        inferred.alias("inferred_type"),
        *[
            when(is_numeric, col(name)).alias(name)
            for name in ("whole_digits", "scale")
        ],
        "row_count",
        when(meets_threshold(max_matches), col("row_count") - max_matches)
        .otherwise(0)
        .alias("misfits"),
    )
