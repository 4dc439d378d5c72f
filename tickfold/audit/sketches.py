"""Approximate statistics over the long table, using a single scan and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tickfold.functions.dates import trade_month
from tickfold.functions.parsing import NUMERIC_TYPES, is_number
from tickfold.model import DAY_KEY
from tickfold.operators.registry import attribute_names, join_attributes

_SKETCH_GROUPS = 512


def estimate_attribute_cardinality(
    observations: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count rows and estimate distinct values and instruments per attribute, monthly and overall.

    The overall row has a null month and is computed by merging the monthly HyperLogLog sketches.
    With 14 bits, the standard error is under 1%. Values are hashed first because a string sketch
    would ignore empty strings.
    """
    monthly = observations.groupBy("attribute_id", trade_month()).agg(
        count(lit(1)).alias("row_count"),
        hll_sketch_agg(xxhash64("value"), sketch_bits).alias("values"),
        hll_sketch_agg("instrument_id", sketch_bits).alias("instruments"),
    )
    return (
        monthly.withColumn("trade_month", explode(array("trade_month", lit(None))))
        .groupBy("attribute_id", "trade_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("values")).alias("distinct_values"),
            hll_sketch_estimate(hll_union_agg("instruments")).alias(
                "distinct_instruments"
            ),
        )
    )


def estimate_value_quantiles(
    observations: DataFrame,
    registry: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly percentiles of each numeric attribute to detect scale or unit changes."""
    numeric_attributes = registry.where(col("type_name").isin(*NUMERIC_TYPES))
    numeric_observations = join_attributes(
        observations, attribute_names(numeric_attributes)
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("value").cast("double"), fractions, int(1 / rank_error)
    )
    return (
        numeric_observations.where(is_number(col("value")))
        .groupBy("attribute_id", trade_month())
        .agg(
            count(lit(1)).alias("numbers"),
            *[
                quantiles[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every instrument with over ``min_share`` of all rows, and none with under half that.

    A frequent-items sketch tracking ``n`` items has a count error below ``3 / n`` of the rows. The
    sketch is sized to keep this error well within the margin on either side of the cutoff, which is
    75% of ``min_share``. Sketches are merged in two stages so that no task receives all of them.
    """
    top_k = int(2 / min_share)
    sketch = expr(f"approx_top_k_accumulate(instrument_id, {20 * top_k})")
    top_items = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})")
    return (
        observations.groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(sketch.alias("sketch"), count(lit(1)).alias("rows"))
        .groupBy(lit(True))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("instrument_id", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def sample_days(
    observations: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return all rows for a random ``fraction`` of (instrument, date) keys.

    Sampling uses a hash of the key, so it is independent of row order and of other keys.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be between 0 and 1, not {fraction}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *DAY_KEY), 11)
    return observations.where(key_hash < int(fraction * 2**53))
