"""Impute missing closing prices from each row's open, high and low.

An up day tends to open near its low and close near its high, so the open-to-close return is
regressed on the open-to-high and open-to-low returns. Using log returns lets one model fit
equities at any price level.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    spark_partition_id,
    when,
)

from tickfold.model import DAY_KEY
from tickfold.operators.extract import filter_by_members

_FIXED_POINT_SCALE = 1e9

# Keeps the logarithm finite for a day on which the price did not move.
_MIN_PRICE_RANGE = 1e-4


def impute_closes(
    daily: DataFrame,
    members: DataFrame,
    train_before: date,
    half_weight_ratio: float = 6.0,
) -> DataFrame:
    """Train on member rows before ``train_before`` and predict the close for their other rows.

    ``role`` is ``test`` if the row has an actual close to compare with, and ``missing`` otherwise.
    Without training data, the prediction falls back to the opening price.

    All training rows are used, but large price swings are down-weighted so that mistyped prices
    do not distort the fit. The weight is one half at ``half_weight_ratio`` times the typical swing.
    """
    price_cols = ("open_price", "high_price", "low_price")
    is_valid = col("trade_date").isNotNull()
    for price_col in price_cols:
        is_valid &= col(price_col) > 0
    valid_df = daily.where(is_valid).select(
        "id",
        *DAY_KEY,
        *[col(price_col).cast("double") for price_col in (*price_cols, "close_price")],
    )
    has_close = coalesce(col("close_price") > 0, lit(False))
    is_training_row = has_close & (col("trade_date") < train_before)

    def get_distinct_member_rows(condition: Column) -> DataFrame:
        return filter_by_members(valid_df.where(condition), members).distinct()

    coefficients = _fit_weighted_least_squares(
        get_distinct_member_rows(is_training_row), half_weight_ratio
    )
    return get_distinct_member_rows(~is_training_row).select(
        "id",
        *DAY_KEY,
        when(has_close, "test").otherwise("missing").alias("role"),
        (
            col("open_price") if coefficients is None else _predict_close(coefficients)
        ).alias("predicted_close"),
    )


def _log_return_from_open(price_col: str) -> Column:
    return log(col(price_col) / col("open_price"))


def _feature_columns() -> list[Column]:
    return [
        lit(1.0),
        _log_return_from_open("high_price"),
        _log_return_from_open("low_price"),
    ]


def _fit_weighted_least_squares(
    train_df: DataFrame, half_weight_ratio: float
) -> list[float] | None:
    """Fit weighted least squares on all rows using two aggregations."""
    abs_returns = [
        F.abs(_log_return_from_open(price_col))
        for price_col in ("high_price", "low_price", "close_price")
    ]
    swing = greatest(*abs_returns) + _MIN_PRICE_RANGE
    row_count, log_swing_sum = _compute_deterministic_sums(
        train_df, [lit(1.0), log(swing)]
    )
    if not row_count:
        return None
    weight = 1 / (
        1 + F.pow(swing / (half_weight_ratio * np.exp(log_swing_sum / row_count)), 4)
    )
    features = _feature_columns()
    products = [
        weight * a * b
        for a in features
        for b in (*features, _log_return_from_open("close_price"))
    ]
    normal_equations = _compute_deterministic_sums(train_df, products).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0].tolist()


def _compute_deterministic_sums(df: DataFrame, terms: list[Column]) -> np.ndarray:
    """Sum each term using fixed-point arithmetic.

    Unlike floating-point sums, integer sums do not depend on row order, so the same input
    always produces the same model.
    """
    # Per-partition sums fit in a bigint, which is fast; only the totals need a decimal's range.
    partial_sums = array(
        [F.sum((term * _FIXED_POINT_SCALE).cast("bigint")) for term in terms]
    )
    partial_sums_df = df.groupBy(spark_partition_id()).agg(partial_sums.alias("sums"))
    totals = [F.sum(col("sums")[n].cast("decimal(28,0)")) for n in range(len(terms))]
    return (
        np.array([total or 0 for total in partial_sums_df.agg(*totals).first()], float)
        / _FIXED_POINT_SCALE
    )


def _predict_close(coefficients: list[float]) -> Column:
    """Return the predicted close, clamped to the day's price range."""
    log_return = sum(
        coef * feature
        for coef, feature in zip(coefficients, _feature_columns(), strict=True)
    )
    lower_bound = least("low_price", "high_price")
    upper_bound = greatest("low_price", "high_price")
    return least(
        greatest(col("open_price") * exp(log_return), lower_bound), upper_bound
    )
