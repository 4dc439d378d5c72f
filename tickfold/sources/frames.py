"""Helpers for creating and unioning DataFrames and collecting write metrics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Metrics = Mapping[str, Column]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, so the planner knows its size.

    Using Arrow also avoids starting Python workers just to read the rows back.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def observe_metrics(
    df: DataFrame, metrics: Metrics | None = None
) -> tuple[DataFrame, Observation]:
    """Observe the row count (as ``rows``) and the given metrics during the next write of ``df``.

    Call this on the DataFrame being written. The metrics then come from the final stage, where
    Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    all_metrics = {"rows": count(lit(1)), **(metrics or {})}
    metric_columns = [metric.alias(name) for name, metric in all_metrics.items()]
    return df.observe(observation, *metric_columns), observation


def write_parquet(
    df: DataFrame, path: str, metrics: Metrics | None = None
) -> tuple[DataFrame, int, dict[str, Any]]:
    """Write to a new folder and return a DataFrame over the output, its row count and metrics."""
    observed_df, observation = observe_metrics(df, metrics)
    observed_df.write.parquet(path)
    metric_values = dict(observation.get)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path),
        metric_values.pop("rows"),
        metric_values,
    )
