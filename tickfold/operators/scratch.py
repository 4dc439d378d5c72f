"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from tickfold.sources.files import RunFolder, create_scratch_folder
from tickfold.sources.frames import Metrics, write_parquet


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized intermediate result, with the row count and metrics from its write."""

    frame: DataFrame
    rows: int
    tallies: dict[str, Any]
    scratch: ScratchSpace

    @property
    def is_small(self) -> bool:
        """Whether this result can be broadcast, which avoids shuffling the other join side."""
        return fits_broadcast(self.frame, self.rows)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with the join hint appropriate for its row count."""
        return broadcast_if_small(self.frame, self.rows)

    def look_up(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, whose join keys may be skewed, to this result."""
        return lookup_join(df, self.frame, join_keys, how, self.rows, self.scratch.keep)


class ScratchSpace:
    """Temporary storage for the intermediate results of one operation.

    As a context manager, it deletes its folder on exit. Functions that return a lazy DataFrame over
    their intermediate results skip the ``with`` block and leave cleanup to the retention policy.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_folder(spark, purpose)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def store(
        self, df: DataFrame, metrics: Metrics | None = None
    ) -> MaterializedResult:
        """Eagerly materialize ``df`` to Parquet, truncating its lineage."""
        path = RunFolder(self._spark, self._folder.path).path
        return MaterializedResult(*write_parquet(df, path, metrics), self)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with :meth:`store` and return only the resulting DataFrame."""
        return self.store(df).frame
