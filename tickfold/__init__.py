"""Unpivot wide, evolving market-data tables into one long attribute-value table with Spark."""

from tickfold.model import Feed, Period, WideSource
from tickfold.sources.warehouse import Warehouse

__all__ = ["Feed", "Period", "Warehouse", "WideSource"]
