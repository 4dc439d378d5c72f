"""Helpers for embedding large literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import lit, parse_json


def array_literal(value: list, data_type: str) -> Column:
    """Build one literal from a flat or nested list. ``lit`` would make a JVM call per element."""
    return parse_json(lit(json.dumps(value))).cast(data_type)
