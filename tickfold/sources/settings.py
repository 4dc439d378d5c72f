"""Temporary session configuration for settings that have no per-operation option in Spark."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_setting_ref_counts: Counter[tuple[str, str]] = Counter()


@contextmanager
def unless_set(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a config value until the last block using it exits, unless the user already set it."""
    session_key = spark._jsparkSession.sessionUUID(), key
    with _lock:
        if (
            is_managed := _setting_ref_counts[session_key] > 0
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _setting_ref_counts[session_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _setting_ref_counts[session_key] -= 1
                if not _setting_ref_counts[session_key]:
                    del _setting_ref_counts[session_key]
                    spark.conf.unset(key)
