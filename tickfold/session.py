"""SparkSession builder and default Spark configuration for tickfold jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Timestamps are cast to strings in the session time zone, so it must never change.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One sketch per attribute and month exceeds the default threshold of 128 groups, at which
    # Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A job generates more classes than the default codegen cache size of 100, and streaming
    # queries reuse the same classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Late rows are never dropped, so streaming state grows without bound and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing default to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("tickfold").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
