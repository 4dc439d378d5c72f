"""Cluster utilities for operators: shipping code to executors and staging intermediate results."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from tickfold.operators.scratch import ScratchSpace, MaterializedResult
from tickfold.sources.files import FileSystem, RunFolder, shared_folder
from tickfold.sources.frames import Metrics

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = RunFolder(spark, shared_folder(spark), "tickfold-code-")
        fs = FileSystem(spark, folder.path)
        path = f"{folder.path}/{folder.name}.zip"
        fs.publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
    _shipped_to.add(spark.sparkContext)


class StagingArea(ScratchSpace):
    """Scratch space that also deletes a step's shuffle files once its result is materialized.

    Peak disk usage then depends on a job's largest step rather than the sum of all its steps.
    """

    def store(
        self, df: DataFrame, metrics: Metrics | None = None
    ) -> MaterializedResult:
        """Eagerly materialize ``df`` and truncate its lineage."""
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().store(df, metrics)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def null_safe_join_key(label: Column | str) -> Column:
    """Convert a label to a join key where nulls match each other and no other value."""
    label = col(label) if isinstance(label, str) else label
    return coalesce(concat(lit("="), label.cast("string")), lit(""))
