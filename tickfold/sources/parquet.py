"""Read Parquet source tables whose columns and types may differ between files."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickfold.sources.files import FileSystem
from tickfold.sources.frames import union_by_name


class ParquetFolder:
    """A folder that stores each table as ``<name>.parquet``, either one file or a folder of files.

    Newly added columns are missing from older files, and Spark would infer the schema from one
    arbitrary file. Schemas are therefore merged across all files, except for tables listed in
    ``fixed``. Each table's file listing is cached, so all steps of a job see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, fixed: Collection[str] = ()):
        self._fixed = fixed
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, list[DataFrame]] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return FileSystem(self._spark, self._folder).exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read the named table, promoting each widened column to its widest type."""
        return union_by_name(self.generations(name))

    def generations(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per schema generation; see :func:`read_schema_generations`."""
        if name not in self._opened:
            if name in self._fixed:
                self._opened[name] = [self._spark.read.parquet(self.path(name))]
            else:
                self._opened[name] = read_schema_generations(
                    self._spark, [self.path(name)]
                )
        return self._opened[name]

    def files(self, name: str, paths: Sequence[str]) -> list[DataFrame]:
        """Like :meth:`generations`, but open only the given files of the table."""
        return read_schema_generations(
            self._spark, paths, **get_base_path_option(self._spark, self.path(name))
        )


def get_base_path_option(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Return the ``basePath`` option that keeps partition columns when reading individual files."""
    fs = FileSystem(spark, table_path)
    return (
        {"basePath": table_path}
        if fs.exists(table_path) and fs.is_folder(table_path)
        else {}
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each data file's ``path`` (a URI), ``bytes`` and ``modified_at`` without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        .toDF("path", "bytes", "modified_at")
    )


def read_schema_generations(
    spark: SparkSession, paths: Sequence[str], **options
) -> list[DataFrame]:
    """Return one DataFrame per group of files with compatible schemas, oldest first.

    There is normally one group. Otherwise the files are sorted by modification time and bisected
    until their schemas merge, which takes a few passes over the footers for each type change.
    """

    def try_read_merged(files: Sequence[str], **extra_options) -> DataFrame | None:
        try:
            return spark.read.options(**options | extra_options).parquet(
                *files, mergeSchema=True
            )
        except Exception as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return None

    if (merged_df := try_read_merged(paths)) is not None:
        return [merged_df]

    base_path_option = get_base_path_option(spark, paths[0]) if len(paths) == 1 else {}
    files_df = spark.read.options(**options).format("binaryFile").load(list(paths))
    paths_by_mtime = [
        path
        for _, path in sorted(files_df.select("modificationTime", "path").collect())
    ]
    pending, files_by_schema = [paths_by_mtime], {}
    while pending:
        files = pending.pop()
        if (df := try_read_merged(files, **base_path_option)) is not None:
            files_by_schema.setdefault(df.schema.simpleString(), []).extend(files)
        else:
            pending += [files[len(files) // 2 :], files[: len(files) // 2]]
    return [
        try_read_merged(files, **base_path_option) for files in files_by_schema.values()
    ]
