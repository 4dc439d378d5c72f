"""Landing directories read as streaming Parquet sources."""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickfold.sources.files import FileSystem, RunFolder
from tickfold.sources.frames import union_by_name
from tickfold.sources.parquet import get_base_path_option, read_schema_generations
from tickfold.sources.warehouse import Warehouse

_ORIGINS_FILE = "_origins.json"


@dataclass(frozen=True)
class Inbox:
    """A directory read as a stream, with up to ``files_per_batch`` new files per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    @classmethod
    def replaying(cls, path: str, num_batches: int, warehouse: Warehouse) -> Inbox:
        """Return an inbox under the warehouse that replays a stored table for a backfill.

        Each call copies the files added to the table since the previous call, split into roughly
        ``num_batches`` batches. The copy is moved into the inbox atomically with a manifest of its
        source files, so an interruption at any point neither loses nor duplicates a file.
        """
        spark = warehouse.spark
        fs = FileSystem(warehouse.spark, warehouse.root)
        replay_dir = f"{warehouse.root}/replays/{path.rstrip('/').rpartition('/')[2]}"
        copied_files = {
            source_file
            for name in fs.names_in(f"{replay_dir}/inbox")
            for source_file in json.loads(
                fs.read_text(f"{replay_dir}/inbox/{name}/{_ORIGINS_FILE}")
            )
        }
        new_files = sorted(set(spark.read.parquet(path).inputFiles()) - copied_files)
        if new_files:
            staging_dir = RunFolder(spark, f"{replay_dir}/drafts")
            for df in read_schema_generations(
                spark, [*map(unquote, new_files)], **get_base_path_option(spark, path)
            ):
                writer = df.write.option(
                    "maxRecordsPerFile", ceil(df.count() / num_batches)
                )
                writer.mode("append").parquet(staging_dir.path)
            fs.publish_text(
                f"{staging_dir.path}/{_ORIGINS_FILE}", json.dumps(new_files)
            )
            staging_dir.move_into(f"{replay_dir}/inbox")
        num_files = len(spark.read.parquet(f"{replay_dir}/inbox/*").inputFiles())
        return cls(f"{replay_dir}/inbox/*", ceil(num_files / num_batches))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the inbox as a stream, merging all current file schemas to their widest types."""
        schema = union_by_name(read_schema_generations(spark, [self.folder])).schema
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)
