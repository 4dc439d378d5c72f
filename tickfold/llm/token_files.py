"""Token ids stored as Parquet list columns, laid out for column pruning and predicate pushdown.

A dataset is a directory with two tables. ``tokens`` has one file per *shard* (a ``doc_id`` range)
and one row per document. ``shards`` records each shard's offset in the global token stream. It is
written last, so a dataset without it is incomplete.

Token ids are dictionary encoded, and the ascending metadata columns are delta encoded. Row group
and page sizes are set explicitly, and the page index holds each page's ``doc_id`` and
``shard_start`` ranges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tickfold.llm.arrays import split_by_bytes
from tickfold.llm.staging import ship_package
from tickfold.llm.tokenizer import BATCH_BYTES, encoder
from tickfold.sources.frames import create_local_dataframe

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_token bigint, shard_tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    page_rows: int = 128,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new directory in ``doc_id`` order.

    Texts are sorted before encoding because they are smaller than their token ids.

    A null or empty text encodes to just ``end_id``, and each text is one list regardless of length.
    Duplicate rows are preserved. Null ``doc_id`` values sort first, and ties are broken by a hash
    of the text. Other columns are ignored. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    texts = texts.withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        "parquet.enable.dictionary#ids.list.element": True,
        "parquet.dictionary.page.size": 4 << 20,
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
    }
    encode = partial(_encode_shard, tokenizer=tokenizer, end_id=end_id)
    sorted_texts.mapInArrow(encode, _TOKENS_SCHEMA).write.options(**options).parquet(
        f"{path}/tokens"
    )

    shards, token_offset = [], 0
    for shard, n_tokens in sorted(
        _tokens(spark, path).groupBy("shard").sum("n_tokens").collect()
    ):
        shards.append((shard, token_offset, n_tokens))
        token_offset += n_tokens
    create_local_dataframe(spark, shards, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, starting_in: tuple[int, int] | None = None
) -> DataFrame:
    """Read a dataset as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``starting_in`` selects documents whose ``start`` is in that half-open range, such as the range
    assigned to one trainer. This filter, or one on ``doc_id``, reads only the matching pages, and a
    query that does not use ``ids`` reads no token data.
    """
    tokens = _tokens(spark, path)
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    start = col("first_token") + col("shard_start")
    if starting_in:
        low, high = starting_in
        first_token = col("first_token")
        overlaps_range = (first_token < high) & (
            first_token + col("shard_tokens") > low
        )
        shard_key = struct("shard", "first_token")
        first, last = (
            shards.where(overlaps_range).agg(F.min(shard_key), F.max(shard_key)).first()
        )
        shard = col("shard")
        shard_start = col("shard_start")
        if first is None:
            tokens = tokens.limit(0)
        else:
            tokens = tokens.where(
                shard.between(first.shard, last.shard)
                & ((shard > first.shard) | (shard_start >= low - first.first_token))
                & ((shard < last.shard) | (shard_start < high - last.first_token))
            )
    # ``shards`` is safe to broadcast: it has one row per file, and Spark lists those files anyway.
    joined = tokens.join(broadcast(shards), "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], BATCH_BYTES):
            ids, offsets = encoder(tokenizer).ids(batch["text"][chunk], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "shard": np.full(len(offsets) - 1, shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
                }
            )
            tokens_written += len(ids)
