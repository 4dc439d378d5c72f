"""Store documents once in compressed blocks, so later stages avoid shuffling their text.

A multi-pass operator with corpus-wide work between passes sends its intermediate results to the
blocks as messages. The blocks are a bucketed table, so only the messages are shuffled. Each row
also gets a unique ID, ``row``, that is independent of ``doc_id`` and stable across task retries.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickfold.llm.arrays import ROW_BYTES, split_by_bytes, pack_values
from tickfold.llm.memory import returning_memory
from tickfold.llm.staging import ship_package
from tickfold.sources.files import create_scratch_folder

# A row ID encodes the partition ID, the block index within it and the row index within the block.
_ROW_INDEX_BITS = 21
_BLOCK_BITS = 18
_MAX_BLOCK_BYTES = ROW_BYTES << (_ROW_INDEX_BITS - 1)
_MAX_BUCKETS = 100_000
_MAX_ID = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """A decompressed block of documents within a task."""

    number: int
    table: pa.Table

    @property
    def texts(self) -> pa.ChunkedArray:
        """The ``text`` column."""
        return self.table["text"]

    @property
    def seniority(self) -> np.ndarray:
        """The document IDs as a sort key, with nulls last."""
        return self.table["doc_id"].fill_null(_MAX_ID).to_numpy()

    @property
    def rows(self) -> np.ndarray:
        """The documents' global row IDs."""
        return (self.number << _ROW_INDEX_BITS) + np.arange(len(self.table))

    def places(self, row_ids: pa.ChunkedArray) -> np.ndarray:
        """Convert global row IDs to indices within this block."""
        return row_ids.to_numpy() - (self.number << _ROW_INDEX_BITS)

    def own_columns(self) -> list[pa.ChunkedArray]:
        """Return all document columns in their original order."""
        names = self.table.schema.metadata[b"own"].decode().split()
        return [self.table[name] for name in names]


class Blocks:
    """All rows of ``docs``, written to shared storage in blocks of about ``block_bytes``.

    ``reading`` lists the columns that tasks access by name, besides ``doc_id`` and ``text``.
    ``derive`` is an optional (transform, output schema) pair applied before writing; its output
    needs the same two columns. The files are not deleted, because results are evaluated lazily.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int,
        reading: Iterable[str] = (),
        derive: tuple[Callable[[Batches], Batches], StructType] | None = None,
    ):
        if not 0 < block_bytes <= _MAX_BLOCK_BYTES:
            raise ValueError(f"block_bytes must lie between 1 and {_MAX_BLOCK_BYTES}")
        ship_package(docs.sparkSession)
        transform, self._schema = derive or (iter, docs.schema)
        df, doc_columns = (
            (docs, self._schema.names)
            if derive
            else _normalize_columns(docs, {"text", *reading})
        )
        compressed = df.mapInArrow(
            lambda batches: _pack_blocks(transform(batches), doc_columns, block_bytes),
            "block bigint, bytes bigint, content binary",
        )
        self._frame = _write_bucketed(compressed)

    def total_bytes(self) -> int:
        """Return the total uncompressed size of all blocks."""
        return self._frame.agg(F.sum("bytes")).first()[0] or 0

    def map(self, func: Callable[[Block], list], schema: str) -> DataFrame:
        """Apply ``func`` to every block. It must return a list of output columns."""
        as_table = make_table_factory(schema)

        def run(batches: Batches) -> Batches:
            for batch in batches:
                for index in range(len(batch)):
                    with returning_memory():
                        yield from as_table(
                            func(_unpack_block(batch, index))
                        ).to_batches()

        return self._frame.mapInArrow(run, schema)

    def visit(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], list],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its messages (keyed by ``block`` or ``row``) and run ``func``."""
        as_table = make_table_factory(schema)
        if "block" not in messages.columns:
            messages = messages.withColumn("block", shiftright("row", _ROW_INDEX_BITS))

        def run(compressed: pa.Table, block_messages: pa.Table) -> pa.Table:
            with returning_memory():
                return as_table(func(_unpack_block(compressed, 0), block_messages))

        cogrouped = self._frame.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(run, schema)

    def rewrite(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], list],
        added: StructType,
    ) -> DataFrame:
        """Transform documents with ``func``, which returns new texts and the ``added`` columns."""

        def rewrite_block(block: Block, block_messages: pa.Table) -> list:
            texts, *results = func(block, block_messages)
            table = block.table.set_column(
                block.table.column_names.index("text"), "text", texts
            )
            return [*Block(block.number, table).own_columns(), *results]

        fields = [*self._schema, *added]
        schema = StructType(
            [StructField(f"_{n}", f.dataType) for n, f in enumerate(fields)]
        )
        replaced = {
            n
            for n, name in enumerate(self._schema.names)
            if name.lower() in added.names
        }
        return self.visit(messages, rewrite_block, schema).select(
            *[
                col(f"_{n}").alias(f.name)
                for n, f in enumerate(fields)
                if n not in replaced
            ]
        )

    def annotated(self, annotations: DataFrame) -> DataFrame:
        """Add the columns of ``annotations``, which must have exactly one record per ``row``."""
        added = annotations.drop("row").schema

        def annotate_block(block: Block, block_annotations: pa.Table) -> list:
            return [
                block.texts,
                *block_annotations.sort_by("row").select(added.names).columns,
            ]

        return self.rewrite(annotations, annotate_block, added)


def make_table_factory(schema: str | StructType) -> Callable[[list], pa.Table]:
    """Return a function that builds an Arrow table with this schema, empty if given no columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: (
        pa.table(columns, schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )


def _normalize_columns(
    docs: DataFrame, preserved: set[str]
) -> tuple[DataFrame, list[str]]:
    """Return the documents with a bigint ``doc_id`` and safe column aliases, plus those aliases."""
    names = [name.lower() for name in docs.columns]
    aliases = [
        name if name in preserved else f"_{index}" for index, name in enumerate(names)
    ]
    doc_id = col(aliases[names.index("doc_id")]).cast("bigint")
    return docs.toDF(*aliases).withColumn("doc_id", doc_id), aliases


def _pack_blocks(batches: Batches, doc_columns: list[str], block_bytes: int) -> Batches:
    first_id = TaskContext.get().partitionId() << _BLOCK_BITS
    for block_id, parts in enumerate(
        _group_batches_by_size(batches, block_bytes), first_id
    ):
        with returning_memory():
            yield _compress_block(block_id, parts, doc_columns)
            parts.clear()


def _compress_block(
    block_id: int, parts: list[pa.RecordBatch], doc_columns: list[str]
) -> pa.RecordBatch:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    schema = parts[0].schema.with_metadata({"own": " ".join(doc_columns)})
    with pa.ipc.new_stream(sink, schema, options=options) as stream:
        for part in parts:
            stream.write(part)
    data = np.frombuffer(sink.getvalue(), np.uint8)
    columns = [
        [block_id],
        [sum(part.nbytes for part in parts)],
        pack_values(data, [0, len(data)]),
    ]
    return pa.record_batch(columns, names=["block", "bytes", "content"])


def _group_batches_by_size(
    batches: Batches, block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    parts, size = [], 0
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], max(1, block_bytes // 8)):
            parts.append(batch[chunk])
            size += parts[-1].nbytes + ROW_BYTES * len(parts[-1])
            if size >= block_bytes:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def _unpack_block(compressed: pa.Table | pa.RecordBatch, index: int) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    stream = pa.ipc.open_stream(
        compressed["content"][index].as_buffer(), options=options
    )
    return Block(compressed["block"][index].as_py(), stream.read_all())


def _write_bucketed(blocks: DataFrame) -> DataFrame:
    """Write the blocks as a bucketed table, so Spark knows their partitioning on read.

    The catalog entry is only needed to open the table. Dropping it leaves the files in place.
    """
    spark = blocks.sparkSession
    folder = create_scratch_folder(spark, "blocks")
    name = folder.name.replace("-", "_")
    buckets = min(_MAX_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    options = {
        "path": folder.path,
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.format("parquet").options(**options).bucketBy(
        buckets, "block"
    ).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
