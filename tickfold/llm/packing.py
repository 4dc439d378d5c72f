"""Split tokenized documents into pieces and pack them into training sequences."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickfold.llm.arrays import sizes_to_offsets, split_by_bytes, owners, pack_values
from tickfold.llm.best_fit import place_pieces
from tickfold.llm.blocks import Block, Blocks
from tickfold.llm.tokenizer import BATCH_BYTES, Encoder, encoder

# Pieces are staged in blocks, with token ids in the text column, so only lengths are shuffled.
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, text binary"
_BLOCK_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    most_uses: int = 1,
    cache_bytes: int | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and bin-pack them into sequences.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` within the sequence.

    Null or empty text encodes to just ``end_id``. Duplicate rows and rows with null ids are all
    packed; for up to ``most_uses`` copies of a row, no sequence contains the same piece twice. Ties
    on length are broken by ``doc_id``. Other columns are ignored. Empty input yields empty output.

    ``cache_bytes`` limits the size of each worker's cache of encoded words.
    """
    if capacity < 1 or most_uses < 1:
        raise ValueError("capacity and most_uses must be positive")
    texts = docs.select(col("doc_id").cast("bigint"), "text").toDF("doc_id", "text")
    load_encoder = partial(encoder, tokenizer, cache_bytes=cache_bytes)
    split_fn = partial(
        _encode_and_split, load=load_encoder, end_id=end_id, capacity=capacity
    )
    blocks = Blocks(
        texts, _BLOCK_BYTES, derive=(split_fn, StructType.fromDDL(_PIECES_SCHEMA))
    )
    lengths = blocks.map(
        _get_piece_lengths, "row bigint, doc_id bigint, piece int, length bigint"
    )
    packed = blocks.annotated(place_pieces(lengths, capacity, lots=most_uses))
    return packed.withColumnRenamed("text", "ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def training_position(seed: int = 0) -> Column:
    """Hash ``sequence_id`` to a position between 0 and 1 in the training order.

    The order is pseudorandom, so every range has the same distribution of sources and lengths.
    """
    return (xxhash64(lit(seed), "sequence_id") / 2.0**64 + 0.5).alias(
        "training_position"
    )


def _get_piece_lengths(block: Block) -> list:
    # All pieces are materialized by now, so the worker can release its cached tokenizer.
    encoder.cache_clear()
    return [block.rows, *block.table.select(["doc_id", "piece", "length"]).columns]


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], Encoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], BATCH_BYTES):
            ids, doc_offsets = load().ids(batch["text"][chunk], end_id)
            first_piece_idx = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_idx = owners(first_piece_idx)
            piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "text": pack_values(ids, piece_offsets),
                }
            )
