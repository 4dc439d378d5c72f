"""Align the tokens of two tokenizers, for distillation or embedding transfer.

Documents are deduplicated by shuffling on their full text, so each distinct text is tokenized and
aligned only once. The alignments are stored in blocks and never shuffled again. Each block emits
its distinct token ID pairs, weighted by copy count, and receives their corpus-wide counts.
The per-text metrics are then joined back to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, shiftright, unhex
from pyspark.sql.types import StructType

from tickfold.llm.arrays import KeyIndex, split_by_bytes
from tickfold.llm.blocks import Block, Blocks
from tickfold.llm.staging import StagingArea
from tickfold.llm.token_groups import ID_BITS, AlignmentGroups, compute_alignments
from tickfold.llm.tokenizer import BATCH_BYTES
from tickfold.operators.joins import salted_join

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Blocks store the serialized alignment in the ``text`` column.
_ALIGNED_SCHEMA = "digest binary, copies bigint, text binary"
_MEASURES_SCHEMA = (
    f"digest binary, copies bigint, groups string, {' bigint, '.join(MEASURES)} bigint"
)


@dataclass(frozen=True)
class Alignment:
    """Token alignment results for a corpus.

    ``texts`` has one row per distinct text: its SHA-256 ``digest``, ``copies``, ``groups``
    formatted as ``a1,a2|b1;a3|b2,b3``, and the ``MEASURES``. ``pairs`` has one row per linked
    ``a_id`` and ``b_id``: its document frequency (``documents``) and whether that is the maximum
    for its ``a_id`` (``is_best``). ``documents`` maps each ``doc_id`` to its ``digest``.
    """

    texts: DataFrame
    pairs: DataFrame
    documents: DataFrame

    def per_document(self, *columns: Column | str) -> DataFrame:
        """Join each ``doc_id`` to the given columns of ``texts``, by default groups and metrics.

        The columns are computed once per text. A salted join handles skew from frequent duplicates.
        """
        selected = self.texts.select("digest", *(columns or ("groups", *MEASURES)))
        return salted_join(
            self.documents, selected, ["digest"], never_broadcast=True
        ).drop("digest")


def align_tokenizers(
    docs: DataFrame, a_tokenizer: str, b_tokenizer: str, block_bytes: int = 8 << 20
) -> Alignment:
    """Align each full text between byte-level ``.json`` tokenizer A and ``.model`` tokenizer B.

    Both encode the text with a prefix space and treat special tokens as plain text. Shared token
    boundaries (byte offsets) split the tokens into *groups*, and each A token is *linked* to
    every B token in its group. The per-text metrics are the token counts (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``, the number of best-pair links (``n_best``, including ties), and the
    sum of pair document frequencies over all links (``count_sum``).

    A text that is null, empty or not reproduced byte for byte by a tokenizer gets no groups and
    all-zero metrics. Every row counts as a document and gets metrics, including duplicates and null
    IDs. Other columns are ignored, and empty input gives empty output. Runtime is linear in text
    length, and a long group costs only the product of its distinct A and B ID counts.
    """
    text = coalesce("text", lit("")).alias("text")
    digest = unhex(sha2(text, 256)).alias("digest")
    distinct = (
        docs.groupBy(text)
        .agg(count("*").alias("copies"))
        .select(digest, "copies", "text")
    )
    align = partial(_align_batches, paths=(a_tokenizer, b_tokenizer))
    blocks = Blocks(
        distinct, block_bytes, derive=(align, StructType.fromDDL(_ALIGNED_SCHEMA))
    )

    staging = StagingArea(docs.sparkSession, "alignment")
    block_counts = staging.store(
        blocks.map(_count_token_pairs, "block bigint, pair bigint, documents bigint")
    ).frame
    totals = block_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    a_id = shiftright("pair", ID_BITS)
    b_id = col("pair") % (1 << ID_BITS)
    # Each a_id has at most one pair per b_id, which bounds the window partition size.
    max_count = F.max("documents").over(Window.partitionBy(a_id))
    totals = staging.store(
        totals.withColumn("is_best", col("documents") == max_count)
    ).frame

    answers = block_counts.drop("documents").join(totals.hint("merge"), "pair")
    return Alignment(
        texts=blocks.visit(answers, _compute_block_measures, _MEASURES_SCHEMA),
        pairs=totals.select(
            a_id.alias("a_id"), b_id.alias("b_id"), "documents", "is_best"
        ),
        documents=staging.store(docs.select("doc_id", digest)).frame,
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], paths: tuple[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], BATCH_BYTES):
            # A slice would keep all of the batch's texts in memory until the block is written.
            rows = batch.drop_columns("text").take(np.arange(chunk.start, chunk.stop))
            yield rows.append_column(
                "text", compute_alignments(batch["text"][chunk], *paths)
            )


def _count_token_pairs(block: Block) -> list:
    pairs, doc_counts = AlignmentGroups(block.texts).pair_counts(
        block.table["copies"].to_numpy()
    )
    return [np.full(len(pairs), block.number), pairs, doc_counts]


def _compute_block_measures(block: Block, answers: pa.Table) -> list:
    groups = AlignmentGroups(block.texts)
    answers = answers.sort_by("pair")
    answers = answers.take(
        KeyIndex(answers["pair"].to_numpy()).places(groups.links.pairs)
    )
    link_weights = (1, answers["is_best"].to_numpy(), answers["documents"].to_numpy())
    base_columns = [block.table["digest"], block.table["copies"], groups.written()]
    return [*base_columns, *groups.sizes(), *map(groups.link_sums, link_weights)]
