"""Tests for token file round trips, Parquet layout and partial reads."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import library
from tests.support import changed_settings
from tickfold.llm.token_files import read_token_files, write_token_files
from tickfold.llm.tokenizer import tokenizer_file

ROWS = make_edge_case_rows() + [
    (1000 + n, generate_text(random.Random(n), 200)) for n in range(600)
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer):
    path = str(tmp_path_factory.mktemp("tokens") / "set")
    docs_df = with_conflicting_columns(documents(spark, ROWS), "ids", "tie", "shard")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, path, tokenizer, 1, row_group_bytes=16_000, page_bytes=2000
        )
    return path


def test_token_ids_round_trip_in_document_order(spark, written, tokenizer):
    rows = read_token_files(spark, written).orderBy("start").collect()

    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *library(tokenizer)(text or ""), 1) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(k for k, _ in ROWS if k is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows),
    ][:-1]
    assert all(row.n_tokens == len(row.ids) for row in rows)


def test_files_have_expected_encodings_row_groups_and_page_indexes(written):
    footers = [
        pq.ParquetFile(path).metadata
        for path in Path(written, "tokens").glob("*.parquet")
    ]
    chunks = {
        footer.row_group(0).column(i).path_in_schema: footer.row_group(0).column(i)
        for footer in footers[:1]
        for i in range(footer.num_columns)
    }

    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    assert "RLE_DICTIONARY" in chunks["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in chunks["doc_id"].encodings
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in chunks.values()
    )


@pytest.mark.parametrize(
    "share", [(0, 1), (5, 150_000), (200_000, 10**9), (10**9, 10**10), (7, 7)]
)
def test_range_read_filters_documents_by_start_offset(spark, written, share):
    starts = [
        row.start for row in read_token_files(spark, written).select("start").collect()
    ]

    rows = read_token_files(spark, written, starting_in=share).select("start").collect()

    assert sorted(row.start for row in rows) == sorted(
        s for s in starts if s in range(*share)
    )


def test_metadata_read_uses_column_pruning_and_predicate_pushdown(spark, written):
    lengths_df = (
        read_token_files(spark, written)
        .where("doc_id = 1200")
        .select("start", "n_tokens")
    )

    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = lengths_df._jdf.queryExecution().executedPlan().toString()

    assert "EqualTo(doc_id,1200)" in plan and "ids:array" not in plan


def test_empty_input_writes_empty_dataset_and_overwrite_raises(
    spark, tmp_path, tokenizer
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, 1)

    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer, 1)
