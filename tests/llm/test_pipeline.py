"""End-to-end tests on a synthetic corpus with low-quality text, duplicates and repeated passages."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import group_and_check_sequences
from tests.llm.test_token_counts import library
from tests.support import table, write_tables
from tickfold.llm.queries import SEQUENCE_TOKENS, TRAINING_TOKENIZER, read_table
from tickfold.llm.tokenizer import TOKEN_ID, tokenizer_file

CLEAN = range(120)
JUNK = range(200, 205)
COPIES = range(300, 310)
QUOTING = range(400, 405)
PASSAGE = generate_text(random.Random(9), 60)


def write_corpus(folder, rows):
    rows_with_length = [(*row, row[1] and len(row[1]) or None) for row in rows]
    labels = table(
        "doc_id bigint, quality int, toxic int",
        [(doc_id, 1, 0) for doc_id in CLEAN[:60]],
    )
    docs = table(f"{SCHEMA}, n_chars bigint", rows_with_length)
    return write_tables(folder, {"documents": docs, "labels": labels})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 3000 if doc_id == 7 else 150) for doc_id in CLEAN
    }
    texts |= {doc_id: generate_text(rng, 150).replace(" ", "$$$ ") for doc_id in JUNK}
    texts |= {doc_id: texts[3] + " more" * (doc_id % 3) for doc_id in COPIES}
    texts |= {
        doc_id: f"{generate_text(rng, 80)} o{doc_id} {PASSAGE} e{doc_id}"
        for doc_id in QUOTING
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 500)) | {None: generate_text(rng, 150)}
    sources = ["web"] * 8 + ["books", None]
    rows = [(doc_id, text, "en", rng.choice(sources)) for doc_id, text in texts.items()]
    return write_corpus(tmp_path_factory.mktemp("corpus"), [*rows, rows[5]])


@pytest.fixture(scope="module")
def outputs(spark, folder, tmp_path_factory):
    """Return the input rows followed by each stage's output, round-tripped through Parquet."""
    stage_dfs = [
        with_conflicting_columns(
            read_table(spark, folder), "keep", "is_first", "epoch", "removed_words"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "result")
        stage(spark, stage_dfs[-1], folder).write.parquet(path)
        stage_dfs.append(spark.read.parquet(path))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def count_planted_ids(rows):
    return Counter(row.doc_id for row in rows if row.doc_id is None or row.doc_id < 500)


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert count_planted_ids(outputs[1]) == count_planted_ids(outputs[0]) - Counter(
        JUNK
    )
    assert count_planted_ids(outputs[2]) == Counter([*CLEAN, *QUOTING, None])


def test_keeps_only_first_occurrence_of_repeated_passage(outputs):
    input_texts = {row.doc_id: row.text for row in outputs[2]}

    assert {row.doc_id: row.text for row in outputs[3]} == input_texts | {
        doc_id: input_texts[doc_id].replace(f"{PASSAGE} ", "") for doc_id in QUOTING[1:]
    }
    assert all(row.n_chars == len(row.text) for row in outputs[3])


def test_mix_rebalances_sources_without_modifying_rows(outputs):
    def compute_web_share(rows):
        word_counts = Counter()
        for row in rows:
            word_counts[row.source] += len(row.text.split())
        return word_counts["web"] / word_counts.total()

    assert compute_web_share(outputs[4]) < compute_web_share(outputs[3]) - 0.1
    assert set(outputs[4]) <= set(outputs[3])
    assert {(row.keep, row.is_first, row.epoch) for row in outputs[4]} == {
        ("kept",) * 3
    }


def test_every_mixed_row_is_packed(outputs):
    encode = library(tokenizer_file(TRAINING_TOKENIZER))
    pieces_by_doc = defaultdict(dict)
    for row in outputs[5]:
        pieces_by_doc[row.doc_id][row.piece] = np.frombuffer(row.ids, TOKEN_ID).tolist()

    group_and_check_sequences(outputs[5], SEQUENCE_TOKENS)
    first_piece_counts = Counter(row.doc_id for row in outputs[5] if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in outputs[4])
    for row in outputs[4]:
        doc_pieces = pieces_by_doc[row.doc_id]
        assert [
            token for piece in sorted(doc_pieces) for token in doc_pieces[piece]
        ] == [*encode(row.text), 0]


def test_sequences_have_no_duplicate_pieces_and_unique_training_positions(outputs):
    pieces = outputs[5]

    assert len({(row.doc_id, row.piece) for row in pieces}) < len(pieces)
    assert len({(row.doc_id, row.piece, row.sequence_id) for row in pieces}) == len(
        pieces
    )
    sequence_positions = {(row.training_position, row.sequence_id) for row in pieces}
    assert (
        len(sequence_positions)
        == len(dict(sequence_positions))
        == len({row.sequence_id for row in pieces})
    )
    assert all(0 <= position <= 1 for position, _ in sequence_positions)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.drop_near_copies, [1, 2, 2, 3, 4]),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 2, 3, 4]),
        (corpus_pipeline.mix, [3, 4, 4, None]),
        (corpus_pipeline.pack, [1, 2, 2, 3, 4, 4, None]),
    ],
)
def test_downstream_stages_handle_unfiltered_input(spark, folder, stage, expected):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " "),
        (4, PASSAGE),
        (4, PASSAGE),
        (None, PASSAGE),
    ]

    output_rows = stage(spark, documents(spark, rows), folder).collect()

    assert Counter(row.doc_id for row in output_rows) == Counter(expected)


def test_run_matches_staged_output_and_removes_intermediates(
    spark, folder, outputs, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickfold.sources.files.shared_folder", lambda _: str(tmp_path))

    packed_rows = corpus_pipeline.run(spark, folder).collect()

    assert Counter(packed_rows) == Counter(outputs[5])
    assert len(list(tmp_path.iterdir())) == 1


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


def test_write_sequences_removes_intermediates_and_refuses_to_overwrite(
    spark, folder, outputs, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickfold.sources.files.shared_folder", lambda _: str(tmp_path))
    output_path = tmp_path / "sequences"

    corpus_pipeline.write_sequences(spark, folder, str(output_path))

    expected = defaultdict(bytes)
    for row in sorted(outputs[5], key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert (
        dict(
            spark.read.parquet(str(output_path)).select("sequence_id", "ids").collect()
        )
        == expected
    )
    assert list(tmp_path.iterdir()) == [output_path]
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, folder, str(output_path))
