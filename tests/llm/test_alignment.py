"""Test tokenizer alignment against a reference that encodes full texts and enumerates every link."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, documents, with_conflicting_columns
from tests.llm.test_token_counts import TEXTS_STRATEGY
from tests.support import collect_row_counts
from tickfold.llm.alignment import align_tokenizers
from tickfold.llm.token_groups import AlignmentGroups, compute_alignments
from tickfold.llm.tokenizer import TOKEN_ID, entry_bytes, tokenizer_file


def get_tokenizer_paths():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_paths()[1]
    )


def piece_to_bytes(piece):
    is_byte = piece.startswith("<0x")
    return (
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
    )


def get_alignment_groups(text):
    """Return the token ids from tokenizers A and B for each alignment group in the text."""
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    token_bytes = (
        [entry_bytes(tokenizer_a.id_to_token(token_id)) for token_id in a_ids],
        [piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids],
    )
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((a_ids, b_ids)):
        group_index = 0
        for token_id, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(rows):
    """Return the expected per-document rows and token-pair rows."""
    groups_per_doc = [get_alignment_groups(text) for _, text in rows]
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_per_doc
    ]
    pair_counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    doc_metrics = Counter()
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(pair_counts[link] == max_counts[link[0]] for link in links)
        total_count = sum(map(pair_counts.get, links))
        doc_metrics[
            doc_id,
            written(groups),
            *token_counts,
            len(groups),
            len(links),
            num_best_links,
            total_count,
        ] += 1
    return doc_metrics, Counter(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in pair_counts.items()
    )


def test_metrics_and_pairs_match_brute_force(spark):
    duplicate_rows = [
        (doc_id, "the same few words, in a crowd of copies")
        for doc_id in range(1000, 4000)
    ]
    rows = [*make_edge_case_rows(), *duplicate_rows]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "copies", "groups", "n_a", "block"
    )

    alignment = align_tokenizers(docs, *get_tokenizer_paths(), block_bytes=20_000)

    metrics_df = alignment.per_document()
    assert (
        collect_row_counts(metrics_df),
        collect_row_counts(alignment.pairs),
    ) == brute_force_alignment(rows)
    assert alignment.texts.count() == len({text or "" for _, text in rows})
    assert "_salt" in metrics_df._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=200, deadline=None)
@given(TEXTS_STRATEGY)
def test_groups_match_full_text_encoding(texts):
    groups = AlignmentGroups(
        compute_alignments(pa.array(texts, pa.string()), *get_tokenizer_paths())
    )

    assert groups.written().to_pylist() == [
        written(get_alignment_groups(text)) for text in texts
    ]


def test_counts_links_in_large_group_without_materializing_them():
    codes = np.repeat(
        np.array([2 * 5, 2 * 6, 2 * 9 + 1], TOKEN_ID), [300_000, 1, 200_000]
    )

    groups = AlignmentGroups(pa.array([codes.tobytes()]))

    assert len(groups.links.pairs) == 2
    assert groups.link_sums(1).tolist() == [300_001 * 200_000]


def test_returns_zeros_for_no_tokens_and_no_rows_for_empty_input(spark):
    def collect_metrics(rows):
        return collect_row_counts(
            align_tokenizers(
                documents(spark, rows), *get_tokenizer_paths()
            ).per_document()
        )

    assert collect_metrics([(1, None), (2, "▁")]) == {
        (doc_id, "", 0, 0, 0, 0, 0, 0): 1 for doc_id in (1, 2)
    }
    assert not collect_metrics([])
