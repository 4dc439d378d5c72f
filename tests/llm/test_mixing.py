"""Tests for source mixing: sampling exponent constraints and per-source token budgets."""

import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import length

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts
from tickfold.llm.mixing import MixtureConfig, estimate_token_count, mix_sources

SOURCE_TOTALS = [9000, 600, 600, 150]
SOURCE_SIZE_COUNTS = list(Counter(SOURCE_TOTALS).items())


def compute_expected_weights(totals, exponent):
    return [
        total**exponent / sum(other**exponent for other in totals) for total in totals
    ]


def make_skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "", None], weights=[30, 4, 1, 2], k=1500)
    return [
        (n, "word " * rng.randint(1, 20), "en", source)
        for n, source in enumerate(sources)
    ]


def spark_xxhash64(*encoded_values):
    """Reproduce Spark's ``xxhash64`` for byte-encoded values."""
    digest = 42
    for value in encoded_values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def compute_reference_mix(rows, config, block_tokens):
    """Map (doc_id, epoch) to mix position by scanning each source until its budget is exhausted."""
    seed = struct.pack("<i", 0)
    docs_by_source = defaultdict(list)
    positions = {}
    for doc_id, text, _, source in rows:
        doc_hash = spark_xxhash64(seed, struct.pack("<q", doc_id), text.encode())
        source_key = b"" if source is None else f"={source}".encode()
        docs_by_source[source_key].append((doc_hash, doc_id, len(text.split())))
    totals = [
        sum(num_tokens for *_, num_tokens in docs) for docs in docs_by_source.values()
    ]
    weights = compute_expected_weights(
        totals, config.exponent([(total, 1) for total in totals])
    )
    for (source_key, docs), total, weight in zip(
        docs_by_source.items(), totals, weights
    ):
        budget = round(weight * config.budget * sum(totals))
        tokens_used = 0
        blocks = [
            struct.pack("<q", doc_hash % math.ceil(total / block_tokens))
            for doc_hash, *_ in docs
        ]
        for epoch in range(math.ceil(budget / total)):
            sort_keys = [
                spark_xxhash64(seed, source_key, struct.pack("<i", epoch), block)
                for block in blocks
            ]
            for _, (_, doc_id, num_tokens) in sorted(zip(sort_keys, docs)):
                if tokens_used + num_tokens / 2 < budget:
                    positions[doc_id, epoch] = (tokens_used + num_tokens / 2) / budget
                tokens_used += num_tokens
    return positions


def test_mix_matches_sequential_reference(spark):
    rows = make_skewed_rows()
    config = MixtureConfig(entropy=0, most_epochs=6, levelling=0.5)

    mixed_rows = mix_sources(documents(spark, rows), config, block_tokens=100).collect()

    actual = {(row.doc_id, row.epoch): row.mix_position for row in mixed_rows}
    assert len(actual) == len(mixed_rows) and actual == pytest.approx(
        compute_reference_mix(rows, config, 100)
    )


def test_levelling_constrains_exponent_for_nearly_balanced_sources():
    assert MixtureConfig(levelling=0.75).exponent(
        [(100, 9), (105, 9)]
    ) == pytest.approx(0.5, abs=0.01)


def test_token_estimate_uses_byte_length_for_text_without_whitespace(spark):
    docs_df = documents(spark, [(1, "語" * 400), (2, "a b c"), (3, ""), (4, None)])

    assert collect_row_counts(docs_df.select(estimate_token_count())) == {
        (300,): 1,
        (3,): 1,
        (0,): 1,
        (None,): 1,
    }


def test_exponent_meets_entropy_target():
    weights = compute_expected_weights(
        SOURCE_TOTALS,
        MixtureConfig(entropy=0.8, most_epochs=100).exponent(SOURCE_SIZE_COUNTS),
    )

    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8 * math.log(4))


def test_epoch_limit_takes_precedence_over_entropy_target():
    weights = compute_expected_weights(
        SOURCE_TOTALS,
        MixtureConfig(budget=0.5, entropy=1, most_epochs=3).exponent(
            SOURCE_SIZE_COUNTS
        ),
    )

    assert max(
        w * 0.5 * sum(SOURCE_TOTALS) / t for w, t in zip(weights, SOURCE_TOTALS)
    ) == pytest.approx(3)


def test_sources_meeting_entropy_target_are_not_reweighted():
    assert (
        MixtureConfig(entropy=0.2).exponent(SOURCE_SIZE_COUNTS)
        == MixtureConfig().exponent([(5, 1)])
        == 1
    )
    with pytest.raises(ValueError):
        MixtureConfig(budget=5, most_epochs=4)


def test_each_source_fills_token_budget_in_epoch_order(spark):
    rows = make_skewed_rows()
    config = MixtureConfig(budget=0.8, entropy=0.9, most_epochs=3.5)
    totals = Counter()
    for _, text, _, source in rows:
        totals[source] += len(text.split())
    exponent = config.exponent([(total, 1) for total in totals.values()])

    mixed_df = mix_sources(documents(spark, rows), config, block_tokens=30)

    rows_by_source = defaultdict(list)
    for row in mixed_df.orderBy("mix_position").collect():
        rows_by_source[row.source].append(row)
    for source, weight in zip(
        totals, compute_expected_weights(totals.values(), exponent)
    ):
        budget = round(weight * 0.8 * totals.total())
        tokens_used = 0
        for row in rows_by_source[source]:
            assert row.mix_position == pytest.approx(
                (tokens_used + row.n_tokens / 2) / budget
            )
            assert row.epoch == tokens_used // totals[source]
            tokens_used += row.n_tokens
        assert abs(tokens_used - budget) <= 10
        assert len({(row.doc_id, row.epoch) for row in rows_by_source[source]}) == len(
            rows_by_source[source]
        )
    first_epoch_ids, second_epoch_ids = (
        [r.doc_id for r in rows_by_source[""] if r.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_mix_depends_on_seed_but_not_partitioning_or_broadcast(spark, settings):
    def collect_mix(num_partitions, seed):
        docs_df = documents(spark, make_skewed_rows(), num_partitions)
        return collect_row_counts(
            mix_sources(docs_df, tokens=length("text"), block_tokens=500, seed=seed)
        )

    baseline = collect_mix(1, seed=0)
    assert collect_mix(1, seed=1) != baseline
    settings({"spark.tickfold.maxBroadcastRows": 0})
    assert collect_mix(7, seed=0) == baseline


def test_proportional_mix_includes_each_non_blank_row_once(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "epoch", "block", "size", "own", "budget"
    )

    mixed_df = mix_sources(docs_df, MixtureConfig(entropy=0), block_tokens=1000)

    assert collect_row_counts(
        mixed_df.select("doc_id", "text", "n_tokens", "epoch", "own", "`a.b`")
    ) == Counter(
        (doc_id, text, len(split_words(text)), 0, "kept", "kept")
        for doc_id, text in rows
        if split_words(text)
    )
    assert mix_sources(documents(spark, [])).count() == 0
