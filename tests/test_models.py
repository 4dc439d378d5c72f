"""Tests for search and model jobs against brute force or held-out data. All prices are synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import isfinite, log
from statistics import mean, median, stdev

import numpy as np
import pytest

from tests.golden import KEY_SCHEMA
from tests.support import collect_row_counts, connect_duckdb, stages_run
from tickfold.analytics.anomalies import rank_anomalies
from tickfold.analytics.imputation import impute_closes
from tickfold.analytics.outliers import clip_outliers
from tickfold.analytics.peers import find_similar_series
from tickfold.analytics.sectors import predict_sectors
from tickfold.market import OBSERVATIONS, REGISTRY
from tickfold.operators import neighbours
from tickfold.operators.neighbours import nearest_neighbours
from tickfold.queries import prices
from tickfold.queries.common_sql import IS_EQUITY, latest_rows_sql
from tickfold.sources.frames import create_local_dataframe

CUTOFF = date(2024, 4, 1)


def day(offset):
    return date(2024, 1, 1) + timedelta(int(offset))


def price(value):
    return None if value is None else Decimal(f"{value:.2f}")


def make_daily_df(spark, rows, price_names=("close",)):
    """Build a daily DataFrame from (id, instrument, date, prices...) tuples."""
    schema = ", ".join(
        [KEY_SCHEMA, *(f"{name}_price decimal(18,2)" for name in price_names)]
    )
    return create_local_dataframe(
        spark, [(*row[:3], *map(price, row[3:])) for row in rows], schema
    )


def members(spark, ids):
    return create_local_dataframe(
        spark, [[instrument_id] for instrument_id in ids], "instrument_id bigint"
    )


def generate_sector_prices(num_equities, days=70):
    """Generate closing prices for equities that each track one of three sectors, assigned by id."""
    rng = np.random.default_rng(3)
    returns = rng.normal(0, 0.02, (3, days))[np.arange(num_equities) % 3]
    closes = 100 * np.exp((returns + rng.normal(0, 0.02, returns.shape)).cumsum(axis=1))
    return [
        (e * days + d, e, day(d), closes[e, d])
        for e in range(num_equities)
        for d in range(days)
    ]


def assert_good_neighbours(neighbours_df, vectors, k=5):
    ids = sorted(vectors)
    matrix = np.array(
        [vectors[vector_id] / np.linalg.norm(vectors[vector_id]) for vector_id in ids]
    )
    cosine = matrix @ matrix.T
    row_index = {vector_id: i for i, vector_id in enumerate(ids)}
    k = min(k, len(ids) - 1)
    peers_by_id = defaultdict(list)
    hits = 0
    for vector_id, peer_id, similarity, rank in neighbours_df.collect():
        assert vector_id != peer_id and similarity == pytest.approx(
            cosine[row_index[vector_id], row_index[peer_id]], abs=1e-9
        )
        peers_by_id[vector_id].append((-similarity, peer_id, rank))
    for vector_id in ids:
        assert [rank for *_, rank in sorted(peers_by_id[vector_id])] == list(
            range(1, k + 1)
        )
        assert len({peer_id for _, peer_id, _ in peers_by_id[vector_id]}) == k
        kth_similarity = np.sort(
            np.delete(cosine[row_index[vector_id]], row_index[vector_id])
        )[-k]
        hits += sum(
            -neg_similarity >= kth_similarity - 1e-9
            for neg_similarity, *_ in peers_by_id[vector_id]
        )
    assert sorted(peers_by_id) == ids and hits >= 0.85 * k * len(ids)


def test_nearest_neighbours_handles_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6, 40))[np.arange(900) % 6] + rng.normal(size=(900, 40))
    matrix[600:] = matrix[0]
    rows = [(n, list(range(40)), row.tolist()) for n, row in enumerate(matrix)]
    vectors_df = create_local_dataframe(
        spark, rows, "id bigint, positions array<int>, values array<double>"
    )

    result_df = nearest_neighbours(vectors_df, width=40, k=5)

    assert_good_neighbours(result_df, dict(enumerate(matrix)))
    assert {row.peer_id for row in result_df.where("id = 899").collect()} == {
        0,
        600,
        601,
        602,
        603,
    }


def test_neighbour_comparisons_scale_near_linearly(spark, monkeypatch):
    original_scored = neighbours._scored
    comparisons = Counter()
    for num_vectors in (400, 4000):

        def count_and_score(pairs, vectors, num_vectors=num_vectors):
            comparisons[num_vectors] += pairs.count()
            return original_scored(pairs, vectors)

        monkeypatch.setattr(neighbours, "_scored", count_and_score)
        rng = np.random.default_rng(num_vectors)
        matrix = rng.normal(size=(num_vectors, 8)) @ rng.normal(size=(8, 40))
        rows = [(n, list(range(40)), row.tolist()) for n, row in enumerate(matrix)]
        vectors_df = create_local_dataframe(
            spark, rows, "id bigint, positions array<int>, values array<double>"
        )
        assert_good_neighbours(
            nearest_neighbours(vectors_df, 40, 5), dict(enumerate(matrix))
        )

    assert comparisons[4000] < 20 * comparisons[400]


@pytest.mark.parametrize("cell_rows, group_bytes", [(2048, 64 << 20), (20, 150_000)])
def test_vectors_are_not_shuffled_per_candidate_pair(
    spark, settings, monkeypatch, cell_rows, group_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(neighbours, "_CELL_ROWS", cell_rows, raising=False)
    monkeypatch.setattr(neighbours, "_GROUP_BYTES", group_bytes, raising=False)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 8)) @ rng.normal(size=(8, 400))
    rows = [(n, list(range(400)), row.tolist()) for n, row in enumerate(matrix)]
    vectors_df = create_local_dataframe(
        spark, rows, "id bigint, positions array<int>, values array<double>"
    )

    with stages_run(spark) as stages:
        assert_good_neighbours(
            nearest_neighbours(vectors_df, 400, 5), dict(enumerate(matrix))
        )

    assert sum(stage.shuffleWriteBytes() for stage in stages) < 18 * matrix.nbytes


def test_similar_series_on_sample_tables(spark, sample_dir):
    returns = connect_duckdb(sample_dir).sql(f"""
        SELECT instrument_id, trade_date - min(trade_date) OVER (),
            ln(close_price / lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date))
                AS move
        FROM ({latest_rows_sql("instrument_daily")}) WHERE close_price > 0
        QUALIFY move IS NOT NULL AND count(*) OVER (PARTITION BY instrument_id) > 60""")
    vectors = defaultdict(lambda: np.zeros(400))
    for instrument_id, position, log_return in returns.fetchall():
        vectors[instrument_id][position] = log_return

    assert_good_neighbours(
        prices.similar_price_series(spark, sample_dir), dict(vectors)
    )


@pytest.mark.parametrize("equities", [0, 1, 3])
def test_small_input_pairs_all_series_except_constant_or_short_ones(spark, equities):
    constant_rows = [(10_000 + d, 7, day(d), 5) for d in range(70)]
    short_rows = [(20_000 + d, 8, day(d), 5 + d) for d in range(60)]
    rows = (
        generate_sector_prices(equities)
        + constant_rows
        + short_rows
        + [(30_000, 8, None, 1), (30_001, 8, day(65), 0)]
    )

    result_df = find_similar_series(
        make_daily_df(spark, rows * 2), members(spark, range(9))
    )

    assert collect_row_counts(result_df.select("instrument_id", "peer_id")) == Counter(
        (a, b) for a in range(equities) for b in range(equities) if a != b
    )


def reference_clip_outliers(ratios):
    """Sigma-clip (id, equity, ratio) rows and map each outlier id to the iteration that removed it."""
    returns_by_equity = defaultdict(dict)
    removed_in = {}
    for row_id, equity, ratio in ratios:
        returns_by_equity[equity][row_id] = log(ratio)
    for remaining in returns_by_equity.values():
        for iteration in range(1, len(remaining)):
            mean_return, threshold = mean(remaining.values()), max(
                4 * stdev(remaining.values()), 1e-6
            )
            outlier_ids = {
                row_id
                for row_id, log_return in remaining.items()
                if abs(log_return - mean_return) > threshold
            }
            if not outlier_ids:
                break
            removed_in |= dict.fromkeys(outlier_ids, iteration)
            remaining = {
                row_id: log_return
                for row_id, log_return in remaining.items()
                if row_id not in outlier_ids
            }
    return removed_in


def test_clipping_on_sample_tables(spark, sample_dir):
    ratios = connect_duckdb(sample_dir).sql(f"""
        SELECT DISTINCT id, instrument_id, close_price / open_price FROM instrument_daily
        WHERE open_price > 0 AND close_price > 0 AND {IS_EQUITY}""")

    result_df = prices.clip_price_outliers(spark, sample_dir)

    assert collect_row_counts(result_df.select("id", "removed_in")) == Counter(
        reference_clip_outliers(ratios.fetchall()).items()
    )


def test_clipping_matches_reference_implementation(spark):
    rng = np.random.default_rng(1)
    closes = {
        1: [*rng.normal(100, 1, 300), *(100 + 5 * 2**n for n in range(12)), 1, 90],
        2: [100] * 40 + [1000],
        3: [100] * 30,
        4: [5],
        5: list(100 * np.exp(0.01 * rng.standard_t(2, 400))),
    }
    pairs = [(equity, close) for equity, values in closes.items() for close in values]
    rows = [
        (n, e, day(n) if n % 7 else None, 100, close)
        for n, (e, close) in enumerate(pairs)
    ]
    invalid_rows = [
        (-1, 1, day(0), 0, 100),
        (-2, 1, day(0), 100, None),
        (-3, None, day(0), 1, 100),
    ]
    expected = reference_clip_outliers(
        (row[0], row[1], float(price(row[4])) / 100) for row in rows
    )

    daily_df = make_daily_df(
        spark, rows + rows[300:320] * 9 + invalid_rows, ("open", "close")
    )
    result_df = clip_outliers(daily_df, members(spark, closes))

    assert max(expected.values()) > 3
    assert collect_row_counts(result_df.select("id", "removed_in")) == Counter(
        expected.items()
    )


def generate_imputation_rows(num_rows):
    rng = np.random.default_rng(2)
    for row_id in range(num_rows):
        price_path = rng.uniform(10, 500) * np.exp(
            np.append(0, rng.normal(0, 0.005, 20).cumsum())
        )
        yield row_id, 1, day(row_id % 180), price_path[
            0
        ], price_path.max(), price_path.min(), price_path[-1]


def run_imputation(spark, rows):
    daily_df = make_daily_df(spark, rows, ("open", "high", "low", "close"))
    return {
        row.id: row
        for row in impute_closes(daily_df, members(spark, [1]), CUTOFF).collect()
    }


def test_imputation_beats_open_price_baseline_without_target_leakage(spark):
    rows = list(generate_imputation_rows(1200))
    edge_cases = [
        (-1, 1, day(0), 10, 11, 9, 1000),
        (-2, 1, day(0), 1e12, 0.01, 5, None),
        (-3, 1, None, 1, 1, 1, 1),
    ]
    held_out = [row for row in rows if row[2] >= CUTOFF]

    predictions = run_imputation(spark, rows + rows[:50] + edge_cases)

    assert predictions.keys() == {-2, *(row[0] for row in held_out)}
    assert (
        predictions[-2].role == "missing" and 0 < predictions[-2].predicted_close <= 5
    )
    errors = [abs(predictions[row[0]].predicted_close / row[6] - 1) for row in held_out]
    assert median(errors) < 0.7 * median(abs(row[3] / row[6] - 1) for row in held_out)
    masked_rows = [(*row[:6], 1) if row[2] >= CUTOFF else row for row in reversed(rows)]
    assert run_imputation(spark, masked_rows + edge_cases) == predictions


def test_imputation_on_sample_tables(spark, sample_dir):
    source_prices = connect_duckdb(sample_dir).sql(
        "SELECT id, open_price, close_price FROM instrument_daily"
    )
    actuals = {
        row_id: (open_price, close)
        for row_id, open_price, close in source_prices.fetchall()
    }

    predictions = prices.impute_missing_closes(spark, sample_dir).collect()

    test_rows = [
        (r.predicted_close, *map(float, actuals[r.id]))
        for r in predictions
        if r.role == "test"
    ]
    assert all(
        row.predicted_close > 0 and isfinite(row.predicted_close) for row in predictions
    )
    baseline_error = median(
        abs(open_price / close - 1) for _, open_price, close in test_rows
    )
    assert (
        median(abs(predicted / close - 1) for predicted, _, close in test_rows)
        < 0.7 * baseline_error
    )


def test_imputation_falls_back_to_open_price_without_training_rows(spark):
    assert (
        run_imputation(spark, [(1, 1, CUTOFF, 20, 12, 9, 11)])[1].predicted_close == 20
    )


def run_sector_prediction(spark, rows, sectors):
    equities_df = create_local_dataframe(
        spark, sectors.items(), "id bigint, sector string"
    )
    return {
        row[0]: row[1:]
        for row in predict_sectors(make_daily_df(spark, rows), equities_df).collect()
    }


def test_sector_prediction_uses_prices_and_ignores_own_label(spark):
    names = ["oil", "banks", "ação"]
    sectors = {n: f" {names[n % 3].upper()}" for n in range(30)} | {
        0: "Unique",
        1: None,
        2: " ",
    }

    predictions = run_sector_prediction(
        spark, generate_sector_prices(30) + [(10**6, 5, day(9), 10**6)], sectors
    )

    assert {n: predicted for n, (_, predicted) in predictions.items()} == {
        n: names[n % 3] for n in range(30)
    }
    assert [predictions[n][0] for n in range(4)] == ["unique", None, None, "oil"]


def test_sector_prediction_returns_peer_label_or_null_without_overlapping_dates(spark):
    non_overlapping = [(10_000 + d, 1, day(100 + d), 5) for d in range(60)]
    too_short = [(20_000 + d, 2, day(d), 5 + d) for d in range(59)]

    predictions = run_sector_prediction(
        spark,
        generate_sector_prices(1) + non_overlapping + too_short,
        {0: "oil", 1: None, 2: "gas"},
    )

    assert predictions == {0: ("oil", None), 1: (None, "oil")}


def test_sector_prediction_on_sample_tables(spark, sample_dir):
    labelled = (
        prices.predict_equity_sector(spark, sample_dir).dropna(subset="label").collect()
    )

    assert mean(row.label == row.predicted_sector for row in labelled) > 0.9


def test_injected_errors_rank_first(spark):
    closes = {
        (e, 1, d): f"{close:.2f}" for _, e, d, close in generate_sector_prices(20)
    }
    ratings = {(e, 2, d): ("AA", "B", "CCC")[e % 3] for e, _, d in closes}
    paid_dates = {(e, 3, d): str(d) for e, _, d in closes}
    post_split_keys = [(19, 1, day(offset)) for offset in range(31, 70)]
    post_split_closes = {
        key: f"{float(closes[key]) / 5:.2f}" for key in post_split_keys
    }
    # These values are deliberately corrupted for this test.
    injected_errors = {
        (1, 1, day(20)): f"{float(closes[1, 1, day(20)]) * 10:.2f}",
        (2, 1, day(0)): "0.10",
        (3, 1, day(5)): "101,50",
        (4, 1, day(5)): "N/D",
        (5, 2, day(5)): " aa",
        (6, 3, day(5)): "2024-02-30",
    }
    rows = [
        (*key, text)
        for key, text in (
            closes | post_split_closes | ratings | paid_dates | injected_errors
        ).items()
    ]
    registry_rows = [
        (1, "close_price", "DECIMAL"),
        (2, "rating", "VARCHAR"),
        (3, "paid", "DATE"),
    ]

    result_df = rank_anomalies(
        create_local_dataframe(spark, rows * 2, OBSERVATIONS.columns),
        create_local_dataframe(spark, registry_rows, REGISTRY.columns),
    )

    top_anomalies = result_df.where("attribute_id > 1 OR place <= 4").collect()
    assert {
        (r.instrument_id, r.attribute_id, r.trade_date): r.value for r in top_anomalies
    } == injected_errors
    assert Counter(row.reason for row in top_anomalies) == {
        "unusual_jump": 2,
        "unusual_format": 4,
    }
    assert {row.copies for row in top_anomalies} == {2}


def test_edge_case_anomalies_match_stored_rows_and_have_consecutive_ranks(
    spark, awkward_dir
):
    stored_counts = collect_row_counts(
        spark.read.parquet(f"{awkward_dir}/target_observation.parquet")
    )

    anomalies = prices.learn_observation_anomalies(spark, awkward_dir).collect()

    ranks_by_attribute = defaultdict(list)
    for row in anomalies:
        assert (
            stored_counts[
                row.instrument_id, row.attribute_id, row.trade_date, row.value
            ]
            == row.copies
        )
        ranks_by_attribute[row.attribute_id].append(row.place)
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_attribute.values()
    )


def test_detects_all_injected_errors_when_frequent_or_late_in_long_strings(spark):
    # These values are deliberately corrupted for this test.
    prices_df = spark.range(40_000).selectExpr(
        "id", "1L", "if(id < 500, '1,50', '1.50')"
    )
    note_expr = (
        "concat(repeat('word ', 30), translate(string(id), '0123456789', 'abcdefghij'))"
    )
    notes_df = spark.range(200).selectExpr(
        "id", "2L", f"concat({note_expr}, if(id = 7, ' ###', ''))"
    )
    observations_df = prices_df.union(notes_df).toDF(
        "instrument_id", "attribute_id", "value"
    )
    registry_rows = [(1, "close_price", "DECIMAL"), (2, "note", "VARCHAR")]

    result_df = rank_anomalies(
        observations_df.selectExpr("*", "DATE '2024-01-01' AS trade_date"),
        create_local_dataframe(spark, registry_rows, REGISTRY.columns),
    )

    assert collect_row_counts(
        result_df.select("attribute_id", "instrument_id", "place")
    ) == Counter([(2, 7, 1), *[(1, n, n + 1) for n in range(500)]])


def test_imputation_trains_on_wide_price_ranges_when_typical(spark):
    rows = [(n, 1, day(n), 10, 30 + n, 10, 30 + n) for n in range(20)]

    predictions = run_imputation(spark, [*rows, (99, 1, CUTOFF, 10, 40, 10, None)])

    assert predictions[99].predicted_close == pytest.approx(40, rel=1e-3)
