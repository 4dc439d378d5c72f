"""Tests for table relationship discovery and equity record linkage. All names are fictional."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, md5

from tests.golden import RECORD_SCHEMA, TABLES
from tests.support import collect_row_counts, stages_run, table, write_tables
from tickfold.market import DIMENSION, QUARANTINE
from tickfold.operators import edit_distance, linkage
from tickfold.operators.denormalize import Field, Link, denormalize
from tickfold.operators.dimension import describe_equities
from tickfold.operators.discovery import discover_relationships
from tickfold.operators.edit_distance import find_candidate_pairs, edit_distance_join
from tickfold.operators.scratch import ScratchSpace
from tickfold.plans import dimension, linking
from tickfold.queries.links import DIMENSION_STEPS, MASTER_TABLES
from tickfold.sources.frames import create_local_dataframe
from tickfold.workspace import Workspace


def reference_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def add_typos(rng, text, num_edits, alphabet="ABÉ語😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def texts(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "value string")


def test_dimension_join_keys_are_top_ranked_relationships(spark, sample_dir):
    workspace = Workspace(spark, sample_dir)

    relationships = discover_relationships(
        {name: workspace.table(name) for name in MASTER_TABLES}
    )

    assert relationships.keys == [Field(name, "id") for name in MASTER_TABLES]
    assert [
        {*map(str, relationships.between(*step.split(":")))} for step in DIMENSION_STEPS
    ] == [
        {"equity.id", "instrument.id"},
        {"instrument.id", "fin_element.id"},
        {"equity.id", "equity_future.equity_id"},
        {"equity_future.id", "index_future.id"},
        {"index_future.index_id", "market_index.id"},
    ]


def test_discovery_requires_unique_non_null_keys_and_containment_above_half(spark):
    rows = [(1, 1, "x"), (2, 1, "x"), (None, 1, "x"), (3, 9, "x")]
    tables = {
        "child": create_local_dataframe(
            spark, rows, "`a.b` int, parent smallint, note string"
        ),
        "parent": spark.range(1, 3),
        "apart": spark.range(50, 60),
    }

    relationships = discover_relationships(tables)

    assert sorted(relationships.links.collect()) == [
        ("child.a.b", "parent.id", 3, 2, 2 / 3, 2, 1, True),
        ("child.parent", "parent.id", 2, 1, 0.5, 3, 3, False),
    ]
    with pytest.raises(LookupError):
        relationships.between("apart", "child")


def test_denormalize_matches_left_joins_with_skewed_and_orphaned_keys(spark):
    shops = spark.range(40).selectExpr("id", "nullif(id % 7, 1) AS town")
    towns = spark.range(5).selectExpr("id AS town", "string(id) AS name")
    sales = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 3, id % 50 + 9) shop", "id % 4 AS kind"
    )
    tables = {"shops": shops, "towns": towns, "sales": sales, "unread": None}
    links = [
        ("sales.shop", "shops.id"),
        ("shops.town", "towns.town"),
        ("unread.x", "shops.id"),
    ]
    links = [Link.of(*link) for link in links]
    columns = {"id": "shops.id", "name": "towns.name", "kind": "sales.kind"}

    denormalized = denormalize(tables, "shops", links, columns)

    joined = shops.join(towns, "town", "left").join(
        sales, col("shop") == col("id"), "left"
    )
    assert collect_row_counts(denormalized) == collect_row_counts(
        joined.select(*columns).distinct()
    )
    for invalid_links in (links[:1], [*links, links[0]], [Link.of("a.b", "c.d")]):
        with pytest.raises(ValueError, match="lead"):
            denormalize(tables, "shops", invalid_links, columns)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    right_values = {
        "".join(rng.choices("ABÉ😀", k=length))
        for length in [0, 1, 3, 4, 11, 13, 40] * 10
    }
    left_values = {
        add_typos(rng, text, rng.randint(0, 3)) for text in sorted(right_values) * 4
    }

    actual = edit_distance_join(
        texts(spark, [*left_values, None]), texts(spark, right_values), edits
    )

    pairs = [
        (left, right, reference_edit_distance(left, right))
        for left in left_values
        for right in right_values
    ]
    assert collect_row_counts(actual) == Counter(
        pair for pair in pairs if pair[2] <= edits
    )


def test_common_suffix_does_not_inflate_candidate_pairs(spark):
    names = spark.range(1000).selectExpr(
        "left(md5(string(id)), 9) || ' PARTICIPACOES S.A.'"
    )

    assert find_candidate_pairs(names, names, edits=2).count() < 2000


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_record_linkage_matches_brute_force_for_any_frequency_threshold(spark, crowd):
    rng = random.Random(1)
    max_edits = {"code": 1, "short": 0, "name": 2}
    pools = [
        [add_typos(rng, base, 3) for _ in range(25)]
        for base in ("ABBA", "AB", "ABABÉBA")
    ]
    pools = [
        [*pool, *pool[:3] * 5, None, "", " ", f" {pool[0].lower()} "] for pool in pools
    ]
    entities = [(n, *map(rng.choice, pools)) for n in range(80)]
    sampled_entities = enumerate(rng.choices(entities, k=90))
    records = [
        (n, *(value and add_typos(rng, value, n % 3) for value in row[1:]))
        for n, row in sampled_entities
    ]
    records += [(90, None, "", None), (91, *records[0][1:])]
    schema_suffix = "bigint, code string, short string, name string"

    actual = linkage.link_records(
        ScratchSpace(spark, "test"),
        create_local_dataframe(
            spark, records + records[:5], f"record_id {schema_suffix}"
        ),
        create_local_dataframe(spark, entities, f"id {schema_suffix}"),
        max_edits,
        crowd=crowd,
    )

    def normalize_fields(row):
        return [(value or "").strip(" ").encode().upper().decode() for value in row[1:]]

    def compute_expected_link(record):
        ranks = []
        for entity in entities:
            fields = zip(
                normalize_fields(record), normalize_fields(entity), max_edits.values()
            )
            distances = [
                reference_edit_distance(a, b)
                for a, b, limit in fields
                if a and b and reference_edit_distance(a, b) <= limit
            ]
            ranks += [(-len(distances), sum(distances), entity[0])] * bool(distances)
        neg_match_count, total_distance, best_id = min(ranks, default=(0, None, None))
        is_unambiguous = (
            sum(rank[:2] == (neg_match_count, total_distance) for rank in ranks) == 1
        )
        return (
            record[0],
            len(ranks),
            best_id,
            -neg_match_count,
            total_distance,
            neg_match_count <= -2 and is_unambiguous,
        )

    assert collect_row_counts(actual) == Counter(map(compute_expected_link, records))


def test_record_linkage_recovers_ids_of_sample_equities_with_typos(spark, sample_dir):
    rng = random.Random(2)
    max_edits = linking.MAX_EDIT_DISTANCES
    equities = describe_equities(Workspace(spark, sample_dir)).select("id", *max_edits)
    records = [
        (
            equity_id,
            *(
                value and add_typos(rng, value, rng.randint(0, 1), "XYZ")
                for value in values
            ),
        )
        for equity_id, *values in equities.collect()
    ]
    records = create_local_dataframe(spark, records, equities.schema).withColumnRenamed(
        "id", "record_id"
    )

    links = linkage.link_records(
        ScratchSpace(spark, "test"), records, equities, max_edits
    ).collect()

    is_correct = [link.entity_id == link.record_id for link in links if link.linked]
    assert sum(is_correct) >= 0.9 * len(links) and sum(is_correct) >= 0.99 * len(
        is_correct
    )


def test_linked_record_moves_from_quarantine_to_dimension_exactly_once(spark, tmp_path):
    unmatched_record = tuple(TABLES["equity_record"].to_pylist()[2].values())
    typo_record = (
        4,
        *unmatched_record[1:4],
        "br4 ",
        "DDDX3",
        "Dleta",
        "IDX7",
        *[None] * 5,
    )
    tables = {
        **TABLES,
        "equity_record": table(
            RECORD_SCHEMA, [unmatched_record, typo_record, typo_record]
        ),
    }
    workspace = Workspace(
        spark, write_tables(tmp_path, tables), str(tmp_path / "target")
    )
    records = workspace.table("equity_record")
    warehouse = workspace.warehouse
    dimension.append_records(records, warehouse)

    for _ in range(2):
        linking.link_records(records, workspace, warehouse)
        linking.admit_linked_records(warehouse)

    assert collect_row_counts(warehouse.read(linking.LINKED_RECORDS)) == {
        (*typo_record[:3], 4, *typo_record[4:]): 2
    }
    assert collect_row_counts(warehouse.read(DIMENSION).where("name = 'Dleta'")) == {
        (4, *typo_record[4:]): 1
    }
    assert ["Nobody" in row.record for row in warehouse.read(QUARANTINE).collect()] == [
        True
    ]


def test_signatures_from_single_partition_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_distance, "_SIGNATURES_PER_TASK", 20_000, raising=False)
    names = spark.range(0, 300, numPartitions=1).select(md5(col("id").cast("string")))

    with stages_run(spark) as stages:
        assert edit_distance_join(names, names, edits=2).count() == 300

    assert (
        max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages)
        <= 20_000
    )
