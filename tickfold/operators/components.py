"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a leader: the node with the lowest hash among itself and its
neighbours. This shrinks each component by a constant fraction, so the iteration count grows with
the logarithm of the largest component's size rather than with its diameter, and each iteration is
cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tickfold.operators.joins import lookup_join
from tickfold.operators.scratch import ScratchSpace, MaterializedResult


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between ids ``a`` and ``b``.

    A component is labelled with one of its node ids. Nodes with only self-loops are excluded.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark, "contraction") as scratch:
        remaining = scratch.store(_normalize_edges(edges))
        leader_maps: list[MaterializedResult] = []
        while remaining.rows:
            leader_maps.append(
                scratch.store(_elect_leaders(remaining.frame, seed=len(leader_maps)))
            )
            remaining = scratch.store(_contract_edges(remaining.frame, leader_maps[-1]))

        labels = remaining.frame.toDF("node", "component").limit(0)
        for leaders in reversed(leader_maps):
            leader_labels = labels.withColumnRenamed("node", "leader")
            labels = leaders.frame.join(leader_labels, "leader", "left").select(
                "node", coalesce("component", "leader").alias("component")
            )
        return ScratchSpace(spark, "components").store(labels).frame


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("winner")
    )
    return candidates.groupBy("node").agg(
        min_by("winner", hash_node("winner")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: MaterializedResult) -> DataFrame:
    for endpoint in ("a", "b"):
        lookup_df = leaders.frame.toDF(endpoint, f"new_{endpoint}")
        edges = lookup_join(edges, lookup_df, [endpoint], lookup_rows=leaders.rows)
    return _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))
