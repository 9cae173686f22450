"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic number of
iterations, and the total work is linear in the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import ForeignKey, join_many_to_one
from orderloom.session import checkpoint_to_parquet


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        relabelled = ForeignKey(edges, endpoint, other_endpoint).join_parents(
            relabelled, leaders.toDF(endpoint, f"leader_{endpoint}")
        )
    return _normalize_edges(relabelled.selectExpr("leader_a AS a", "leader_b AS b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``leader``, given undirected edges ``(a, b)`` between 64-bit ids.

    The leader is an arbitrary member of the component. Nodes with only self-loops are excluded.
    """
    leaders_by_iteration = []
    edges = checkpoint_to_parquet(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders_by_iteration.append(
            checkpoint_to_parquet(_pick_leaders(edges, seed=len(leaders_by_iteration)))
        )
        edges = checkpoint_to_parquet(_contract_edges(edges, leaders_by_iteration[-1]))

    components = edges.toDF("node", "leader")
    for leaders in reversed(leaders_by_iteration):
        with_final_leader = join_many_to_one(
            leaders, components.toDF("leader", "final"), "leader", "left", row_id="node"
        )
        components = with_final_leader.selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return checkpoint_to_parquet(components)
