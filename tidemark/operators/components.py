"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is merged into the member of its neighbourhood with the smallest hash. Reseeding the hash
each iteration removes a constant fraction of the nodes regardless of graph topology, so even a long chain converges in
a logarithmic number of iterations, and a high-degree node costs no more than a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.session import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
        )
        .groupBy("node")
        .agg(*exprs(f"min_by(candidate, xxhash64(candidate, {seed})) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        skew_join(edges, leaders.toDF("a", "a_leader"), "a")
        .transform(skew_join, leaders.toDF("b", "b_leader"), "b")
        .filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each non-isolated `node` and its `component`, identified by its smallest node."""
    edges = materialize(edges.filter("a != b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = skew_join(
            leaders, roots.toDF("leader", "root"), "leader", "left"
        ).selectExpr("node", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    component_ids = roots.groupBy("leader").agg(*exprs("min(node) AS component"))
    return skew_join(roots, component_ids, "leader").select("node", "component")
