"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is stored, so query plans stay short and a lost executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame

from callsheet.functions.expressions import named_columns
from callsheet.operators.frames import union_all
from callsheet.operators.skew import find_hot_keys, salted_join
from callsheet.sources.scratch import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` of the undirected (`node`, `other`) edges.

    The label is one of the component's nodes; nodes with only self-loops are omitted. This uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the lowest hash, the graph shrinks by a constant factor, and finished components drop out. The
    first iteration orders by node ID, which immediately collapses any star centred on its smallest node.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    active_edges = store(symmetric_edges.filter("node <> other").distinct())
    contractions = []
    for iteration in count():
        candidates = active_edges.selectExpr(
            "node", "explode(array(node, other)) AS nominee"
        )
        sort_key = f"xxhash64({iteration}, nominee)" if iteration else "0"
        leader_expr = f"min(struct({sort_key}, nominee)).nominee"
        leaders = store(
            candidates.groupBy("node").agg(*named_columns(leader=leader_expr))
        )
        contractions.append(leaders)
        # Edges are symmetric, so both endpoints have the same hot keys.
        hot = find_hot_keys(active_edges, "node")
        for _ in ("near end", "far end"):
            relabelled = salted_join(
                active_edges, leaders, ["node"], spread_by="other", hot=hot
            )
            active_edges = relabelled.selectExpr(
                "other AS node", "leader AS other"
            ).distinct()
        active_edges = store(active_edges.filter("node <> other"))
        if active_edges.isEmpty():
            break

    labels = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = salted_join(
            leaders, leader_labels, ["leader"], "left", spread_by="node"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node`'s single pointer to its terminal `target`, counting `hops`.

    Both are null for a node in, or leading into, a cycle. Pointer jumping doubles the length of
    unresolved paths on each iteration. If an iteration resolves no paths, only cycles remain.
    """
    edges = store(pointers.selectExpr("node", "target", "1L AS hops"))
    non_terminal_nodes = edges.selectExpr("node AS target", "true AS points_on")
    paths = store(
        salted_join(
            edges, non_terminal_nodes, ["target"], "left", spread_by="node"
        ).selectExpr("node", "target", "hops", "points_on IS NULL AS has_ended")
    )
    resolved = []
    while True:
        resolved.append(paths.filter("has_ended"))
        unresolved = paths.filter("NOT has_ended")
        if not paths.selectExpr(
            "bool_or(has_ended) AND NOT bool_and(has_ended)"
        ).first()[0]:
            break
        jumps = union_all([*resolved, unresolved]).selectExpr(
            "node AS target", "target AS next_target", "hops AS next_hops", "has_ended"
        )
        extended = salted_join(
            unresolved.drop("has_ended"), jumps, ["target"], spread_by="node"
        )
        paths = store(
            extended.selectExpr(
                "node", "next_target AS target", "hops + next_hops AS hops", "has_ended"
            )
        )
    return union_all([*resolved, unresolved.select("node")]).drop("has_ended")
