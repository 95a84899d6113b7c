"""Single-source shortest paths in an undirected graph with positive integer edge lengths.

Each pass advances two hops and writes only the frontier, the nodes whose distance improved. This
converges quickly on a well-connected graph, but the number of passes grows linearly on a long chain.
Later passes therefore also contract the graph: they bypass some low-degree nodes, which shortens every
chain, tree or narrow band by a constant fraction. The distances of the contracted nodes are derived
from their neighbours at the end.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import (
    enforce_foreign_key,
    skew_safe_join,
    find_orphan_rows,
)
from reelmart.sources.scratch import stage
from reelmart.sources.tables import union_all

# Contraction rewrites the graph, which is not worth it if the search finishes within this many passes.
_PASSES_BEFORE_CONTRACTION = 12
_MAX_CONTRACTION_DEGREE = 16
_MAX_UNION_PARTS = 16


def shortest_paths(edges: DataFrame, source_condition: str) -> DataFrame:
    """Return (node, distance) for every node reachable via the edges (a, b, length) from one matching ``source_condition``."""
    arcs, _ = stage(edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "length"))
    frontier, _ = stage(
        arcs.filter(source_condition).selectExpr("node", "0L AS distance").distinct()
    )
    distance_parts, contraction_stack = [frontier], []
    for iteration in count(1):
        first_hop = _relax_arcs(arcs, frontier)
        candidates = _min_distance_per_node(
            first_hop.union(_relax_arcs(arcs, first_hop))
        )
        known_distances = union_all(distance_parts).toDF("known_node", "known")
        frontier, metrics = stage(
            candidates.join(
                known_distances,
                F.expr("node = known_node AND known <= distance"),
                "left_anti",
            )
        )
        if not metrics["rows"]:
            break
        distance_parts = _compact_parts([*distance_parts, frontier])
        if iteration > _PASSES_BEFORE_CONTRACTION:
            arcs, incoming_arcs = _contract_graph(arcs, frontier, iteration)
            contraction_stack.append(incoming_arcs)
    for incoming_arcs in reversed(contraction_stack):
        distance_parts = _compact_parts(
            [
                *distance_parts,
                stage(_relax_arcs(incoming_arcs, union_all(distance_parts)))[0],
            ]
        )
    return _min_distance_per_node(union_all(distance_parts))


def _contract_graph(
    arcs: DataFrame, frontier: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Replace an independent set of nodes with shortcuts; return the new arcs and the arcs into the removed nodes.

    Of two neighbours, the one with the lower degree is removed. Frontier nodes are kept because their
    distances have not been propagated yet.
    """
    low_degree_nodes = find_orphan_rows(
        arcs.groupBy("node").count().filter(f"count <= {_MAX_CONTRACTION_DEGREE}"),
        frontier,
        "node",
    )
    low_degree_nodes, _ = stage(
        low_degree_nodes.selectExpr(
            "node", f"struct(count, xxhash64(node, {seed}), node) AS turn"
        )
    )
    conflicts = arcs.join(low_degree_nodes, "node").join(
        low_degree_nodes.toDF("other", "other_turn"), "other"
    )
    independent_set = low_degree_nodes.join(
        conflicts.filter("other_turn <= turn").select("node"), "node", "left_anti"
    )
    outgoing_arcs, _ = stage(enforce_foreign_key(arcs, independent_set, "node"))

    incoming_arcs = outgoing_arcs.selectExpr(
        "node", "other AS origin", "length AS approach"
    )
    shortcuts = (
        incoming_arcs.join(outgoing_arcs, "node")
        .filter("origin != other")
        .selectExpr("origin", "other", "approach + length")
    )
    for endpoint in ("node", "other"):
        arcs = find_orphan_rows(
            arcs, outgoing_arcs.selectExpr(f"node AS {endpoint}"), endpoint
        )
    contracted_arcs, _ = stage(
        arcs.union(shortcuts)
        .groupBy("node", "other")
        .agg(F.expr("min(length) AS length"))
    )
    return contracted_arcs, outgoing_arcs.selectExpr(
        "other AS node", "node AS other", "length"
    )


def _relax_arcs(arcs: DataFrame, distances: DataFrame) -> DataFrame:
    return _min_distance_per_node(
        skew_safe_join(arcs, distances, ["node"]).selectExpr(
            "other AS node", "distance + length AS distance"
        )
    )


def _min_distance_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.expr("min(distance) AS distance"))


def _compact_parts(parts: list[DataFrame]) -> list[DataFrame]:
    return (
        parts
        if len(parts) <= _MAX_UNION_PARTS
        else [stage(_min_distance_per_node(union_all(parts)))[0]]
    )
