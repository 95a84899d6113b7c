"""Graph algorithms on *memberships*: distinct (grp, member) rows of two bigint ids.

Members are neighbours when they share a group, but those pairs are never materialised. Every step
joins through the group instead, so a group of a million members costs a million rows. Each loop
pass is staged to scratch storage, which truncates the lineage and survives executor loss.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import (
    enforce_foreign_key,
    skew_safe_join,
    find_orphan_rows,
)
from reelmart.operators.paths import shortest_paths
from reelmart.sources.scratch import stage
from reelmart.sources.tables import union_all

_STEPS_PER_PASS = 2
# The more memberships remain, the more BFS levels are worth running before converting them to an edge list.
_MEMBERSHIPS_PER_LEVEL = 2_000
_MAX_BFS_LEVELS = 100


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (member, component) for every member, where ``component`` is the id of a member of that component."""
    # Convert each group to a star graph. The centre's self-loop ensures that isolated members get a label.
    centres = memberships.groupBy("grp").agg(F.expr("min(member) AS b"))
    star_edges = skew_safe_join(memberships, centres, ["grp"]).selectExpr(
        "member AS a", "b"
    )
    return connected_components_from_edges(star_edges).toDF("member", "component")


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the undirected edges (a, b); ``component`` is one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash. This removes a constant fraction of the nodes per pass regardless of the
    graph's shape, so even a long chain takes only a logarithmic number of passes.
    """
    edges, _ = stage(edges.select("a", "b"))
    label_mappings = []
    for seed in count():
        neighbours = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, other)"
        ).selectExpr(
            "node",
            f"if(xxhash64(node, {seed}) < xxhash64(other, {seed}), node, other) AS other",
        )
        mapping, _ = stage(
            neighbours.groupBy("node").agg(
                F.expr(f"min_by(other, xxhash64(other, {seed})) AS label")
            )
        )
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted_edges = edges.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, metrics = stage(contracted_edges.distinct())
        if not metrics["rows"]:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        # A label that is absent from later passes had no edges left, so it is final.
        joined = skew_safe_join(
            mapping, labels.toDF("label", "later_label"), ["label"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(later_label, label) AS label")
    return labels.toDF("node", "component")


def distances(memberships: DataFrame, source: int) -> DataFrame:
    """Return (member, distance) for every member reachable from ``source``, where one hop is one shared group.

    Runs a breadth-first search. A small frontier is broadcast, so the memberships are only scanned, and
    visited groups are pruned whenever they make up half of the memberships. Very deep graphs fall back
    to ``shortest_paths``, which then only has to contract the unvisited part of the graph.
    """
    frontier, _ = stage(
        memberships.filter(F.col("member") == source).select("member").distinct()
    )
    distance_parts = [frontier.selectExpr("member", "0 AS distance")]
    groups = memberships.select("grp").limit(0)
    visited_groups = []
    visited_count = 0
    remaining_count = memberships.count()
    for level in range(1, _MAX_BFS_LEVELS + 1):
        groups, inbound_count = _expand_frontier(memberships, frontier, groups)
        frontier, outbound_count = _expand_frontier(memberships, groups, frontier)
        if not outbound_count:
            return union_all(distance_parts)
        distance_parts.append(frontier.selectExpr("member", f"{level} AS distance"))
        visited_groups.append(groups)
        visited_count = visited_count + inbound_count + outbound_count
        remaining_count = remaining_count - inbound_count - outbound_count
        if level * _MEMBERSHIPS_PER_LEVEL > remaining_count:
            break
        if visited_count >= remaining_count:
            memberships, _ = stage(
                find_orphan_rows(memberships, union_all(visited_groups), "grp")
            )
            visited_groups, visited_count = [], 0
    unvisited = (
        find_orphan_rows(memberships, union_all(visited_groups), "grp")
        if visited_groups
        else memberships
    )
    # All members of the last frontier have the same distance, so collapse them into a single source node.
    with_origin = skew_safe_join(
        unvisited, frontier.withColumn("origin", F.lit(source)), ["member"], "left"
    )
    deep_distances = _compute_deep_graph_distances(
        with_origin.selectExpr("grp", "coalesce(origin, member) AS member").distinct(),
        source,
    )
    return union_all(
        [
            *distance_parts,
            deep_distances.filter("distance > 0").selectExpr(
                "member", f"distance + {level} AS distance"
            ),
        ]
    )


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, previous: DataFrame
) -> tuple[DataFrame, int]:
    """Return the groups or members adjacent to ``frontier`` but not in ``previous``, and the number of edges to them."""
    (from_column,), (to_column,) = frontier.columns, previous.columns
    neighbours = (
        enforce_foreign_key(memberships, frontier, from_column)
        .groupBy(to_column)
        .count()
    )
    next_frontier, metrics = stage(
        neighbours.join(previous, to_column, "left_anti"),
        links="coalesce(sum(count), 0)",
    )
    return next_frontier.select(to_column), metrics["links"]


def _compute_deep_graph_distances(memberships: DataFrame, source: int) -> DataFrame:
    # Encode members as even node ids and groups as odd ones, so one hop spans two edges.
    node_exprs = (
        f"CAST({column} AS DECIMAL(19, 0)) * 2 + {parity}"
        for parity, column in enumerate(("member", "grp"))
    )
    edges = memberships.selectExpr(*node_exprs, "1L").toDF("a", "b", "length")
    member_distances = shortest_paths(edges, f"node = {2 * source}BD").filter(
        "node % 2 = 0"
    )
    return member_distances.selectExpr(
        "node div 2 AS member", "int(distance div 2) AS distance"
    )


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return (member, degree, score): PageRank on the undirected member-group graph, with mean 1 over all nodes.

    A step from members to groups and back is a map x -> base + Mx with M >= 0. If it changes no
    score by more than ``tolerance`` times that member's base, every score is within the same
    relative error of the fixed point, and iteration stops. The eigenvalues of M are real and lie
    between 0 and the squared damping, so Chebyshev acceleration applies and cuts the steps to a third.
    """
    reset_probability = 1 - damping
    spectral_radius = damping**2
    # Sort by group so that each group's contributions are partially aggregated before the shuffle.
    memberships, _ = stage(memberships.orderBy("grp", "member"))
    group_sizes = memberships.groupBy("grp").agg(F.expr("count(*) AS size"))
    state, initial_metrics = stage(
        skew_safe_join(memberships, group_sizes, ["grp"])
        .groupBy("member")
        .agg(
            F.expr("count(*) AS degree"),
            F.expr(f"{reset_probability}D * (1 + {damping}D * sum(1 / size)) AS base"),
        ),
        per_edge=f"coalesce(sum(base) / sum(degree) * {spectral_radius / (1 - spectral_radius)}D, 0)",
    )
    # Initialise the scores assuming that every edge contributes equally.
    state = state.selectExpr(
        "*",
        f"base + degree * {initial_metrics['per_edge']}D AS score",
        "score AS previous",
    )
    weights = _chebyshev_weights(spectral_radius)
    while True:
        # Steps within one pass reuse the two shuffles of the memberships.
        for weight in islice(weights, _STEPS_PER_PASS):
            state = _page_rank_step(memberships, state, spectral_radius, weight)
        state, metrics = stage(
            state, moved="coalesce(max(abs(stepped - previous) / base), 0)"
        )
        if metrics["moved"] <= tolerance:
            return state.selectExpr("member", "degree", "stepped AS score")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield each step's extrapolation weight, applied relative to the scores from two steps earlier."""
    scaled_radius = spectral_radius / (2 - spectral_radius)
    weight = 2.0
    yield 1.0
    while True:
        weight = 1 / (1 - scaled_radius**2 * weight / 4)
        yield weight


def _page_rank_step(
    memberships: DataFrame, state: DataFrame, spectral_radius: float, weight: float
) -> DataFrame:
    """Run one step: ``stepped`` is the plain update, ``score`` the accelerated one and ``previous`` the input score."""
    member_contributions = skew_safe_join(
        memberships, state.selectExpr("member", "score / degree AS share"), ["member"]
    )
    group_contributions = member_contributions.groupBy("grp").agg(
        F.expr(f"avg(share) * {spectral_radius}D AS share")
    )
    received = (
        skew_safe_join(memberships, group_contributions, ["grp"])
        .groupBy("member")
        .agg(F.expr("sum(share) AS received"))
    )
    return state.join(received, "member").selectExpr(
        "member",
        "degree",
        "base",
        "base + received AS stepped",
        "score AS previous",
        f"previous + {weight}D * (score + {2 / (2 - spectral_radius)}D * (base + received - score) - previous) AS score",
    )
