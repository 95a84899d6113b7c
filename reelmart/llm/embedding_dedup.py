"""Cluster near-duplicate vectors by cosine similarity, using the verified pairs from all ``projection_passes``.

A vector with many links inside its window may have more outside it, and enumerating the pairs of
such a dense cluster is quadratic in its size. Each pass therefore records only the cluster's
connectivity, and the ``crowds`` module counts the links within it exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.crowds import count_dense_cluster_links
from reelmart.llm.projection_passes import find_window_edges
from reelmart.operators.graphs import connected_components_from_edges
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

SIMILARITY_THRESHOLD = 0.9
TARGET_RECALL = 0.999
WINDOW_SIZE = 128
DENSE_LINK_THRESHOLD = 32

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_IS_VALID_VECTOR = """
    coalesce(forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0), false)"""


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    window: int = WINDOW_SIZE,
    crowd_links: int = DENSE_LINK_THRESHOLD,
    seed: int = 0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return (id, n_links, component_id, kept) per row, linking pairs found with cosine similarity >= ``threshold``.

    Similarities are computed in double precision, and there are no false positives. A pair exactly at the
    threshold is found with probability at least ``recall``, regardless of local density. ``n_links`` is the
    number of other rows linked directly, ``component_id`` is the minimum id in the connected component, and
    ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors
    of different dimensions never link. Duplicate rows are all returned and link to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    df = df.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    # Identify equal vectors by a 128-bit hash so that joining the results back does not shuffle the vectors again.
    valid_df = df.filter(_IS_VALID_VECTOR).withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    agg_exprs = ("first(vector) AS vector", "min(id) AS least_id", "count(*) AS copies")
    distinct_df = (
        valid_df.groupBy(*_DIGEST_COLUMNS)
        .agg(*map(F.expr, agg_exprs))
        .sortWithinPartitions(*_DIGEST_COLUMNS)
    )
    nodes, _ = stage(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    edges, _ = stage(
        find_window_edges(nodes, threshold, recall, window, crowd_links, seed)
    )
    vectors = nodes.select("node", "vector")
    components = nodes.drop("vector").join(
        connected_components_from_edges(edges), "node", "left"
    )
    nodes, _ = stage(
        components.withColumn("component", F.coalesce("component", "node"))
    )

    labels = nodes.groupBy("component").agg(F.expr("min(least_id) AS component_id"))
    linked = skew_safe_join(nodes, labels, ["component"]).join(
        _count_links(nodes, vectors, edges, threshold), "node", "left"
    )
    results = linked.selectExpr(
        *_DIGEST_COLUMNS, "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    invalid_df = df.filter(f"NOT {_IS_VALID_VECTOR}").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    output_df = (
        skew_safe_join(valid_df, results, _DIGEST_COLUMNS)
        .drop("vector", *_DIGEST_COLUMNS)
        .unionByName(invalid_df)
    )
    return output_df.withColumn("kept", F.expr("id <=> component_id"))


def _count_links(
    nodes: DataFrame, vectors: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, links), the number of rows with a different vector that each node links to."""
    dense_flags = edges.filter("crowded").selectExpr("a AS node", "crowded").distinct()
    flagged_nodes = nodes.join(dense_flags, "node", "left")
    pairs = edges.filter("NOT crowded").drop("crowded")
    for side in ("a", "b"):
        endpoints = flagged_nodes.select("node", "copies", "crowded").toDF(
            side, f"{side}_copies", f"{side}_crowded"
        )
        pairs = skew_safe_join(pairs, endpoints, [side])
    sparse_pairs = pairs.filter("a_crowded IS NULL OR b_crowded IS NULL")
    counts = sparse_pairs.selectExpr(
        "stack(2, a, b_copies, b, a_copies) AS (node, links)"
    )
    dense_nodes, _ = stage(flagged_nodes.filter("crowded").join(vectors, "node"))
    counts = counts.unionByName(count_dense_cluster_links(dense_nodes, threshold))
    return counts.groupBy("node").agg(F.expr("sum(links) AS links"))
