"""Count links exactly within dense clusters of vectors, without materializing all pairs.

By the triangle inequality, two vectors within half the threshold angle of a pivot are within the
threshold angle of each other. These core members need no pairwise comparison, so a cluster of near
duplicates costs one cosine per member regardless of its size. Only the remaining (fringe) members
are compared with the rest of the cluster, tile by tile in separate tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.vectors import (
    to_scaled_matrix,
    group_by_length,
    pairwise_cosines,
    normalize_rows,
)
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

TILE_ROWS = 1_024
# Safety margin, well above the floating-point error of a cosine.
_COSINE_MARGIN = 1e-9


def count_dense_cluster_links(
    members: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return partial link counts (node, links), to be summed per node.

    A node's total is the sum of ``copies`` over the other members of its component that it links to.
    ``members`` must have the columns node, component, vector and copies.
    """
    pivots = members.groupBy("component").agg(
        F.expr("min_by(vector, xxhash64(node)) AS pivot")
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + _COSINE_MARGIN
    in_core = (
        F.arrow_udf(_row_cosines, "double")("vector", "pivot") >= core_threshold
    ).alias("in_core")
    members, _ = stage(
        skew_safe_join(members, pivots, ["component"]).select(
            "node", "component", "vector", "copies", in_core
        )
    )
    component_sizes = members.groupBy("component").agg(
        F.expr(f"ceil(count_if(NOT in_core) / {tile_rows}) AS fringe_tiles"),
        F.expr(f"ceil(count_if(in_core) / {tile_rows}) AS core_tiles"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
    )
    members = skew_safe_join(members, component_sizes, ["component"])

    def count_links(key: tuple, group: pa.Table) -> pa.Table:
        matrix = to_scaled_matrix(group["vector"])
        tile_ids = group["tile"].to_numpy()
        adjacency = pairwise_cosines(matrix, matrix) >= threshold
        np.fill_diagonal(adjacency, False)
        if key[1] != key[2]:
            adjacency &= tile_ids[:, None] != tile_ids
        return pa.table(
            {"node": group["node"], "links": adjacency @ group["copies"].to_numpy()}
        )

    tile_pairs = explode_tile_pairs(members, "node", "component", "vector", "copies")
    fringe_links = tile_pairs.groupBy("component", "low", "high").applyInArrow(
        count_links, "node bigint, links bigint"
    )
    return (
        members.filter("in_core")
        .selectExpr("node", "core_copies - copies AS links")
        .unionByName(fringe_links)
    )


def explode_tile_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Return each member's ``columns`` and ``tile`` once per tile pair (low, high) that includes it.

    Core tiles are never paired with each other. ``members`` must also have the columns node and
    in_core, and the per-group tile counts fringe_tiles and core_tiles.
    """
    tile_expr = "if(in_core, fringe_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), fringe_tiles))"
    partner_expr = (
        "explode(sequence(0L, fringe_tiles + if(in_core, 0, core_tiles) - 1))"
    )
    return (
        members.filter("fringe_tiles > 0")
        .selectExpr(*columns, f"{tile_expr} AS tile", f"{partner_expr} AS partner")
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )


def _row_cosines(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
    """Compute the cosine similarity between each vector and the pivot in the same row."""
    cosines = np.empty(len(vectors))
    for indices, matrix in group_by_length(vectors):
        cosines[indices] = (
            normalize_rows(matrix)
            * normalize_rows(to_scaled_matrix(pivots.take(indices)))
        ).sum(axis=1)
    return pa.array(cosines)
