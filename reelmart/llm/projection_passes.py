"""Find similar vectors with sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to the sign bits of random projections, sorts by the hash, and compares
each vector with its neighbours in a sliding window. Similar vectors share long hash prefixes, so they
tend to fall in the same window.

Shuffling every vector once per pass would dominate the cost. Instead, the sort carries only a sketch of
additional sign bits, and a vector is joined back only if its window contains a similar sketch.

Vectors that share a hash prefix in a pass form a bucket. Meeting the target recall requires comparing all
pairs in each bucket. In dense regions a bucket can exceed the window, so it is also compared tile by tile.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import sliced_udf
from reelmart.llm.crowds import TILE_ROWS, explode_tile_pairs
from reelmart.llm.pass_count import estimate_passes_and_prefix_bits
from reelmart.llm.scans import with_sparse_rank, compact_ranks
from reelmart.llm.vectors import (
    SIGN_BITS,
    to_scaled_matrix,
    group_by_length,
    pairwise_cosines,
    random_hyperplane_hashes,
)
from reelmart.operators.graphs import connected_components_from_edges
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

_SKETCH_COLUMNS = ("sketch_0", "sketch_1", "sketch_2")
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_MISS_RATE = 0.1
_WINDOWS_PER_CHUNK = 8
_BUCKET_COLUMNS = ("pass", "length", "prefix")
_EDGE_SCHEMA = "a bigint, b bigint, crowded boolean"


def find_window_edges(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    window: int,
    min_dense_degree: int,
    seed: int,
) -> DataFrame:
    """Return the distinct edges (a, b, crowded) found across all passes over ``nodes`` (node, vector).

    Each edge is a verified pair with a < b, unless ``crowded`` is set. In that case ``a`` is a dense node,
    with at least ``min_dense_degree`` edges in some window or tile pair, and ``b`` is a node in the same
    connected component. Individual pairs of dense nodes are omitted.
    """
    num_passes, prefix_bits = estimate_passes_and_prefix_bits(
        nodes, threshold, (1 - recall) * (1 - _SKETCH_MISS_RATE), window, seed
    )
    hashed, _ = stage(_compute_lsh_hashes(nodes, num_passes, seed))
    sort_keys = hashed.selectExpr(
        "node", "length", *_SKETCH_COLUMNS, "posexplode(hashes) AS (pass, hash)"
    )
    max_distance = _max_sketch_distance(threshold, (1 - recall) * _SKETCH_MISS_RATE)
    sorted_df = with_sparse_rank(
        sort_keys, ["pass", "length", "hash", "node"], "place"
    ).drop("hash")
    candidates, _ = stage(_filter_by_sketch_distance(sorted_df, window, max_distance))

    # Chunks overlap by one window, so every pair of neighbours falls within a single chunk.
    chunk_size = window * _WINDOWS_PER_CHUNK
    chunk_id = F.expr(
        f"explode(sequence(greatest(place - {window}, 0) div {chunk_size}, place div {chunk_size}))"
    )
    chunks = (
        compact_ranks(candidates, "place")
        .join(nodes.select("node", "vector"), "node")
        .withColumn("chunk", chunk_id)
    )

    def verify_chunk(table: pa.Table) -> pa.Table:
        positions = table["place"].to_numpy()
        sketches = _get_sketch_matrix(table)
        matrix = to_scaled_matrix(table["vector"])
        left, right = np.nonzero(
            np.triu(pairwise_cosines(matrix, matrix) >= threshold, 1)
        )
        # Apply the sketch filter to every pair so the result does not depend on batch boundaries.
        is_candidate = (
            _hamming_distance(sketches[:, left], sketches[:, right]) <= max_distance
        )
        is_candidate &= np.abs(positions[left] - positions[right]) <= window
        return _pairs_to_edges(
            table["node"].to_numpy(),
            left[is_candidate],
            right[is_candidate],
            min(min_dense_degree, window),
        )

    edges, _ = stage(
        chunks.groupBy("pass", "length", "chunk")
        .applyInArrow(verify_chunk, _EDGE_SCHEMA)
        .distinct()
    )

    buckets = sort_keys.withColumn(
        "prefix", F.shiftright("hash", SIGN_BITS - prefix_bits)
    ).select("node", *_BUCKET_COLUMNS)
    oversized_buckets, metrics = stage(
        buckets.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(f"count > {window + 1}")
        .drop("count")
    )
    if not metrics["rows"]:
        return edges
    dense_clusters = connected_components_from_edges(
        edges.filter("crowded")
    ).withColumnRenamed("component", "crowd")
    members, _ = stage(
        skew_safe_join(buckets, oversized_buckets, _BUCKET_COLUMNS).join(
            dense_clusters, "node", "left"
        )
    )
    return edges.unionByName(
        _find_bucket_edges(members, nodes, threshold, min_dense_degree)
    ).distinct()


def _find_bucket_edges(
    members: DataFrame, nodes: DataFrame, threshold: float, min_dense_degree: int
) -> DataFrame:
    """Find edges among the ``members`` (node, crowd) of each bucket, skipping pairs in the same dense cluster.

    The ``crowd`` column identifies the cluster. A bucket's largest cluster (its core) is compared only with
    the remaining members, which avoids quadratic cost for a large group of near duplicates.
    """
    cluster_sizes = members.groupBy(*_BUCKET_COLUMNS, "crowd").agg(
        F.expr("count(*) AS size")
    )
    largest_cluster = F.expr(
        "max(struct(size, crowd)) FILTER (WHERE crowd IS NOT NULL) AS core"
    )
    bucket_stats = cluster_sizes.groupBy(*_BUCKET_COLUMNS).agg(
        largest_cluster, F.expr("sum(size) AS size")
    )
    tile_counts = bucket_stats.selectExpr(
        *_BUCKET_COLUMNS,
        "core.crowd AS core_crowd",
        f"ceil(coalesce(core.size, 0) / {TILE_ROWS}) AS core_tiles",
        f"ceil((size - coalesce(core.size, 0)) / {TILE_ROWS}) AS fringe_tiles",
    )
    members = skew_safe_join(members, tile_counts, _BUCKET_COLUMNS).join(
        nodes.select("node", "vector"), "node"
    )
    members = members.withColumns(
        {
            "in_core": F.expr("(crowd = core_crowd) IS TRUE"),
            "crowd": F.coalesce("crowd", "node"),
        }
    )

    def compare_tiles(key: tuple, table: pa.Table) -> pa.Table:
        matrix = to_scaled_matrix(table["vector"])
        tile_ids = table["tile"].to_numpy()
        cluster_ids = table["crowd"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(tile_ids == tile_id.as_py()) for tile_id in key[-2:]
        )
        is_edge = (
            pairwise_cosines(matrix[low_rows], matrix[high_rows]) >= threshold
        ) & (cluster_ids[low_rows, None] != cluster_ids[high_rows])
        left, right = np.nonzero(np.triu(is_edge, 1) if key[-2] == key[-1] else is_edge)
        return _pairs_to_edges(
            table["node"].to_numpy(), low_rows[left], high_rows[right], min_dense_degree
        )

    tile_pairs = explode_tile_pairs(
        members, *_BUCKET_COLUMNS, "node", "crowd", "vector"
    )
    return tile_pairs.groupBy(*_BUCKET_COLUMNS, "low", "high").applyInArrow(
        compare_tiles, _EDGE_SCHEMA
    )


def _max_sketch_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    num_bits = SIGN_BITS * len(_SKETCH_COLUMNS)
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
        for n in range(num_bits + 1)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))


def _get_sketch_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([table[column].to_numpy() for column in _SKETCH_COLUMNS])


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint8)


def _compute_lsh_hashes(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Compute each node's vector ``length``, sketch columns and ``hashes`` (one sign-bit hash per pass)."""
    num_hashes = len(_SKETCH_COLUMNS) + num_passes

    def hash_vectors(vectors: pa.ListArray) -> pa.Array:
        hashes = np.empty((len(vectors), num_hashes), np.int64)
        for positions, matrix in group_by_length(vectors):
            hashes[positions] = np.column_stack(
                [random_hyperplane_hashes(matrix, seed, i) for i in range(num_hashes)]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_hashes, hashes.ravel()
        )

    return nodes.withColumn(
        "strings", sliced_udf(hash_vectors, "array<bigint>")("vector")
    ).selectExpr(
        "node",
        "size(vector) AS length",
        *(f"strings[{i}] AS {column}" for i, column in enumerate(_SKETCH_COLUMNS)),
        f"slice(strings, {len(_SKETCH_COLUMNS) + 1}, {num_passes}) AS hashes",
    )


def _filter_by_sketch_distance(
    sorted_df: DataFrame, window: int, max_distance: int
) -> DataFrame:
    """Keep rows that have a similar sketch within their window, or whose window crosses a batch boundary."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _get_sketch_matrix(batch)
            keep_mask = np.ones(len(batch), bool)
            keep_mask[window:-window] = False
            for offset in range(1, min(window + 1, len(batch))):
                is_close = (
                    _hamming_distance(sketches[:, offset:], sketches[:, :-offset])
                    <= max_distance
                )
                keep_mask[offset:] |= is_close
                keep_mask[:-offset] |= is_close
            yield batch.filter(keep_mask)

    return sorted_df.mapInArrow(filter_batches, sorted_df.schema)


def _pairs_to_edges(
    node_ids: np.ndarray, left: np.ndarray, right: np.ndarray, min_dense_degree: int
) -> pa.Table:
    """Convert a chunk's verified pairs to edges, reducing each connected component of dense nodes to a star graph."""
    is_dense = (
        np.bincount(np.concatenate([left, right]), minlength=len(node_ids))
        >= min_dense_degree
    )
    both_dense = is_dense[left] & is_dense[right]
    pairs = np.sort([node_ids[left[~both_dense]], node_ids[right[~both_dense]]], axis=0)

    left = left[both_dense]
    right = right[both_dense]
    roots = np.arange(len(node_ids))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    a, b = np.hstack([pairs, [node_ids[is_dense], node_ids[roots[is_dense]]]])
    return pa.table({"a": a, "b": b, "crowded": np.arange(len(a)) >= pairs.shape[1]})
