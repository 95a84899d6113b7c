"""Estimate the number of random projection passes needed for a table of vectors.

The larger and more directionally skewed the dataset, the more non-neighbors sort between two similar
vectors. To measure this, sampled probe vectors are paired with synthetic neighbors exactly at the
similarity threshold, and one full scan counts the non-neighbors between each pair in several trial sort orders.

The sample only balances the workload. The recall guarantee comes from ``estimate_passes_and_prefix_bits``
and holds for any pair.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.vectors import (
    SIGN_BITS,
    group_by_length,
    pairwise_cosines,
    random_hyperplane_hashes,
    normalize_rows,
)

NUM_PROBES = 128
_NUM_TRIALS = 32
# The prefix length for the estimated pass count gives buckets of about one window. Extra bits make most buckets fit.
_SPARE_BITS = 2


def estimate_passes_and_prefix_bits(
    nodes_df: DataFrame, threshold: float, miss_rate: float, window_size: int, seed: int
) -> tuple[int, int]:
    """Return (passes, prefix bits) so that a pair at the threshold never shares a prefix with probability <= ``miss_rate``.

    This probability depends only on the angle between the pair, not on the density of nearby vectors.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_probs = (
        bit_match_prob**prefix_bits for prefix_bits in range(SIGN_BITS + 1)
    )
    passes_by_bits = [
        math.ceil(math.log(miss_rate) / math.log1p(-prob)) if prob < 1 else 1
        for prob in collision_probs
    ]
    estimated_passes = estimate_pass_count(
        nodes_df, threshold, miss_rate, window_size, seed
    )
    prefix_bits = min(
        bisect_right(passes_by_bits, estimated_passes) - 1 + _SPARE_BITS, SIGN_BITS
    )
    return passes_by_bits[prefix_bits], prefix_bits


def estimate_pass_count(
    nodes_df: DataFrame, threshold: float, miss_rate: float, window_size: int, seed: int
) -> int:
    """Estimate the passes needed for a pair at the threshold to share a window with probability ``1 - miss_rate``.

    The per-pass success rate is the lower quartile across ``NUM_PROBES`` probes, so denser regions have lower recall.
    """
    sample = (
        nodes_df.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(NUM_PROBES)
        .toArrow()["vector"]
    )
    rng = np.random.default_rng(seed + 1)
    probes_by_dim = {}
    for probe_ids, probes in group_by_length(sample):
        hash_bounds = [
            [
                random_hyperplane_hashes(vectors, seed, trial)
                for vectors in (
                    probes,
                    _sample_vectors_at_cosine(probes, threshold, rng),
                )
            ]
            for trial in range(_NUM_TRIALS)
        ]
        probes_by_dim[probes.shape[1]] = probe_ids, probes, np.sort(hash_bounds, axis=1)

    def count_non_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_NUM_TRIALS, NUM_PROBES), np.int64)
        for matrix in (
            matrix
            for batch in batches
            for _, matrix in group_by_length(batch["vector"])
        ):
            if matrix.shape[1] in probes_by_dim:
                probe_ids, probes, hash_bounds = probes_by_dim[matrix.shape[1]]
                is_non_neighbor = pairwise_cosines(matrix, probes) < threshold
                for trial, (low, high) in enumerate(hash_bounds):
                    hashes = random_hyperplane_hashes(matrix, seed, trial)[:, None]
                    counts[trial, probe_ids] += (
                        is_non_neighbor & (low <= hashes) & (hashes <= high)
                    ).sum(axis=0)
        trial, probe = np.nonzero(counts)
        yield pa.record_batch(
            {"trial": trial, "probe": probe, "strangers": counts[trial, probe]}
        )

    counts_df = nodes_df.select("vector").mapInArrow(
        count_non_neighbors, "trial bigint, probe bigint, strangers bigint"
    )
    missed_df = (
        counts_df.groupBy("trial", "probe")
        .agg(F.expr("sum(strangers) AS strangers"))
        .filter(f"strangers >= {window_size}")
    )
    miss_counts = np.bincount(
        missed_df.toArrow()["probe"].to_numpy(), minlength=len(sample)
    )
    if not miss_counts.any():
        return 1
    # Smooth with one pseudo-trial at the overall miss rate so that the estimate is never exactly 0 or 1.
    miss_rate_per_pass = (
        np.quantile(miss_counts, 0.75)
        + miss_counts.sum() / (len(sample) * _NUM_TRIALS + 1)
    ) / (_NUM_TRIALS + 1)
    return math.ceil(math.log(miss_rate) / math.log(miss_rate_per_pass))


def _sample_vectors_at_cosine(
    matrix: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random vector with the given cosine similarity to each row."""
    unit_vectors = normalize_rows(matrix)
    noise = rng.standard_normal(matrix.shape)
    if matrix.shape[1] == 1:
        return unit_vectors
    orthogonal_vectors = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal_vectors
