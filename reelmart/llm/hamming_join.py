"""Hamming distance self-join of 64-bit fingerprints, using deletion variants (Zhang et al., 2013).

If two fingerprints differ in at most k bits, at least one of k div 2 + 1 segments differs in at most
one bit. These segments are twice as long as exact-match segments and far more selective. Each segment
is indexed unchanged and with each bit in turn as a wildcard. Fingerprints that share a signature go
into the same bucket (cell), where an equi-join generates candidate pairs and their distance is verified.

Oversized cells are not joined directly. Their members agree on one segment, so they are recursively
partitioned on the remaining bits until each cell needs at most ``CELL_ROWS`` comparisons per member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.scans import get_shuffle_partitions
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage
from reelmart.sources.tables import union_all

CELL_ROWS = 256


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return all fingerprint pairs (a, b) with a < b and a Hamming distance of at most ``max_distance``.

    ``fingerprints`` must have a bigint column ``fingerprint`` with distinct values.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_segments = max_distance // 2 + 1
    rest_bits = 64
    pending = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS rest", "0L AS cell", "0L AS side", "0L AS facing"
    )
    final_cells = []
    while True:
        width = -(-rest_bits // num_segments)
        rest_bits -= width
        needs_split = f"cell_rows > {max_cell_rows} AND {rest_bits} > 0"
        cells, stats = stage(
            _cells(_explode_segments(pending, num_segments, width, rest_bits), width),
            crowded=f"any({needs_split})",
        )
        final_cells.append(cells.filter(f"NOT ({needs_split})"))
        if not stats["crowded"]:
            break
        pending = cells.filter(needs_split)

    cells = union_all(final_cells)
    left = cells.selectExpr("cell", "side", "fingerprint AS a")
    right = cells.selectExpr("cell", "facing AS side", "fingerprint AS b")
    verified = left.join(right, ["cell", "side"]).filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )
    return verified.select("a", "b").distinct()


def _low_bits(expr: str, num_bits: int) -> str:
    return expr if num_bits >= 64 else f"({expr} & {(1 << num_bits) - 1}L)"


def _high_bits(expr: str, offset: int) -> str:
    return "0L" if offset >= 64 else f"shiftrightunsigned({expr}, {offset})"


def _explode_segments(
    df: DataFrame, num_segments: int, width: int, rest_bits: int
) -> DataFrame:
    """Explode each row by segment, with the segment's value in ``bits`` and the other ``rest_bits`` packed into ``rest``.

    If the bits do not divide evenly, the last segments are shorter and their ``rest`` is truncated
    by the difference. This can only add candidates.
    """
    stack_args = []
    for offset in range(0, num_segments * width, width):
        rest_expr = f"({_low_bits('rest', offset)} | shiftleft({_high_bits('rest', offset + width)}, {offset}))"
        stack_args += [
            f"xxhash64(cell, {offset})",
            _low_bits(_high_bits("rest", offset), width),
            _low_bits(rest_expr, rest_bits),
        ]
    stack_expr = (
        f"stack({num_segments}, {', '.join(stack_args)}) AS (segment, bits, rest)"
    )
    return df.selectExpr("fingerprint", "side", "facing", stack_expr)


def _cells(segments: DataFrame, width: int) -> DataFrame:
    """Assign rows to the cells where they have a candidate match. ``cell_rows`` is the size of the smaller side.

    Variants are generated from distinct segment values, so at most two values share a variant, however
    frequent they are. ``side`` encodes the row's bit at each wildcard, and ``facing`` the bits its
    matches must have. A pair with equal segments is therefore joined once, not once per wildcard.
    """
    value_counts, _ = stage(segments.groupBy("segment", "bits").count())
    variants = (
        value_counts.repartition(
            get_shuffle_partitions(value_counts.sparkSession), "segment", "bits"
        )
        .withColumn("wildcard", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
        .groupBy(
            "segment",
            "wildcard",
            F.expr("bits | shiftleft(1L, wildcard)").alias("variant"),
        )
        .agg(F.expr("min(count) AS cell_rows"), F.expr("count(*) AS sides"))
    )
    one_bit_cells = variants.filter("sides = 2").selectExpr(
        "segment",
        "xxhash64(segment, variant, wildcard) AS cell",
        "cell_rows",
        "stack(2, variant, 1, 0, variant ^ shiftleft(1L, wildcard), 0, 1) AS (bits, own, other)",
    )
    exact_cells = value_counts.filter("count > 1").selectExpr(
        "segment",
        "xxhash64(segment, bits) AS cell",
        "count AS cell_rows",
        "bits",
        "0 AS own",
        "0 AS other",
    )
    return skew_safe_join(
        segments, one_bit_cells.unionByName(exact_cells), ["segment", "bits"]
    ).selectExpr(
        "fingerprint",
        "rest",
        "cell",
        "cell_rows",
        "xxhash64(side, own) AS side",
        "xxhash64(facing, other) AS facing",
    )
