"""Exact set similarity join that avoids pairing sets that share only a frequent member."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.operators.sequences import with_sequence_columns
from reelmart.sources.scratch import checkpoint


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return (grp_a, grp_b, shared, jaccard) for pairs of groups with a Jaccard similarity of at least ``threshold``.

    ``memberships`` holds distinct (grp, member) rows. Identical sets are first deduplicated to one
    representative. Then prefix filtering (Xiao, Wang, Lin and Yu, 2008) ranks each set's members by
    descending frequency: if two sets share ``n`` members, the rarest of those ranks ``n``-th or later
    in both. Sets are therefore joined only on their rarer members, and a hub member yields no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    digest_expr = "struct(count(*) AS size, bit_xor(xxhash64(member)) AS low, bit_xor(xxhash64(1, member)) AS high)"
    set_digests = (
        memberships.groupBy("grp")
        .agg(F.expr(f"{digest_expr} AS digest"))
        .filter(f"digest.size >= {min_size}")
    )
    representatives = set_digests.groupBy("digest").agg(F.expr("min(grp) AS original"))
    representative_lookup = checkpoint(
        skew_safe_join(set_digests, representatives, ["digest"]).selectExpr(
            "grp", "original", "digest.size"
        )
    )

    members = skew_safe_join(
        memberships,
        representative_lookup.filter("grp = original").drop("original"),
        ["grp"],
    )
    # A member of just one set can never be shared, and it would rank last anyway.
    member_rarity = (
        members.groupBy("member")
        .agg(F.expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    ranked = with_sequence_columns(
        skew_safe_join(members, member_rarity, ["member"]),
        ["grp"],
        ["rarity", "member"],
    )

    def select_join_side(suffix: str, condition: str = "true") -> DataFrame:
        columns = (
            f"{column} AS {column}_{suffix}" for column in ("grp", "size", "position")
        )
        return ranked.filter(condition).selectExpr("member", *columns)

    def build_threshold_condition(overlap: str) -> str:
        return (
            f"{overlap} * {numerator + denominator} >= {numerator} * (size_a + size_b)"
        )

    pair_columns = ["grp_a", "grp_b", "size_a", "size_b"]
    smaller_prefixes = select_join_side(
        "a", f"position * {numerator + denominator} >= {2 * numerator} * size"
    )
    larger_prefixes = select_join_side(
        "b", f"position * {denominator} >= {numerator} * size"
    )
    candidates = (
        skew_safe_join(smaller_prefixes, larger_prefixes, ["member"])
        .filter(
            f"array(size_a, grp_a) < array(size_b, grp_b) AND {build_threshold_condition('least(position_a, position_b)')}"
        )
        .select(pair_columns)
        .distinct()
    )
    similar_pairs = (
        skew_safe_join(
            candidates, select_join_side("a").select("grp_a", "member"), ["grp_a"]
        )
        .join(select_join_side("b"), ["grp_b", "member"], "left_semi")
        .groupBy(pair_columns)
        .agg(F.expr("count(*) AS shared"))
        .filter(build_threshold_condition("shared"))
        .selectExpr(
            "grp_a", "grp_b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
    )

    identical_pairs = representative_lookup.filter("grp != original").selectExpr(
        "original AS grp_a", "original AS grp_b", "size", "1D"
    )
    pairs = similar_pairs.union(identical_pairs.distinct())
    for suffix in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            representative_lookup.selectExpr(
                f"original AS grp_{suffix}", f"grp AS copy_{suffix}"
            ),
            [f"grp_{suffix}"],
        )
    return pairs.filter("grp_a != grp_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS grp_a",
        "greatest(copy_a, copy_b) AS grp_b",
        "shared",
        "jaccard",
    )
