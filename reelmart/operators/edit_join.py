"""Exact edit distance join that avoids comparing all pairs of strings.

Each string is split into segments. ``k`` edits modify at most ``k`` of them, so the others appear
unchanged in the edited string, shifted by the length change of the modified ones. A *signature*
is a hash of those intact segments, and only strings that share a signature are compared.

Many strings can share a signature, e.g. titles with a common first half. All their edits then lie
in the *remainder*, the segments that the signature excludes. An oversized signature bucket is split
by signing the remainders recursively, until buckets are small or remainders too short to differ much.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage
from reelmart.sources.tables import union_all

_MIN_INTACT_SEGMENTS = 2


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    blocking_key: str,
    thresholds: Sequence[int],
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return distinct pairs of rows with the same ``blocking_key`` and similar ``text``, adding ``edit_distance``.

    A probe allows one edit for each of the ascending ``thresholds`` that its length reaches.
    An edit inserts, deletes or replaces one code point. The target's text is renamed to ``target_text``.
    Signatures with more than ``max_bucket_size`` targets are split, which affects cost but not the result.
    """
    max_edits = len(thresholds)

    def build_allowed_edits_sql(length: str) -> str:
        return " + ".join(
            ["0", *(f"int({length} >= {threshold})" for threshold in thresholds)]
        )

    # Generate target signatures for every edit limit that a probe of similar length can have.
    edit_limits = f"sequence({build_allowed_edits_sql(f'length(text) - {max_edits}')}, {build_allowed_edits_sql(f'length(text) + {max_edits}')})"
    initial_columns = "*", "text AS _rest", f"xxhash64({blocking_key}) AS _signature"
    probes = probes.selectExpr(
        *initial_columns, f"{build_allowed_edits_sql('length(text)')} AS _edits"
    )
    targets = targets.selectExpr(
        *initial_columns, f"explode({edit_limits}) AS _edits"
    ).withColumnRenamed("text", "target_text")

    candidates = []
    while True:
        probes, targets = _explode_signatures(
            probes, max_edits, shifted=True
        ), _explode_signatures(targets, max_edits, shifted=False)
        bucket_sizes = targets.groupBy("_signature").agg(
            F.expr("count_if(length(_rest) > _edits) AS _size")
        )
        hot_signatures, metrics = stage(
            bucket_sizes.filter(f"_size > {max_bucket_size}").drop("_size")
        )
        small_buckets = (
            skew_safe_join(targets, hot_signatures, ["_signature"], "left_anti")
            if metrics["rows"]
            else targets
        )
        # The planner estimates size from the rows before the explode, so prevent it from broadcasting this side.
        small_buckets = small_buckets.drop("_rest").hint("merge")
        candidates.append(
            skew_safe_join(
                probes.drop("_rest"),
                small_buckets,
                ["_signature", "_edits", blocking_key],
            )
        )
        if not metrics["rows"]:
            break
        probes, targets = (
            stage(skew_safe_join(side, hot_signatures, ["_signature"], "left_semi"))[0]
            for side in (probes, targets)
        )

    return (
        union_all(candidates)
        .selectExpr(
            "*", f"levenshtein(text, target_text, {max_edits}) AS edit_distance"
        )
        .filter("edit_distance >= 0 AND edit_distance <= _edits")
        .drop("_signature", "_edits")
        .distinct()
    )


def _generate_edit_patterns(
    num_segments: int, num_edits: int, shifted: bool
) -> Iterator[tuple[int, ...]]:
    """Yield every edit placement as each segment's shift, the length change, and a bitmask of intact segments."""
    for edited_segments in combinations(range(num_segments), num_edits):
        intact_mask = sum(
            1 << segment
            for segment in range(num_segments)
            if segment not in edited_segments
        )
        for length_deltas in product(
            range(-num_edits, num_edits + 1) if shifted else [0], repeat=num_edits
        ):
            if sum(map(abs, length_deltas)) <= num_edits:
                delta_by_segment = dict(
                    zip(edited_segments, length_deltas, strict=True)
                )
                shifts = (
                    (
                        0
                        if segment in edited_segments
                        else sum(
                            delta_by_segment[other]
                            for other in edited_segments
                            if other < segment
                        )
                    )
                    for segment in range(num_segments + 1)
                )
                yield *shifts, intact_mask


def _explode_signatures(df: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Explode to one row per edit pattern, moving the intact segments from ``_rest`` into ``_signature``.

    Each pattern treats ``_rest`` as an edited version of a target remainder of ``_length`` characters.
    """
    num_segments = max_edits + _MIN_INTACT_SEGMENTS
    patterns = [
        sorted(
            map(list, set(_generate_edit_patterns(num_segments, num_edits, shifted)))
        )
        for num_edits in range(max_edits + 1)
    ]
    intact_mask = f"_pattern[{num_segments + 1}]"
    bounds = [
        f"int({segment} * _length div {num_segments})"
        for segment in range(num_segments + 1)
    ]
    span_exprs = []
    segment_exprs = []
    remainder_expr = "_rest"
    for segment, (start, end) in reversed(list(enumerate(pairwise(bounds)))):
        span_exprs += [f"{start} + _pattern[{segment}] + 1 AS _from_{segment}"]
        span_exprs += [
            f"({end} - {start}) * getbit({intact_mask}, {segment}) AS _for_{segment}"
        ]
        segment_exprs.append(f"substring(_rest, _from_{segment}, _for_{segment})")
        remainder_expr = (
            f"overlay({remainder_expr}, '', _from_{segment}, _for_{segment})"
        )

    # Repartition before the explode, because Spark would otherwise size the tasks for the small input.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, "_signature", "_rest")
        .selectExpr(
            "*",
            f"explode(from_json('{patterns}', 'array<array<array<int>>>')[_edits]) AS _pattern",
        )
        .selectExpr(
            "*", f"length(_rest) - _pattern[{num_segments}] AS _length", *span_exprs
        )
        .selectExpr(
            *(column for column in df.columns if column not in ("_signature", "_rest")),
            f"xxhash64(_signature, _length, {intact_mask}, {', '.join(segment_exprs)}) AS _signature",
            f"{remainder_expr} AS _rest",
        )
    )
