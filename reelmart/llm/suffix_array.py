"""Build a suffix array, longest common prefix (LCP) array and LCP intervals using only DataFrame operations.

The input is a set of concatenated sequences, with one row per symbol:

- ``position``: unique, and consecutive within a sequence
- ``start``, ``end``: the sequence's start (inclusive) and end (exclusive) positions
- ``symbol``, ``before``: a non-negative bigint and the preceding symbol (null at the start of a sequence)

Suffixes stop at the end of their sequence. Window functions never span more than one sequence.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.llm.scans import with_row_index, with_sparse_rank, with_running_totals
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage
from reelmart.sources.tables import union_all


def sequence_window() -> WindowSpec:
    """Return a window partitioned by sequence and ordered by position."""
    return Window.partitionBy("start").orderBy("position")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return (slot, position, lcp) per suffix, where ``slot`` is its sorted index, with ties broken by position.

    ``lcp`` is the length of the longest common prefix with the suffix in the previous slot.
    """
    suffixes = with_row_index(
        _with_prefix_ranks(symbols), ["ranks", "position"], "slot"
    )
    return _with_lcp(suffixes, symbols)


def find_lcp_intervals(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Return (position, depth, length, first) for each suffix and each enclosing LCP interval, up to ``max_depth``.

    An interval is a maximal range of two or more slots whose suffixes share a prefix of at least ``depth``
    symbols. It contains every occurrence of one repeat: ``length`` is the full common prefix length,
    which may exceed ``max_depth``, and ``first`` is the position of the earliest occurrence.
    """
    depths = range(1, max_depth + 1)
    boundary_counts = with_running_totals(
        suffixes,
        ["slot"],
        **{f"breaks_{depth}": f"int(lcp < {depth})" for depth in depths},
    )
    stack_args = ", ".join(
        f"{depth}, breaks_{depth} + int(lcp < {depth})" for depth in depths
    )
    members = boundary_counts.selectExpr(
        "position", "lcp", f"stack({max_depth}, {stack_args}) AS (depth, interval_no)"
    )
    intervals = members.groupBy("depth", "interval_no").agg(
        F.expr("min(lcp) FILTER (WHERE lcp >= depth) AS length"),
        F.expr("min(position) AS first"),
    )
    repeats = skew_safe_join(
        members, intervals.filter("length IS NOT NULL"), ["depth", "interval_no"]
    )
    return repeats.select("position", "depth", "length", "first")


def _with_prefix_ranks(symbols: DataFrame) -> DataFrame:
    """Add ``ranks``, the ranks of each suffix's first 1, 2, 4, ... symbols up to its end, using prefix doubling.

    Sorting by ``ranks`` sorts the suffixes. Each iteration ranks only the distinct (head, tail) pairs, so a
    frequent prefix adds just one row to the sort. A sequence is finished once the prefix length covers it.
    """
    max_length = symbols.agg(F.expr("coalesce(max(end - start), 0)")).first()[0]
    base_cols = ["position", "start", "end", "before"]
    active = symbols.selectExpr(*base_cols, "symbol AS head", "array(symbol) AS ranks")
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        finished.append(active.filter(f"end - start <= {prefix_length}"))
        pairs = active.filter(f"end - start > {prefix_length}")
        pairs = pairs.withColumn(
            "tail", F.lead("head", prefix_length, -1).over(sequence_window())
        )
        pair_ranks = with_sparse_rank(
            pairs.select("head", "tail").distinct(), ["head", "tail"], "doubled"
        )
        ranks_expr = f"if(end - position > {prefix_length}, array_append(ranks, doubled), ranks) AS ranks"
        active, _ = stage(
            skew_safe_join(pairs, pair_ranks, ["head", "tail"]).selectExpr(
                *base_cols, "doubled AS head", ranks_expr
            )
        )
        prefix_length *= 2
    return union_all([*finished, active]).drop("head")


def _with_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Derive every ``lcp`` from the irreducible LCP values (Karkkainen, Manzini and Puglisi, 2009).

    If adjacent suffixes in the array are preceded by the same symbol, their LCP is one less than that of the
    suffixes one position earlier. Only the remaining pairs are compared, which takes O(n log n) symbol
    comparisons in total, and only between the two powers of two that their ranks give as bounds.
    """
    previous_suffixes = suffixes.selectExpr(
        "slot + 1 AS slot", "struct(position, end, before, ranks) AS above"
    )
    matching_levels_expr = "size(filter(zip_with(ranks, above.ranks, (own, other) -> own = other), same -> same))"
    bounds, _ = stage(
        suffixes.join(previous_suffixes, "slot", "left")
        .withColumn(
            "span", F.expr(f"shiftleft(1L, greatest({matching_levels_expr}, 0))")
        )
        .withColumn("room", F.expr("least(end - position, above.end - above.position)"))
        .selectExpr(
            "slot",
            "position",
            "start",
            "least(span div 2, room) AS at_least",
            "if(before = above.before, at_least, least(span - 1, room)) AS at_most",
            "if(at_least < at_most, above.position, NULL) AS rival",
        )
    )
    probes = bounds.filter("rival IS NOT NULL").withColumn(
        "step", F.expr("explode(sequence(at_least, at_most - 1))")
    )
    probes = probes.selectExpr(
        "position", "step", "position + step AS own", "rival + step AS other"
    )
    for side in ("own", "other"):
        probes = skew_safe_join(
            probes,
            symbols.selectExpr(f"position AS {side}", f"symbol AS {side}_symbol"),
            [side],
        )
    mismatches = (
        probes.filter("own_symbol != other_symbol")
        .groupBy("position")
        .agg(F.expr("min(step) AS mismatch"))
    )
    # position + lcp is non-decreasing within a sequence, so a running maximum fills in the reducible values.
    prefix_end = F.max(F.expr("position + coalesce(mismatch, at_most)")).over(
        sequence_window()
    )
    lcp = (prefix_end - F.col("position")).alias("lcp")
    return bounds.join(mismatches, "position", "left").select("slot", "position", lcp)
