"""Deduplicate repeated runs of lines, such as licences, templates and quoted passages, keeping the first occurrence.

Each line is mapped to an id, and a suffix array over the documents' id sequences groups all occurrences
of a run. A unique line cannot be part of a repeat, so only the spans between unique lines are indexed.
Texts are shuffled once, for the join with their duplicate runs. No Python runs on the executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.columns import row_key
from reelmart.llm.scans import with_row_index, with_sparse_rank
from reelmart.llm.suffix_array import (
    sequence_window,
    find_lcp_intervals,
    build_suffix_array,
)
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

MIN_LINES = 3
# Any passage of more than 50 words is longer than this.
MIN_CHARS = 100

_NON_BLANK_LINES_EXPR = r"""
    filter(
        transform(
            transform(split(text, '\n'), line -> btrim(line, ' \t\r')),
            (line, line_no) -> struct(line_no AS line_no, length(line) AS chars, unhex(md5(line)) AS digest)),
        line -> line.chars > 0)"""
_RETAINED_LINES_EXPR = """
    flatten(zip_with(
        concat(array(-1), removed_runs.last_line),
        concat(removed_runs.first_line, array(size(lines))),
        (after, until) -> slice(lines, after + 2, until - after - 1)))"""


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove each run of lines that occurred earlier and has at least ``min_lines`` lines or ``min_chars`` characters.

    Occurrences are ordered by document id, then by position, so the first occurrence of every line is
    kept. Lines are split on LF and compared after trimming spaces, tabs and CR. Blank lines neither count
    toward a run nor break it, and are removed only from inside a run. The added ``removed_runs`` column
    lists the maximal removed runs as zero-based (first_line, last_line).

    Every row is returned. A text with all its lines removed becomes empty; null and empty texts are
    unchanged. Rows with the same id and text are treated as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort first. Other columns pass
    through, except that an existing ``removed_runs`` column is overwritten.
    There is no limit on text length, and empty input produces an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    doc_key = row_key(doc_id, text).alias("document")
    lines = _find_repeated_lines(docs.select(doc_key, F.col(text).alias("text")))
    runs = _find_duplicate_runs(lines, min_lines, min_chars).groupBy("document")
    runs = runs.agg(
        F.expr(
            "sort_array(collect_list(struct(first_line, last_line))) AS removed_runs"
        )
    )

    original_text = F.col("fields")[text]
    joined = skew_safe_join(
        docs.select(doc_key, F.struct("*").alias("fields")), runs, ["document"], "left"
    )
    joined = joined.withColumn(
        "lines", F.when(F.col("removed_runs").isNotNull(), F.split(original_text, "\n"))
    )
    deduped_text = F.coalesce(
        F.array_join(F.expr(_RETAINED_LINES_EXPR), "\n"), original_text
    )
    fields = (
        F.col("fields")
        .withField(text, deduped_text)
        .withField("removed_runs", F.coalesce("removed_runs", F.array()))
    )
    return joined.select(fields.alias("fields")).select("fields.*")


def _find_repeated_lines(texts: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as input for the suffix array. Positions follow corpus order."""
    line_arrays = texts.selectExpr("document", f"{_NON_BLANK_LINES_EXPR} AS lines")
    # With a non-outer explode, the optimizer infers a filter on the array size, which splits the text a second time.
    exploded = line_arrays.selectExpr(
        "document", "posexplode_outer(lines) AS (ordinal, line)"
    ).filter("ordinal IS NOT NULL")
    lines, _ = stage(exploded.select("document", "ordinal", "line.*"))

    line_ids = with_sparse_rank(
        lines.groupBy("digest").count().filter("count > 1").select("digest"),
        ["digest"],
        "symbol",
    )
    repeated = skew_safe_join(lines, line_ids, ["digest"]).drop("digest").distinct()
    span_window = Window.partitionBy("document", F.expr("position - ordinal")).orderBy(
        "position"
    )
    full_span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = with_row_index(repeated, ["document", "ordinal"], "position").withColumns(
        {
            "start": F.min("position").over(full_span_window),
            "end": F.max("position").over(full_span_window) + 1,
            "before": F.lag("symbol").over(span_window),
        }
    )
    return stage(indexed.drop("ordinal"))[0]


def _find_duplicate_runs(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return (document, first_line, last_line) for each maximal run of lines covered by repeats of earlier text."""
    # Deeper LCP intervals are redundant: every line of a longer repeat is also in a repeat of ``min_lines`` lines.
    duplicates = find_lcp_intervals(build_suffix_array(lines), min_lines).filter(
        "position > first"
    )
    match_lengths = duplicates.groupBy("position").agg(F.expr("max(length) AS length"))

    window = sequence_window()
    chars_expr = "aggregate(slice(chars_ahead, 1, int(length)), 0L, (total, more) -> total + more)"
    match_end = F.expr(
        f"if(length >= {min_lines} OR {chars_expr} >= {min_chars}, position + length, NULL)"
    )
    covered = (
        lines.join(match_lengths, "position", "left")
        .withColumn(
            "chars_ahead",
            F.collect_list("chars").over(window.rowsBetween(0, min_lines - 1)),
        )
        .withColumn("covered_until", F.max(match_end).over(window))
        .filter("covered_until > position")
        .withColumn("run", F.col("position") - F.row_number().over(window))
    )
    return covered.groupBy("start", "run", "document").agg(
        F.expr("min(line_no) AS first_line"), F.expr("max(line_no) AS last_line")
    )
