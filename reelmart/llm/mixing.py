"""Mix the sources of a corpus to target weights, with the same source proportions in every shard.

Each source's documents are concatenated in a seeded order and repeated across epochs to form a word
stream, which is split into fixed-size blocks. The stream ends at the source's target, so its last
block may be shorter. Block slots in the mix (seats) are apportioned by the Sainte-Lague method,
in descending order of target / 1, target / 3, target / 5, ... Splitting that sequence of seats
into shards gives each shard integer quotas that are also proportional. A seeded shuffle then
assigns each source's blocks to its seats.

Every step is a distributed sort, scan or join on numeric data, regardless of the number or size of the sources.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import row_key, sanitize_text
from reelmart.llm.scans import (
    with_row_index,
    with_running_totals,
    get_shuffle_partitions,
)
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

BLOCKS_PER_SHARD = 4_096
MAX_BLOCK_WORDS = 2_048
# The default block size is chosen small enough for a mix to have at least this many blocks.
_MIN_BLOCKS = 1 << 16
_SEATS_PER_ROW = 1 << 14


class MixPlan(NamedTuple):
    """Sampling plan for a mix. It contains no text; ``document`` is the (id, content) key of a corpus row."""

    sources: DataFrame
    """(source_no, source, source_size, target), with sizes and targets in words."""
    documents: DataFrame
    """(document, source_no, size, offset), where ``offset`` is the word offset within the source's stream."""
    quotas: DataFrame
    """(shard, source_no, quota): the number of blocks per shard and source, including any partial last block."""
    pieces: DataFrame
    """(shard, source_no, block, document, size, epoch, first_word, words): the document spans in each sampled block."""
    block_words: int


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = with_row_index(
        docs.select(F.col(source).alias("source")).distinct(),
        [F.asc_nulls_last("source")],
        "place",
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.expr(f"int(place % {len(weights)})")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int | None = None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of ``scale`` times the corpus word count, allocated according to ``weights`` (source, weight).

    Words are delimited by ASCII whitespace. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources by weight. Targets are met to the word regardless of
    block size, and no document is repeated until its source is exhausted. At most one document per source
    is truncated.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and if a source
    has several weights, the maximum is used. Null and empty texts have no words and are never sampled. Rows
    with the same id, source and text are deduplicated; other rows with a shared or null id are separate
    documents. Other columns are ignored, and an empty corpus produces an empty plan.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source).alias("source")).alias("name")
    word_count = (
        F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )
    distinct_docs = docs.select(
        row_key(doc_id, source, text).alias("document"), source_key, word_count
    ).distinct()
    doc_sizes, corpus_stats = stage(distinct_docs, words="coalesce(sum(size), 0)")

    targets = _compute_source_targets(
        doc_sizes, weights, scale * corpus_stats["words"], max_epochs
    )
    sources, mix_stats = stage(
        targets, words="coalesce(sum(CAST(target AS DECIMAL(28, 6))), 0)"
    )
    block_words = block_words or min(
        MAX_BLOCK_WORDS, max(1, int(mix_stats["words"] // _MIN_BLOCKS))
    )
    rounded_target_expr = (
        f"least(bigint(round(target)), floor(source_size * {max_epochs}D))"
    )
    sources = sources.withColumn("tape_end", F.expr(rounded_target_expr))
    source_seats = sources.selectExpr(
        "source_no",
        "target",
        f"(tape_end + {block_words - 1}) div {block_words} AS seats",
    )
    total_seats = source_seats.agg(F.expr("coalesce(sum(seats), 0)")).first()[0]
    quotas, _ = stage(apportion_quotas(source_seats, total_seats, blocks_per_shard))

    documents, _ = stage(_assign_document_offsets(doc_sizes, sources, seed))
    pieces = _compute_block_overlaps(
        documents, _sample_blocks(quotas, seed), block_words, max_epochs
    )
    sources = sources.select("source_no", "name.source", "source_size", "target")
    return MixPlan(
        sources, documents.drop("source_size", "tape_end"), quotas, pieces, block_words
    )


def apportion_quotas(
    sources: DataFrame, total_seats: int, seats_per_shard: int
) -> DataFrame:
    """Apportion ``total_seats`` among ``sources`` by the Sainte-Lague method and return (shard, source_no, quota).

    ``sources`` must have the columns source_no, target and seats, where ``seats`` caps the source's
    allocation. Ties are broken in favour of the lower source_no.
    """
    candidates = _explode_seats(sources.filter("target > 0"), "seat")
    quotients = candidates.selectExpr(
        "source_no", "seat", "target / (2 * seat + 1) AS quotient"
    )
    allocated = with_row_index(
        quotients, [F.desc("quotient"), "source_no", "seat"], "place"
    ).filter(f"place < {total_seats}")
    shard = F.expr(f"place div {seats_per_shard}").alias("shard")
    return allocated.groupBy(shard, "source_no").agg(F.expr("count(*) AS quota"))


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return (id, source, size, source_size, target, taken) per document; ``taken`` sums sampled words over all epochs."""
    sampled_words = plan.pieces.groupBy("document").agg(F.expr("sum(words) AS taken"))
    return skew_safe_join(
        plan.documents.join(sampled_words, "document", "left"),
        plan.sources,
        ["source_no"],
    ).selectExpr(
        "document.id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
    )


def materialize_mix(
    docs: DataFrame,
    plan: MixPlan,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, the corpus ``plan`` was built from, once per time sampled and with columns unchanged.

    Texts are never truncated. If a source's last block ends inside a document, that document is included in
    full, replaced by one not yet used in the epoch, or dropped, whichever comes closest to the source's target.
    """
    sampled_keys = _round_to_whole_documents(plan)
    keyed_docs = docs.select(
        row_key(doc_id, source, text).alias("document"), F.struct("*").alias("fields")
    )
    return (
        keyed_docs.dropDuplicates(["document"])
        .join(sampled_keys, "document")
        .select("fields.*")
    )


def _round_to_whole_documents(plan: MixPlan) -> DataFrame:
    """Return one (document) row per sampled copy, replacing a partial document with the whole one closest in size."""
    copies, _ = stage(
        plan.pieces.groupBy("document", "size", "epoch").agg(
            F.expr("sum(words) AS words")
        )
    )
    partial_docs = (
        copies.filter("words < size")
        .select("document", "words")
        .join(plan.documents, "document")
    )
    gaps, _ = stage(
        partial_docs.selectExpr("source_no", "offset AS first_unused", "words")
    )
    unused = skew_safe_join(plan.documents, gaps, ["source_no"]).filter(
        "offset >= first_unused AND size BETWEEN 1 AND 2 * words"
    )
    closest_doc = F.expr(
        "min_by(document, struct(abs(size - words), offset)) AS document"
    )
    replacements = unused.groupBy("source_no").agg(closest_doc).select("document")
    return copies.filter("words = size").select("document").unionByName(replacements)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling and return (name, source_no, source_size, words_before, target).

    Sources reach their caps in ascending order of size / weight. For each source, assuming that all earlier
    ones are capped, the remaining budget gives a candidate level in words per unit of weight. The actual
    level is the maximum of these candidates.
    """
    max_weights = weights.groupBy(F.struct("source").alias("name")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    sources = (
        doc_sizes.groupBy("name")
        .agg(F.expr("sum(size) AS source_size"))
        .join(max_weights, "name", "left")
    )
    sources = sources.withColumn("weight", F.expr("greatest(nanvl(weight, 0D), 0D)"))
    sort_keys = [F.expr("try_divide(source_size, weight)").desc_nulls_last(), "name"]
    # Decimal sums are order-independent, so reruns compute a bit-identical level.
    sum_exprs = {
        "source_no": "1",
        "words_before": "source_size",
        "weight_before": "CAST(weight AS DECIMAL(27, 12))",
    }
    ordered, corpus_stats = stage(
        with_running_totals(sources, sort_keys, **sum_exprs),
        words="coalesce(sum(source_size), 0)",
    )

    remaining_budget = f"{budget}D - {max_epochs}D * ({corpus_stats['words']}L - words_before - source_size)"
    level = (
        ordered.filter("weight > 0")
        .agg(F.expr(f"max(({remaining_budget}) / (weight_before + weight))"))
        .first()[0]
        or 0.0
    )
    return ordered.withColumn(
        "target",
        F.least(F.col("source_size") * float(max_epochs), F.col("weight") * level),
    )


def _explode_seats(sources: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into indices 0 to ``seats`` - 1, in two steps so that a large source is spread across tasks."""
    chunk_starts = F.expr(f"explode(sequence(0L, seats - 1, {_SEATS_PER_ROW}L))")
    chunks = sources.filter("seats > 0").withColumn("chunk", chunk_starts)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(sources.sparkSession), "source_no", "chunk"
    )
    return repartitioned.withColumn(
        output_col,
        F.expr(f"explode(sequence(chunk, least(chunk + {_SEATS_PER_ROW}, seats) - 1))"),
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's word ``offset`` within its source's stream.

    A single prefix sum covers all sources, so a large source can span several range partitions.
    """
    streams = sources.select(
        "name", "source_no", "source_size", "tape_end", "words_before"
    )
    documents = skew_safe_join(doc_sizes, streams, ["name"]).drop("name")
    cumulative = with_running_totals(
        documents,
        ["source_no", F.xxhash64("document", F.lit(seed)), "document"],
        passed="size",
    )
    offset_expr = "passed - words_before AS offset"
    return cumulative.selectExpr(
        "document", "source_no", "source_size", "tape_end", "size", offset_expr
    )


def _sample_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Return (source_no, block, shard), randomly assigning each source's allocated blocks to shards by quota."""
    source_seats = quotas.groupBy("source_no").agg(F.expr("sum(quota) AS seats"))
    blocks = _explode_seats(source_seats, "block").select("source_no", "block")
    permuted_blocks = with_row_index(
        blocks,
        ["source_no", F.xxhash64("source_no", "block", F.lit(seed)), "block"],
        "draw",
    )
    quota_offsets = with_running_totals(
        quotas, ["source_no", "shard"], first_draw="quota"
    )
    seats = quota_offsets.selectExpr(
        "shard", "explode(sequence(first_draw, first_draw + quota - 1)) AS draw"
    )
    return permuted_blocks.join(seats, "draw").drop("draw")


def _compute_block_overlaps(
    documents: DataFrame, blocks: DataFrame, block_words: int, max_epochs: float
) -> DataFrame:
    """Compute the overlap of each (document, epoch) with each sampled block, clipped to the end of the source's stream."""
    doc_epochs = documents.filter("size > 0").withColumn(
        "epoch", F.expr(f"explode(sequence(0L, ceil({max_epochs}D) - 1))")
    )
    doc_epochs = doc_epochs.withColumn(
        "start", F.expr("epoch * source_size + offset")
    ).filter("start < tape_end")
    spans = doc_epochs.withColumn(
        "block",
        F.expr(
            f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
        ),
    )
    return spans.join(blocks, ["source_no", "block"]).selectExpr(
        "shard",
        "source_no",
        "block",
        "document",
        "size",
        "epoch",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least((block + 1) * {block_words} - start, tape_end - start, size) - first_word AS words",
    )
