"""Queries that run each operator on a full corpus table with the standard parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    secret_scan,
    simhash,
    toxicity,
)
from reelmart.llm.pages.extraction import extract_main_text
from reelmart.llm.recipe import (
    read_corpus_table,
    is_held_out,
    plan_standard_mix,
    train_toxicity_model,
)
from reelmart.llm.vocabulary import load_vocabulary


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""
    base_kinds = tuple(rule.kind for rule in secret_scan.BASE_RULES)

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return secret_scan.find_secrets(
        read_corpus_table(spark, location, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans_sql(f'filter(secrets, span -> span.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's main text and character count."""
    pages = extract_main_text(read_corpus_table(spark, location, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed, plus the removed line ranges."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(length(text)) AS n_chars",
        "aggregate(removed_runs, 0L, (lines, run) -> lines + run.last_line - run.first_line + 1) AS n_removed_lines",
        "array_join(transform(removed_runs, run -> concat(run.first_line, '-', run.last_line)), ',') AS removed_runs",
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, location, "documents"),
        train_toxicity_model(spark, location),
    )
    predicted = (
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    sampled_counts = mixing.count_sampled_words(
        plan_standard_mix(read_corpus_table(spark, location, "documents"))
    )
    return sampled_counts.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, location, "documents"), load_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, location, "documents")
    )
    return groups.selectExpr(
        "id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, location, "embeddings")
    )
    return groups.withColumnRenamed("id", "vec_id")


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is kept.

    The upper half of the id range is used as the history, since no other row can supersede the rows it keeps.
    """
    docs = read_corpus_table(spark, location, "documents")
    midpoint_id = docs.agg(
        F.expr("coalesce(min(doc_id) div 2 + max(doc_id) div 2, 0)")
    ).first()[0]
    dedup_results = exact_dedup.find_exact_duplicates(
        docs, exact_dedup.build_history(docs.filter(F.col("doc_id") > midpoint_id))
    )
    return dedup_results.selectExpr(
        "id AS doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )
