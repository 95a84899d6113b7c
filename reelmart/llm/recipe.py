"""Standard corpus preparation pipeline: input tables, parameters and stages.

Each stage takes a session, the documents output by the previous stage, and the corpus directory.
Stages read only ``DOCUMENT_COLUMNS`` and drop all other columns, regardless of name. They process texts of
any length without truncation, allow nulls in the other columns, and return empty output for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import bpe, line_dedup, mixing, simhash, toxicity
from reelmart.llm.vocabulary import load_vocabulary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{location}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, location, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(
        read_corpus_table(spark, location, "documents"), labels
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty, and duplicate rows get the same score."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, location)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines. Every row is kept, even if its text becomes empty.

    Null text stays null. Rows with the same id and text count as one document, not as duplicates of each other.
    """
    return _recompute_n_chars(
        line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Downsample and upsample documents according to the standard mix.

    Repeated documents keep their id, and texts with no words are dropped. A null source is treated like
    any other source, and rows with the same id, source and text count once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(mixing.materialize_mix(docs, plan_standard_mix(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Return each row's token ids and whether they decode to the original text. Null text has no tokens."""
    return bpe.round_trip(docs.select(*DOCUMENT_COLUMNS), load_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
