"""Corpus preprocessing pipeline: filter, deduplicate lines and documents, mix sources and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm import recipe
from reelmart.sources.scratch import stage

STAGES = [
    ("toxicity", recipe.filter_toxic),
    ("line_dedup", recipe.dedup_lines),
    ("simhash_near_dedup", recipe.dedup_documents),
    ("source_mixing", recipe.mix_sources),
    ("bpe_encoding", recipe.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs, _ = stage(transform(spark, docs, sf_dir))
    return docs
