"""Helpers for building small test corpora."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.tables import literal_table

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = """id document fields digest size weight position start end lines label node vector shard block count
    name offset words component copies salt _rank _range""".split()


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns whose names collide or need quoting."""
    extra_columns = {name: F.lit("extra") for name in (*CLASHING_NAMES, "odd.name")}
    return literal_table(spark, rows, schema).withColumns(extra_columns).repartition(3)


def numbered_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def min_id_per_component(ids, edges) -> dict:
    """Map each ID to the minimum ID in its connected component."""
    labels = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
