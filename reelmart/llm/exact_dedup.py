"""Deduplicate exact text matches, both within a corpus and against previously indexed corpora.

The history is a sharded index of distinct digests, with one row per shard. Each row stores a minimal
perfect hash and, per slot, the full digest and the id of the retained document: 40 bytes and three
bits per text. A lookup computes the slot and compares the full digest, so an unseen digest is never
a false positive. Unmatched rows are then deduplicated among themselves. Text is never shuffled.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.columns import sliced_udf, sanitize_text
from reelmart.llm.perfect_hash import PerfectHash
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

# Approximate number of digests per shard, and of rows per lookup group.
KEYS_PER_SHARD = 1 << 15
_DIGEST_BYTES = 32
_SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners array<bigint>"


class History(NamedTuple):
    """Index of the distinct texts seen so far, sharded by the hash of the digest modulo ``shard_count``."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "History":
        """Load a history written by ``save``."""
        df = spark.read.parquet(path)
        return cls(df.drop("shard_count"), df.agg(F.max("shard_count")).first()[0] or 1)

    def save(self, path: str) -> None:
        """Write the history as Parquet to a new directory."""
        self.shards.withColumn("shard_count", F.lit(self.shard_count)).write.parquet(
            path
        )

    def extended(
        self, results: DataFrame, shard_keys: int = KEYS_PER_SHARD
    ) -> "History":
        """Return a new history that also includes the unseen texts from a ``find_exact_duplicates`` result."""
        digest_expr = f"substring(digests, slot * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES})"
        existing = self.shards.selectExpr(
            f"inline(transform(winners, (winner, slot) -> struct({digest_expr}, winner)))"
        )
        return _build_index(
            existing.toDF("digest", "id").union(
                results.filter("NOT seen").select("digest", "id")
            ),
            shard_keys,
        )


def text_digest(text: str) -> Column:
    """Return the binary SHA-256 digest of the full text after ASCII lowercasing. Null is treated as empty."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data.lower()).digest() for data in texts.to_pylist()],
            pa.binary(),
        )

    return sliced_udf(hash_texts, "binary")(sanitize_text(text).cast("binary"))


def build_history(
    docs: DataFrame,
    shard_keys: int = KEYS_PER_SHARD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> History:
    """Build an index that maps each distinct text to its largest integer id. Rows with a null id are skipped."""
    return _build_index(_compute_digests(docs, doc_id, text), shard_keys)


def find_exact_duplicates(
    docs: DataFrame,
    history: History,
    group_rows: int = KEYS_PER_SHARD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, digest, seen, keep_id, group_size, kept) for every row, comparing texts by ``text_digest``.

    For a text ``seen`` in the history, ``keep_id`` is the id recorded there; for a new text it is the
    largest id. ``group_size`` is the number of rows in ``docs`` with that text, and ``kept`` is true if
    the row's id equals ``keep_id``. Null and empty texts are equal. Duplicate rows are all returned and
    counted. A null id is kept only if the text has no non-null id. Other columns are ignored.
    There is no limit on text length, and empty input produces an empty result.
    """
    digests, _ = stage(
        _compute_digests(docs, doc_id, text).withColumn(
            "salt", F.monotonically_increasing_id()
        )
    )
    probed, _ = stage(_lookup_in_history(digests, history, group_rows))

    matched = probed.filter("keep_id IS NOT NULL")
    unmatched = probed.filter("keep_id IS NULL").drop("keep_id")
    group_size = F.expr("count(*) AS group_size")
    seen_df = skew_safe_join(
        matched, matched.groupBy("digest").agg(group_size), ["digest"]
    )
    new_df = skew_safe_join(
        unmatched,
        unmatched.groupBy("digest").agg(F.expr("max(id) AS keep_id"), group_size),
        ["digest"],
    )
    results = seen_df.withColumn("seen", F.lit(True)).unionByName(
        new_df.withColumn("seen", F.lit(False))
    )
    return results.selectExpr(
        "id", "digest", "seen", "keep_id", "group_size", "id <=> keep_id AS kept"
    )


def _compute_digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(doc_id).cast("bigint").alias("id"), text_digest(text).alias("digest")
    )


def _with_shard(df: DataFrame, shard_count: int) -> DataFrame:
    return df.withColumn("shard", F.expr(f"pmod(xxhash64(digest), {shard_count})"))


def _to_uint64_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_index(df: DataFrame, shard_keys: int) -> History:
    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _to_uint64_words(b"".join(entries["digest"].to_pylist()))
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        slot_data = {
            "digests": keys[slot_order].tobytes(),
            "winners": entries["winner"].to_numpy()[slot_order],
        }
        return pa.Table.from_pylist(
            [
                {
                    "shard": entries["shard"][0].as_py(),
                    **perfect_hash._asdict(),
                    **slot_data,
                }
            ]
        )

    keep_ids, stats = stage(
        df.filter("id IS NOT NULL").groupBy("digest").agg(F.expr("max(id) AS winner"))
    )
    shard_count = stats["rows"] // shard_keys + 1
    shards, _ = stage(
        _with_shard(keep_ids, shard_count)
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return History(shards, shard_count)


def _lookup_in_history(df: DataFrame, history: History, group_rows: int) -> DataFrame:
    """Return (id, digest, keep_id), with a null keep_id for digests that are not in the history.

    To handle skew, lookups are salted and hot shards are replicated across several groups.
    """

    def probe(queries: pa.Table, shards: pa.Table) -> pa.Table:
        keep_ids = pa.nulls(len(queries), pa.int64())
        for shard in shards.to_pylist():
            keys = _to_uint64_words(b"".join(queries["digest"].to_pylist()))
            slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
            is_unmatched = (_to_uint64_words(shard["digests"])[slots] != keys).any(
                axis=1
            )
            keep_ids = pa.array(
                np.array(shard["winners"], np.int64)[slots], mask=is_unmatched
            )
        return queries.select(["id", "digest"]).append_column("keep_id", keep_ids)

    df = _with_shard(df, history.shard_count)
    fanout, _ = stage(
        df.groupBy("shard").agg(F.expr(f"ceil(count(*) / {group_rows}) AS parts"))
    )
    queries = skew_safe_join(df, fanout, ["shard"]).selectExpr(
        "shard", "pmod(xxhash64(salt), parts) AS part", "id", "digest"
    )
    shards = skew_safe_join(history.shards, fanout, ["shard"]).withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    )
    cogrouped = queries.groupBy("shard", "part").cogroup(
        shards.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(probe, "id bigint, digest binary, keep_id bigint")
