"""Group near-duplicate texts by SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so a text with a million copies adds only one row to the search.
``hamming_join`` finds pairs of similar fingerprints, which are then grouped into connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import row_key, sliced_udf, sanitize_text
from reelmart.llm.hamming_join import find_pairs_within_distance
from reelmart.operators.graphs import connected_components_from_edges
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint, by strict bitwise majority over its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Shingles are space-joined and
    weighted by frequency. A text shorter than one shingle is a single shingle, and one with no words gives 0.
    """

    def simhash(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(simhash, texts.to_pylist())), np.int64)
        )

    return sliced_udf(fingerprint_batch, "bigint")(
        sanitize_text(text_col).cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row, where ``component_id`` is the smallest id in the component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and no such pair is missed. Null and
    empty texts have fingerprint 0, which is matched like any other. Duplicate rows are all returned.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Texts may be of any length, and empty input produces empty output.
    """
    fingerprints, _ = stage(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints, _ = stage(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(id) AS least_id"))
    )
    components = connected_components_from_edges(
        find_pairs_within_distance(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    members, _ = stage(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )

    component_ids = members.groupBy("component").agg(
        F.expr("min(least_id) AS linked_id")
    )
    labeled = distinct_fingerprints.join(
        skew_safe_join(members, component_ids, ["component"]).drop("least_id"),
        "fingerprint",
        "left",
    )
    groups = labeled.selectExpr(
        "fingerprint", "coalesce(linked_id, least_id) AS component_id"
    )
    return skew_safe_join(fingerprints, groups, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept, with null ids sorting first. Ties are broken by a hash of the text.
    """
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("document"), F.struct("*").alias("fields")
    )
    texts = keyed_docs.select("document", F.col("fields")[text_col].alias("text"))
    groups = find_near_duplicate_groups(texts, shingle_words, max_distance, "document")
    keys_to_keep = (
        groups.filter("id = component_id").selectExpr("id AS document").distinct()
    )
    return (
        keyed_docs.dropDuplicates(["document"])
        .join(keys_to_keep, "document", "left_semi")
        .select("fields.*")
    )
