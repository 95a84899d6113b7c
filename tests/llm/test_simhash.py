"""Tests for SimHash fingerprints, the Hamming join and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from reelmart.llm.hamming_join import find_pairs_within_distance
from reelmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from reelmart.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    min_id_per_component,
    numbered_documents,
    random_text,
)
from tests.support import collect_sorted_rows


def _to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def _hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def _reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"),
    [(0, 256), (1, 256), (2, 256), (2, 8), (3, 24), (4, 40)],
)
def test_hamming_join_matches_brute_force_on_skewed_buckets(
    spark, max_distance, cell_rows
):
    rng = random.Random(max_distance)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    )
    fingerprints = sorted(
        {_to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    )
    fingerprints_df = literal_table(
        spark, [[value] for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if _hamming_distance(a, b) <= max_distance
    ]
    assert (
        collect_sorted_rows(
            find_pairs_within_distance(fingerprints_df, max_distance, cell_rows)
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 700) for _ in range(4)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randint(0, 5))}"
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two words",
        "É b c",
        "é b c",
        "a\xa0b\x1cc d",
        "a b c " * 20_000,
    ]
    simhashes = [_reference_simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if _hamming_distance(simhashes[a], simhashes[b]) <= 2
    ]
    assert any(simhashes[a] != simhashes[b] for a, b in edges)
    component_ids = min_id_per_component(range(len(texts)), edges)
    expected = [
        (doc_id, simhashes[doc_id], component_ids[doc_id])
        for doc_id in range(len(texts))
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(numbered_documents(spark, texts))
        )
        == expected
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (1, "A B"),
        (2, "c"),
        (2, "c"),
        (3, "d"),
        (3, "e"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "id", "component_id"
    )
    assert groups == [(None, 1), (1, 1), (2, 2), (2, 2), (3, 3), (3, 3), (4, 4), (5, 4)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (2, "c"),
        (3, "d"),
        (3, "e"),
        (4, None),
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
