"""Tests for the minimal perfect hash and for exact deduplication against previously seen documents."""

import hashlib

import numpy as np
import pytest

from reelmart.llm.exact_dedup import History, build_history, find_exact_duplicates
from reelmart.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("id", "seen", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert len(perfect_hash.bits) * 8 <= 3 * count + 64


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_seen_documents_reuse_keep_id_and_new_documents_group_separately(spark):
    history = build_history(
        documents(spark, [(n, f"old {n % 300}") for n in range(600)]), shard_keys=50
    )
    assert history.shard_count == 7
    rows = [(1000 + n, "OLD 7" if n % 3 == 0 else f"new {n // 6}") for n in range(900)]
    ids_by_text = {
        text: [other_id for other_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    expected = [
        (
            (doc_id, True, 307, 300, False)
            if text == "OLD 7"
            else (
                doc_id,
                False,
                max(ids_by_text[text]),
                4,
                doc_id == max(ids_by_text[text]),
            )
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(documents(spark, rows), history, group_rows=40),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_history_can_be_extended_saved_and_loaded(spark, tmp_path):
    history = build_history(documents(spark, [(1, "a"), (2, "b")]))
    second_batch_df = documents(spark, [(3, "b"), (4, "c"), (5, "C")])
    history.extended(
        find_exact_duplicates(second_batch_df, history), shard_keys=2
    ).save(str(tmp_path / "history"))
    third_batch_df = documents(spark, [(6, "a"), (7, "b"), (8, "c"), (9, "d")])
    result_df = find_exact_duplicates(
        third_batch_df, History.load(spark, str(tmp_path / "history"))
    )
    assert collect_sorted_rows(result_df, "id", "keep_id") == [
        (6, 1),
        (7, 2),
        (8, 5),
        (9, 9),
    ]


def test_handles_edge_case_rows_with_empty_history(spark):
    long_text = "x" * 3_000_000
    rows = [
        (None, "a"),
        (None, "z"),
        (1, None),
        (2, ""),
        (3, "A"),
        (3, "A"),
        (4, "É"),
        (5, "é"),
        (6, long_text),
    ]
    result_df = find_exact_duplicates(
        documents(spark, [*rows, (7, long_text + "y")]),
        build_history(documents(spark, [])),
    )
    assert [
        (doc_id, keep_id, size)
        for doc_id, _, keep_id, size, _ in collect_sorted_rows(
            result_df, *RESULT_COLUMNS
        )
    ] == [
        (None, None, 1),
        (None, 3, 3),
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 3),
        (3, 3, 3),
        *((doc_id, doc_id, 1) for doc_id in (4, 5, 6, 7)),
    ]
    assert collect_sorted_rows(result_df.filter("id = 4"), "digest") == [
        (hashlib.sha256("É".encode()).digest(),)
    ]


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(
            documents(spark, []), build_history(documents(spark, [(1, "a")]))
        ).count()
        == 0
    )
