"""Tests for data mixing: per-source targets, quota apportionment and document sampling."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from reelmart.llm.mixing import (
    apportion_quotas,
    assign_cyclic_weights,
    materialize_mix,
    plan_mix,
    count_sampled_words,
)
from reelmart.sources.tables import literal_table
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"
_RNG = random.Random(5)
SOURCES = ["hot"] * 8 + ["Z", "a", "b", "é", "\U0001f600", "ﬁ", None]
ROWS = [
    (doc_id, _RNG.choice(SOURCES), random_text(_RNG, _RNG.randint(1, 60)))
    for doc_id in range(400)
]
WEIGHTS = {"Z": 5, "a": 2, "b": 1, "hot": 5, "é": 2, "ﬁ": 1, "\U0001f600": 5, None: 2}


def _redistribute_budget(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def _plan(docs_df, **options):
    return plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        1.5,
        2,
        block_words=16,
        blocks_per_shard=100,
        **options,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def mix(corpus):
    return _plan(corpus)


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    sources = [
        (0, 53.0, 100),
        (1, 24.0, 100),
        (2, 23.0, 3),
        (3, 24.0, 100),
        (4, 0.0, 100),
    ]
    allocated, expected = Counter(), Counter()
    for block in range(45):
        priorities = [
            (-Fraction(target) / (2 * allocated[n] + 1), n)
            for n, target, cap in sources
            if allocated[n] < cap
        ]
        allocated[min(priorities)[1]] += 1
        expected[block // 7, min(priorities)[1]] += 1
    quotas_df = apportion_quotas(
        literal_table(spark, sources, "source_no bigint, target double, seats bigint"),
        45,
        7,
    )
    assert {
        (shard, source_no): quota
        for shard, source_no, quota in collect_sorted_rows(quotas_df)
    } == expected


def test_sampled_words_match_redistributed_targets(mix):
    sizes, sampled_by_source = Counter(), Counter()
    for _, source, text in ROWS:
        sizes[source] += len(text.split())
    targets = _redistribute_budget(sizes, WEIGHTS, 1.5 * sizes.total(), 2)
    rows = collect_sorted_rows(count_sampled_words(mix))
    assert [row[0] for row in rows] == list(range(len(ROWS)))
    for doc_id, source, size, source_size, target, sampled_words in rows:
        assert (size, source_size) == (len(ROWS[doc_id][2].split()), sizes[source])
        assert target == pytest.approx(targets[source])
        assert (size if target > source_size + 32 else 0) <= sampled_words <= 2 * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=16, rel=0.01)


@pytest.mark.parametrize("block_words", [8, 2_048])
def test_small_sources_meet_targets_under_skew(spark, block_words):
    sizes = [("huge", 1_000)] * 100 + [
        ("one", 1),
        ("small", 1_000),
        ("medium", 2_000),
        (None, 7),
    ]
    docs_df = documents(
        spark,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes)],
        SCHEMA,
    )
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1,)), 1.5, 2, block_words=block_words
    )
    sampled_by_source = dict(
        collect_sorted_rows(count_sampled_words(mix).groupBy("source").sum("taken"))
    )
    assert sampled_by_source == {
        "huge": 148_496,
        "one": 2,
        "small": 2_000,
        "medium": 4_000,
        None: 14,
    }
    assert collect_sorted_rows(
        materialize_mix(docs_df, mix).filter("doc_id >= 100"), "doc_id"
    ) == [(100 + n // 2,) for n in range(8)]


def test_shards_match_quotas_and_blocks_are_filled_up_to_target(mix):
    blocks_df = mix.pieces.groupBy("shard", "source_no", "block").sum("words")
    assert collect_sorted_rows(blocks_df.drop("shard")) == [
        (source, start // 16, min(16, round(target) - start))
        for source, target in collect_sorted_rows(mix.sources, "source_no", "target")
        for start in range(0, round(target), 16)
    ]
    assert collect_sorted_rows(
        blocks_df.groupBy("shard", "source_no").count()
    ) == collect_sorted_rows(mix.quotas)
    assert {
        total
        for _, total in collect_sorted_rows(mix.quotas.groupBy("shard").sum("quota"))[
            :-1
        ]
    } == {100}


def test_materialized_mix_uses_whole_documents_closest_to_sampled_word_counts(
    corpus, mix
):
    mixed_df = materialize_mix(corpus, mix)
    planned = collect_sorted_rows(
        count_sampled_words(mix), "id", "source", "size", "taken"
    )
    assert mixed_df.columns == corpus.columns
    offsets = dict(collect_sorted_rows(mix.documents, "document.id", "offset"))
    expected, partial_counts = [
        doc_id for doc_id, _, size, sampled in planned for _ in range(sampled // size)
    ], Counter()
    for _, source, size, sampled in planned:
        epoch, remainder = divmod(sampled, size)
        if remainder:
            partial_counts[source] += 1
            candidates = [
                (n, words)
                for n, doc_source, words, used in planned
                if doc_source == source and used // words == epoch
            ]
            error, _, nearest_id = min(
                (abs(words - remainder), offsets[n], n) for n, words in candidates
            )
            expected += [nearest_id] * (error <= remainder)
    assert collect_sorted_rows(mixed_df, "doc_id", "source", "text") == [
        ROWS[doc_id] for doc_id in sorted(expected)
    ]
    assert max(partial_counts.values()) == 1


@pytest.mark.parametrize(("scale", "copies"), [(0.7, 1), (0.3, 0)])
def test_partially_sampled_document_is_kept_whole_or_dropped(spark, scale, copies):
    rows = [(1, "a", "w " * 100)]
    docs_df = documents(spark, rows, SCHEMA)
    mixed_df = materialize_mix(
        docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), scale)
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "source", "text") == rows * copies


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, spark_settings, corpus, mix
):
    columns = ("shard", "block", "document.id", "epoch", "words")
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rerun_rows = collect_sorted_rows(
            _plan(documents(spark, ROWS[::-1], SCHEMA)).pieces, *columns
        )
    assert (
        rerun_rows
        == collect_sorted_rows(mix.pieces, *columns)
        != collect_sorted_rows(_plan(corpus, seed=1).pieces, *columns)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a", "x\ty"),
        (1, "a", None),
        (2, "a", " "),
        (3, None, "p q"),
        (3, None, "p q"),
        (3, None, "r"),
    ]
    rows += [(4, "unweighed", "s"), (5, "wordless", ""), (6, "a", "w " * 100_000)]
    docs_df = documents(spark, rows, SCHEMA)
    weights_df = literal_table(
        spark,
        [("a", 1), ("a", None), (None, 1), ("wordless", 1)],
        "source string, weight int",
    )
    mix = plan_mix(docs_df, weights_df, scale=5, max_epochs=1, block_words=1)
    assert collect_sorted_rows(count_sampled_words(mix), "id", "size", "taken") == [
        (None, 2, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
        (3, 2, 2),
        (4, 1, 0),
        (5, 0, 0),
        (6, 100_000, 100_000),
    ]
    assert collect_sorted_rows(materialize_mix(docs_df, mix), "doc_id") == [
        (None,),
        (3,),
        (3,),
        (6,),
    ]


def test_handles_empty_input(spark):
    assert count_sampled_words(_plan(documents(spark, [], SCHEMA))).count() == 0
