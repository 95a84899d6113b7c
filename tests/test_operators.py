"""Compare the generic operators with single-machine reference implementations, covering skewed keys and nulls."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from reelmart.operators.edit_join import edit_distance_join
from reelmart.operators.keys import (
    audit_keys,
    enforce_primary_key,
    first_per_key,
    skew_safe_join,
    nullify_orphan_keys,
)
from reelmart.operators.naive_bayes import leave_one_out_predictions
from reelmart.operators.pairs import find_frequent_pairs
from reelmart.operators.quantiles import exact_percentile
from reelmart.operators.ranking import top_n_with_rank_counts
from reelmart.operators.sequences import with_sequence_columns
from reelmart.operators.set_join import find_similar_sets
from reelmart.sources.tables import literal_table
from tests import brute_force
from tests.support import get_executed_plan, collect_sorted_rows

SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_enforce_primary_key_keeps_entire_first_row_per_key(spark):
    df = literal_table(
        spark,
        [(1, "later", 9), (1, None, 2), (None, "x", 1), (2, "y", 5)],
        "id int, v string, n int",
    )
    assert collect_sorted_rows(enforce_primary_key(df, ["id"], "n")) == [
        (1, None, 2),
        (2, "y", 5),
    ]


def test_audit_keys_assigns_one_status_per_row(spark):
    df = literal_table(
        spark,
        [(1, 0), (1, 1), (None, 2), (None, 3), (2, 4), (7, 5)],
        "id bigint, n int",
    )
    audited_df = audit_keys(df, ["id"], "n", {"id": spark.range(2)}, denied="id = 7")
    assert collect_sorted_rows(audited_df) == [
        (None, 2, 2, "null_key"),
        (1, 0, 2, "loaded"),
        (2, 4, 1, "orphan"),
        (7, 5, 1, "denied"),
    ]


def test_nullifies_orphan_keys_without_dropping_rows(spark):
    df = literal_table(
        spark, [("a", 1), ("b", 5), ("c", None)], "name string, id bigint"
    )
    assert collect_sorted_rows(nullify_orphan_keys(df, spark.range(2), "id")) == [
        ("a", 1),
        ("b", None),
        ("c", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_safe_join_splits_hot_key_when_lookup_is_aggregated(
    spark, spark_settings, how
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = first_per_key(
        spark.range(60_000).selectExpr("id AS key", "id AS n"), ["key"], "n"
    )
    with spark_settings(SMALL_CLUSTER_SETTINGS):
        assert "skew=true" in get_executed_plan(
            skew_safe_join(skewed_df, lookup_df, ["key"], how).selectExpr(
                "max(hash(*))"
            )
        )


@pytest.mark.parametrize("may_reshuffle", ["true", "false"])
def test_skew_safe_join_splits_hot_key_before_group_by_regardless_of_force_optimize_setting(
    spark, spark_settings, may_reshuffle
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    with spark_settings(
        SMALL_CLUSTER_SETTINGS
        | {"spark.sql.adaptive.forceOptimizeSkewedJoin": may_reshuffle}
    ):
        joined_df = skew_safe_join(skewed_df, spark.range(60_000).toDF("key"), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").max("payload").selectExpr("max(hash(*))")
        )


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_exact_percentile_matches_numpy_over_multiple_refinement_passes(
    spark, fraction
):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(size=20_001),
        "hot": np.concatenate([np.zeros(9_000), rng.normal(size=9_000)]),
        "two values": np.repeat([1.0, 2.0], 500),
        "few": np.array([1.0, 2, 3, 200]),
        None: np.array([4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    df = literal_table(spark, rows, "name string, value double")
    actual_df = df.groupBy("name").agg(
        exact_percentile(df, "value", fraction, ["name"], max_values=10).alias("p")
    )
    expected = {
        name: pytest.approx(np.quantile(values, fraction), rel=1e-12)
        for name, values in groups.items()
    }
    assert dict(collect_sorted_rows(actual_df)) == expected | {"no values": None}


def test_exact_percentile_rejects_too_many_groups(spark):
    with pytest.raises(ValueError, match="groups"):
        exact_percentile(spark.range(1000), "id", 0.5, ["id"])


def test_top_n_rank_counts_account_for_ties_beyond_limit(spark):
    df = literal_table(spark, enumerate([1, 2, 2, 2, 5, 5]), "id int, value int")
    assert collect_sorted_rows(top_n_with_rank_counts(df, "value", "id", 3)) == [
        (1, 2, 1, 6),
        (4, 5, 4, 6),
        (5, 5, 4, 6),
    ]


@pytest.mark.parametrize("slices", [1, 7, 90])
def test_sequence_columns_match_native_window_functions(spark, slices):
    rng = random.Random(slices)
    records = [
        (
            rng.choice(["hot", "hot", "hot", None, f"g{n % 9}"]),
            rng.choice([None, 1, 2]),
            n,
            rng.choice([None, n]),
        )
        for n in range(100)
    ]
    df = literal_table(
        spark, records + records[:10], "name string, year int, id int, value bigint"
    )
    window = "OVER (PARTITION BY name ORDER BY year, id)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {window} AS position",
        "count(*) OVER (PARTITION BY name) AS group_size",
        f"sum(value) {window} AS total",
        f"lag(value, 1) {window} AS one_back",
        f"lag(value, 3) {window} AS three_back",
    )
    lags = {"one_back": ("value", 1), "three_back": ("value", 3)}
    actual_df = with_sequence_columns(
        df,
        ["name"],
        ["year", "id"],
        lags=lags,
        totals={"total": "value"},
        slices=slices,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_finds_all_frequent_pairs_without_cross_joining_large_group(spark):
    rng = random.Random(5)
    left, right = (
        {(rng.randrange(1, 40), rng.randrange(15)) for _ in range(90)} for _ in range(2)
    )
    large_group = {(0, member) for member in range(300)}
    input_dfs = literal_table(
        spark, left | large_group, "grp int, a int"
    ), literal_table(spark, right | large_group, "grp int, b int")
    actual_pairs = collect_sorted_rows(
        find_frequent_pairs(*input_dfs, "grp", 3), "a", "b"
    )
    pair_counts = Counter(
        (a, b)
        for (left_group, a), (right_group, b) in product(
            left | large_group, right | large_group
        )
        if left_group == right_group
    )
    frequent_pairs = {pair: count for pair, count in pair_counts.items() if count >= 3}
    assert (
        frequent_pairs
        and {pair: count for pair, count in Counter(actual_pairs).items() if count >= 3}
        == frequent_pairs
    )
    assert len(actual_pairs) < 1000


def test_large_groups_of_non_recurring_members_produce_no_pairs(spark):
    recurring_members_df = spark.range(3_000).selectExpr(
        "id % 3 AS grp", "id div 3 AS a"
    )
    unique_members_df = spark.range(3_000).selectExpr("id % 3 AS grp", "id AS b")
    assert (
        find_frequent_pairs(recurring_members_df, unique_members_df, "grp", 3).count()
        == 0
    )


@pytest.mark.parametrize("crowd", [1, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    rng = random.Random(7)

    def apply_random_edit(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "a", "c", "𝒳"])
            + text[position + rng.randrange(2) :]
        )

    targets = {"".join(rng.choices("abc𝒳", k=rng.randrange(1, 16))) for _ in range(150)}
    targets |= {f"untitled{rng.randrange(10**rng.randrange(1, 6))}" for _ in range(40)}
    probes = {
        variant
        for text in sorted(targets)
        for variant in (
            text,
            apply_random_edit(text),
            apply_random_edit(apply_random_edit(text)),
        )
    } - {""}
    probe_df, target_df = (
        literal_table(spark, product(texts, blocks), "text string, block int")
        for texts, blocks in ((probes, [1]), (targets, [1, 2]))
    )
    expected = [
        (probe, target, distance)
        for probe, target in product(probes, targets)
        if (distance := brute_force.edit_distance_within_threshold(probe, target))
        is not None
    ]
    matches_df = edit_distance_join(probe_df, target_df, "block", [5, 10], crowd)
    assert collect_sorted_rows(
        matches_df, "text", "target_text", "edit_distance"
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_set_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(11)
    sets = [{0, *rng.sample(range(1, 25), rng.randrange(1, 9))} for _ in range(120)]
    sets += [
        sets[0],
        sets[0],
        sets[1] | {99},
        {50, 51, 52},
        {50, 51, 52},
        set(range(100, 400)),
        set(range(130, 410)),
    ]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(sets)
        for member in members
    ]
    expected = [
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    assert (
        collect_sorted_rows(
            find_similar_sets(
                literal_table(spark, rows, "grp bigint, member bigint"), threshold, 3
            )
        )
        == expected
    )


def test_leave_one_out_matches_retraining_without_row(spark):
    rng = random.Random(13)
    rows = [
        (n, rng.sample("abcdefgh", n % 5), rng.sample(["x", "it's", "z"], n % 3))
        for n in range(40)
    ]
    rows.append((40, ["only here"], ["unique"]))
    vocab_size = len({token for _, tokens, _ in rows for token in tokens}) + 1

    def retrain_and_predict(row_id, tokens):
        def score(label):
            documents = [
                train_tokens
                for n, train_tokens, labels in rows
                if n != row_id and label in labels
            ]
            token_counts = Counter(
                token for document in documents for token in document
            )
            likelihoods = (
                (token_counts[token] + 1) / (token_counts.total() + vocab_size)
                for token in tokens
            )
            return math.log(len(documents) * math.prod(likelihoods))

        return min(
            (round(-score(label), 7), label)
            for n, _, labels in rows
            if n != row_id
            for label in labels
        )[1]

    examples_df = literal_table(
        spark, rows, "id int, tokens array<string>, labels array<string>"
    )
    predictions_df = leave_one_out_predictions(examples_df, "id")
    assert collect_sorted_rows(predictions_df, "id", "predicted") == [
        (n, retrain_and_predict(n, tokens)) for n, tokens, _ in rows
    ]


def test_leave_one_out_handles_high_cardinality_labels(spark):
    all_labels = [f"label {n}" for n in range(12_000)]
    rows = [(0, ["a"], all_labels), (1, ["b"], ["label 11999"]), (2, ["b"], [])]
    examples_df = literal_table(
        spark, rows, "id int, tokens array<string>, labels array<string>"
    )
    assert collect_sorted_rows(
        leave_one_out_predictions(examples_df, "id").filter("id = 2"), "predicted"
    ) == [("label 11999",)]
