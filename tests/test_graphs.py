"""Tests for the graph operators on a hub, a large clique, long chains and isolated nodes."""

import random

import pytest

from reelmart.operators import graphs, paths
from reelmart.operators.graphs import connected_components, distances, page_rank
from reelmart.sources.scratch import stage
from reelmart.sources.tables import literal_table
from tests.brute_force import Network, group_by_key
from tests.support import collect_sorted_rows


def _chain_memberships(members, first_group):
    return [
        (first_group + n, member)
        for n in range(len(members) - 1)
        for member in members[n : n + 2]
    ]


def _memberships_df(spark, network):
    return literal_table(spark, network.memberships, "grp bigint, member bigint")


_RNG = random.Random(2)
NETWORK = Network(
    [
        (group, member)
        for group in range(60)
        for member in (0, *_RNG.sample(range(1, 90), 2))
    ]
    + [(100, member) for member in (5, *range(200, 400))]
    + _chain_memberships([0, *_RNG.sample(range(1000, 2000), 300)], 1000)
    + _chain_memberships(_RNG.sample(range(2000, 3000), 100), 2000)
    + [(5000, -7), (5001, 2**62), (5001, 2**62 + 1)]
)


def test_connected_components_match_brute_force(spark):
    component_rows = collect_sorted_rows(
        connected_components(_memberships_df(spark, NETWORK)), "component", "member"
    )
    assert len(component_rows) == len(NETWORK.groups_of)
    assert (
        set(map(frozenset, group_by_key(component_rows).values()))
        == NETWORK.components()
    )


def test_distances_along_long_chain(spark):
    assert collect_sorted_rows(distances(_memberships_df(spark, NETWORK), 0)) == sorted(
        NETWORK.distances(0).items()
    )


def test_distances_through_chain_into_clique(spark):
    chain_to_clique = (
        _chain_memberships(list(range(11)), 0)
        + [(50, member) for member in range(10, 200)]
        + _chain_memberships([199, 200, 201], 60)
    )
    network = Network(
        chain_to_clique
        + _chain_memberships([0, *range(500, 540)], 500)
        + _chain_memberships([900, 901], 900)
    )
    assert collect_sorted_rows(distances(_memberships_df(spark, network), 0)) == sorted(
        network.distances(0).items()
    )


def test_distances_with_cycles_and_parallel_paths(spark):
    parallel_paths = (
        _chain_memberships([0, *range(10, 40), 1], 100)
        + _chain_memberships([0, 50, 2, 51, 3, 52, 1], 200)
        + _chain_memberships([2, 60, 61, 3], 300)
    )
    cycles = _chain_memberships([1, *range(70, 81), 1], 400) + _chain_memberships(
        [90, 91, 92, 93, 94, 90], 500
    )
    network = Network(
        [*parallel_paths, *cycles, *_chain_memberships([3, -(2**63), 2**63 - 1], -5)]
    )
    assert collect_sorted_rows(distances(_memberships_df(spark, network), 0)) == sorted(
        network.distances(0).items()
    )


def test_distances_over_overlapping_groups_need_few_staging_writes(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(paths, "stage", lambda df: staged_dfs.append(df) or stage(df))
    network = Network(
        [
            (group, member)
            for group in range(1_000)
            for member in (group, group + 1, group + 2, -group)
        ]
    )
    assert collect_sorted_rows(distances(_memberships_df(spark, network), 0)) == sorted(
        network.distances(0).items()
    )
    assert len(staged_dfs) < 120


def test_distances_along_trailing_chain_do_not_restage_clique(spark, monkeypatch):
    staged_row_counts = []

    def stage_and_record_count(df, **metric_exprs):
        staged_df, metrics = stage(df, **metric_exprs)
        staged_row_counts.append(metrics["rows"])
        return staged_df, metrics

    for module in (graphs, paths):
        monkeypatch.setattr(module, "stage", stage_and_record_count)
    clique = [(group, member) for group in range(200) for member in range(200)]
    disconnected_clique = [
        (group, member) for group in range(300, 380) for member in range(300, 380)
    ]
    network = Network(
        clique
        + disconnected_clique
        + _chain_memberships([199, *range(1000, 1008)], 1000)
        + _chain_memberships([198, 900, 901, 1003], 900)
    )
    assert collect_sorted_rows(distances(_memberships_df(spark, network), 0)) == sorted(
        network.distances(0).items()
    )
    assert sum(staged_row_counts) < len(clique)


@pytest.mark.parametrize(
    ("source", "expected"), [(1, [(1, 0), (2, 1)]), (3, [(3, 0)]), (4, [])]
)
def test_distances_from_connected_isolated_and_missing_sources(spark, source, expected):
    assert (
        collect_sorted_rows(
            distances(_memberships_df(spark, Network([(1, 1), (1, 2), (2, 3)])), source)
        )
        == expected
    )


def test_page_rank_matches_brute_force_within_tolerance(spark):
    scores = dict(
        collect_sorted_rows(
            page_rank(_memberships_df(spark, NETWORK)), "member", "score"
        )
    )
    assert scores == pytest.approx(NETWORK.page_rank(), rel=0.01)
