"""Compare the network analyses on the sample warehouse with single-machine reference implementations."""

from itertools import combinations

import pytest

from reelmart.network import collaboration
from reelmart.warehouse.schema import CAST, COMPANIES, DIM_PEOPLE, DIRECTORS, PRODUCERS
from tests.brute_force import Network, group_by_key
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def cast(sample_warehouse):
    return Network(collect_sorted_rows(sample_warehouse.table(CAST), *CAST.key))


@pytest.fixture(scope="module")
def everyone(sample_warehouse):
    bridge_dfs = (
        sample_warehouse.table(bridge) for bridge in (CAST, DIRECTORS, PRODUCERS)
    )
    return Network(
        edge
        for bridge_df in bridge_dfs
        for edge in collect_sorted_rows(bridge_df, *CAST.key)
    )


def test_connected_components_match_reference(sample_warehouse, everyone):
    expected = []
    for people in everyone.components():
        component_stats = (
            min(people),
            len(people),
            len(set().union(*(everyone.groups_of[person] for person in people))),
        )
        expected += [(person, *component_stats) for person in people]
    assert collect_sorted_rows(
        collaboration.collaboration_components(sample_warehouse)
    ) == sorted(expected)


def test_influence_rank_matches_reference_pagerank(sample_warehouse, everyone):
    rows = collect_sorted_rows(collaboration.people_influence_rank(sample_warehouse))
    names_by_id = dict(collect_sorted_rows(sample_warehouse.table(DIM_PEOPLE)))
    assert [row[:3] for row in rows] == [
        (p, names_by_id[p], len(movies))
        for p, movies in sorted(everyone.groups_of.items())
    ]
    assert {row[0]: row[3] for row in rows} == pytest.approx(
        everyone.page_rank(), rel=0.01
    )


def test_degrees_of_separation_match_reference(sample_warehouse, cast):
    source_person = min(
        cast.groups_of, key=lambda person: (-len(cast.groups_of[person]), person)
    )
    distances = cast.distances(source_person)
    expected = [
        (person, source_person, distances.get(person))
        for person in sorted(cast.groups_of)
    ]
    assert (
        collect_sorted_rows(collaboration.degrees_of_separation(sample_warehouse))
        == expected
    )


def test_similar_casts_match_reference_jaccard_similarity(sample_warehouse, cast):
    casts = [
        (movie, people)
        for movie, people in sorted(cast.members_of.items())
        if len(people) >= 3
    ]
    expected = [
        (movie_a, movie_b, overlap, overlap / len(cast_a | cast_b))
        for (movie_a, cast_a), (movie_b, cast_b) in combinations(casts, 2)
        if 3 * (overlap := len(cast_a & cast_b)) >= len(cast_a) + len(cast_b)
    ]
    assert (
        expected
        and collect_sorted_rows(collaboration.similar_cast_movies(sample_warehouse))
        == expected
    )


def test_talent_reach_approximates_exact_distinct_count(sample_warehouse, everyone):
    movie_studio_pairs = collect_sorted_rows(sample_warehouse.table(COMPANIES))
    movies_by_studio = group_by_key(
        (studio, movie)
        for movie, studio in movie_studio_pairs
        if movie in everyone.members_of
    )
    rows = collect_sorted_rows(
        collaboration.approx_studio_talent_reach(sample_warehouse)
    )
    assert [(studio, movie_count) for studio, _, movie_count, _ in rows] == sorted(
        (s, len(m)) for s, m in movies_by_studio.items()
    )
    for studio, _, _, estimate in rows:
        people = set().union(
            *(everyone.members_of[movie] for movie in movies_by_studio[studio])
        )
        assert estimate == pytest.approx(len(people), rel=0.05)
