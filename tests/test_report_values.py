"""Check the reports against hand-calculated values on a small warehouse.

Movie 1 has two genre ids named Drama and two catalog ids. Movie 4 has no budget, movie 5 no
revenue, and genre 3 and person 3 have no name. Movies 1 and 2 tie in rating, and 2 and 4 in profit.
"""

from decimal import Decimal

import pytest

from reelmart.cleaning.catalog import PLATFORMS
from reelmart.reports import (
    dashboard,
    franchises,
    genres,
    people,
    platforms,
    profitability,
)
from reelmart.session import map_concurrently
from reelmart.warehouse.schema import TABLES
from tests.support import InMemoryWarehouse, collect_rows, collect_sorted_rows


def _records(columns, *rows):
    decimal_prefixes = ("roi", "vote_average", "rt_score")
    return [
        {
            column: (
                Decimal(str(value))
                if column.startswith(decimal_prefixes) and value is not None
                else value
            )
            for column, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]


def _table_records(name, *rows):
    return {name: _records(" ".join(TABLES[name].columns), *rows)}


MOVIES = _records(
    "movie_id title release_year budget revenue profit roi roi_clean roi_capped vote_average",
    (1, "A", 1999, 100, 400, 300, 4, 4, 3, 8),
    (2, "B", 2001, 200, 300, 100, 1.5, 1.5, 1.5, 8),
    (3, "C", 2001, 400, 50, -350, 0.125, 0.125, 0.125, 5.25),
    (4, "D", 2005, 0, 100, 100, None, None, None, None),
    (5, "E", 1975, 100, None, None, None, None, None, 6),
)
TITLES = _records(
    "streaming_id movie_id title release_year age_rating rt_score platform_count",
    (10, 1, "a", 1999, "18+", 90, 2),
    (11, 1, "a again", 2000, "18+", 90, 1),
    (12, 3, "c", 2001, "7+", 40.25, 1),
    (13, None, "x", 2010, None, None, 1),
    (14, 2, "b", 2001, "All", 70, 0),
    (15, 4, "d", 2005, "7+", 61, 1),
)
RECORDS_BY_TABLE = {
    "fact_movies": MOVIES,
    "fact_streaming_movies": TITLES,
    **_table_records(
        "dim_platforms", *((platform.id, platform.name) for platform in PLATFORMS)
    ),
    **_table_records(
        "bridge_movie_platforms",
        (10, 1, 1),
        (10, 1, 2),
        (11, 1, 1),
        (12, 3, 1),
        (13, None, 1),
        (15, 4, 2),
    ),
    **_table_records("dim_genres", (1, "Drama"), (2, "Drama"), (3, None), (4, "War")),
    **_table_records(
        "bridge_movie_genres",
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 3),
        (1, 4),
        (4, 4),
        (5, 4),
    ),
    **_table_records("dim_collections", (1, "Saga"), (2, "Single")),
    **_table_records("bridge_movie_collections", (1, 1), (3, 1), (4, 1), (2, 2)),
    **_table_records("dim_companies", (1, "Studio")),
    **_table_records("bridge_movie_companies", (1, 1)),
    **_table_records("dim_people", (1, "Ann"), (2, "Bo"), (3, None), (4, "Cy")),
    **_table_records("bridge_movie_directors", (1, 1), (2, 3), (2, 2), (3, 2), (5, 2)),
    **_table_records("bridge_movie_producers", (1, 2), (3, 2), (2, 4)),
    **_table_records(
        "bridge_movie_cast",
        (1, 4, "r", 0),
        (2, 4, "r", 2),
        (3, 4, "r", 3),
        (5, 4, "r", 0),
        (3, 1, "r", 0),
    ),
}

# Maps each report to its keyword arguments and expected rows, in output order.
EXPECTED_RESULTS = {
    profitability.top_profit_movies: (
        {"n": 3},
        [(1, "A", 1999, 100, 400, 300, 4, 8), (2, "B", 2001, 200, 300, 100, 1.5, 8)]
        + [(4, "D", 2005, 0, 100, 100, None, None)],
    ),
    profitability.top_roi_movies: (
        {"min_budget": 200},
        [(2, "B", 2001, 200, 300, 1.5, 8), (3, "C", 2001, 400, 50, 0.13, 5.25)],
    ),
    profitability.yearly_profit_trend: (
        {},
        [(1999, 1, 300, 4, 8), (2001, 2, -250, 0.81, 6.63)],
    ),
    profitability.top_movies_by_decade: (
        {"k": 1},
        [("1990s", 1, 1, "A", 1999, 300, 8), ("2000s", 1, 2, "B", 2001, 100, 8)],
    ),
    profitability.budget_band_returns: (
        {"floors": (0, 400)},
        [
            (0, True, 2, 2, 0, 400, 2.75, 2.25, None),
            (400, True, 1, 0, 0, -350, 0.125, 0.125, None),
        ],
    ),
    genres.genre_performance: (
        {},
        [
            ("Drama", 3, 7.31, 2.41, 350),
            ("War", 2, 7, 4, 300),
            (None, 1, 5.25, 0.13, -350),
        ],
    ),
    genres.genre_rank_and_share: (
        {},
        [("Drama", 3, 2.41, 350, 2, 1, 300, 116.67), ("War", 2, 4, 300, 1, 2, 300, 100)]
        + [(None, 1, 0.13, -350, 3, 3, 300, -116.67)],
    ),
    genres.top_movies_by_genre: (
        {"k": 2},
        [(None, 1, 3, "C", 2001, -350, 5.25), ("Drama", 1, 1, "A", 1999, 300, 8)]
        + [("Drama", 2, 2, "B", 2001, 100, 8), ("War", 1, 1, "A", 1999, 300, 8)],
    ),
    franchises.top_franchises: ({}, [("Saga", 2, -50, 2.06, 6.63, 1999, 2001)]),
    franchises.sequel_rating_change: (
        {},
        [
            ("Saga", 1, 1, "A", 1999, 8, None, None),
            ("Saga", 2, 3, "C", 2001, 5.25, 8, -2.75),
        ]
        + [
            ("Saga", 3, 4, "D", 2005, None, 5.25, None),
            ("Single", 1, 2, "B", 2001, 8, None, None),
        ],
    ),
    people.top_directors: (
        {"min_movies": 1},
        [(None, 1, 8, 1.5, 100), ("Ann", 1, 8, 4, 300), ("Bo", 2, 6.63, 0.81, -250)],
    ),
    people.top_producers: (
        {"min_movies": 1},
        [("Cy", 1, 8, 1.5, 100), ("Bo", 2, 6.63, 2.06, -50)],
    ),
    people.top_lead_actors: ({"min_movies": 2}, [("Cy", 2, 8, 2.75, 400)]),
    people.top_directors_by_genre: (
        {"min_movies": 1, "k": 2},
        [
            (None, "Bo", 1, 5.25, -350, 1),
            ("Drama", None, 1, 8, 100, 1),
            ("Drama", "Ann", 1, 8, 600, 1),
        ]
        + [("War", "Ann", 1, 8, 300, 1)],
    ),
    people.director_actor_partnerships: (
        {"min_movies": 2},
        [(2, 4, "Bo", "Cy", 2, 7, 100, 1975, 2001)],
    ),
    platforms.platform_catalog_size: ({}, [("Netflix", 4), ("Hulu", 2)]),
    platforms.platform_overlap: ({}, [(0, 1, 16.67), (1, 4, 66.67), (2, 1, 16.67)]),
    platforms.platform_avg_score: ({}, [("Hulu", 2, 75.5), ("Netflix", 3, 73.42)]),
    platforms.platform_age_mix: (
        {},
        [
            ("Hulu", "18+", 1),
            ("Hulu", "7+", 1),
            ("Netflix", "18+", 2),
            ("Netflix", "7+", 1),
        ],
    ),
    platforms.platform_top_scored: (
        {"k": 1},
        [("Hulu", 1, 10, "a", 1999, 90), ("Netflix", 1, 11, "a again", 2000, 90)],
    ),
    platforms.platform_performance: (
        {},
        [("Hulu", 2, 8, 4, 400), ("Netflix", 3, 7.08, 2.71, 250)],
    ),
    platforms.platform_year_trend: (
        {},
        [("Hulu", 1999, 1, 8, 4), ("Hulu", 2005, 1, None, None)]
        + [("Netflix", 1999, 1, 8, 4), ("Netflix", 2001, 1, 5.25, 0.13)],
    ),
    platforms.platform_profit_share: (
        {},
        [("Hulu", 400, 61.54), ("Netflix", 250, 38.46)],
    ),
    platforms.platform_top_profit: (
        {"k": 2},
        [("Hulu", 1, 1, "A", 1999, 300), ("Hulu", 2, 4, "D", 2005, 100)]
        + [("Netflix", 1, 1, "A", 1999, 300), ("Netflix", 2, 1, "A", 1999, 300)],
    ),
    platforms.platform_genre_mix: (
        {},
        [("Hulu", "War", 2), ("Hulu", "Drama", 1)]
        + [("Netflix", "Drama", 2), ("Netflix", None, 1), ("Netflix", "War", 1)],
    ),
    platforms.platform_top_genres: (
        {"k": 2},
        [("Hulu", "War", 2, 1), ("Hulu", "Drama", 1, 2)]
        + [
            ("Netflix", "Drama", 2, 1),
            ("Netflix", None, 1, 2),
            ("Netflix", "War", 1, 2),
        ],
    ),
    platforms.platform_pair_overlap: (
        {},
        [
            ("Netflix", "Hulu", 1, 3, 1, 0.2),
            ("Netflix", "Prime Video", 0, 4, 0, 0),
            ("Netflix", "Disney+", 0, 4, 0, 0),
        ]
        + [("Hulu", "Prime Video", 0, 2, 0, 0), ("Hulu", "Disney+", 0, 2, 0, 0)]
        + [("Prime Video", "Disney+", 0, 0, 0, None)],
    ),
    platforms.platform_scorecard: (
        {},
        [
            ("Netflix", 4, 3, 3, 400 / 6, 90, 65.125, 1),
            ("Hulu", 2, 1, 2, 200 / 6, 75.5, 61, 1),
        ]
        + [
            ("Prime Video", 0, 0, 0, 0, None, None, 0),
            ("Disney+", 0, 0, 0, 0, None, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    return InMemoryWarehouse(spark, **RECORDS_BY_TABLE)


@pytest.fixture(scope="module")
def results(spark, warehouse):
    return map_concurrently(
        spark,
        lambda report: collect_rows(report(warehouse, **EXPECTED_RESULTS[report][0])),
        EXPECTED_RESULTS,
    )


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_returns_expected_rows(results, report):
    assert results[report] == EXPECTED_RESULTS[report][1]


def test_title_without_platform_is_not_exclusive(warehouse):
    assert collect_sorted_rows(platforms.exclusive_vs_multi(warehouse)) == [
        ("Exclusive", 4),
        ("Multi-platform", 2),
    ]


def test_cube_counts_each_movie_once_per_cell_despite_join_fanout(warehouse):
    cube_df = dashboard.dashboard_cube(warehouse).filter(
        "grouped_by IN ('all', 'genre', 'platform')"
    )
    assert collect_sorted_rows(
        cube_df,
        "grouped_by",
        "genre_name",
        "platform_name",
        "movie_count",
        "total_profit",
    ) == [
        ("all", None, None, 5, 50),
        ("genre", None, None, 1, -350),
        ("genre", "Drama", None, 3, 50),
        ("genre", "War", None, 3, 300),
        ("platform", None, None, 2, 100),
        ("platform", None, "Hulu", 2, 300),
        ("platform", None, "Netflix", 2, -50),
    ]


def test_movie_profile_deduplicates_names(warehouse):
    assert collect_sorted_rows(
        dashboard.movie_profile_table(warehouse).filter("movie_id <= 2")
    ) == [
        (
            1,
            "A",
            1999,
            300,
            "Drama|War",
            "Saga",
            "Studio",
            "Ann",
            "Bo",
            "Cy",
            "Hulu|Netflix",
            1,
            90,
        ),
        (2, "B", 2001, 100, "Drama", "Single", None, "Bo", "Cy", "Cy", None, 1, 70),
    ]
