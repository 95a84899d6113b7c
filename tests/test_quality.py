"""Tests for the data quality reports that have no SQL definition."""

import unicodedata
from decimal import Decimal

import pytest

from reelmart.quality import cells, integrity, limits, linking, people, queries
from reelmart.sources.tables import literal_table
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import DIM_PEOPLE, FACT_STREAMING
from tests.brute_force import edit_distance_within_threshold, group_by_key
from tests.support import InMemoryWarehouse, collect_sorted_rows, write_raw


def _normalize_match_keys(df, key):
    for row_id, title, year in collect_sorted_rows(df, key, "title", "release_year"):
        text = "".join(
            char for char in (title or "").lower() if char.isalpha() or char.isdecimal()
        )
        if text and year is not None:
            yield row_id, text, year


def test_fuzzy_links_match_brute_force_comparison(sample_warehouse):
    movies = list(_normalize_match_keys(sample_warehouse.movies, "movie_id"))
    expected = []
    unmatched_df = sample_warehouse.table(FACT_STREAMING).filter("movie_id IS NULL")
    for streaming_id, text, year in _normalize_match_keys(unmatched_df, "streaming_id"):
        candidates = [
            (distance, abs(year - movie_year), movie_id)
            for movie_id, movie_text, movie_year in movies
            if abs(year - movie_year) <= 1
            and (distance := edit_distance_within_threshold(text, movie_text))
            is not None
        ]
        if candidates:
            distance, year_gap, movie_id = min(candidates)
            expected.append(
                (streaming_id, movie_id, distance, year_gap, len(candidates))
            )
    assert (
        expected
        and collect_sorted_rows(linking.fuzzy_link_unmatched(sample_warehouse))
        == expected
    )


def test_fuzzy_links_rank_by_edit_distance_then_year_gap_and_count_duplicates(
    spark, tmp_path
):
    releases = [
        ("Harbour", 2001),
        ("Harbour", 2001),
        ("Harbor", 2000),
        ("Harbour", 2002),
        ("Up", 2000),
        ("?", 2000),
    ]
    movies = [
        {"id": 9 - n, "title": title, "release_date": f"{year}-01-01"}
        for n, (title, year) in enumerate(releases)
    ]
    titles = [
        ("HAR-BOUR!", 2000),
        ("Us", 2000),
        ("U.P.", 1999),
        ("!", 2000),
        ("Harbour", None),
        (None, 2000),
    ]
    catalog = [
        {"id": n, "title": title, "release_year": year}
        for n, (title, year) in enumerate(titles)
    ]
    warehouse = DerivedWarehouse.at(
        spark, write_raw(tmp_path, movies=movies, catalog=catalog)
    )
    assert collect_sorted_rows(linking.fuzzy_link_unmatched(warehouse)) == [
        (0, 8, 0, 1, 3),
        (2, 5, 0, 1, 1),
    ]


def test_name_variant_groups_match_python_normalization(spark, sample_warehouse):
    variants = ["Zoë Ørn", "ZOE\xa0ØRN  ", "Zoë Ørn", "Zoe Orn", " Zoe Orn", None, None]
    people_df = sample_warehouse.table(DIM_PEOPLE).union(
        literal_table(spark, enumerate(variants, -9), DIM_PEOPLE.schema)
    )

    def normalize_name(name):
        base_chars = (
            char
            for char in unicodedata.normalize("NFKD", name)
            if not unicodedata.category(char).startswith("M")
        )
        return "".join(base_chars).lower().rstrip(" ")

    groups = group_by_key(
        (normalize_name(name), (person_id, name))
        for person_id, name in collect_sorted_rows(people_df)
        if name is not None
    )
    expected = [
        (*member, min(group)[0], len(group), len({name for _, name in group}))
        for group in groups.values()
        for member in group
        if len(group) > 1
    ]
    assert collect_sorted_rows(people.name_variant_groups(people_df)) == sorted(
        expected
    )


def test_key_violations_are_counted_by_table_and_rule(spark):
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=[{"movie_id": 1}] * 3,
        dim_genres=[{"genre_id": 1}, {"genre_id": None}],
        bridge_movie_genres=[
            {"movie_id": 1, "genre_id": 1},
            {"movie_id": 2, "genre_id": 5},
        ],
        fact_streaming_movies=[
            {"streaming_id": 1, "movie_id": None},
            {"streaming_id": 2, "movie_id": 2},
        ],
    )
    assert collect_sorted_rows(integrity.find_key_violations(warehouse)) == [
        ("bridge_movie_genres", "not in dim_genres", 1),
        ("bridge_movie_genres", "not in fact_movies", 1),
        ("dim_genres", "null key", 1),
        ("fact_movies", "repeated key", 2),
        ("fact_streaming_movies", "not in fact_movies", 1),
    ]
    with pytest.raises(integrity.IntegrityError, match="fact_movies: repeated key"):
        integrity.compute_validated_totals(warehouse)


def test_table_shapes(spark):
    tables = {
        "some": spark.range(3).selectExpr("id", "id AS copy"),
        "none": spark.range(0),
    }
    assert collect_sorted_rows(cells.table_shapes(tables)) == [
        ("none", 0, 1),
        ("some", 3, 2),
    ]


def test_input_shapes_are_measured_before_column_pruning(spark, small_data):
    column_counts = dict(
        collect_sorted_rows(
            queries.table_shapes(spark, small_data), "table_name", "column_count"
        )
    )
    assert [
        column_counts[name] for name in ("movies_read", "credits_read", "catalog_read")
    ] == [18, 3, 10]
    assert column_counts["movies_with_id"] == 15


def test_conflicts_cover_all_columns_but_ignore_numeric_formatting(spark, tmp_path):
    movies = [
        {"id": 1, "genres": [{"id": 5}]},
        {"id": "1.0", "genres": []},
        {"id": 2, "budget": 1000},
    ]
    movies += [
        {"id": 2, "budget": "1e3"},
        {"id": 3, "poster_path": "/a"},
        {"id": 3, "production_companies": []},
    ]
    conflicts_df = queries.conflicting_movie_records(
        spark, write_raw(tmp_path, movies=movies)
    )
    assert collect_sorted_rows(conflicts_df) == [
        (1, 2, 0, "genres"),
        (3, 2, 4, "poster_path|production_companies"),
    ]


def test_id_overflowing_bigint_is_malformed(spark, tmp_path):
    records = [{"id": 2**63 - 1}, {"id": 2**63}, {"id": ""}]
    counts_df = queries.raw_cell_quality(
        spark, write_raw(tmp_path, movies=records, credits=records)
    )
    assert (
        collect_sorted_rows(counts_df.filter("column_name = 'id'").drop("table_name"))
        == [("id", 1, 1, 1)] * 2
    )


def test_constraint_checks_allow_boundary_values_and_nullable_columns_and_report_violations(
    spark,
):
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=[
            {
                "movie_id": 1,
                "title": "é" * 255,
                "overview": "a" * 65_535,
                "budget": 0,
                "vote_average": Decimal(10),
            },
            {
                "movie_id": 2,
                "title": "é" * 256,
                "overview": "é" * 32_768,
                "budget": -1,
                "vote_average": Decimal(11),
            },
        ],
        fact_streaming_movies=[
            {"streaming_id": n, "title": "t", "on_hulu": n, "platform_count": 1}
            for n in (1, 2)
        ],
        bridge_movie_platforms=[{"streaming_id": 1, "platform_id": 2}],
        dim_people=[{"person_id": 7}],
        bridge_movie_cast=[
            {"movie_id": 1, "person_id": 7, "character_name": " " * 501},
            {"movie_id": 2},
        ],
    )
    assert collect_sorted_rows(limits.find_check_violations(warehouse)) == [
        ("bridge_movie_cast", 1, 7, "character_name", "too_long", 501),
        ("dim_people", 7, None, "person_name", "missing", None),
        ("fact_movies", 2, None, "budget", "out_of_range", -1),
        ("fact_movies", 2, None, "overview", "too_long", 65_536),
        ("fact_movies", 2, None, "title", "too_long", 256),
        ("fact_movies", 2, None, "vote_average", "out_of_range", 11),
        ("fact_streaming_movies", 2, None, "on_hulu", "out_of_range", 2),
        ("fact_streaming_movies", 2, None, "platform_count", "inconsistent", 1),
    ]
