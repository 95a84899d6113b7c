"""Tests for the reports' tie handling, options, sort order and physical plans."""

from decimal import Decimal

import pytest

from reelmart.plans.reporting import BUSINESS_REPORTS
from reelmart.reports import franchises, genres, people, platforms, profitability
from reelmart.session import map_concurrently
from reelmart.warehouse.derived import DerivedWarehouse
from tests.support import (
    InMemoryWarehouse,
    collect_rows,
    get_executed_plan,
    collect_sorted_rows,
)


def _movies(**columns):
    rows = zip(*columns.values(), strict=True)
    return [
        {"movie_id": n, "budget": 10**6, **dict(zip(columns, row, strict=True))}
        for n, row in enumerate(rows)
    ]


def _to_decimals(*values):
    return [None if value is None else Decimal(value) for value in values]


def test_yoy_growth_skips_missing_years_and_flips_sign_on_negative_base(spark):
    movies = _movies(
        release_year=[1979, 1980, 1981, 1983, 1984], profit=[1, 100, 0, -50, 50]
    )
    growth_df = profitability.yoy_profit_growth(
        InMemoryWarehouse(spark, fact_movies=movies)
    )
    assert collect_rows(growth_df, "yoy_growth_pct") == [
        (None,),
        (-100,),
        (None,),
        (-200,),
    ]


@pytest.mark.parametrize(
    ("returns", "percentiles"), [((1, 2, 2, 5), [100, 33.3, 33.3, 0]), ((3,), [0])]
)
def test_tied_roi_values_share_a_percentile(spark, returns, percentiles):
    report_df = profitability.roi_percentile(
        InMemoryWarehouse(spark, fact_movies=_movies(roi_clean=_to_decimals(*returns)))
    )
    assert [row[-1] for row in collect_rows(report_df)] == percentiles


def test_studio_share_is_rounded_before_threshold_filter(spark):
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=_movies(release_year=[2000] * 3, profit=[1004, 1005, 97_991]),
        dim_companies=[
            {"company_id": n, "company_name": name} for n, name in enumerate("abc")
        ],
        bridge_movie_companies=[{"movie_id": n, "company_id": n} for n in range(3)],
    )
    shares_df = profitability.studio_profit_share(warehouse)
    assert collect_rows(shares_df, "company_name", "profit_share_pct") == [
        ("c", 97.99),
        ("b", 1.01),
    ]


def test_rolling_rating_ignores_nulls_and_filters_by_actor_name(spark):
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=_movies(vote_average=_to_decimals(None, 6, 8, 7, 9)),
        dim_people=[
            {"person_id": 1, "person_name": "O'Hara"},
            {"person_id": 2, "person_name": "Other"},
        ],
        bridge_movie_cast=[
            {"movie_id": n, "person_id": p, "cast_order": 0}
            for n in range(5)
            for p in (1, 2)
        ],
    )
    ratings_df = people.actor_rolling_rating(warehouse, ["O'Hara"], min_movies=5)
    assert collect_rows(ratings_df, "rolling_avg_rating") == [
        (None,),
        (6,),
        (7,),
        (7,),
        (8,),
    ]


def test_franchises_filter_by_name_and_flat_trend_is_exactly_zero(spark):
    profits = [123_456_789_012, 987_654_321_987, 987_654_321_987, 123_456_789_012, 5]
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=_movies(
            profit=profits, vote_average=_to_decimals(7, None, None, None, 1)
        ),
        dim_collections=[
            {"collection_id": n, "collection_name": name} for n, name in enumerate("ab")
        ],
        bridge_movie_collections=[
            {"movie_id": n, "collection_id": n // 4} for n in range(5)
        ],
    )
    assert collect_rows(
        franchises.franchise_running_profit(warehouse, ["b"]),
        "running_franchise_profit",
    ) == [(5,)]
    assert collect_rows(franchises.franchise_staying_power(warehouse)) == [
        ("a", 4, 0, 0, 7, None, None, 0)
    ]


def test_collation_merges_name_variants(spark):
    warehouse = InMemoryWarehouse(
        spark,
        fact_movies=_movies(profit=[1, 2, 4]),
        dim_genres=[
            {"genre_id": n, "genre_name": name}
            for n, name in enumerate(["Comédie", "COMEDIE ", "Drama"])
        ],
        bridge_movie_genres=[{"movie_id": n, "genre_id": n} for n in range(3)],
    )
    assert collect_rows(genres.genre_performance(warehouse), "total_profit") == [
        (4,),
        (2,),
        (1,),
    ]
    warehouse.name_collation = "UNICODE_CI_AI_RTRIM"
    assert collect_rows(genres.genre_performance(warehouse), "total_profit") == [
        (4,),
        (3,),
    ]


def test_registered_views_are_queryable_with_sql(spark, sample_warehouse):
    sample_warehouse.register_views()
    query = """SELECT platform_name, count(*)
               FROM bridge_movie_platforms JOIN dim_platforms USING (platform_id) GROUP BY 1"""
    assert collect_sorted_rows(spark.sql(query)) == collect_sorted_rows(
        platforms.platform_catalog_size(sample_warehouse)
    )


# Sort columns for each report; a leading minus sign means descending.
SORT_ORDERS = {
    "top_profit_movies": "-profit movie_id",
    "top_roi_movies": "-roi",
    "roi_percentile": "-roi_percentile",
    "yearly_profit_trend": "release_year",
    "yoy_profit_growth": "release_year",
    "top_movies_by_decade": "decade decade_rank",
    "studio_profit_share": "release_year -profit_share_pct",
    "genre_performance": "-total_profit",
    "genre_rank_and_share": "profit_rank",
    "top_franchises": "-total_profit collection_name",
    "franchise_running_profit": "collection_name movie_number_in_franchise",
    "sequel_rating_change": "collection_name sequel_no",
    "top_directors": "-avg_rating director",
    "top_directors_by_genre": "genre_name rating_rank_in_genre",
    "top_lead_actors": "-avg_rating actor",
    "actor_rolling_rating": "actor movie_number",
    "platform_catalog_size": "-title_count",
    "exclusive_vs_multi": "",
    "platform_overlap": "platform_count",
    "platform_avg_score": "-avg_rt_score",
    "platform_age_mix": "platform_name -title_count",
    "platform_top_scored": "platform_name platform_rank",
    "platform_performance": "-total_profit",
    "platform_year_trend": "platform_name release_year",
    "platform_profit_share": "-total_profit",
    "platform_top_profit": "platform_name movie_rank",
    "platform_genre_mix": "platform_name -movie_count",
    "platform_top_genres": "platform_name genre_rank",
}


@pytest.fixture(scope="module")
def executed(spark, sample_warehouse):
    def run_report(name):
        report_df = BUSINESS_REPORTS[name](sample_warehouse)
        return get_executed_plan(report_df), report_df.collect()

    return map_concurrently(spark, run_report, BUSINESS_REPORTS)


@pytest.mark.parametrize("name", BUSINESS_REPORTS)
def test_reports_have_expected_sort_order(executed, name):
    rows = expected = executed[name][1]
    for key in reversed(SORT_ORDERS[name].split()):
        column = key.lstrip("-")
        expected = sorted(
            expected,
            key=lambda row, col=column: (row[col] is not None, row[col]),
            reverse=key != column,
        )
    assert rows == expected


@pytest.mark.parametrize("name", BUSINESS_REPORTS)
def test_reports_avoid_python_udfs_and_non_equi_joins(executed, name):
    assert not [
        node
        for node in ("Python", "CartesianProduct", "NestedLoopJoin")
        if node in executed[name][0]
    ]


@pytest.mark.parametrize(
    "name", ["top_movies_by_decade", "platform_top_scored", "platform_top_profit"]
)
def test_rankings_apply_window_group_limit_before_shuffle(executed, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in executed[name][0].splitlines()
    )


def test_derived_report_prunes_unused_columns(spark, small_data, spark_settings):
    with spark_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            profitability.yoy_profit_growth(DerivedWarehouse.at(spark, small_data))
        )
    assert (
        "struct<row_no:bigint,id:string,budget:string,revenue:string,release_date:string>"
        in plan
    )


def test_derived_report_pushes_filter_and_projection_into_decoded_credits_scan(
    spark, small_data, spark_settings
):
    with spark_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            people.top_directors_by_genre(DerivedWarehouse.at(spark, small_data))
        )
    scans = [line for line in plan.splitlines() if "EqualTo(job,Director)" in line]
    assert scans and all(
        "struct<movie_id:bigint,job:string,person_id:bigint>" in scan for scan in scans
    )
