"""Tests for incremental refresh and report restatement of a published warehouse, using hand-computed results."""

from types import SimpleNamespace

import pytest

from reelmart.changes.warehouse import WarehouseChangeLogs
from reelmart.definitions import build_definition_sql
from reelmart.plans import incremental, queries
from reelmart.reports.profitability import yearly_profit_trend
from reelmart.sources.raw import RawData
from reelmart.streaming.yearly_profit import YearlyProfit
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.schema import (
    CAST,
    COLLECTIONS,
    DIM_GENRES,
    FACT_STREAMING,
    MOVIE_PLATFORMS,
)
from tests.support import (
    InMemoryWarehouse,
    assert_matches_sql,
    at,
    get_executed_plan,
    collect_sorted_rows,
    write_raw,
)


def _movie(movie_id, title, year, revenue, genre, **extra_fields):
    return {
        "id": movie_id,
        "title": title,
        "release_date": f"{year}-01-01",
        "budget": 10,
        "revenue": revenue,
    } | {
        "genres": [genre],
        **extra_fields,
    }


DRAMA = {"id": 1, "name": "Drama"}
NAMELESS = {"id": 2}
WESTERN = {"id": 3, "name": "Western"}
INPUTS = {
    "movies": [
        _movie(9, "Twin", 2000, 20, DRAMA),
        _movie(8, "Old name", 2000, 30, DRAMA),
        _movie(7, "Twin", 2000, 40, NAMELESS),
        _movie(6, "Untouched", 1990, 50, NAMELESS),
    ],
    "credits": [
        {"id": movie_id, "cast_members": [{"id": 5, "name": "Ann", "order": 0}]}
        for movie_id in (9, 1, 2)
    ],
    "catalog": [
        {"id": n, "title": title, "release_year": 2000, "netflix": 1}
        for n, title in enumerate(["Twin", "Old name"])
    ],
    "movie_updates": [
        {
            "changed_at": at(1),
            **_movie(9, "Superseded", 2000, 20, {"id": 4, "name": "Never added"}),
        },
        {"changed_at": at(2), "id": 9, "is_deleted": True},
        {
            "changed_at": at(3),
            **_movie(8, "Twin", 2000, 30, WESTERN, belongs_to_collection={"id": 1}),
        },
        {
            "changed_at": at(4),
            **_movie(
                1,
                "Twin",
                2000,
                90,
                WESTERN,
                belongs_to_collection={"id": 2, "name": "New"},
            ),
        },
    ],
    "catalog_updates": [
        {
            "changed_at": at(5),
            "id": 2,
            "title": "untouched",
            "release_year": 1990,
            "hulu": 1,
        }
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    raw_dir = write_raw(tmp_path_factory.mktemp("raw"), **INPUTS)
    output_dir = tmp_path_factory.mktemp("out")
    restated_df = queries.report_restatement(spark, raw_dir, str(output_dir))
    return SimpleNamespace(
        raw=raw_dir,
        restated=restated_df,
        warehouse=PublishedWarehouse(spark, f"{output_dir}/warehouse"),
    )


def test_related_tables_reflect_latest_movie_versions(run):
    read_table = run.warehouse.table
    assert collect_sorted_rows(
        read_table(FACT_STREAMING), "streaming_id", "movie_id"
    ) == [(0, 8), (1, None), (2, 6)]
    assert collect_sorted_rows(read_table(MOVIE_PLATFORMS)) == [
        (0, 8, 1),
        (1, None, 1),
        (2, 6, 2),
    ]
    assert collect_sorted_rows(read_table(CAST), "movie_id", "person_id") == [(1, 5)]
    assert collect_sorted_rows(read_table(DIM_GENRES)) == [
        (1, "Drama"),
        (2, None),
        (3, "Western"),
    ]
    assert collect_sorted_rows(read_table(COLLECTIONS)) == [(1, 2)]


def test_restatement_reports_added_removed_and_changed_rows(run):
    assert collect_sorted_rows(
        run.restated.drop("report_name", "rating_before", "rating_after")
    ) == [
        (None, "same", 2, 2, 70, 70, 4.5, 4.5),
        ("1990", "same", 1, 1, 40, 40, 5, 5),
        ("2000", "changed", 3, 3, 60, 130, 3, 5.33),
        ("Drama", "left", 2, None, 30, None, 2.5, None),
        ("Hulu", "entered", None, 1, None, 40, None, 5),
        ("Netflix", "changed", 2, 1, 30, 20, 2.5, 3),
        ("Western", "entered", None, 2, None, 100, None, 6),
    ]


def test_incremental_refresh_is_idempotent(spark, run):
    change_counts_df = incremental.refresh_incremental(
        spark, run.raw, run.warehouse.root, "again"
    )
    assert_matches_sql(
        change_counts_df.toArrow(), build_definition_sql("refresh_incremental"), run.raw
    )
    assert collect_sorted_rows(
        change_counts_df.filter("table_name = 'fact_movies'")
    ) == [("fact_movies", 4, 22, 22, 1, 1, 1)]
    assert PublishedWarehouse(spark, run.warehouse.root).record == run.warehouse.record
    assert collect_sorted_rows(spark.table("again.fact_movies"), "movie_id") == [
        (1,),
        (6,),
        (7,),
        (8,),
    ]


def test_count_row_changes_avoids_json_serialization_and_detects_values_moved_between_columns(
    spark,
):
    unchanged_movie = {"movie_id": 2, "title": "Same"}
    credit = {"movie_id": 1, "person_id": 2}
    before = InMemoryWarehouse(
        spark,
        fact_movies=[{"movie_id": 1, "title": "x"}, unchanged_movie],
        bridge_movie_cast=[credit],
    )
    after = InMemoryWarehouse(
        spark,
        fact_movies=[{"movie_id": 1, "overview": "x"}, unchanged_movie],
        bridge_movie_directors=[credit],
    )
    change_counts_df = incremental.count_row_changes(before, after)
    assert (
        "json"
        not in get_executed_plan(change_counts_df).lower()
        + change_counts_df._jdf.queryExecution().analyzed().toString().lower()
    )
    assert collect_sorted_rows(change_counts_df) == [
        ("bridge_movie_cast", 0, 1, 0),
        ("bridge_movie_directors", 1, 0, 0),
        ("fact_movies", 0, 0, 1),
    ]


def test_failed_batch_leaves_published_warehouse_unchanged(spark, run):
    raw_data = RawData(spark, run.raw)
    initial_state = WarehouseChangeLogs(run.warehouse).state()
    failing_updates_df = raw_data.movie_updates.selectExpr(
        "* EXCEPT (update_id, title)",
        "update_id + 99 AS update_id",
        "string(raise_error('made-up failure')) AS title",
    )
    with pytest.raises(Exception, match="made-up failure"):
        incremental.apply_feeds(
            run.warehouse, failing_updates_df, raw_data.catalog_updates
        )
    assert PublishedWarehouse(spark, run.warehouse.root).record == run.warehouse.record
    assert WarehouseChangeLogs(run.warehouse).state() == initial_state


def test_batch_report_on_unpublished_changes_matches_streaming_result(
    spark, run, tmp_path
):
    change_logs = WarehouseChangeLogs(run.warehouse)
    stream = YearlyProfit(spark, str(tmp_path)).seed(change_logs.base.movies)
    stream.process(RawData(spark, run.raw).movie_updates, 0)
    assert collect_sorted_rows(
        yearly_profit_trend(change_logs.applied())
    ) == collect_sorted_rows(stream.read())


def test_change_logs_require_updatable_warehouse(sample_warehouse):
    with pytest.raises(ValueError, match="updatable"):
        WarehouseChangeLogs(sample_warehouse)
