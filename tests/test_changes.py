"""Tests that change feed merges are idempotent and independent of arrival order and batching."""

import pytest

from reelmart.changes.catalog import CatalogTables
from reelmart.changes.history import build_availability_history
from reelmart.changes.links import MovieLinks
from reelmart.changes.movies import MovieFacts
from reelmart.changes.table import split_into_batches
from reelmart.definitions import build_definition_sql
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import MOVIE_PLATFORMS
from tests.support import assert_matches_sql, at, collect_sorted_rows, write_raw


@pytest.fixture(scope="module")
def warehouse(spark, odd_data):
    return DerivedWarehouse.at(spark, odd_data)


def _reorder_and_duplicate(feed_df):
    first, second = split_into_batches(feed_df, 2)
    return second, first, second


def test_batches_cover_feed_in_arrival_order(warehouse):
    feed_df = warehouse.clean.raw.movie_updates
    batches = [
        collect_sorted_rows(batch, "received_at")
        for batch in split_into_batches(feed_df, 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        feed_df, "received_at"
    )


@pytest.mark.parametrize(
    ("stored", "name"),
    [(MovieFacts, "upsert_fact_movies"), (MovieLinks, "upsert_movie_genres")],
)
def test_movie_tables_merge_out_of_order_batches_across_sessions(
    spark, warehouse, odd_data, tmp_path, stored, name
):
    stored.create(warehouse, str(tmp_path))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/initial/part-*")
    }
    for batch in _reorder_and_duplicate(warehouse.clean.raw.movie_updates):
        stored(spark, str(tmp_path)).merge(batch)
    assert_matches_sql(
        stored(spark, str(tmp_path)).read().toArrow(),
        build_definition_sql(name),
        odd_data,
    )
    assert initial_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )
    with pytest.raises(FileExistsError):
        stored.create(warehouse, str(tmp_path))


def test_catalog_tables_merge_out_of_order_batches(
    spark, warehouse, odd_data, tmp_path
):
    catalog = CatalogTables.create(warehouse, str(tmp_path))
    for batch in _reorder_and_duplicate(warehouse.clean.raw.catalog_updates):
        CatalogTables(spark, str(tmp_path)).merge(batch, warehouse.match_index)
    titles_df = catalog.titles().drop("lost_movie_id")
    assert_matches_sql(
        titles_df.toArrow(), build_definition_sql("upsert_catalog_and_relink"), odd_data
    )
    changed_offers_df = catalog.offers().filter("streaming_id IN (1, 2, 50)")
    assert collect_sorted_rows(changed_offers_df) == [
        (2, None, 1),
        (2, None, 2),
        (50, 13, 1),
    ]


def test_unlink_persists_on_replay_and_is_overridden_by_newer_record(spark, tmp_path):
    location = write_raw(
        tmp_path / "raw",
        movies=[{"id": 1, "title": "Gone"}, {"id": 2, "title": "Kept"}],
        catalog=[{"id": 1, "title": "Gone"}, {"id": 2, "title": "Kept"}],
        catalog_updates=[
            {"changed_at": at(1), "id": 3, "title": "Gone"},
            {"changed_at": at(2), "id": 1, "title": "Kept"},
        ],
    )
    warehouse = DerivedWarehouse.at(spark, location)
    feed_df = warehouse.clean.raw.catalog_updates
    columns = ("streaming_id", "movie_id", "lost_movie_id")
    catalog = CatalogTables.create(warehouse, str(tmp_path / "stored"))
    catalog.merge(feed_df.filter("id = 3"), warehouse.match_index)
    for _ in range(2):
        catalog.unlink_missing(warehouse.movies.filter("movie_id = 2"))
        assert collect_sorted_rows(catalog.titles(), *columns) == [
            (1, None, 1),
            (2, 2, None),
            (3, None, 1),
        ]
    catalog.merge(feed_df, warehouse.match_index)
    assert collect_sorted_rows(catalog.titles(), *columns) == [
        (1, 2, None),
        (2, 2, None),
        (3, None, 1),
    ]


def test_history_opens_new_interval_each_time_title_becomes_available(spark, tmp_path):
    changes = [
        {"changed_at": at(day), "id": 9, "netflix": int(day % 3 != 0)}
        for day in range(1, 30)
    ]
    location = write_raw(
        tmp_path, catalog=[{"id": 9, "netflix": 1}], catalog_updates=changes[::-1]
    )
    warehouse = DerivedWarehouse.at(spark, location)
    history_df = build_availability_history(
        warehouse.links(MOVIE_PLATFORMS), warehouse.clean.raw.catalog_updates, slices=12
    )
    expected = [
        (n + 1, at(3 * n + 1) if n else None, at(3 * n + 3) if n < 9 else None)
        for n in range(10)
    ]
    assert (
        collect_sorted_rows(history_df, "stay_no", "available_from", "available_to")
        == expected
    )
