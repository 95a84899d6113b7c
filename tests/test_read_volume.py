"""Check that loads avoid redundant scans and recomputation. All test records are synthetic."""

import pytest
from pyspark import StorageLevel

from reelmart.changes.context import LoadContext, build_context_table
from reelmart.plans import loading, preprocessing
from reelmart.quality.quarantine import read_quarantine
from reelmart.sources.scratch import kept_on_disk
from reelmart.sources.tables import write_table
from reelmart.warehouse import star
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.schema import (
    CAST,
    DENIED_MOVIE_IDS,
    DIRECTORS,
    FACT_MOVIES,
    PRODUCERS,
    TABLES,
)
from tests.support import measure_records_read, collect_sorted_rows, write_raw

MOVIES, ACTORS = 50, 200
ROLE_COUNT = MOVIES * ACTORS
UNKNOWN = 900
ONLY_DIRECTED = 901
DENIED = DENIED_MOVIE_IDS[0]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write inputs dominated by cast rows, with null keys, duplicate keys and credits for unknown and denylisted movies."""
    cast = [{"id": n, "name": "Ann"} for n in range(ACTORS)]
    invalid_cast = [
        {"id": 1, "name": "Ann", "character": role} for role in ("First", "Second")
    ] + [{"character": "Nobody"}]
    crew = [{"id": 2, "name": "Ann", "job": "Director"}]
    credits = [{"id": movie_id, "cast_members": cast} for movie_id in range(MOVIES)] + [
        {"id": UNKNOWN, "cast_members": invalid_cast},
        {"id": ONLY_DIRECTED, "crew_members": crew},
        {"id": ONLY_DIRECTED, "crew_members": crew},
        {"id": DENIED, "cast_members": cast[:1]},
        {"id": 0, "crew_members": crew},
        {"id": None, "cast_members": cast[:1]},
    ]
    movies = [{"id": movie_id} for movie_id in (*range(MOVIES), 0, DENIED, None)]
    return write_raw(tmp_path_factory.mktemp("roles"), movies=movies, credits=credits)


def test_load_with_quarantine_parses_each_extract_once(spark, raw, tmp_path):
    clean_path = f"{tmp_path}/clean"
    warehouse_path = f"{tmp_path}/warehouse"
    preprocessing.preprocess_movies(spark, raw, clean_path)
    preprocessing.preprocess_catalog(spark, raw, clean_path)
    _, records_read = measure_records_read(
        spark,
        lambda: loading.load_warehouse(
            spark, clean_path, warehouse_path, "once", quarantine=True
        ),
    )
    rejected_df = read_quarantine(PublishedWarehouse(spark, warehouse_path))
    assert collect_sorted_rows(
        rejected_df, "table_name", "reason", "movie_id", "dimension_id", "label"
    ) == [
        ("bridge_movie_cast", "null_key", UNKNOWN, None, "Nobody"),
        ("bridge_movie_cast", "orphan", UNKNOWN, 1, "First"),
        ("bridge_movie_cast", "orphan", DENIED, 0, None),
        ("bridge_movie_cast", "repeated_key", UNKNOWN, 1, "Second"),
        ("bridge_movie_directors", "orphan", ONLY_DIRECTED, 2, None),
        ("dim_people", "null_key", None, None, None),
        ("fact_movies", "denied", DENIED, None, None),
    ]
    # Cast rows are read once from the extract and twice to validate the keys of the written table.
    assert ROLE_COUNT < records_read < 3.5 * ROLE_COUNT


def test_pending_credits_are_found_in_a_single_cast_scan(spark, raw, tmp_path):
    warehouse = DerivedWarehouse.at(spark, raw)
    stored = star.StoredWarehouse(spark, str(tmp_path))
    assert warehouse.store(stored.location, [FACT_MOVIES, CAST]) == {
        FACT_MOVIES.name: MOVIES,
        CAST.name: ROLE_COUNT,
    }
    _, records_read = measure_records_read(
        spark, lambda: LoadContext.of_raw_inputs(warehouse).save(stored, {})
    )
    assert collect_sorted_rows(build_context_table(stored, CAST.name)) == [
        (UNKNOWN, 1, "First", None),
        (DENIED, 0, None, None),
    ]
    assert collect_sorted_rows(build_context_table(stored, DIRECTORS.name)) == [
        (ONLY_DIRECTED, 2)
    ]
    assert collect_sorted_rows(build_context_table(stored, PRODUCERS.name)) == []
    assert ROLE_COUNT < records_read < 1.5 * ROLE_COUNT


def test_bridge_tables_read_materialized_parent_tables(
    spark, odd_data, tmp_path, monkeypatch
):
    input_files_by_table = {}

    def spy_write_table(df, location, name):
        input_files_by_table[name] = " ".join(df.inputFiles())
        return write_table(df, location, name)

    monkeypatch.setattr(star, "write_table", spy_write_table)
    warehouse = DerivedWarehouse.at(spark, odd_data)
    stored = star.StoredWarehouse(spark, str(tmp_path))
    warehouse.store(stored.location, TABLES.values())
    for bridge in (table for table in TABLES.values() if table.parents):
        assert collect_sorted_rows(stored.table(bridge)) == collect_sorted_rows(
            warehouse.table(bridge)
        )
        assert "movies_metadata" not in input_files_by_table[bridge.name]


def test_dataframes_are_persisted_disk_only_and_unpersisted_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(OSError, match="made-up"), kept_on_disk([df]):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise OSError("made-up failure")
    assert df.storageLevel == StorageLevel.NONE
