"""Check that batch jobs shuffle keys, and shuffle wide rows only when necessary. All names in the data are synthetic."""

import random

import pytest

from reelmart.cleaning.clean_data import CleanData
from reelmart.cleaning.extracts import build_movie_extracts
from reelmart.operators.keys import audit_keys
from reelmart.plans import loading, preprocessing
from reelmart.quality.quarantine import read_quarantine
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.schema import CAST
from tests.support import collect_sorted_rows, measure_shuffle_bytes, write_raw

MOVIES, ACTORS, TEXT_BYTES = 100, 10, 1_000
TOTAL_ROLE_BYTES = MOVIES * ACTORS * TEXT_BYTES


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write inputs with long, incompressible role names. Movie 0 has orphan credits and movie 1 has duplicate credits."""
    rng = random.Random(0)

    def generate_cast():
        return [
            {"id": n, "name": "Ann", "character": rng.randbytes(TEXT_BYTES // 2).hex()}
            for n in range(ACTORS)
        ]

    credits = [
        {"id": movie_id, "cast_members": generate_cast()} for movie_id in range(MOVIES)
    ]
    movies = [{"id": movie_id} for movie_id in range(1, MOVIES)]
    return write_raw(
        tmp_path_factory.mktemp("wide"), movies=movies, credits=[*credits, credits[1]]
    )


def test_extract_shuffles_only_movies_with_duplicates(spark, raw):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: build_movie_extracts(CleanData.at(spark, raw))["movie_cast"].collect(),
    )
    assert len(rows) == len(set(rows)) == MOVIES * ACTORS
    assert shuffle_bytes < TOTAL_ROLE_BYTES / 5


def test_load_with_quarantine_avoids_shuffling_cast_rows(spark, raw, tmp_path):
    clean_path = f"{tmp_path}/clean"
    warehouse_path = f"{tmp_path}/warehouse"
    preprocessing.preprocess_movies(spark, raw, clean_path)
    preprocessing.preprocess_catalog(spark, raw, clean_path)
    _, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: loading.load_warehouse(
            spark, clean_path, warehouse_path, "wide", quarantine=True
        ),
    )
    rejected_rows = collect_sorted_rows(
        read_quarantine(PublishedWarehouse(spark, warehouse_path)),
        "reason",
        "movie_id",
        "dimension_id",
    )
    assert rejected_rows == [("orphan", 0, person_id) for person_id in range(ACTORS)]
    assert shuffle_bytes < TOTAL_ROLE_BYTES / 5


def test_derived_cast_shuffles_only_movies_with_duplicates(spark, raw):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(DerivedWarehouse.at(spark, raw).table(CAST))
    )
    assert [row[:2] for row in rows] == [
        (movie_id, n) for movie_id in range(1, MOVIES) for n in range(ACTORS)
    ]
    assert shuffle_bytes < TOTAL_ROLE_BYTES / 5


def test_key_audit_shuffles_rows_once_regardless_of_parent_size(spark, spark_settings):
    text_expr = (
        "concat("
        + ", ".join(f"sha2(string(id * 8 + {n}), 512)" for n in range(8))
        + ") AS text"
    )
    child_df = spark.range(1_000).selectExpr(
        "id AS a", "id + 1 AS b", "id AS n", text_expr
    )
    parent_df = spark.range(1, 5_000)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        audited_rows, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_rows(
                audit_keys(
                    child_df,
                    ["a", "b"],
                    "n",
                    {key: parent_df.toDF(key) for key in "ab"},
                )
            ),
        )
    assert [row[-1] for row in audited_rows] == ["orphan"] + ["loaded"] * 999
    assert shuffle_bytes < 1.5 * sum(len(row[3]) for row in audited_rows)
