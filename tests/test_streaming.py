"""Tests for streaming jobs with late and duplicate records, including recovery after a crash."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.changes.table import VERSION_EXPR, MergeOnReadTable, to_change_records
from reelmart.reports.profitability import yearly_profit_trend
from reelmart.sources.raw import CATALOG_UPDATES, CREDITS, MOVIE_UPDATES
from reelmart.sources.tables import literal_table
from reelmart.streaming.cast import CastIngest
from reelmart.streaming.catalog import CatalogLinker, DailyMatchRate
from reelmart.streaming.runner import (
    process_available_batches,
    read_raw_stream,
    run_stream,
)
from reelmart.streaming.yearly_profit import YearlyProfit
from tests.support import (
    InMemoryWarehouse,
    at,
    collect_sorted_rows,
    count_scanned_rows,
    write_records,
)


class CrashBeforeCommitJob:
    """Job wrapper that processes a micro-batch, then fails before Spark commits it to the checkpoint."""

    def __init__(self, job):
        self.job = job
        self.location = job.location

    def process(self, batch_df, batch_id):
        self.job.process(batch_df, batch_id)
        raise OSError("made-up failure")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that streams two files through a job and returns the final table.

    The second micro-batch crashes before commit and is replayed. Each run uses a new job instance.
    """

    def run_with_restart(source, make_job, first_batch, second_batch):
        def read_stream():
            return read_raw_stream(
                spark, str(tmp_path / "inbox"), source, files_per_batch=1
            )

        location = str(tmp_path / "job")
        write_records(tmp_path / "inbox" / "1.parquet", source, first_batch)
        process_available_batches(read_stream(), make_job(location))
        write_records(tmp_path / "inbox" / "2.parquet", source, second_batch)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            process_available_batches(
                read_stream(), CrashBeforeCommitJob(make_job(location))
            )
        return process_available_batches(read_stream(), make_job(location))

    return run_with_restart


@pytest.fixture
def match_index(spark):
    return literal_table(
        spark, [("up", 2009, 7)], "title_key string, match_year int, movie_id bigint"
    )


def test_cast_ingest_keeps_earliest_role_when_it_arrives_late(spark, deliver):
    def make_credit(row_no, movie_id, *roles):
        return {
            "row_no": row_no,
            "id": movie_id,
            "cast_members": [{"id": p, "character": c} for p, c in roles],
        }

    movies_df = spark.range(2).toDF("movie_id")
    first_batch = [
        make_credit(5, 1, (1, "later"), (2, "only"), (2, "second role")),
        make_credit(6, 99, (1, "orphan")),
    ]
    second_batch = [make_credit(2, "1.0", (1, ""), (None, "nobody")), first_batch[0]]
    bridge_df = deliver(
        CREDITS,
        lambda location: CastIngest(location, movies_df),
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(bridge_df) == [
        (1, 1, None, None, 2),
        (1, 2, "only", None, 5),
    ]


def test_yearly_profit_retracts_old_values_on_update_and_delete(spark, deliver):
    def make_movie(movie_id, year, profit):
        return {
            "movie_id": movie_id,
            "release_year": year,
            "budget": 10,
            "profit": profit,
            "vote_average": Decimal(5),
        }

    def make_update(update_id, day, movie_id, year, **fields):
        return {
            "update_id": update_id,
            "changed_at": at(day),
            "id": movie_id,
            "release_date": f"{year}-01-01",
            **fields,
        }

    movies_df = InMemoryWarehouse(
        spark,
        fact_movies=[
            make_movie(1, 1990, 1),
            make_movie(2, 1991, 2),
            make_movie(3, 1991, None),
        ],
    ).movies
    first_batch = [
        make_update(1, 5, 1, 0, is_deleted=True),
        make_update(2, 5, 2, 1995, budget=10, revenue=20),
    ]
    second_batch = [
        make_update(3, 1, 1, 1990, budget=10),
        make_update(4, 6, 2, 1996, budget=10, revenue=45),
        first_batch[1],
    ]
    trend_df = deliver(
        MOVIE_UPDATES,
        lambda location: YearlyProfit(spark, location).seed(movies_df),
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(trend_df) == [
        (1991, 1, None, None, 5),
        (1996, 1, 35, 4.5, None),
    ]


def test_yearly_profit_matches_batch_report_after_many_batches_and_restart(
    spark, tmp_path
):
    expected_movies = {
        n: {"movie_id": n, "release_year": 1990, "budget": 10, "profit": n}
        for n in range(5)
    }
    initial_warehouse = InMemoryWarehouse(
        spark, fact_movies=list(expected_movies.values())
    )
    job = YearlyProfit(spark, str(tmp_path / "job")).seed(initial_warehouse.movies)
    for n in range(18):
        year = 2000 + n % 4
        record = {
            "update_id": n,
            "changed_at": at(n + 1),
            "id": n % 7,
            "release_date": f"{year}-01-01",
            "budget": 10,
        }
        write_records(
            tmp_path / "inbox" / f"{n}.parquet",
            MOVIE_UPDATES,
            [record | {"revenue": 10 * n}],
        )
        expected_movies[n % 7] = {
            "release_year": year,
            "budget": 10,
            "profit": 10 * n - 10,
            "roi_clean": Decimal(n),
        }
        if n in (9, 17):
            stream_df = read_raw_stream(
                spark, str(tmp_path / "inbox"), MOVIE_UPDATES, files_per_batch=1
            )
            trend_df = process_available_batches(
                stream_df, YearlyProfit(spark, job.location)
            )
    assert collect_sorted_rows(trend_df) == collect_sorted_rows(
        yearly_profit_trend(
            InMemoryWarehouse(spark, fact_movies=list(expected_movies.values()))
        )
    )


def test_single_row_batch_scans_small_fraction_of_stored_state(spark, tmp_path):
    def make_changes(ids_df, version):
        records_df = ids_df.selectExpr(
            "id",
            f"{version} AS n",
            "timestamp(0) AS changed_at",
            f"{version}L AS update_id",
        )
        return to_change_records(records_df, "id", ["n"], VERSION_EXPR, "false")

    table = MergeOnReadTable(spark, str(tmp_path), "id")
    table.create(spark.range(300_000, numPartitions=2).selectExpr("id", "0 AS n"))
    table.merge(make_changes(spark.range(100_000, numPartitions=1), 1), 0)
    before_df, after_df = table.before_and_after(make_changes(spark.range(7, 8), 2), 1)
    assert (
        collect_sorted_rows(before_df, "n"),
        collect_sorted_rows(after_df, "n"),
    ) == ([(1,)], [(2,)])
    assert 0 < count_scanned_rows(before_df) < 10_000


_MATCHED_UPDATE = {
    "update_id": 5,
    "changed_at": at(1, 23),
    "id": 1,
    "title": " UP",
    "release_year": 2009,
    "netflix": 1,
}
_LATE_UPDATE = {
    "update_id": 2,
    "changed_at": at(1),
    "received_at": at(2, 0, 1),
    "id": 1,
    "age": "7+",
    "netflix": 1,
    "hulu": 1,
}
_IGNORED_UPDATES = [
    {"update_id": 6, "changed_at": at(2), "id": 1, "is_deleted": True},
    {"update_id": 7, "changed_at": at(2)},
]
CATALOG_FILES = [_MATCHED_UPDATE, _MATCHED_UPDATE, *_IGNORED_UPDATES], [
    _LATE_UPDATE,
    _MATCHED_UPDATE,
]


def test_catalog_linker_links_each_record_exactly_once(deliver, match_index):
    linked_df = deliver(
        CATALOG_UPDATES,
        lambda location: CatalogLinker(location, match_index),
        *CATALOG_FILES,
    )
    assert collect_sorted_rows(linked_df, "update_id", "movie_id", "match_status") == [
        (2, None, "unmatched"),
        (5, 7, "matched"),
    ]


def test_daily_match_rate_assigns_late_records_to_utc_event_date(
    deliver, match_index, spark_settings
):
    with spark_settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        daily_rows = collect_sorted_rows(
            deliver(
                CATALOG_UPDATES,
                lambda location: DailyMatchRate(location, match_index),
                *CATALOG_FILES,
            )
        )
    event_date = date(2025, 1, 1)
    assert daily_rows == [
        (event_date, "Hulu", 1, 0, 0, 1, 1, 0),
        (event_date, "Netflix", 2, 1, 0, 1, 1, 50),
    ]


def test_job_output_is_empty_before_first_batch(spark, match_index, tmp_path):
    jobs = [
        job_cls(str(tmp_path), match_index)
        for job_cls in (CastIngest, CatalogLinker, DailyMatchRate)
    ]
    assert [job.read().count() for job in jobs] == [0, 0, 0]


def test_run_stream_runs_job_by_name(spark, odd_data, tmp_path):
    record = {"changed_at": at(1), "id": 1, "title": "twin", "release_year": 1999}
    write_records(
        tmp_path / "inbox" / "monday" / "1.parquet", CATALOG_UPDATES, [record]
    )
    linked_df = run_stream(
        spark,
        "link-catalog",
        odd_data,
        str(tmp_path / "inbox"),
        str(tmp_path / "state"),
    )
    assert collect_sorted_rows(linked_df, "movie_id") == [(1,)]
