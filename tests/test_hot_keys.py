"""Verify query results under data skew, where a third of the rows share one key and Spark splits it across tasks."""

import pyarrow.parquet as pq
import pytest

from reelmart.definitions import build_definition_sql
from reelmart.registry import discover_queries
from tests.support import (
    SOURCES,
    assert_matches_sql,
    run_queries_concurrently,
    write_raw,
)

QUERY_NAMES = (
    "actor_rolling_rating",
    "director_actor_partnerships",
    "franchise_running_profit",
    "platform_availability_history",
    "preprocess_catalog",
    "sequel_rating_change",
    "similar_cast_movies",
    "studio_profit_share",
    "top_directors_by_genre",
)
# Disable broadcast joins and lower the AQE size thresholds so a few hundred rows get the same plans as a large cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}
HOT_KEY_VALUES = {
    "title": "Untitled",
    "release_date": "2010-01-01",
    "release_year": 2010,
    "belongs_to_collection": "{'id': 5, 'name': 'Everything'}",
    "production_companies": "[{'id': 3, 'name': 'Everywhere'}]",
}
HOT_PERSON_PREFIX = "[{'id': 7, 'name': 'Star', 'order': 0, 'job': 'Director'}, {"


def _inject_skew(record: dict, row_number: int) -> dict:
    """Give a third of the records the same id, and another third the same title, franchise, studio and lead person."""
    if row_number % 3 == 0:
        return record | {"id": 41}
    if row_number % 3 == 1:
        skewed_credits = {
            column: record[column].replace("[{", HOT_PERSON_PREFIX, 1)
            for column in record
            if "members" in column and record[column]
        }
        return (
            record
            | skewed_credits
            | {
                column: value
                for column, value in HOT_KEY_VALUES.items()
                if column in record
            }
        )
    return record


@pytest.fixture(scope="module")
def hot_data(small_data, tmp_path_factory):
    tables = {}
    for name, source in SOURCES.items():
        records = pq.read_table(
            f"{small_data}/{source.name}.parquet", columns=list(source.columns)
        ).to_pylist()
        tables[name] = [
            _inject_skew(record, record.get("row_no", record.get("update_id")))
            for record in records
        ]
    return write_raw(tmp_path_factory.mktemp("hot"), **tables)


@pytest.fixture(scope="module")
def results(spark, spark_settings, hot_data):
    with spark_settings(LARGE_DATA_SETTINGS):
        return run_queries_concurrently(
            {name: discover_queries()[name] for name in QUERY_NAMES}, spark, hot_data
        )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_definition_on_skewed_data(name, results, hot_data):
    assert (
        assert_matches_sql(results[name].result(), build_definition_sql(name), hot_data)
        > 0
    )
