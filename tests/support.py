"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from reelmart.sources import raw
from reelmart.sources.tables import literal_table
from reelmart.warehouse.schema import Table
from reelmart.warehouse.star import Warehouse

SOURCES = {
    "movies": raw.MOVIES,
    "credits": raw.CREDITS,
    "catalog": raw.CATALOG,
    "movie_updates": raw.MOVIE_UPDATES,
    "catalog_updates": raw.CATALOG_UPDATES,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_records(path: Path, source: raw.RawSource, records: list[dict]) -> None:
    """Write records as a raw table. Missing fields are null; non-null values in string columns are stringified."""
    rows = []
    for position, record in enumerate(records):
        row = {
            "row_no": position,
            "update_id": position,
            "received_at": record.get("changed_at"),
            **record,
        }
        string_columns = {
            column
            for column, value in record.items()
            if source.columns[column] == "string" and value is not None
        }
        rows.append(row | {column: str(row[column]) for column in string_columns})
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in source.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_raw(directory: Path, **records: list[dict]) -> str:
    """Write all five raw tables to a directory and return its path. Tables without records are written empty."""
    for name, source in SOURCES.items():
        write_records(
            directory / f"{source.name}.parquet", source, records.get(name, [])
        )
    return str(directory)


class InMemoryWarehouse(Warehouse):
    """A warehouse backed by the given records per table. Omitted tables are empty and omitted fields are null."""

    def __init__(self, spark: SparkSession, **records: list[dict]):
        super().__init__(spark)
        self.records = records

    def table(self, table: Table) -> DataFrame:
        rows = [
            [record.get(column) for column in table.columns]
            for record in self.records.get(table.name, [])
        ]
        return literal_table(self.spark, rows, table.schema).coalesce(1)


def at(day: int, hour: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day, hour, 0, second, tzinfo=UTC)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [repr(value) for value in floats_last]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting only the given columns."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like ``collect_rows``, sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, sql_type: str = "string"
) -> list:
    """Evaluate an expression over the column ``cell`` and return one result per input value."""
    df = literal_table(
        spark, [[value] for value in inputs], f"cell {sql_type}"
    ).coalesce(1)
    return [value for (value,) in collect_rows(df.select(expression.alias("value")))]


def run_queries_concurrently(
    queries: dict[str, Callable], spark: SparkSession, location: str
) -> dict[str, Future]:
    """Run small queries concurrently. Each returned future holds the query's Arrow table or its exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda run=query: run(spark, location).toArrow())
            for name, query in queries.items()
        }


def run_sql(statement: str, location: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for source in SOURCES.values():
            path = Path(location, f"{source.name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(source.name)
        return pa.table(conn.sql(statement))


def assert_matches_sql(actual: pa.Table, statement: str, location: str) -> int:
    """Assert that a table has the same schema and rows as a SQL statement's result, and return the row count."""
    expected = run_sql(statement, location)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, wanted in zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)),
        strict=True,
    ):
        assert all(map(_values_match, row, wanted)), f"{row} differs from {wanted}"
    return actual.num_rows


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> tuple:
    """Run ``action`` and return its result and the shuffle bytes written by its tasks."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    result = action()
    return result, get_total_shuffle_bytes() - bytes_before


def measure_records_read(spark: SparkSession, action: Callable) -> tuple:
    """Run ``action`` and return its result and the total input records read by its jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted work")
    try:
        result = action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return result, sum(attempt.inputRecords() for attempt in attempts)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows read by its Parquet scans."""
    df.collect()
    total = 0
    pending_plans = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while pending_plans:
        leaves = pending_plans.pop().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().endswith("QueryStage"):
                pending_plans.append(leaf.plan())
            elif leaf.nodeName().startswith("Scan parquet"):
                total += leaf.metrics().apply("numOutputRows").value()
    return total
