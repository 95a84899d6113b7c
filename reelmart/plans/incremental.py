"""Incrementally apply the change feeds to a published warehouse, without reprocessing the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.table import DEFAULT_BATCH_COUNT, split_into_batches
from reelmart.changes.warehouse import FeedChangeLog, WarehouseChangeLogs
from reelmart.session import run_concurrently
from reelmart.sources.raw import RawData
from reelmart.sources.tables import union_all
from reelmart.warehouse.published import DATABASE, PublishedWarehouse, publishing
from reelmart.warehouse.schema import TABLES, Table
from reelmart.warehouse.star import Warehouse

_CHANGE_CONDITIONS = {
    "inserted_rows": "old IS NULL",
    "deleted_rows": "new IS NULL",
    "changed_rows": "old != new",
}


def apply_feeds(
    published: PublishedWarehouse,
    movie_updates: DataFrame,
    catalog_updates: DataFrame,
    database: str = DATABASE,
    batches: int = DEFAULT_BATCH_COUNT,
) -> PublishedWarehouse:
    """Merge each feed in ``batches`` batches, in arrival order, and publish the result as a new version.

    Readers see no changes until all batches are merged and the keys are validated. A rerun skips
    batches that were already merged, and publishes nothing if there are no new ones.
    """
    spark = published.spark
    change_logs = WarehouseChangeLogs(published)

    def merge_feed(change_log: FeedChangeLog, feed: DataFrame) -> None:
        for batch in split_into_batches(feed, batches):
            change_log.merge(batch)

    run_concurrently(
        spark,
        lambda: merge_feed(change_logs.movies, movie_updates),
        lambda: merge_feed(change_logs.catalog, catalog_updates),
    )
    state = change_logs.state()
    if published.record["inputs"] == state:
        published.register(database)
        return published
    with publishing(spark, published.root, state, database) as (draft, record):
        record["base"] = change_logs.base.record["version"]
        change_logs.applied().store(draft.location, TABLES.values())
    return PublishedWarehouse(spark, published.root, version=record["version"])


def refresh_incremental(
    spark: SparkSession,
    raw_location: str,
    warehouse_location: str,
    database: str = DATABASE,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Apply both feeds in ``raw_location`` to an updatable warehouse; return control totals and changes since the full load."""
    feeds = RawData(spark, raw_location)
    before = PublishedWarehouse(spark, warehouse_location)
    after = apply_feeds(
        before, feeds.movie_updates, feeds.catalog_updates, database, batches
    )
    change_counts = count_row_changes(WarehouseChangeLogs(after).base, after)
    return (
        after.control_totals()
        .drop("movie_count")
        .join(change_counts, "table_name", "left")
        .fillna(0, list(_CHANGE_CONDITIONS))
    )


def count_row_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count inserted, deleted and updated rows by primary key per non-empty table, shuffling only keys and hashes."""
    row_hashes = (
        _hash_rows(warehouse, table).selectExpr(
            "*", f"{table_index} AS table_no", f"{is_new} AS side"
        )
        for is_new, warehouse in enumerate((before, after))
        for table_index, table in enumerate(TABLES.values())
    )
    hash_aggs = (
        F.expr(f"max(content) FILTER (WHERE side = {side}) AS {name}")
        for side, name in enumerate(("old", "new"))
    )
    hashes_by_key = (
        union_all(row_hashes)
        .groupBy("table_no", "first_id", "second_id")
        .agg(*hash_aggs)
    )
    change_counts = hashes_by_key.groupBy("table_no").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _CHANGE_CONDITIONS.items()
        )
    )
    return change_counts.selectExpr(
        f"array{tuple(TABLES)}[table_no] AS table_name", *_CHANGE_CONDITIONS
    )


def _hash_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each row's key and a hash of its non-key columns, all as bigints, which are fastest to group by."""
    first_key, second_key, *_ = *table.key, "0"
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{column} IS NULL, {column}"
        for column in table.columns
        if column not in table.key
    )
    hash_expr = f"xxhash64({hash_inputs})" if hash_inputs else "0L"
    key_exprs = f"bigint({first_key}) AS first_id", f"bigint({second_key}) AS second_id"
    return warehouse.table(table).selectExpr(*key_exprs, f"{hash_expr} AS content")
