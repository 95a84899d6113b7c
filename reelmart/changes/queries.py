"""Build tables from a directory of raw inputs, then apply that directory's change feeds to them.

Tables are written under ``location``, which defaults to a new scratch directory. A feed is applied
in up to ``num_batches`` batches in arrival order; the result does not depend on the batch count.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.changes.catalog import CatalogTables
from reelmart.changes.history import build_availability_history, build_monthly_snapshots
from reelmart.changes.links import MovieLinks
from reelmart.changes.movies import MovieFacts
from reelmart.changes.table import DEFAULT_BATCH_COUNT, split_into_batches
from reelmart.session import run_concurrently, map_concurrently
from reelmart.sources.scratch import checkpoint, new_scratch_folder
from reelmart.sources.tables import store, union_all
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import COLLECTIONS, COMPANIES, MOVIE_PLATFORMS


def _apply_movie_feed(
    create_target: Callable[..., MovieFacts | MovieLinks],
    warehouse: DerivedWarehouse,
    location: str | None,
    num_batches: int,
) -> DataFrame:
    target, batches = run_concurrently(
        warehouse.spark,
        lambda: create_target(
            warehouse, location or new_scratch_folder(warehouse.spark, "changes")
        ),
        lambda: split_into_batches(warehouse.clean.raw.movie_updates, num_batches),
    )
    for batch in batches:
        target.merge(batch)
    return target.read()


def upsert_fact_movies(
    spark: SparkSession,
    raw_location: str,
    location: str | None = None,
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Return the movie facts after applying all upserts and deletes from the movie feed."""
    return _apply_movie_feed(
        MovieFacts.create,
        DerivedWarehouse.at(spark, raw_location),
        location,
        num_batches,
    )


def upsert_movie_genres(
    spark: SparkSession,
    raw_location: str,
    location: str | None = None,
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Return the genre links after applying all upserts and deletes from the movie feed."""
    return _apply_movie_feed(
        MovieLinks.create,
        DerivedWarehouse.at(spark, raw_location),
        location,
        num_batches,
    )


def upsert_movie_companies(
    spark: SparkSession,
    raw_location: str,
    location: str | None = None,
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Return the company and collection links after applying all upserts and deletes from the movie feed."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    bridges = {"company": COMPANIES, "collection": COLLECTIONS}

    def upsert_links(link_type: str) -> DataFrame:
        merged = _apply_movie_feed(
            partial(MovieLinks.create, bridge=bridges[link_type]),
            warehouse,
            location,
            num_batches,
        )
        linked_cols = f"{link_type}_id AS linked_id", f"{link_type}_name AS linked_name"
        return merged.selectExpr(
            f"'{link_type}' AS link_type", "movie_id", *linked_cols, "is_new"
        )

    return union_all(map_concurrently(spark, upsert_links, bridges).values())


def upsert_catalog_and_relink(
    spark: SparkSession,
    raw_location: str,
    location: str | None = None,
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Return the catalog facts after applying all catalog upserts and deletes and relinking the changed titles."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    # Checkpoint the match index because the initial load and every batch join against it.
    warehouse.match_index = checkpoint(warehouse.match_index)
    catalog = CatalogTables.create(
        warehouse, location or new_scratch_folder(spark, "changes")
    )
    for batch in split_into_batches(warehouse.clean.raw.catalog_updates, num_batches):
        catalog.merge(batch, warehouse.match_index)
    return catalog.titles().drop("lost_movie_id")


def unlink_deleted_movies(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Return every catalog title with its ``movie_id``, set to null if that movie's latest change is a delete."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    location = location or new_scratch_folder(spark, "changes")
    facts, catalog = run_concurrently(
        spark,
        lambda: MovieFacts.create(warehouse, location),
        lambda: CatalogTables.create(warehouse, location),
    )
    facts.merge(warehouse.clean.raw.movie_updates)
    catalog.unlink_missing(facts.read())
    return catalog.titles().select(
        "streaming_id", "movie_id", "match_status", "lost_movie_id"
    )


def platform_availability_history(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write and return the table of availability intervals per title and platform."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    intervals = build_availability_history(
        warehouse.links(MOVIE_PLATFORMS), warehouse.clean.raw.catalog_updates
    )
    return store(
        intervals,
        location or new_scratch_folder(spark, "changes"),
        "platform_availability_history",
    )


def platform_monthly_snapshot(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write and return the table of month-end title count, exclusives, mean score and churn per platform."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    snapshots = build_monthly_snapshots(
        warehouse.titles,
        warehouse.links(MOVIE_PLATFORMS),
        warehouse.clean.raw.catalog_updates,
    )
    return store(
        snapshots,
        location or new_scratch_folder(spark, "changes"),
        "platform_monthly_snapshot",
    )
