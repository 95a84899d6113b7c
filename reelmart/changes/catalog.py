"""Incremental updates to the catalog tables from the catalog change feed and from movie deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.table import (
    IS_DELETED,
    VERSION_EXPR,
    MergeOnReadTable,
    to_change_records,
)
from reelmart.cleaning.catalog import PLATFORMS, clean_catalog
from reelmart.operators.keys import find_orphan_rows
from reelmart.session import run_concurrently
from reelmart.warehouse.derived import link_batch
from reelmart.warehouse.rules import to_title_facts
from reelmart.warehouse.schema import FACT_STREAMING, MOVIE_PLATFORMS
from reelmart.warehouse.star import Warehouse


class CatalogTables:
    """The stored catalog fact table and platform bridge table. Only the fact table stores ``movie_id``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.facts = MergeOnReadTable(
            spark, f"{location}/{FACT_STREAMING.name}", "streaming_id"
        )
        self.bridge = MergeOnReadTable(
            spark, f"{location}/{MOVIE_PLATFORMS.name}", "streaming_id"
        )

    @classmethod
    def create(cls, warehouse: Warehouse, location: str) -> "CatalogTables":
        """Write a warehouse's catalog tables as the initial snapshot."""
        tables = cls(warehouse.spark, location)
        titles = _with_null_lost_movie_id(warehouse.table(FACT_STREAMING))
        title_platforms = warehouse.links(MOVIE_PLATFORMS)
        run_concurrently(
            tables.spark,
            lambda: tables.facts.create(titles),
            lambda: tables.bridge.create(title_platforms),
        )
        return tables

    def merge(self, updates: DataFrame, match_index: DataFrame) -> None:
        """Merge a catalog feed batch. Each record replaces its title's row and platforms and is relinked to a movie."""
        records = clean_catalog(updates.filter("id IS NOT NULL")).selectExpr(
            "*", VERSION_EXPR
        )
        titles = to_title_facts(
            link_batch(records, match_index), carry=["version", "is_deleted"]
        )
        titles = to_change_records(
            _with_null_lost_movie_id(titles), "streaming_id", self.facts.initial.columns
        )
        platform_structs = ", ".join(
            f"if({platform.flag} = 1 AND NOT {IS_DELETED}, struct({platform.id}Y AS platform_id), NULL)"
            for platform in PLATFORMS
        )
        bridge_changes = records.selectExpr(
            "streaming_id",
            "version",
            f"array_compact(array({platform_structs})) AS rows",
        )
        run_concurrently(
            self.spark,
            lambda: self.facts.merge(titles),
            lambda: self.bridge.merge(bridge_changes),
        )

    def unlink_missing(self, movies: DataFrame) -> None:
        """Null out each ``movie_id`` that is missing from ``movies``, recording the old value in ``lost_movie_id``."""
        orphans = find_orphan_rows(
            self.facts.read().filter("movie_id IS NOT NULL"), movies, "movie_id"
        )
        unlink_exprs = {
            "lost_movie_id": "movie_id",
            "movie_id": "bigint(NULL)",
            "match_status": "'unmatched'",
        }
        self.facts.amend(
            orphans.withColumns(
                {column: F.expr(expr) for column, expr in unlink_exprs.items()}
            )
        )

    def titles(self) -> DataFrame:
        """Return the current facts with ``last_update_id`` (null for unchanged titles) and ``lost_movie_id``."""
        last_update_expr = "version.update_id AS last_update_id"
        return self.facts.read().selectExpr(
            *FACT_STREAMING.columns, last_update_expr, "lost_movie_id"
        )

    def offers(self) -> DataFrame:
        """Return the current platform bridge table."""
        return (
            self.bridge.read()
            .join(self.titles(), "streaming_id")
            .select(*MOVIE_PLATFORMS.columns)
        )


def _with_null_lost_movie_id(titles: DataFrame) -> DataFrame:
    return titles.selectExpr("*", "bigint(NULL) AS lost_movie_id")
