"""Incremental updates to the genre, company and collection bridge tables from the movie change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.table import IS_DELETED, VERSION_EXPR, MergeOnReadTable
from reelmart.cleaning.movies import clean_ids
from reelmart.cleaning.nested import ENTITY_FIELDS
from reelmart.functions.literals import decode_list, decode_record
from reelmart.operators.keys import first_per_key, skew_safe_join
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.tables import read_table, write_table
from reelmart.warehouse.rules import drop_denied_ids
from reelmart.warehouse.schema import (
    COLLECTIONS,
    COMPANIES,
    GENRES,
    Table,
    get_bridge_dimension,
)
from reelmart.warehouse.star import Warehouse

# The movie column from which each bridge table is built.
BRIDGE_SOURCE_COLUMNS = {
    GENRES.name: "genres",
    COMPANIES.name: "production_companies",
    COLLECTIONS.name: "belongs_to_collection",
}


def with_bridge_entities(updates: DataFrame, bridge: Table) -> DataFrame:
    """Add an array column, named after the bridge, of each row's distinct entity ids and their first listed names."""
    source_col = BRIDGE_SOURCE_COLUMNS[bridge.name]
    entities = (
        F.array(decode_record(source_col, ENTITY_FIELDS))
        if bridge is COLLECTIONS
        else decode_list(source_col, ENTITY_FIELDS)
    )
    links = f"""transform(
        array_distinct(array_compact(listed.id)),
        id -> struct(id AS {bridge.key[1]}, listed[int(array_position(listed.id, id)) - 1].name AS listed_name))"""
    links = F.expr(f"if({IS_DELETED} OR listed IS NULL, array(), {links})")
    return (
        updates.withColumn("listed", entities)
        .withColumn(bridge.name, links)
        .drop("listed")
    )


def get_new_dimension_rows(
    links: DataFrame, initial_dim: DataFrame, bridge: Table
) -> DataFrame:
    """Return dimension rows for the ids in ``links`` (id, listed_name, version) that are not in ``initial_dim``.

    ``links`` comes from the latest change per movie. A new id takes its name from the lowest ``update_id`` that
    still lists it, so the result is independent of batching. Unlike genres and companies, collections require a name.
    """
    key_col, name_col = get_bridge_dimension(bridge).columns
    links = links.filter("listed_name IS NOT NULL" if bridge is COLLECTIONS else "true")
    candidates = links.selectExpr(
        key_col, f"nullif(listed_name, '') AS {name_col}", "version.update_id"
    )
    return (
        first_per_key(candidates, [key_col], "update_id")
        .join(initial_dim, key_col, "left_anti")
        .drop("update_id")
    )


class MovieLinks:
    """A stored movie bridge table and its dimension table."""

    def __init__(self, spark: SparkSession, location: str, bridge: Table = GENRES):
        self.spark = spark
        self.bridge = bridge
        self._links = MergeOnReadTable(spark, f"{location}/{bridge.name}", "movie_id")
        self._dimension = f"{location}/{get_bridge_dimension(bridge).name}"
        self._added_names = BatchLog(spark, f"{self._dimension}/added")

    @classmethod
    def create(
        cls, warehouse: Warehouse, location: str, bridge: Table = GENRES
    ) -> "MovieLinks":
        """Write a warehouse's bridge and dimension tables as the initial snapshot."""
        movie_links = cls(warehouse.spark, location, bridge)
        movie_links._links.create(warehouse.table(bridge))
        write_table(
            warehouse.table(get_bridge_dimension(bridge)),
            movie_links._dimension,
            "initial",
        )
        return movie_links

    def merge(self, updates: DataFrame) -> None:
        """Merge a movie feed batch. Each record replaces all links of its movie."""
        records = with_bridge_entities(drop_denied_ids(clean_ids(updates)), self.bridge)
        self._links.merge(
            records.selectExpr("movie_id", VERSION_EXPR, f"{self.bridge.name} AS rows")
        )
        changed_links = self._links.read().filter("version IS NOT NULL")
        self._added_names.replace(
            get_new_dimension_rows(changed_links, self._initial_names(), self.bridge)
        )

    def read(self) -> DataFrame:
        """Return the current links with their names, and ``is_new`` marking those not in the initial snapshot."""
        key_cols = list(self.bridge.key)
        initial_dim = self._initial_names()
        new_dim_rows = self._added_names.read()
        initial_links = self._links.initial.selectExpr("*", "false AS is_new")
        links = (
            self._links.read().select(*key_cols).join(initial_links, key_cols, "left")
        )
        named_links = skew_safe_join(
            links,
            initial_dim.union(new_dim_rows) if new_dim_rows else initial_dim,
            key_cols[1:],
        )
        return named_links.selectExpr(
            "movie_id", *initial_dim.columns, "coalesce(is_new, true) AS is_new"
        )

    def _initial_names(self) -> DataFrame:
        return read_table(
            self.spark,
            self._dimension,
            "initial",
            get_bridge_dimension(self.bridge).schema,
        )
