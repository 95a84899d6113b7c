"""Build individual warehouse tables from a directory of raw inputs.

Each query writes its tables under ``location`` (a new scratch directory by default), overwriting
existing ones, and reads its result from the written tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cleaning.nested import DIRECTOR, PRODUCER
from reelmart.operators.keys import skew_safe_join
from reelmart.session import map_concurrently
from reelmart.sources.clustered import write_clustered
from reelmart.sources.scratch import new_scratch_folder
from reelmart.sources.tables import union_all
from reelmart.warehouse import schema
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import LOOKUP_COLUMNS, TABLES, Table
from reelmart.warehouse.star import StoredWarehouse


def _build_tables(
    spark: SparkSession, raw_location: str, location: str | None, *tables: Table
) -> list[DataFrame]:
    stored = StoredWarehouse(spark, location or new_scratch_folder(spark, "warehouse"))
    DerivedWarehouse.at(spark, raw_location).store(stored.location, tables)
    return [stored.table(table) for table in tables]


def _load_bridge_with_names(
    spark: SparkSession, raw_location: str, location: str | None, bridge: Table
) -> DataFrame:
    dim_key = bridge.key[1]
    dim_df, bridge_df = _build_tables(
        spark, raw_location, location, TABLES[bridge.parents[dim_key]], bridge
    )
    return skew_safe_join(bridge_df, dim_df, [dim_key])


def load_fact_movies(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the movie fact table: the first row per ID, cast and cleaned, excluding denylisted IDs."""
    return _build_tables(spark, raw_location, location, schema.FACT_MOVIES)[0]


def load_fact_streaming(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the catalog fact table: the first row per ID, linked to the earliest movie with the same title and year."""
    return _build_tables(spark, raw_location, location, schema.FACT_STREAMING)[0]


def load_movie_genres(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the genre dimension and bridge; return the bridge rows with each genre's first-seen name."""
    return _load_bridge_with_names(spark, raw_location, location, schema.GENRES)


def load_movie_collections(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the collection dimension and bridge; return the bridge rows with each collection's first-seen name."""
    return _load_bridge_with_names(spark, raw_location, location, schema.COLLECTIONS)


def load_movie_companies(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the company dimension and bridge; return the bridge rows with each company's first-seen name."""
    return _load_bridge_with_names(spark, raw_location, location, schema.COMPANIES)


def load_movie_platforms(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the platform dimension and bridge. A title is linked to every platform flagged in any of its rows."""
    platforms_df = _load_bridge_with_names(
        spark, raw_location, location, schema.MOVIE_PLATFORMS
    )
    return platforms_df.select(
        "streaming_id", "platform_id", "platform_name", "movie_id"
    )


def load_dim_people(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the people dimension: one row per actor, director or producer, with the first-seen name for each ID."""
    return _build_tables(spark, raw_location, location, schema.DIM_PEOPLE)[0]


def load_movie_cast(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the cast bridge: the first listed role per actor and movie, excluding unknown movies."""
    return _build_tables(spark, raw_location, location, schema.CAST)[0]


def load_movie_crew(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Load the director and producer bridges; return their union with ``job`` and the person's name."""
    people_df, *bridge_dfs = _build_tables(
        spark,
        raw_location,
        location,
        schema.DIM_PEOPLE,
        schema.DIRECTORS,
        schema.PRODUCERS,
    )
    crew_df = union_all(
        bridge_df.selectExpr("movie_id", f"'{job}' AS job", "person_id")
        for job, bridge_df in zip((DIRECTOR, PRODUCER), bridge_dfs, strict=True)
    )
    return skew_safe_join(crew_df, people_df, ["person_id"])


def write_clustered_facts(
    spark: SparkSession,
    raw_location: str,
    location: str | None = None,
    cluster_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write both fact tables clustered by their lookup columns, and run one representative lookup per column.

    ``cluster_by`` overrides the clustering columns per table. The result has one row per lookup,
    with the number of matching rows and the sum of their keys.
    """
    location = location or new_scratch_folder(spark, "warehouse")
    clustering = {**LOOKUP_COLUMNS, **(cluster_by or {})}
    derived = DerivedWarehouse.at(spark, raw_location)
    stored = StoredWarehouse(spark, location)
    fact_dfs = {name: derived.table(TABLES[name]) for name in clustering}
    map_concurrently(
        spark,
        lambda name: write_clustered(fact_dfs[name], location, name, clustering[name]),
        clustering,
    )

    movies = schema.FACT_MOVIES
    titles = schema.FACT_STREAMING
    min_movie_id = stored.table(titles).agg(F.min("movie_id")).scalar()
    lookups = (
        (movies, "release_year", "release_year BETWEEN 1990 AND 1999"),
        (movies, "original_language", "original_language = 'fr'"),
        (movies, "profit", "profit >= 100000000"),
        (movies, "roi_clean", "roi_clean >= 10"),
        (titles, "release_year", "release_year >= 2020"),
        (titles, "match_status", "match_status = 'unmatched'"),
        (titles, "movie_id", F.col("movie_id") == min_movie_id),
    )
    return union_all(
        stored.table(table)
        .filter(condition)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            "count(*) AS row_count",
            f"coalesce(sum(CAST({table.key[0]} AS DECIMAL(38, 0))), 0) AS id_sum",
        )
        for table, column, condition in lookups
    )
