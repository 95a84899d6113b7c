"""The 23 clean CSV extracts that preprocessing produces for the warehouse load and other tools.

The load deduplicates by keeping the first row per key. Extracts whose rows can differ within a key
are therefore written in first-occurrence order, which is restored as ``source_order`` on read.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import dim_platforms, unpivot_platforms
from reelmart.cleaning.clean_data import NESTED_KINDS, CleanData
from reelmart.cleaning.nested import (
    DIRECTOR,
    PRODUCER,
    SOURCE_ORDER,
    filter_named_collections,
    filter_by_job,
)
from reelmart.operators.keys import deduplicate_by_key_prefix
from reelmart.session import run_concurrently, map_concurrently
from reelmart.sources.delimited import export_csv, load_typed_csv
from reelmart.sources.manifest import Manifest

# Every extract write is tracked by the manifest of one of these stages.
MOVIE_STAGE = "preprocess_movies"
CATALOG_STAGE = "preprocess_catalog"


@dataclass(frozen=True)
class ExtractSpec:
    """An extract's schema and whether its row order is significant."""

    schema: str
    ordered: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def project(self, df: DataFrame) -> DataFrame:
        """Select the extract's columns, plus ``source_order`` if the extract is ordered."""
        return df.select(*self.columns, *([SOURCE_ORDER] if self.ordered else []))

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate projected rows, keeping the earliest ``source_order`` if the extract is ordered."""
        if not self.ordered:
            return rows.distinct()
        return rows.groupBy(self.columns).agg(F.min(SOURCE_ORDER).alias(SOURCE_ORDER))


_PERSON_SCHEMA = "person_id bigint, person_name string"
_CREDIT_SCHEMA = "movie_id bigint, person_id bigint"
_ROLE_SCHEMA = "character_name string, cast_order int"

EXTRACTS = {
    "movies_clean": ExtractSpec(
        """movie_id bigint, title string, release_date date, release_year int, runtime double, budget double,
        revenue double, profit double, roi double, roi_clean double, roi_capped double, roi_outlier_flag int,
        vote_average double, vote_count double, popularity double, rating_per_million_budget double,
        poster_path string, overview string, original_language string""",
        ordered=True,
    ),
    "movie_genres": ExtractSpec("movie_id bigint, genre_id bigint, genre_name string"),
    "dim_genres": ExtractSpec("genre_id bigint, genre_name string", ordered=True),
    "bridge_movie_genres": ExtractSpec("movie_id bigint, genre_id bigint"),
    "movie_collections": ExtractSpec(
        "movie_id bigint, collection_record string, collection_id bigint, collection_name string"
    ),
    "dim_collections": ExtractSpec(
        "collection_id bigint, collection_name string", ordered=True
    ),
    "bridge_movie_collections": ExtractSpec("movie_id bigint, collection_id bigint"),
    "movie_companies": ExtractSpec(
        "movie_id bigint, company_id bigint, company_name string"
    ),
    "dim_companies": ExtractSpec(
        "company_id bigint, company_name string", ordered=True
    ),
    "bridge_movie_companies": ExtractSpec("movie_id bigint, company_id bigint"),
    "movie_cast": ExtractSpec(f"movie_id bigint, {_PERSON_SCHEMA}, {_ROLE_SCHEMA}"),
    "dim_actors": ExtractSpec(_PERSON_SCHEMA),
    "bridge_movie_cast": ExtractSpec(f"{_CREDIT_SCHEMA}, {_ROLE_SCHEMA}", ordered=True),
    "movie_directors": ExtractSpec(f"movie_id bigint, {_PERSON_SCHEMA}"),
    "dim_directors": ExtractSpec(_PERSON_SCHEMA),
    "bridge_movie_directors": ExtractSpec(_CREDIT_SCHEMA),
    "movie_producers": ExtractSpec(f"movie_id bigint, {_PERSON_SCHEMA}"),
    "dim_producers": ExtractSpec(_PERSON_SCHEMA),
    "bridge_movie_producers": ExtractSpec(_CREDIT_SCHEMA),
    "dim_people": ExtractSpec(_PERSON_SCHEMA, ordered=True),
    "fact_streaming_movies": ExtractSpec(
        """streaming_id bigint, movie_id bigint, title string, release_year int, age_rating string, rt_score double,
        on_netflix int, on_hulu int, on_prime int, on_disney int, platform_count int""",
        ordered=True,
    ),
    "dim_platforms": ExtractSpec("platform_id tinyint, platform_name string"),
    "bridge_movie_platforms": ExtractSpec(
        "streaming_id bigint, movie_id bigint, platform_id tinyint", ordered=True
    ),
}


def build_movie_extracts(clean: CleanData) -> dict[str, DataFrame]:
    """Build the 20 movie and credit extracts. Keys are not unique yet: one id may have several spellings."""
    movies, duplicate_ids = run_concurrently(
        clean.spark,
        lambda: clean.capped_movies,
        lambda: map_concurrently(clean.spark, clean.movies_with_repeats, NESTED_KINDS),
    )
    crew = clean.mentions("crew")
    collections = clean.mentions("collections")
    projections = (
        (
            "cast",
            clean.mentions("cast"),
            "movie_cast",
            "dim_actors",
            "bridge_movie_cast",
        ),
        (None, clean.people, "dim_people"),
        (
            "crew",
            filter_by_job(crew, DIRECTOR),
            "movie_directors",
            "dim_directors",
            "bridge_movie_directors",
        ),
        (
            "crew",
            filter_by_job(crew, PRODUCER),
            "movie_producers",
            "dim_producers",
            "bridge_movie_producers",
        ),
        (
            "genres",
            clean.mentions("genres"),
            "movie_genres",
            "dim_genres",
            "bridge_movie_genres",
        ),
        (
            "companies",
            clean.mentions("companies"),
            "movie_companies",
            "dim_companies",
            "bridge_movie_companies",
        ),
        (None, filter_named_collections(collections), "dim_collections"),
        (
            "collections",
            collections.filter("collection_id IS NOT NULL"),
            "bridge_movie_collections",
        ),
    )
    extracts = {"movies_clean": movies, "movie_collections": collections}
    for kind, mentions, *names in projections:
        for name in names:
            df = EXTRACTS[name].project(mentions)
            dedupe = EXTRACTS[name].distinct
            has_movie_id = "movie_id" in EXTRACTS[name].columns
            extracts[name] = (
                deduplicate_by_key_prefix(df, duplicate_ids[kind], dedupe)
                if has_movie_id
                else dedupe(df)
            )
    return extracts


def build_catalog_extracts(linked_catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the three streaming extracts from the linked catalog."""
    return {
        "fact_streaming_movies": linked_catalog,
        "dim_platforms": dim_platforms(linked_catalog.sparkSession).coalesce(1),
        "bridge_movie_platforms": unpivot_platforms(
            linked_catalog, "streaming_id", "movie_id", SOURCE_ORDER
        ),
    }


def write_extracts(
    spark: SparkSession, extracts: Mapping[str, DataFrame], location: str
) -> dict[str, int]:
    """Write extracts concurrently, overwriting existing ones, and return their row counts."""

    def write_extract(name: str) -> int:
        df = (
            _sort_by_source_order(EXTRACTS[name].project(extracts[name]))
            if EXTRACTS[name].ordered
            else extracts[name]
        )
        return export_csv(df.selectExpr(*EXTRACTS[name].columns), location, name)

    return map_concurrently(spark, write_extract, extracts)


def _sort_by_source_order(rows: DataFrame) -> DataFrame:
    # Flatten a struct sort key: top-level columns shuffle less data and sort faster.
    if not dict(rows.dtypes)[SOURCE_ORDER].startswith("struct"):
        return rows.orderBy(SOURCE_ORDER)
    return (
        rows.select("*", f"{SOURCE_ORDER}.*")
        .drop(SOURCE_ORDER)
        .orderBy(rows.schema[SOURCE_ORDER].dataType.names)
    )


def read_extract(
    spark: SparkSession, location: str, name: str, placed: bool = False
) -> DataFrame:
    """Read an extract with its schema and add ``source_order``, which is 0 if unordered unless ``placed`` is set."""
    spec = EXTRACTS[name]
    if spec.ordered or placed:
        return load_typed_csv(spark, location, name, spec.schema, SOURCE_ORDER)
    return load_typed_csv(spark, location, name, spec.schema).selectExpr(
        "*", f"0 AS {SOURCE_ORDER}"
    )


def write_movie_extract(clean: CleanData, location: str) -> None:
    """Write only ``movies_clean``. The manifest no longer lists the folder's other movie extracts as complete."""
    with Manifest(clean.spark, location, MOVIE_STAGE).writing([]) as manifest_entry:
        row_counts = write_extracts(
            clean.spark, {"movies_clean": clean.capped_movies}, location
        )
        manifest_entry.update(outputs=["movies_clean.csv"], row_counts=row_counts)
