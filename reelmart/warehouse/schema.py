"""Definitions of the 14 warehouse tables: column types, defaults and keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from reelmart.cleaning.catalog import PLATFORMS

# IDs of movie records that are known to be malformed.
DENIED_MOVIE_IDS = (82663, 122662, 249260)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``parents`` maps each foreign key column to the table it references."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


def _dimension(name: str, entity: str, id_type: str = "bigint") -> Table:
    return Table(
        name, {f"{entity}_id": id_type, f"{entity}_name": "string"}, (f"{entity}_id",)
    )


def _movie_bridge(name: str, dimension: Table, **attributes: str) -> Table:
    (dim_key,) = dimension.key
    columns = {"movie_id": "bigint", dim_key: "bigint", **attributes}
    return Table(
        name,
        columns,
        ("movie_id", dim_key),
        {"movie_id": "fact_movies", dim_key: dimension.name},
    )


FACT_MOVIES = Table(
    "fact_movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "release_date": "date",
        "release_year": "smallint",
        "runtime": "int",
        "budget": "bigint",
        "revenue": "bigint",
        "profit": "bigint",
        "roi": "decimal(18,6)",
        "roi_clean": "decimal(18,6)",
        "roi_capped": "decimal(18,6)",
        "roi_outlier_flag": "tinyint",
        "vote_average": "decimal(4,2)",
        "vote_count": "int",
        "popularity": "decimal(14,6)",
        "rating_per_million_budget": "decimal(18,6)",
        "poster_path": "string",
        "overview": "string",
        "original_language": "string",
    },
    ("movie_id",),
)
_PLATFORM_FLAGS = [platform.flag for platform in PLATFORMS]
FACT_STREAMING = Table(
    "fact_streaming_movies",
    {
        "streaming_id": "bigint",
        "movie_id": "bigint",
        "title": "string",
        "release_year": "smallint",
        "age_rating": "string",
        "rt_score": "decimal(5,2)",
        **dict.fromkeys(_PLATFORM_FLAGS, "tinyint"),
        "match_status": "string",
        "platform_count": "tinyint",
    },
    ("streaming_id",),
    defaults=dict.fromkeys([*_PLATFORM_FLAGS, "platform_count"], 0),
)

DIM_GENRES = _dimension("dim_genres", "genre")
DIM_COLLECTIONS = _dimension("dim_collections", "collection")
DIM_COMPANIES = _dimension("dim_companies", "company")
DIM_PEOPLE = _dimension("dim_people", "person")
DIM_PLATFORMS = _dimension("dim_platforms", "platform", "tinyint")

GENRES = _movie_bridge("bridge_movie_genres", DIM_GENRES)
COLLECTIONS = _movie_bridge("bridge_movie_collections", DIM_COLLECTIONS)
COMPANIES = _movie_bridge("bridge_movie_companies", DIM_COMPANIES)
CAST = _movie_bridge(
    "bridge_movie_cast", DIM_PEOPLE, character_name="string", cast_order="int"
)
DIRECTORS = _movie_bridge("bridge_movie_directors", DIM_PEOPLE)
PRODUCERS = _movie_bridge("bridge_movie_producers", DIM_PEOPLE)
MOVIE_PLATFORMS = Table(
    "bridge_movie_platforms",
    {"streaming_id": "bigint", "movie_id": "bigint", "platform_id": "tinyint"},
    ("streaming_id", "platform_id"),
    {"streaming_id": FACT_STREAMING.name, "platform_id": DIM_PLATFORMS.name},
)

# Tables depend only on tables in earlier waves, so those within a wave can load in parallel.
LOAD_WAVES = (
    (
        FACT_MOVIES,
        DIM_PEOPLE,
        DIM_GENRES,
        DIM_COLLECTIONS,
        DIM_COMPANIES,
        DIM_PLATFORMS,
    ),
    (FACT_STREAMING, CAST, DIRECTORS, PRODUCERS, GENRES, COLLECTIONS, COMPANIES),
    (MOVIE_PLATFORMS,),
)
TABLES = {table.name: table for wave in LOAD_WAVES for table in wave}

# Columns commonly used to filter the two fact tables.
LOOKUP_COLUMNS = {
    "fact_movies": ("release_year", "original_language", "profit", "roi_clean"),
    "fact_streaming_movies": ("release_year", "match_status", "movie_id"),
}


def get_bridge_dimension(bridge: Table) -> Table:
    """Return the dimension referenced by a bridge table's second key column."""
    return TABLES[bridge.parents[bridge.key[1]]]
