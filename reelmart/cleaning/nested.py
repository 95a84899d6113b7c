"""Explode the nested columns of movies and credits into *mentions*: one row per nested record.

Each mention has a ``source_order``, the record's position in the file and in its list. When an id
has several spellings, or an actor has two roles, the warehouse keeps the first occurrence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.literals import Fields, decode_list, decode_record

SOURCE_ORDER = "source_order"
# Crew jobs loaded into the warehouse. Matching is exact, so titles such as 'Executive Producer' are excluded.
DIRECTOR, PRODUCER = "Director", "Producer"

ENTITY_FIELDS = {"id": int, "name": str}


def _mentions(
    df: DataFrame, column: str, fields: Fields, *select_exprs: str
) -> DataFrame:
    exploded = F.posexplode(decode_list(column, fields)).alias("place", "record")
    return df.select("row_no", "movie_id", exploded).selectExpr(
        "movie_id", *select_exprs, f"struct(row_no, place) AS {SOURCE_ORDER}"
    )


def genre_mentions(movies: DataFrame) -> DataFrame:
    """Return (movie_id, genre_id, genre_name) for each listed genre."""
    return _mentions(
        movies,
        "genres",
        ENTITY_FIELDS,
        "record.id AS genre_id",
        "record.name AS genre_name",
    )


def company_mentions(movies: DataFrame) -> DataFrame:
    """Return (movie_id, company_id, company_name) for each listed production company."""
    select_exprs = "record.id AS company_id", "record.name AS company_name"
    return _mentions(movies, "production_companies", ENTITY_FIELDS, *select_exprs)


def collection_mentions(movies: DataFrame) -> DataFrame:
    """Return (movie_id, collection_id, collection_name) and the raw record for each movie row with a collection."""
    # Explode before filtering: filtering directly on the decoded value would decode it twice.
    record = F.explode(
        F.array(decode_record("belongs_to_collection", ENTITY_FIELDS))
    ).alias("record")
    return (
        movies.select("row_no", "movie_id", "belongs_to_collection", record)
        .filter("record IS NOT NULL")
        .selectExpr(
            "movie_id",
            "belongs_to_collection AS collection_record",
            "record.id AS collection_id",
            "record.name AS collection_name",
            f"row_no AS {SOURCE_ORDER}",
        )
    )


def filter_named_collections(mentions: DataFrame) -> DataFrame:
    """Keep mentions with both an id and a name. Unlike genres and companies, collections require a name."""
    return mentions.filter("collection_id IS NOT NULL AND collection_name IS NOT NULL")


def cast_mentions(credits: DataFrame) -> DataFrame:
    """Return (movie_id, person_id, person_name, character_name, cast_order) for each listed role."""
    return _mentions(
        credits,
        "cast_members",
        ENTITY_FIELDS | {"character": str, "order": int},
        "record.id AS person_id",
        "record.name AS person_name",
        "record.character AS character_name",
        "try_cast(record.order AS INT) AS cast_order",
    )


def crew_mentions(credits: DataFrame) -> DataFrame:
    """Return (movie_id, job, person_id, person_name) for each listed director and producer."""
    select_exprs = (
        "record.job AS job",
        "record.id AS person_id",
        "record.name AS person_name",
    )
    crew = _mentions(
        credits, "crew_members", ENTITY_FIELDS | {"job": str}, *select_exprs
    )
    return crew.filter(f"job IN ('{DIRECTOR}', '{PRODUCER}')")


def filter_by_job(crew: DataFrame, job: str) -> DataFrame:
    """Keep the crew mentions with the given job."""
    return crew.filter(F.col("job") == job)


def union_people(cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Union cast and crew mentions, with ``source_order`` ranking actors, then directors, then producers."""

    def with_role_priority(mentions: DataFrame, priority_expr: str) -> DataFrame:
        order_expr = (
            f"struct({priority_expr} AS role, {SOURCE_ORDER}.*) AS {SOURCE_ORDER}"
        )
        return mentions.selectExpr("person_id", "person_name", order_expr)

    return with_role_priority(cast, "0").union(
        with_role_priority(crew, f"if(job = '{DIRECTOR}', 1, 2)")
    )
