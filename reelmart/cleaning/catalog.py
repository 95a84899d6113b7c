"""Clean the streaming catalog and link its titles to movies.

The catalog has no movie ids, so titles are joined on a *match key*: the lowercased, trimmed
title and the release year, which defaults to 0 when unknown.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cleaning.nested import SOURCE_ORDER
from reelmart.functions.parsing import parse_score
from reelmart.functions.text import title_key
from reelmart.operators.keys import first_per_key, skew_safe_join


class Platform(NamedTuple):
    """A streaming platform, with the raw and cleaned column names of its availability flag."""

    id: int
    name: str
    raw_flag: str
    flag: str


# The streaming platforms that the catalog covers.
PLATFORMS = (
    Platform(1, "Netflix", "netflix", "on_netflix"),
    Platform(2, "Hulu", "hulu", "on_hulu"),
    Platform(3, "Prime Video", "prime_video", "on_prime"),
    Platform(4, "Disney+", "disney_plus", "on_disney"),
)
# Maps raw age labels to standardized ratings. Any other label becomes null.
AGE_RATINGS = {"all": "All", "7+": "7+", "13+": "13+", "16+": "16+", "18+": "18+"}
MATCH_KEY = ("title_key", "match_year")


def dim_platforms(spark: SparkSession) -> DataFrame:
    """Build the platform dimension table."""
    values = ", ".join(f"({platform.id}Y, '{platform.name}')" for platform in PLATFORMS)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS platforms (platform_id, platform_name)"
    )


def with_match_key(rows: DataFrame) -> DataFrame:
    """Add the match key columns, derived from ``title`` and ``release_year``."""
    return rows.withColumns(
        {
            "title_key": title_key("title"),
            "match_year": F.expr("coalesce(release_year, 0)"),
        }
    )


def standardize_age_rating(rows: DataFrame) -> DataFrame:
    """Add ``age_rating``, the standardized form of the raw ``age`` label."""
    when_clauses = " ".join(
        f"WHEN '{raw}' THEN '{standard}'" for raw, standard in AGE_RATINGS.items()
    )
    return rows.selectExpr("*", f"CASE age {when_clauses} END AS age_rating")


def clean_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Rename raw columns and add the score, age rating, match key and ``platform_count`` (null if any flag is null)."""
    renames = {"id": "streaming_id"} | {
        platform.raw_flag: platform.flag for platform in PLATFORMS
    }
    derived_cols = {
        "rt_score": parse_score("rotten_tomatoes"),
        "platform_count": F.expr(
            f"try_cast({' + '.join(f'bigint({platform.flag})' for platform in PLATFORMS)} AS INT)"
        ),
    }
    return with_match_key(
        standardize_age_rating(
            raw_catalog.withColumnsRenamed(renames).withColumns(derived_cols)
        )
    )


def get_match_candidates(movies: DataFrame) -> DataFrame:
    """Return the match key, id and ``movie_order`` of each movie with a non-empty title. Expects one row per movie."""
    keyed_movies = with_match_key(movies).filter("title_key != ''")
    return keyed_movies.selectExpr(
        *MATCH_KEY, "movie_id", f"{SOURCE_ORDER} AS movie_order"
    )


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the first movie per match key, in source file order."""
    return first_per_key(candidates, MATCH_KEY, "movie_order").drop("movie_order")


def unmatched_rows(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the catalog rows that match no movie."""
    return skew_safe_join(
        catalog, candidates.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
    )


def link_catalog(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join the catalog to movies: one row per match, or one with a null ``movie_id`` if there is none.

    Implemented as an inner join plus an anti join, because a common title can be a hot key on either
    side and Spark splits skewed partitions on both sides only for inner joins.
    """
    matched = skew_safe_join(catalog, candidates, MATCH_KEY)
    linked = matched.unionByName(
        unmatched_rows(catalog, candidates), allowMissingColumns=True
    )
    return linked.selectExpr("*", f"struct(row_no, movie_order) AS {SOURCE_ORDER}")


def unpivot_platforms(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the platform flags into one row of ``id_cols``, ``platform_id`` and ``platform_name`` per flag of 1."""
    stack_args = ", ".join(
        f"{platform.id}Y, '{platform.name}', {platform.flag}" for platform in PLATFORMS
    )
    stacked = rows.selectExpr(
        *id_cols,
        f"stack({len(PLATFORMS)}, {stack_args}) AS (platform_id, platform_name, _flag)",
    )
    return stacked.filter("_flag = 1").drop("_flag")
