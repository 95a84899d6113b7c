"""Recommend movies that a platform does not offer and that fit its existing catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import PLATFORMS
from reelmart.models.traits import union_traits
from reelmart.operators.keys import skew_safe_join
from reelmart.operators.ranking import top_per_group
from reelmart.reports.measures import MAX_LEAD_CAST_ORDER, YEAR
from reelmart.sources.scratch import checkpoint, stage
from reelmart.warehouse.schema import (
    CAST,
    DIRECTORS,
    FACT_STREAMING,
    GENRES,
    MOVIE_PLATFORMS,
)
from reelmart.warehouse.star import Warehouse

SCORE_WEIGHTS = {
    "genre_fit": 0.3,
    "people_fit": 0.25,
    "audience_fit": 0.15,
    "quality_fit": 0.3,
}
# Bayesian smoothing: pseudo-counts of average movies and votes that shrink estimates toward a neutral prior.
_PRIOR_MOVIES = 5
_PRIOR_VOTES = 50
_TRAIT_KINDS = ("genre", "people", "audience")


def platform_acquisition_suggestions(warehouse: Warehouse, k: int = 25) -> DataFrame:
    """For each platform with matched titles, return the top ``k`` movies by fit that it does not offer.

    ``score`` is a weighted mean of four fit scores, each between 0 and 1 with 0.5 as neutral. Three
    measure how over-represented the movie's *traits* are on the platform: its genres, its directors
    and lead actors, and its age rating and language. The fourth compares its rating, smoothed by
    vote count, with the platform's mean. Movies are scored from per-trait aggregates, so no
    pairwise movie comparison is needed.
    """
    warehouse.prepare(GENRES, CAST, DIRECTORS)
    movies, stats = stage(
        _movies_with_platforms(warehouse),
        mean_rating="avg(rating)",
        **{
            f"size_{platform.id}": f"count_if({platform.flag})"
            for platform in PLATFORMS
        },
        **{
            f"rating_{platform.id}": f"avg(if({platform.flag}, rating, NULL))"
            for platform in PLATFORMS
        },
    )
    traits = checkpoint(_build_movie_traits(warehouse, movies))
    affinity_exprs, candidate_structs = [], []
    mean_rating = stats["mean_rating"] or 0
    smoothed_rating = f"(coalesce(rating * votes, 0) + {_PRIOR_VOTES * mean_rating}D) / (votes + {_PRIOR_VOTES})"
    for platform in PLATFORMS:
        coverage = stats[f"size_{platform.id}"] / max(stats["rows"], 1)
        rate = f"(count_if({platform.flag}) + {_PRIOR_MOVIES * coverage}D) / (count(*) + {_PRIOR_MOVIES})"
        affinity_exprs.append(
            F.expr(
                f"try_divide({rate}, {rate} + {coverage}D) AS affinity_{platform.id}"
            )
        )
        trait_fits = ", ".join(
            f"coalesce({kind}_{platform.id}, 0.5D) AS {kind}_fit"
            for kind in _TRAIT_KINDS
        )
        quality_fit = f"1 / (1 + exp({stats[f'rating_{platform.id}'] or mean_rating}D - {smoothed_rating})) AS quality_fit"
        is_candidate = f"{coverage > 0} AND NOT {platform.flag} AS is_wanted"
        candidate_structs.append(
            f"struct('{platform.name}' AS platform_name, {is_candidate}, {trait_fits}, {quality_fit})"
        )

    mean_affinity_exprs = (
        F.expr(
            f"avg(affinity_{platform.id}) FILTER (WHERE kind = '{kind}') AS {kind}_{platform.id}"
        )
        for platform in PLATFORMS
        for kind in _TRAIT_KINDS
    )
    trait_affinities = traits.groupBy("kind", "trait").agg(*affinity_exprs)
    movie_affinities = (
        skew_safe_join(traits, trait_affinities, ["kind", "trait"])
        .groupBy("movie_id")
        .agg(*mean_affinity_exprs)
    )
    score = " + ".join(f"{weight}D * {fit}" for fit, weight in SCORE_WEIGHTS.items())
    scored = (
        movies.join(movie_affinities, "movie_id", "left")
        .selectExpr(
            "movie_id", "title", YEAR, f"inline(array({', '.join(candidate_structs)}))"
        )
        .filter("is_wanted")
        .selectExpr("*", f"round({score}, 6) AS score")
    )
    output_columns = (
        "platform_name",
        "suggestion_rank",
        "movie_id",
        "title",
        "release_year",
        "score",
    )
    return (
        top_per_group(
            scored, ["platform_name"], "score DESC, movie_id", k, "suggestion_rank"
        )
        .selectExpr(
            *output_columns, *(f"round({fit}, 6) AS {fit}" for fit in SCORE_WEIGHTS)
        )
        .orderBy("platform_name", "suggestion_rank")
    )


def _movies_with_platforms(warehouse: Warehouse) -> DataFrame:
    """Return each movie with one availability flag per platform and its catalog age rating, if any."""
    titles = warehouse.table(FACT_STREAMING).filter("movie_id IS NOT NULL")
    listings = (
        titles.join(warehouse.links(MOVIE_PLATFORMS), "streaming_id", "left")
        .groupBy("movie_id")
        .agg(
            F.expr("mode(age_rating, true) AS age_rating"),
            F.expr("collect_set(platform_id) AS platform_ids"),
        )
    )
    return warehouse.movies.join(listings, "movie_id", "left").selectExpr(
        "movie_id",
        "title",
        "release_year",
        "age_rating",
        "original_language",
        "CASE WHEN vote_count > 0 THEN double(vote_average) END AS rating",
        "if(rating IS NULL, 0D, vote_count) AS votes",
        *(
            f"array_contains(platform_ids, {platform.id}Y) IS TRUE AS {platform.flag}"
            for platform in PLATFORMS
        ),
    )


def _build_movie_traits(warehouse: Warehouse, movies: DataFrame) -> DataFrame:
    """Return (movie_id, kind, trait) rows joined with the movie's platform flags."""
    lead_actors = (
        warehouse.links(CAST)
        .filter(f"cast_order <= {MAX_LEAD_CAST_ORDER}")
        .select(*CAST.key)
    )
    sources = (
        ("genre", warehouse.links(GENRES), "genre_id"),
        (
            "people",
            lead_actors.union(warehouse.links(DIRECTORS)).distinct(),
            "person_id",
        ),
        (
            "audience",
            movies.filter("age_rating IS NOT NULL"),
            "xxhash64('age', age_rating)",
        ),
        (
            "audience",
            movies.filter("original_language IS NOT NULL"),
            "xxhash64('language', original_language)",
        ),
    )
    traits = union_traits(sources)
    return skew_safe_join(
        traits,
        movies.select("movie_id", *(platform.flag for platform in PLATFORMS)),
        ["movie_id"],
    )
