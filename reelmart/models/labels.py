"""Impute missing labels: age ratings for catalog titles, and genres for movies.

Labelled rows also get a leave-one-out prediction, which is used to estimate imputation accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import PLATFORMS
from reelmart.operators.keys import skew_safe_join
from reelmart.operators.naive_bayes import leave_one_out_predictions
from reelmart.warehouse.schema import FACT_STREAMING, GENRES
from reelmart.warehouse.star import Warehouse

# The midpoint of the rating scale, used when there are no other rated titles to train on.
FALLBACK_AGE_RATING = "13+"


def predict_age_ratings(warehouse: Warehouse) -> DataFrame:
    """Predict each matched title's age rating from genres and platforms; ``labels`` holds its known rating, if any."""
    genres = (
        warehouse.links(GENRES)
        .groupBy("movie_id")
        .agg(F.expr("collect_list(string(genre_id)) AS genres"))
    )
    platform_tokens = ", ".join(
        f"if({platform.flag} = 1, '{platform.name}', NULL)" for platform in PLATFORMS
    )
    titles = skew_safe_join(
        warehouse.table(FACT_STREAMING).filter("movie_id IS NOT NULL"),
        genres,
        ["movie_id"],
        "left",
    )
    examples = titles.selectExpr(
        "streaming_id",
        "movie_id",
        "array_compact(array(age_rating)) AS labels",
        f"concat(coalesce(genres, array()), array_compact(array({platform_tokens}))) AS tokens",
    )
    return (
        leave_one_out_predictions(examples, "streaming_id")
        .drop("tokens")
        .fillna(FALLBACK_AGE_RATING, "predicted")
    )


def predict_genres(warehouse: Warehouse) -> DataFrame:
    """Predict one genre per movie with an overview, using all its words; ``labels`` holds the known genres."""
    genres = (
        warehouse.named_links(GENRES)
        .groupBy("movie_id")
        .agg(F.expr("collect_set(genre_name) AS genres"))
    )
    # Case-fold with both lower() and upper(), since some letters have two forms in the same case.
    # The trim() between them stops Spark from optimizing away the inner conversion.
    words = r"array_distinct(regexp_extract_all(upper(trim(lower(overview))), r'[\p{L}\p{M}\p{N}]+', 0))"
    movies = warehouse.movies.filter("overview IS NOT NULL").join(
        genres, "movie_id", "left"
    )
    examples = movies.selectExpr(
        "movie_id", "coalesce(genres, array()) AS labels", f"{words} AS tokens"
    )
    return leave_one_out_predictions(examples, "movie_id").drop("tokens")


def compute_accuracy(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the fraction of labelled rows whose prediction matches one of their labels, and the labelled row count."""
    labelled = predictions.filter("size(labels) > 0")
    return tuple(
        labelled.selectExpr(
            "avg(if(array_contains(labels, predicted), 1, 0))", "count(*)"
        ).first()
    )
