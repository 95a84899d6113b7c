"""Cluster movies into commercial segments by budget, ROI, rating and audience size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import map_concurrently
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.schema import FACT_MOVIES
from reelmart.warehouse.star import Warehouse

FEATURES = {
    "returns": "double(roi_capped)",
    "rating": "double(vote_average)",
    "scale": "ln(budget)",
    "audience": "log1p(vote_count)",
}
_HAS_ALL_FEATURES = "budget > 0 AND roi_capped IS NOT NULL AND vote_average IS NOT NULL AND vote_count >= 0"


def movie_segments(warehouse: Warehouse, k: int = 5, n_init: int = 3) -> DataFrame:
    """Return the ``segment`` and ``distance`` to its centroid for each movie that has all features.

    Features are standardized and the best of ``n_init`` k-means runs is kept. Segments are numbered largest first.
    """
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    movies = (
        warehouse.table(FACT_MOVIES)
        .filter(_HAS_ALL_FEATURES)
        .selectExpr("movie_id", *feature_exprs)
    )
    # K-means initialization depends on row order, so sort to make runs reproducible.
    movies = checkpoint(movies.sortWithinPartitions("movie_id"))
    feature_stats = movies.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}) AS varies)"
            for name in FEATURES
        )
    ).first()
    if not any(feature.varies for feature in feature_stats):
        return movies.selectExpr("movie_id", "1 AS segment", "0D AS distance")

    scaled_exprs = (
        f"({name} - {mean}D) / {std_dev}D AS {name}" if varies else f"0D AS {name}"
        for name, (mean, std_dev, varies) in zip(FEATURES, feature_stats, strict=True)
    )
    points = movies.selectExpr("movie_id", *scaled_exprs).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    models = map_concurrently(
        warehouse.spark, lambda seed: _fit(points, k, seed), range(n_init)
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)

    assignments = best_model.transform(points)
    centroid_exprs = (F.expr(f"avg({name}) AS mean_{name}") for name in FEATURES)
    segments = (
        assignments.groupBy("prediction")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(movie_id) AS first_id"),
            *centroid_exprs,
        )
        .selectExpr("*", "row_number() OVER (ORDER BY size DESC, first_id) AS segment")
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES)
    # Safe to broadcast: there are at most k segments.
    return assignments.join(F.broadcast(segments), "prediction").selectExpr(
        "movie_id", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _fit(points: DataFrame, k: int, seed: int) -> KMeansModel:
    return KMeans(k=k, seed=seed, initSteps=k - 1, maxIter=50, tol=0.01).fit(points)
