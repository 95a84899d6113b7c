"""Query entry points that run the models on a raw input directory and log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import acquisition, break_even, labels, returns, segments
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.derived import DerivedWarehouse

log = logging.getLogger(__name__)


def approx_roi_quantiles(spark: SparkSession, raw_location: str) -> DataFrame:
    """Estimate the median and 95th percentile of ROI, overall and per genre."""
    return returns.approx_roi_quantiles(DerivedWarehouse.at(spark, raw_location))


def revenue_driver_regression(spark: SparkSession, raw_location: str) -> DataFrame:
    """Regress log revenue on log budget, rating, runtime, year and franchise membership."""
    return returns.revenue_driver_regression(DerivedWarehouse.at(spark, raw_location))


def break_even_classifier(spark: SparkSession, raw_location: str) -> DataFrame:
    """Predict the break-even probability of movies from 2015 onwards, using a model trained on earlier years."""
    predictions = checkpoint(
        break_even.break_even_classifier(DerivedWarehouse.at(spark, raw_location))
    )
    log.info(
        "Break-even model: area under the ROC curve %s on later years",
        break_even.area_under_roc(predictions),
    )
    return predictions


def impute_age_rating(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return a predicted age rating for every matched title, alongside its actual rating where known."""
    predictions = checkpoint(
        labels.predict_age_ratings(DerivedWarehouse.at(spark, raw_location))
    )
    log.info(
        "Age rating model: accuracy %s on %d rated titles",
        *labels.compute_accuracy(predictions)
    )
    return predictions.selectExpr(
        "streaming_id",
        "movie_id",
        "get(labels, 0) AS age_rating",
        "predicted AS predicted_age_rating",
    )


def infer_genre_from_overview(spark: SparkSession, raw_location: str) -> DataFrame:
    """Predict a genre from the plot overview of every movie that has one."""
    predictions = checkpoint(
        labels.predict_genres(DerivedWarehouse.at(spark, raw_location))
    )
    log.info(
        "Genre model: hit rate %s on %d tagged movies",
        *labels.compute_accuracy(predictions)
    )
    return predictions.selectExpr(
        "movie_id", "size(labels) > 0 AS is_tagged", "predicted AS predicted_genre"
    )


def movie_segments(spark: SparkSession, raw_location: str) -> DataFrame:
    """Cluster movies into five commercial segments."""
    return segments.movie_segments(DerivedWarehouse.at(spark, raw_location))


def platform_acquisition_suggestions(
    spark: SparkSession, raw_location: str
) -> DataFrame:
    """For each platform, recommend the 25 best-fitting movies that it does not offer."""
    return acquisition.platform_acquisition_suggestions(
        DerivedWarehouse.at(spark, raw_location)
    )
