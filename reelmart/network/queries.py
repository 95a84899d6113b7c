"""Query entry points that run the network analyses on a raw input directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.network import collaboration
from reelmart.warehouse.derived import DerivedWarehouse


def collaboration_components(spark: SparkSession, raw_location: str) -> DataFrame:
    """Group actors, directors and producers into connected components linked by shared movies."""
    return collaboration.collaboration_components(
        DerivedWarehouse.at(spark, raw_location)
    )


def people_influence_rank(spark: SparkSession, raw_location: str) -> DataFrame:
    """Compute the PageRank centrality of each actor, director and producer in the credits graph."""
    return collaboration.people_influence_rank(DerivedWarehouse.at(spark, raw_location))


def degrees_of_separation(spark: SparkSession, raw_location: str) -> DataFrame:
    """Compute each actor's shortest-path distance from the most-credited actor."""
    return collaboration.degrees_of_separation(DerivedWarehouse.at(spark, raw_location))


def similar_cast_movies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Find the movie pairs whose casts have a Jaccard similarity of at least 0.5."""
    return collaboration.similar_cast_movies(DerivedWarehouse.at(spark, raw_location))


def approx_studio_talent_reach(spark: SparkSession, raw_location: str) -> DataFrame:
    """Estimate the number of distinct people each studio has worked with."""
    return collaboration.approx_studio_talent_reach(
        DerivedWarehouse.at(spark, raw_location)
    )
