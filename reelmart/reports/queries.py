"""Entry points that run individual reports directly on a folder of raw inputs.

Each query derives only the warehouse tables it needs. To run many reports, load the
warehouse once and use ``reelmart.plans.reporting`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import (
    dashboard,
    franchises,
    genres,
    people,
    platforms,
    profitability,
)
from reelmart.sources.scratch import new_scratch_folder
from reelmart.sources.tables import store
from reelmart.warehouse.derived import DerivedWarehouse


def top_profit_movies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 20 movies by profit."""
    return profitability.top_profit_movies(DerivedWarehouse.at(spark, raw_location))


def top_roi_movies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 20 movies by ROI with a budget of at least 100,000."""
    return profitability.top_roi_movies(DerivedWarehouse.at(spark, raw_location))


def roi_percentile(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 30 movies by ROI with a budget of at least 1,000,000, and their percentile ranks."""
    return profitability.roi_percentile(DerivedWarehouse.at(spark, raw_location))


def yearly_profit_trend(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return release count, profit, ROI and rating per year since 1980."""
    return profitability.yearly_profit_trend(DerivedWarehouse.at(spark, raw_location))


def yoy_profit_growth(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return year-over-year profit growth since 1980."""
    return profitability.yoy_profit_growth(DerivedWarehouse.at(spark, raw_location))


def top_movies_by_decade(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 5 movies by profit per decade."""
    return profitability.top_movies_by_decade(DerivedWarehouse.at(spark, raw_location))


def studio_profit_share(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the studios with more than 1% of annual profit for each year since 1980."""
    return profitability.studio_profit_share(DerivedWarehouse.at(spark, raw_location))


def budget_band_returns(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return profit and ROI by budget band, separately for franchise and standalone movies."""
    return profitability.budget_band_returns(DerivedWarehouse.at(spark, raw_location))


def genre_performance(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return movie count, rating, ROI and profit per genre."""
    return genres.genre_performance(DerivedWarehouse.at(spark, raw_location))


def genre_rank_and_share(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each genre's ROI rank, profit rank and profit share."""
    return genres.genre_rank_and_share(DerivedWarehouse.at(spark, raw_location))


def top_movies_by_genre(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 5 movies by profit per genre."""
    return genres.top_movies_by_genre(DerivedWarehouse.at(spark, raw_location))


def top_franchises(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 20 franchises by profit, among those with at least 2 movies."""
    return franchises.top_franchises(DerivedWarehouse.at(spark, raw_location))


def franchise_running_profit(
    spark: SparkSession, raw_location: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the running total of profit per franchise, optionally filtered to ``names``."""
    return franchises.franchise_running_profit(
        DerivedWarehouse.at(spark, raw_location), names
    )


def sequel_rating_change(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the rating change between consecutive movies in each franchise."""
    return franchises.sequel_rating_change(DerivedWarehouse.at(spark, raw_location))


def franchise_staying_power(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return rating and profit trends for franchises with at least 3 movies."""
    return franchises.franchise_staying_power(DerivedWarehouse.at(spark, raw_location))


def top_directors(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 20 directors by rating, among those with at least 5 movies."""
    return people.top_directors(DerivedWarehouse.at(spark, raw_location))


def top_directors_by_genre(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 3 directors by rating per genre."""
    return people.top_directors_by_genre(DerivedWarehouse.at(spark, raw_location))


def top_producers(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the 20 highest-earning producers, among those with at least 5 movies."""
    return people.top_producers(DerivedWarehouse.at(spark, raw_location))


def top_lead_actors(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 20 lead actors by rating, among those with at least 5 movies."""
    return people.top_lead_actors(DerivedWarehouse.at(spark, raw_location))


def actor_rolling_rating(
    spark: SparkSession, raw_location: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the 3-movie rolling average rating per lead actor, optionally filtered to ``names``."""
    return people.actor_rolling_rating(DerivedWarehouse.at(spark, raw_location), names)


def director_actor_partnerships(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return performance metrics for director and lead actor pairs with at least 3 movies together."""
    return people.director_actor_partnerships(DerivedWarehouse.at(spark, raw_location))


def platform_catalog_size(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the title count per platform."""
    return platforms.platform_catalog_size(DerivedWarehouse.at(spark, raw_location))


def exclusive_vs_multi(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the catalog breakdown into exclusive and non-exclusive titles."""
    return platforms.exclusive_vs_multi(DerivedWarehouse.at(spark, raw_location))


def platform_overlap(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distribution of titles by the number of platforms they are available on."""
    return platforms.platform_overlap(DerivedWarehouse.at(spark, raw_location))


def platform_avg_score(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the average critic score per platform."""
    return platforms.platform_avg_score(DerivedWarehouse.at(spark, raw_location))


def platform_age_mix(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distribution of age ratings per platform."""
    return platforms.platform_age_mix(DerivedWarehouse.at(spark, raw_location))


def platform_top_scored(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 10 titles by score per platform."""
    return platforms.platform_top_scored(DerivedWarehouse.at(spark, raw_location))


def platform_performance(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return rating, ROI and profit of matched titles per platform."""
    return platforms.platform_performance(DerivedWarehouse.at(spark, raw_location))


def platform_year_trend(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return matched movies aggregated by platform and release year since 1980."""
    return platforms.platform_year_trend(DerivedWarehouse.at(spark, raw_location))


def platform_profit_share(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each platform's share of the profit from matched titles."""
    return platforms.platform_profit_share(DerivedWarehouse.at(spark, raw_location))


def platform_top_profit(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 5 matched titles by profit per platform."""
    return platforms.platform_top_profit(DerivedWarehouse.at(spark, raw_location))


def platform_genre_mix(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the genre distribution of matched movies per platform."""
    return platforms.platform_genre_mix(DerivedWarehouse.at(spark, raw_location))


def platform_top_genres(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the top 3 genres per platform."""
    return platforms.platform_top_genres(DerivedWarehouse.at(spark, raw_location))


def platform_pair_overlap(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the catalog overlap for each pair of platforms."""
    return platforms.platform_pair_overlap(DerivedWarehouse.at(spark, raw_location))


def platform_scorecard(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return quality, catalog size and exclusivity metrics per platform."""
    return platforms.platform_scorecard(DerivedWarehouse.at(spark, raw_location))


def dashboard_cube(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write and return the cube of key metrics by decade, genre and platform."""
    cube_df = dashboard.dashboard_cube(DerivedWarehouse.at(spark, raw_location))
    return store(
        cube_df, location or new_scratch_folder(spark, "dashboard"), "dashboard_cube"
    )


def movie_profile_table(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write and return a denormalized table with one row per movie."""
    profiles_df = dashboard.movie_profile_table(
        DerivedWarehouse.at(spark, raw_location)
    )
    return store(
        profiles_df,
        location or new_scratch_folder(spark, "dashboard"),
        "movie_profile_table",
    )
