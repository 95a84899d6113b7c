"""The cleaning steps, exposed as queries over a folder of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning import nested
from reelmart.cleaning.catalog import MATCH_KEY, PLATFORMS
from reelmart.cleaning.clean_data import CleanData
from reelmart.cleaning.extracts import EXTRACTS, write_movie_extract
from reelmart.cleaning.movies import (
    NUMERIC_COLUMNS,
    clean_ids,
    report_id_cleaning,
    with_roi_cap,
)
from reelmart.sources.delimited import load_typed_csv
from reelmart.sources.raw import MOVIES, RawData
from reelmart.sources.scratch import new_scratch_folder


def clean_movie_rows(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return movie rows with a numeric id; invalid numbers and dates become null, and duplicate ids are retained."""
    clean_data = CleanData.at(spark, raw_location)
    report_id_cleaning(MOVIES.name, clean_data.raw.movies)
    return clean_data.movie_rows.selectExpr(
        "row_no",
        "movie_id",
        "title",
        "release_date",
        "release_year",
        *NUMERIC_COLUMNS,
        "original_language",
    )


def derive_movie_metrics(spark: SparkSession, raw_location: str) -> DataFrame:
    """Compute profit, the three ROI variants, the outlier flag and rating per million of budget for each movie row."""
    clean_data = CleanData.at(spark, raw_location)
    metric_cols = (
        "profit",
        "roi",
        "roi_clean",
        "roi_capped",
        "roi_outlier_flag",
        "rating_per_million_budget",
    )
    return with_roi_cap(clean_data.movie_rows, clean_data.roi_cap).selectExpr(
        "row_no", "movie_id", *metric_cols
    )


def export_clean_movies(
    spark: SparkSession, raw_location: str, output_location: str | None = None
) -> DataFrame:
    """Write the clean movie extract as CSV and read it back as the next stage would."""
    output_location = output_location or new_scratch_folder(spark, "extracts")
    write_movie_extract(CleanData.at(spark, raw_location), output_location)
    return load_typed_csv(
        spark, output_location, "movies_clean", EXTRACTS["movies_clean"].schema
    )


def clean_catalog_rows(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each catalog row with its critic score, standardized age rating, match key and platform count."""
    availability_cols = [*(platform.flag for platform in PLATFORMS), "platform_count"]
    return CleanData.at(spark, raw_location).catalog_rows.selectExpr(
        "row_no",
        "streaming_id",
        "title",
        "release_year",
        *MATCH_KEY,
        "age_rating",
        "rt_score",
        *availability_cols,
    )


def _deduplicate_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.drop(nested.SOURCE_ORDER).distinct()


def normalize_genres(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distinct (movie_id, genre_id, genre_name) rows from the raw genre lists."""
    return _deduplicate_mentions(
        nested.genre_mentions(clean_ids(RawData(spark, raw_location).movies))
    )


def normalize_companies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distinct (movie_id, company_id, company_name) rows from the raw production company lists."""
    return _deduplicate_mentions(
        nested.company_mentions(clean_ids(RawData(spark, raw_location).movies))
    )


def normalize_collections(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the collection (franchise) of each movie row that has one."""
    mentions = nested.collection_mentions(
        clean_ids(RawData(spark, raw_location).movies)
    )
    return mentions.selectExpr(
        f"{nested.SOURCE_ORDER} AS row_no",
        "movie_id",
        "collection_id",
        "collection_name",
    )


def normalize_cast(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distinct roles from the raw cast lists; an actor with two roles has two rows."""
    return _deduplicate_mentions(
        nested.cast_mentions(clean_ids(RawData(spark, raw_location).credits))
    )


def normalize_crew(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the distinct director and producer credits from the raw crew lists."""
    return _deduplicate_mentions(
        nested.crew_mentions(clean_ids(RawData(spark, raw_location).credits))
    )
