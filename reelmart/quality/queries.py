"""Data quality reports exposed as queries over a directory of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning.clean_data import CleanData
from reelmart.cleaning.extracts import EXTRACTS
from reelmart.cleaning.movies import clean_ids
from reelmart.operators.keys import first_per_key
from reelmart.quality import cells, linking, people
from reelmart.sources.raw import CATALOG, CREDITS, MOVIES, RawData
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import DIM_PEOPLE


def table_shapes(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return row and column counts for each raw input and after each step that drops or adds rows."""
    clean = CleanData.at(spark, raw_location)
    movies = clean_ids(clean.raw.movies)
    stages = {
        "movies_read": clean.raw.movies,
        "movies_with_id": movies,
        "movies_distinct": first_per_key(movies, ["movie_id"], "row_no"),
        "credits_read": clean.raw.credits,
        "credits_with_id": clean.credit_rows,
        "catalog_read": clean.raw.catalog,
    }
    # Use the summary to count matches without materializing them.
    linked_shape = linking.validation_summary(
        clean.catalog_rows, clean.candidates
    ).selectExpr(
        "'catalog_linked'",
        "total_rows",
        str(len(EXTRACTS["fact_streaming_movies"].columns)),
    )
    inputs = {"movies_read": MOVIES, "credits_read": CREDITS, "catalog_read": CATALOG}
    column_counts = {
        name: clean.raw.column_count(source) for name, source in inputs.items()
    }
    return cells.table_shapes(
        {name: df.drop("row_no") for name, df in stages.items()}, column_counts
    ).union(linked_shape)


def conflicting_movie_records(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return duplicate movie ids whose later rows conflict with the first row, which the warehouse keeps.

    All source columns used by the warehouse are compared: numbers and dates by value, the rest as text.
    """
    compared_columns = [
        column for column in MOVIES.columns if column not in ("row_no", "id")
    ]
    return cells.find_conflicting_records(
        CleanData.at(spark, raw_location).movie_rows, "movie_id", compared_columns
    )


def raw_cell_quality(spark: SparkSession, raw_location: str) -> DataFrame:
    """Count the missing, valid and malformed values in each raw column parsed during cleaning."""
    return cells.raw_cell_quality(RawData(spark, raw_location))


def catalog_validation_summary(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the catalog's match rate, completeness and title count per platform."""
    clean = CleanData.at(spark, raw_location)
    return linking.validation_summary(clean.catalog_rows, clean.candidates)


def unmatched_sample(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the first ten catalog rows that match no movie."""
    clean = CleanData.at(spark, raw_location)
    return linking.unmatched_sample(clean.catalog_rows, clean.candidates)


def ambiguous_match_keys(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the title and year keys shared by several movies, which cause the catalog join to fan out."""
    clean = CleanData.at(spark, raw_location)
    return linking.ambiguous_match_keys(clean.catalog_rows, clean.candidates)


def fuzzy_link_unmatched(spark: SparkSession, raw_location: str) -> DataFrame:
    """Suggest fuzzy movie matches for catalog titles that have no exact match."""
    return linking.fuzzy_link_unmatched(DerivedWarehouse.at(spark, raw_location))


def orphan_credits(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return unknown and denylisted movies that have credits, with their dropped link counts."""
    warehouse = DerivedWarehouse.at(spark, raw_location)
    return people.orphan_credits(warehouse.clean.credit_rows, warehouse.movies)


def name_variant_groups(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return distinct people who have the same normalized name."""
    return people.name_variant_groups(
        DerivedWarehouse.at(spark, raw_location).table(DIM_PEOPLE)
    )
