"""Preprocess the raw inputs into clean CSV extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning.catalog import (
    MATCH_KEY,
    clean_catalog,
    link_catalog,
    get_match_candidates,
)
from reelmart.cleaning.clean_data import CleanData
from reelmart.cleaning.extracts import (
    CATALOG_STAGE,
    EXTRACTS,
    MOVIE_STAGE,
    build_catalog_extracts,
    build_movie_extracts,
    read_extract,
    write_extracts,
)
from reelmart.cleaning.movies import report_id_cleaning
from reelmart.cleaning.nested import SOURCE_ORDER
from reelmart.operators.keys import filter_to_batch_keys
from reelmart.quality.linking import unmatched_sample, validation_summary
from reelmart.session import run_concurrently
from reelmart.sources.manifest import Manifest
from reelmart.sources.raw import CATALOG, CREDITS, MOVIES, RawData
from reelmart.sources.scratch import checkpoint
from reelmart.sources.tables import literal_table

log = logging.getLogger(__name__)


def movie_inputs(raw: RawData) -> list[str]:
    """Return the movie extracts' dependencies: the fingerprint of the raw movie and credit files."""
    return [raw.fingerprint(MOVIES, CREDITS)]


def catalog_inputs(raw: RawData, clean_location: str) -> list[str]:
    """Return the catalog extracts' dependencies: the raw catalog fingerprint and the movie stage's run ID."""
    return [
        raw.fingerprint(CATALOG),
        Manifest(raw.spark, clean_location, MOVIE_STAGE).run_id(),
    ]


def preprocess_movies(
    spark: SparkSession, raw_location: str, clean_location: str
) -> DataFrame:
    """Write 20 extracts from the movie and credit files and return their row and column counts."""
    clean_data = CleanData.at(spark, raw_location)
    movies_df = clean_data.raw.movies
    credits_df = clean_data.raw.credits
    with Manifest(spark, clean_location, MOVIE_STAGE).writing(
        movie_inputs(clean_data.raw)
    ) as record:
        extracts, record["movie_rows"], record["credit_rows"] = run_concurrently(
            spark,
            lambda: build_movie_extracts(clean_data),
            lambda: report_id_cleaning(MOVIES.name, movies_df),
            lambda: report_id_cleaning(CREDITS.name, credits_df),
        )
        row_counts = write_extracts(spark, extracts, clean_location)
        record.update(
            outputs=[f"{name}.csv" for name in row_counts],
            row_counts=row_counts,
            roi_cap=clean_data.roi_cap,
        )
    shapes = [
        (name, row_counts[name], len(extract.columns))
        for name, extract in EXTRACTS.items()
        if name in row_counts
    ]
    return literal_table(
        spark, shapes, "extract_name string, row_count bigint, column_count int"
    )


def preprocess_catalog(
    spark: SparkSession, raw_location: str, clean_location: str
) -> DataFrame:
    """Link the catalog to the completed movie extract, write the three catalog extracts and return the linked rows."""
    raw = RawData(spark, raw_location)
    catalog_df = raw.catalog
    with Manifest(spark, clean_location, CATALOG_STAGE).writing(
        catalog_inputs(raw, clean_location)
    ) as record:
        linked_df, report = _export_catalog(catalog_df, clean_location)
        record.update(report, outputs=[f"{name}.csv" for name in report["row_counts"]])
    return linked_df


def _export_catalog(
    raw_catalog_df: DataFrame, clean_location: str
) -> tuple[DataFrame, dict]:
    """Clean, link, validate and export the catalog; return the linked rows and a row count and validation report."""
    spark = raw_catalog_df.sparkSession
    catalog_df = clean_catalog(raw_catalog_df)
    candidates_df = get_match_candidates(
        read_extract(spark, clean_location, "movies_clean")
    )
    # Filter out movies that match no catalog title up front; none of the downstream joins need them.
    candidates_df = checkpoint(
        filter_to_batch_keys(candidates_df, catalog_df, MATCH_KEY)
    )
    columns = ["row_no", *EXTRACTS["fact_streaming_movies"].columns]
    linked_df = checkpoint(
        link_catalog(catalog_df, candidates_df).selectExpr(*columns, SOURCE_ORDER)
    )
    row_counts, summary, unmatched_titles = run_concurrently(
        spark,
        lambda: write_extracts(
            spark, build_catalog_extracts(linked_df), clean_location
        ),
        lambda: validation_summary(catalog_df, candidates_df).first().asDict(),
        lambda: [
            (row.title, row.release_year)
            for row in unmatched_sample(catalog_df, candidates_df).collect()
        ],
    )
    log.info("Catalog validation: %s", summary)
    log.info("First unmatched titles: %s", unmatched_titles)
    return linked_df.drop(SOURCE_ORDER), {
        "row_counts": row_counts,
        "validation": summary,
    }
