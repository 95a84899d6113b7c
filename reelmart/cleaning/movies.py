"""Cast the raw movie columns to their types and derive financial metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.parsing import parse_date, parse_integer, parse_number
from reelmart.operators.quantiles import exact_percentile
from reelmart.sources.scratch import stage

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = (
    "budget",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
    "popularity",
)
# An ROI above this multiple is treated as a data error, such as a budget entered in thousands.
MAX_PLAUSIBLE_ROI = 100
ROI_CAP_PERCENTILE = 0.95


def clean_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Replace the raw id column with ``movie_id``, dropping rows with a non-numeric id."""
    return (
        df.withColumn("movie_id", parse_integer(id_col))
        .filter("movie_id IS NOT NULL")
        .drop(id_col)
    )


def report_id_cleaning(input_name: str, raw_df: DataFrame) -> dict[str, int]:
    """Log and return an input's row counts before and after dropping rows without a numeric id."""
    total, valid = raw_df.agg(F.count("*"), F.count(parse_integer("id"))).first()
    log.info(
        "%s: %d rows read, %d with a numeric id, %d dropped",
        input_name,
        total,
        valid,
        total - valid,
    )
    return {"read": total, "kept": valid}


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast string columns to double. Invalid values become null, since zeros would distort averages."""
    return df.withColumns({column: parse_number(column) for column in columns})


def parse_release_date(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse ``release_date`` as a date and add ``release_year``."""
    parsed_df = df.withColumn("release_date", parse_date("release_date", date_format))
    return parsed_df.selectExpr("*", "year(release_date) AS release_year")


def clean_movies(raw_movies: DataFrame) -> DataFrame:
    """Keep rows with a numeric id and parse their numbers and dates. Duplicate ids are retained."""
    return parse_release_date(coerce_numeric(clean_ids(raw_movies)))


def with_metrics(movies: DataFrame, roi_limit: float = MAX_PLAUSIBLE_ROI) -> DataFrame:
    """Add the row-level financial metrics.

    ``roi`` is a gross multiple, so break-even is 1, and ``roi_clean`` is null above ``roi_limit``.
    A budget of 0 means unknown: the ratios are null and ``profit`` equals the revenue.
    """
    return movies.selectExpr(
        "*",
        "revenue - budget AS profit",
        "CASE WHEN budget > 0 THEN try_divide(revenue, budget) END AS roi",
        f"CASE WHEN roi <= {roi_limit} THEN roi END AS roi_clean",
        "CASE WHEN budget > 0 THEN try_divide(vote_average, budget / 1e6) END AS rating_per_million_budget",
    )


def roi_cap(movies: DataFrame, percentile: float = ROI_CAP_PERCENTILE) -> float | None:
    """Return the exact percentile of ``roi`` over all rows, or None if there are no non-null values."""
    roi_df, _ = stage(movies.select("roi"))
    return roi_df.agg(exact_percentile(roi_df, "roi", percentile)).first()[0]


def with_roi_cap(movies: DataFrame, cap: float | None) -> DataFrame:
    """Add ``roi_capped``, which keeps charts readable, and ``roi_outlier_flag`` for rows above the cap."""
    outlier = F.col("roi") > F.lit(cap)
    return movies.withColumns(
        {
            "roi_capped": F.when(outlier, cap).otherwise(F.col("roi")),
            "roi_outlier_flag": F.when(outlier, 1).otherwise(0),
        }
    )
