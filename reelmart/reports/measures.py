"""Filters and metrics shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.arithmetic import rounded_mean

# A budget of 0 means unknown, so profit and ROI are only meaningful for budgeted movies.
HAS_BUDGET = "budget > 0"
HAS_BUDGET_AND_PROFIT = "budget > 0 AND profit IS NOT NULL"
# Cast order is zero-based; the first three actors are the leads.
MAX_LEAD_CAST_ORDER = 2
FIRST_TREND_YEAR = 1980
# Movie columns used by the franchise, people and platform reports.
MOVIE_REPORT_COLUMNS = (
    "movie_id",
    "title",
    "release_year",
    "budget",
    "profit",
    "roi_clean",
    "vote_average",
)

# SQL expressions that convert stored columns to their report output types.
YEAR = "int(release_year) AS release_year"
RATING = "double(vote_average) AS vote_average"
ROI = "double(round(roi_clean, 2)) AS roi"
DECADE = "concat(release_year - release_year % 10, 's') AS decade"


def aggregate_performance(
    df: DataFrame,
    group_keys: list[str],
    count_alias: str,
    *extra_aggs: Column,
    distinct: bool = True,
) -> DataFrame:
    """Compute the movie count, ``avg_rating``, ``avg_roi`` and ``total_profit`` per group.

    Groups are keyed by name rather than id, so a movie can appear twice in a group. It then
    contributes twice to sums and means, but is counted once unless ``distinct`` is false.
    """
    return df.groupBy(group_keys).agg(
        F.expr(f"count({'DISTINCT movie_id' if distinct else '*'}) AS {count_alias}"),
        rounded_mean("vote_average").alias("avg_rating"),
        rounded_mean("roi_clean").alias("avg_roi"),
        F.expr("sum(profit) AS total_profit"),
        *extra_aggs,
    )
