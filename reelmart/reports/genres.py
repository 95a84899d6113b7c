"""Genre reports. A movie counts in full toward each of its genres, which are grouped by name, not id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.arithmetic import rounded_percent
from reelmart.operators.ranking import top_per_group
from reelmart.reports.measures import (
    HAS_BUDGET,
    HAS_BUDGET_AND_PROFIT,
    RATING,
    YEAR,
    aggregate_performance,
)
from reelmart.warehouse.schema import GENRES
from reelmart.warehouse.star import Warehouse


def _aggregate_by_genre(warehouse: Warehouse) -> DataFrame:
    return aggregate_performance(
        warehouse.along(warehouse.movies.filter(HAS_BUDGET), GENRES),
        ["genre_name"],
        "movie_count",
    )


def genre_performance(warehouse: Warehouse) -> DataFrame:
    """Return the count, rating, ROI and profit of each genre's budgeted movies, most profitable first."""
    return warehouse.shared(_aggregate_by_genre).orderBy(
        F.desc("total_profit"), "genre_name"
    )


def genre_rank_and_share(warehouse: Warehouse) -> DataFrame:
    """Rank genres by ROI and by profit, and compute each genre's share of total profit."""
    # Unpartitioned windows are safe here because there is only one row per genre.
    ranked = warehouse.shared(_aggregate_by_genre).selectExpr(
        "genre_name",
        "movie_count",
        "avg_roi",
        "total_profit",
        "rank() OVER (ORDER BY avg_roi DESC) AS roi_rank",
        "rank() OVER (ORDER BY total_profit DESC) AS profit_rank",
        "sum(total_profit) OVER () AS grand_total_profit",
    )
    profit_share = rounded_percent("total_profit", "grand_total_profit")
    return ranked.withColumn("profit_share_pct", profit_share).orderBy(
        "profit_rank", "genre_name"
    )


def top_movies_by_genre(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the ``k`` most profitable budgeted movies in each genre."""
    genre_movies = warehouse.along(
        warehouse.movies.filter(HAS_BUDGET_AND_PROFIT), GENRES
    )
    # A movie linked twice to one genre name gets the same rank, so deduplicate after the top-k filter, on fewer rows.
    return (
        top_per_group(
            genre_movies,
            ["genre_name"],
            "profit DESC, movie_id",
            k,
            "genre_rank",
            ranking="dense_rank",
        )
        .selectExpr(
            "genre_name", "genre_rank", "movie_id", "title", YEAR, "profit", RATING
        )
        .distinct()
        .orderBy("genre_name", "genre_rank")
    )
