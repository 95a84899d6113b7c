"""Franchise performance reports, overall and by instalment. Franchises are grouped by name, not id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sequences import with_sequence_columns
from reelmart.reports.measures import (
    HAS_BUDGET_AND_PROFIT,
    MOVIE_REPORT_COLUMNS,
    RATING,
    YEAR,
    aggregate_performance,
)
from reelmart.warehouse.schema import COLLECTIONS
from reelmart.warehouse.star import Warehouse

_NEGLIGIBLE_SLOPE = 1e-12


def _franchise_movies(warehouse: Warehouse) -> DataFrame:
    return warehouse.along(warehouse.movies.select(*MOVIE_REPORT_COLUMNS), COLLECTIONS)


def top_franchises(warehouse: Warehouse, min_movies: int = 2, n: int = 20) -> DataFrame:
    """Return the most profitable franchises, with the release years of their first and last budgeted movies."""
    franchises = aggregate_performance(
        warehouse.shared(_franchise_movies).filter(HAS_BUDGET_AND_PROFIT),
        ["collection_name"],
        "movies_in_franchise",
        F.expr("int(min(release_year)) AS first_movie"),
        F.expr("int(max(release_year)) AS last_movie"),
    )
    metric_columns = (
        "movies_in_franchise",
        "total_profit",
        "avg_roi",
        "avg_rating",
        "first_movie",
        "last_movie",
    )
    return (
        franchises.filter(f"movies_in_franchise >= {min_movies}")
        .selectExpr("collection_name", *metric_columns)
        .orderBy(F.desc("total_profit"), "collection_name")
        .limit(n)
    )


def franchise_running_profit(
    warehouse: Warehouse, franchises: Sequence[str] | None = None
) -> DataFrame:
    """Return the running profit total per franchise, optionally filtered to the named ``franchises``."""
    movies = warehouse.shared(_franchise_movies)
    if franchises is not None:
        movies = movies.filter(F.col("collection_name").isin(*franchises))
    movies = movies.selectExpr("collection_name", "movie_id", "title", YEAR, "profit")
    return (
        with_sequence_columns(
            movies,
            ["collection_name"],
            ["release_year", "movie_id"],
            totals={"so_far": "profit"},
        )
        .selectExpr(
            "collection_name",
            "int(position) AS movie_number_in_franchise",
            "movie_id",
            "title",
            "release_year",
            "profit",
            "so_far AS running_franchise_profit",
        )
        .orderBy("collection_name", "movie_number_in_franchise")
    )


def _get_ordered_instalments(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    movies = warehouse.shared(_franchise_movies)
    return with_sequence_columns(
        movies.selectExpr(
            "collection_name", "movie_id", "title", YEAR, "vote_average", *extra_columns
        ),
        ["collection_name"],
        ["release_year", "title", "movie_id"],
        lags={"prev_rating": ("vote_average", 1)},
    )


def sequel_rating_change(warehouse: Warehouse) -> DataFrame:
    """Return each franchise movie's rating change from the previous instalment."""
    return (
        _get_ordered_instalments(warehouse)
        .selectExpr(
            "collection_name",
            "int(position) AS sequel_no",
            "movie_id",
            "title",
            "release_year",
            RATING,
            "double(prev_rating) AS prev_rating",
            "double(vote_average - prev_rating) AS rating_change_vs_previous",
        )
        .orderBy("collection_name", "sequel_no")
    )


def franchise_staying_power(
    warehouse: Warehouse, min_instalments: int = 3
) -> DataFrame:
    """Return each franchise's rating and profit trends across its instalments."""
    return (
        _get_ordered_instalments(
            warehouse, f"CASE WHEN {HAS_BUDGET_AND_PROFIT} THEN profit END AS profit"
        )
        .filter(f"group_size >= {min_instalments}")
        .groupBy("collection_name")
        .agg(
            F.expr("count(*) AS instalments"),
            F.expr("count_if(vote_average < prev_rating) AS rating_drops"),
            F.expr("count_if(vote_average > prev_rating) AS rating_rises"),
            F.expr("double(min_by(vote_average, position)) AS first_rating"),
            F.expr("double(max_by(vote_average, position)) AS last_rating"),
            _regression_slope("vote_average").alias("rating_slope"),
            _regression_slope("profit").alias("profit_slope"),
        )
    )


def _regression_slope(column: str) -> Column:
    """Build an aggregate expression for the least-squares slope of ``column`` against ``position``.

    Decimal sums yield exactly 0 for a flat trend, whereas doubles would leave rounding error that
    scales with the values. Falls back to Spark's floating-point ``regr_slope`` if the sums overflow.
    """
    x = f"CAST(if({column} IS NULL, NULL, position) AS DECIMAL(12, 0))"
    y = f"CAST({column} AS DECIMAL(21, 2))"

    def co_moment(other: str) -> str:
        scaled_product_sum = f"try_multiply(try_sum({x} * {other}), count({column}))"
        return f"double(try_subtract({scaled_product_sum}, try_multiply(sum({x}), try_sum({other}))))"

    slope = f"coalesce(try_divide({co_moment(y)}, {co_moment(x)}), regr_slope({column}, position))"
    return F.expr(f"if(abs({slope}) < {_NEGLIGIBLE_SLOPE}, 0, {slope})")
