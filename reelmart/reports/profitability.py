"""Profit and ROI reports by movie, year, studio and budget band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.arithmetic import rounded_percent, unrounded_mean
from reelmart.operators.quantiles import exact_percentile
from reelmart.operators.ranking import top_per_group, top_n_with_rank_counts
from reelmart.reports.measures import (
    HAS_BUDGET,
    HAS_BUDGET_AND_PROFIT,
    DECADE,
    FIRST_TREND_YEAR,
    RATING,
    ROI,
    YEAR,
    aggregate_performance,
)
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.schema import COLLECTIONS, COMPANIES, FACT_MOVIES
from reelmart.warehouse.star import Warehouse

BUDGET_BAND_FLOORS = (0, 100_000, 1_000_000, 10_000_000, 100_000_000)


def top_profit_movies(warehouse: Warehouse, n: int = 20) -> DataFrame:
    """Return the top ``n`` movies by profit. If the budget is unknown, the full revenue counts as profit."""
    top_df = (
        warehouse.movies.filter("profit IS NOT NULL")
        .orderBy(F.desc("profit"), "movie_id")
        .limit(n)
    )
    return top_df.selectExpr(
        "movie_id", "title", YEAR, "budget", "revenue", "profit", ROI, RATING
    )


def top_roi_movies(
    warehouse: Warehouse, min_budget: int = 100_000, n: int = 20
) -> DataFrame:
    """Return the top ``n`` movies by ROI with a budget of at least ``min_budget``, excluding ROI outliers."""
    eligible_df = warehouse.movies.filter(
        f"budget >= {min_budget} AND roi_clean IS NOT NULL"
    )
    top_df = eligible_df.orderBy(F.desc("roi_clean"), "movie_id").limit(n)
    return top_df.selectExpr(
        "movie_id", "title", YEAR, "budget", "revenue", ROI, RATING
    )


def roi_percentile(
    warehouse: Warehouse, min_budget: int = 1_000_000, n: int = 30
) -> DataFrame:
    """Return the top ``n`` movies by ROI and their percentile rank among budgets of at least ``min_budget``."""
    movies_df = warehouse.movies.filter(
        f"budget >= {min_budget} AND roi_clean IS NOT NULL"
    )
    movies_df = checkpoint(
        movies_df.select(
            "movie_id", "title", "release_year", "budget", "roi_clean", "vote_average"
        )
    )
    return (
        top_n_with_rank_counts(movies_df, "roi_clean", "movie_id", n)
        .withColumn(
            "roi_percentile",
            rounded_percent("rows_below", "greatest(rows_in_all - 1, 1)", places=1),
        )
        .orderBy(F.desc("roi_clean"), "movie_id")
        .selectExpr("movie_id", "title", YEAR, "budget", ROI, RATING, "roi_percentile")
    )


def yearly_profit_trend(
    warehouse: Warehouse, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Aggregate release count, profit, ROI and rating by year for movies with a known budget."""
    movies_df = warehouse.movies.filter(f"{HAS_BUDGET} AND release_year >= {since}")
    yearly_df = aggregate_performance(
        movies_df, ["release_year"], "movies_released", distinct=False
    )
    return yearly_df.selectExpr(
        YEAR, "movies_released", "total_profit", "avg_roi", "avg_rating"
    ).orderBy("release_year")


def yoy_profit_growth(warehouse: Warehouse, since: int = FIRST_TREND_YEAR) -> DataFrame:
    """Compute profit growth relative to the previous year with data. A negative baseline flips the sign."""
    yearly_df = (
        warehouse.movies.filter(f"{HAS_BUDGET_AND_PROFIT} AND release_year >= {since}")
        .groupBy(F.expr(YEAR))
        .agg(F.expr("count(*) AS movies"), F.expr("sum(profit) AS total_profit"))
    )
    # An unpartitioned window is safe here because there is only one row per year.
    lagged_df = yearly_df.selectExpr(
        "*", "lag(total_profit) OVER (ORDER BY release_year) AS prev_year_profit"
    )
    growth_pct = rounded_percent(
        "CAST(total_profit AS DECIMAL(20, 0)) - prev_year_profit", "prev_year_profit"
    )
    return lagged_df.withColumn("yoy_growth_pct", growth_pct).orderBy("release_year")


def top_movies_by_decade(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` movies by profit per decade, among those with a known budget."""
    movies_df = warehouse.movies.filter(
        f"{HAS_BUDGET_AND_PROFIT} AND release_year IS NOT NULL"
    ).selectExpr("*", DECADE)
    return (
        top_per_group(movies_df, ["decade"], "profit DESC, movie_id", k, "decade_rank")
        .selectExpr(
            "decade", "decade_rank", "movie_id", "title", YEAR, "profit", RATING
        )
        .orderBy("decade", "decade_rank")
    )


def studio_profit_share(
    warehouse: Warehouse, since: int = FIRST_TREND_YEAR, min_share: float = 1
) -> DataFrame:
    """Return the studios whose rounded share of a year's profit exceeds ``min_share`` percent.

    A co-production is attributed in full to each of its studios, so the yearly total counts it more than once.
    """
    movies_df = warehouse.movies.filter(
        f"{HAS_BUDGET_AND_PROFIT} AND release_year >= {since}"
    )
    studio_profit_df = (
        warehouse.along(movies_df, COMPANIES)
        .groupBy("release_year", "company_name")
        .agg(F.expr("sum(profit) AS studio_profit"))
    )
    # A window would put all of a year's studios in one task. The totals have one row per smallint year,
    # so they are safe to broadcast.
    yearly_totals_df = studio_profit_df.groupBy("release_year").agg(
        F.expr("sum(studio_profit) AS total_year_profit")
    )
    return (
        studio_profit_df.join(F.broadcast(yearly_totals_df), "release_year")
        .withColumn(
            "profit_share_pct", rounded_percent("studio_profit", "total_year_profit")
        )
        .filter(f"profit_share_pct > {min_share}")
        .selectExpr(
            YEAR,
            "company_name",
            "studio_profit",
            "total_year_profit",
            "profit_share_pct",
        )
        .orderBy("release_year", F.desc("profit_share_pct"), "company_name")
    )


def with_franchise_flag(warehouse: Warehouse, movies_df: DataFrame) -> DataFrame:
    """Add a boolean ``in_franchise`` column indicating whether each movie belongs to a collection."""
    franchise_movies_df = (
        warehouse.table(COLLECTIONS)
        .selectExpr("movie_id", "true AS in_franchise")
        .distinct()
    )
    return movies_df.join(franchise_movies_df, "movie_id", "left").fillna(
        {"in_franchise": False}
    )


def budget_band_returns(
    warehouse: Warehouse, floors: tuple[int, ...] = BUDGET_BAND_FLOORS
) -> DataFrame:
    """Aggregate profit and ROI by budget band, separately for franchise and standalone movies."""
    warehouse.prepare(FACT_MOVIES, COLLECTIONS)
    when_clauses = " ".join(
        f"WHEN budget >= {floor} THEN {floor}L"
        for floor in sorted(floors, reverse=True)
    )
    movies_df = warehouse.table(FACT_MOVIES).filter(HAS_BUDGET_AND_PROFIT)
    movies_df = checkpoint(
        with_franchise_flag(warehouse, movies_df).selectExpr(
            f"CASE {when_clauses} END AS band_floor",
            "in_franchise",
            "profit",
            "roi",
            "roi_capped",
            "roi_outlier_flag",
            "rating_per_million_budget",
        )
    )
    group_cols = ["band_floor", "in_franchise"]
    return (
        movies_df.groupBy(group_cols)
        .agg(
            F.expr("count(*) AS movies"),
            F.expr("count_if(profit >= 0) AS break_even_movies"),
            F.expr("count_if(roi_outlier_flag = 1) AS outlier_movies"),
            F.expr("sum(profit) AS total_profit"),
            exact_percentile(movies_df, "roi", 0.5, group_cols).alias("median_roi"),
            unrounded_mean("roi_capped").alias("avg_roi_capped"),
            unrounded_mean("rating_per_million_budget").alias("avg_rating_efficiency"),
        )
        .orderBy(group_cols)
    )
