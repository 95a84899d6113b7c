"""Financial returns of movies: ROI distribution and revenue drivers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.reports.profitability import with_franchise_flag
from reelmart.sources.tables import literal_table
from reelmart.warehouse.schema import GENRES
from reelmart.warehouse.star import Warehouse

# Smaller budgets and missing revenues are mostly data errors.
HAS_RELIABLE_FINANCIALS = (
    "budget >= 100000 AND revenue > 0 AND release_year IS NOT NULL"
)
REVENUE_TERMS = {
    "log_budget": "ln(budget)",
    "vote_average": "double(vote_average)",
    "runtime": "double(runtime)",
    "years_since_2000": "release_year - 2000D",
    "in_franchise": "double(in_franchise)",
}

_QUANTILE_ACCURACY = 5000


def approx_roi_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the median and 95th percentile of ROI, overall and per genre, with at most 0.02% rank error."""
    movies = warehouse.movies.filter("roi IS NOT NULL").selectExpr(
        "movie_id", "double(roi) AS roi"
    )
    genres = skew_safe_join(
        warehouse.named_links(GENRES).select("movie_id", "genre_name").distinct(),
        movies,
        ["movie_id"],
    )
    roi_values = movies.selectExpr(
        "'all' AS grouped_by", "string(NULL) AS genre_name", "roi"
    ).union(genres.selectExpr("'genre'", "genre_name", "roi"))
    quantiles = f"percentile_approx(roi, array(0.5D, 0.95D), {_QUANTILE_ACCURACY})"
    return roi_values.groupBy("grouped_by", "genre_name").agg(
        F.expr("count(*) AS movies"),
        F.expr(f"{quantiles}[0] AS roi_p50"),
        F.expr(f"{quantiles}[1] AS roi_p95"),
    )


def revenue_driver_regression(warehouse: Warehouse) -> DataFrame:
    """Fit an OLS regression of log revenue on ``REVENUE_TERMS``; one row per term, null if the fit is not unique.

    The coefficients are derived from means and covariances computed in a single aggregation.
    """
    movies = warehouse.movies.filter(
        f"{HAS_RELIABLE_FINANCIALS} AND vote_average IS NOT NULL AND runtime IS NOT NULL"
    )
    variables = {**REVENUE_TERMS, "log_revenue": "ln(revenue)"}
    train_df = with_franchise_flag(warehouse, movies).selectExpr(
        *(f"{sql} AS {name}" for name, sql in variables.items())
    )
    names = list(variables)
    upper_indices = np.triu_indices(len(variables))
    num_movies, means, upper_covariances = train_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in names)})",
        f"array({', '.join(f'covar_pop({names[i]}, {names[j]})' for i, j in zip(*upper_indices, strict=True))})",
    ).first()

    coefficients, r_squared = [None] * len(variables), None
    if num_movies:
        covariance = np.zeros((len(names), len(names)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
        coefficients, r_squared = _fit_least_squares(np.array(means), covariance) or (
            coefficients,
            None,
        )
    terms = zip(["intercept", *REVENUE_TERMS], coefficients, strict=True)
    schema = "term string, coefficient double, training_movies bigint, r_squared double"
    return literal_table(
        warehouse.spark,
        [(term, weight, num_movies, r_squared) for term, weight in terms],
        schema,
    )


def _fit_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float] | None:
    """Return ([intercept, *slopes], R squared) with the last variable as target; None for constant or collinear inputs."""
    std_devs = np.sqrt(np.diag(covariance))
    if np.any(std_devs <= 1e-12 * np.abs(means)):
        return None
    correlation = covariance / np.outer(std_devs, std_devs)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < 1e-11:
        return None
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * std_devs[-1] / std_devs[:-1]
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], float(
        standardized_slopes @ target_corr
    )
