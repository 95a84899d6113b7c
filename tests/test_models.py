"""Tests for the statistical and ML models, covering held-out accuracy and data leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.models import acquisition, break_even, labels, returns, segments
from reelmart.reports.platforms import matched_offers
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.schema import COLLECTIONS, FACT_MOVIES, GENRES
from reelmart.warehouse.star import StoredWarehouse
from tests.support import collect_rows, collect_sorted_rows, write_raw


class PatchedMoviesWarehouse(StoredWarehouse):
    """A stored warehouse that overrides columns of the movie fact table with SQL expressions."""

    def __init__(self, warehouse, **columns):
        super().__init__(warehouse.spark, warehouse.location)
        self.columns = {name: F.expr(sql) for name, sql in columns.items()}

    def table(self, table):
        return (
            super().table(table).withColumns(self.columns)
            if table is FACT_MOVIES
            else super().table(table)
        )


def test_approx_quantiles_are_within_rank_error_tolerance(sample_warehouse):
    roi_by_movie = dict(
        collect_sorted_rows(
            sample_warehouse.movies.where("roi IS NOT NULL").selectExpr(
                "movie_id", "double(roi)"
            )
        )
    )
    roi_by_group = {("all", None): list(roi_by_movie.values())}
    for movie_id, genre in set(
        collect_sorted_rows(
            sample_warehouse.named_links(GENRES), "movie_id", "genre_name"
        )
    ):
        if movie_id in roi_by_movie:
            roi_by_group.setdefault(("genre", genre), []).append(roi_by_movie[movie_id])
    rows = collect_sorted_rows(returns.approx_roi_quantiles(sample_warehouse))
    assert {row[:2]: row[2] for row in rows} == {
        group: len(values) for group, values in roi_by_group.items()
    }
    for group_type, genre, n, *estimates in rows:
        values = sorted(roi_by_group[group_type, genre])
        for q, estimate in zip((0.5, 0.95), estimates, strict=True):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_regression_matches_numpy_least_squares(sample_warehouse):
    movies_pdf = sample_warehouse.movies.where(
        "budget >= 100000 AND revenue > 0"
    ).toPandas()
    movies_pdf = movies_pdf.dropna(subset=["vote_average", "runtime", "release_year"])
    in_franchise = movies_pdf.movie_id.isin(
        sample_warehouse.table(COLLECTIONS).toPandas().movie_id
    )
    features = [
        np.log(movies_pdf.budget),
        movies_pdf.vote_average,
        movies_pdf.runtime,
        movies_pdf.release_year - 2000,
        in_franchise,
    ]
    x = np.column_stack([np.ones(len(movies_pdf)), *features]).astype(float)
    y = np.log(movies_pdf.revenue.to_numpy())
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(x, y)
    fit_pdf = returns.revenue_driver_regression(sample_warehouse).toPandas()
    assert fit_pdf.coefficient.tolist() == pytest.approx(
        coefficients.tolist(), rel=1e-8
    )
    assert set(fit_pdf.training_movies) == {len(movies_pdf)}
    assert fit_pdf.r_squared.tolist() == pytest.approx(
        [1 - residual_sum_squares / (y.var() * len(y))] * 6
    )


@pytest.mark.parametrize(
    "column",
    [{"runtime": "90"}, {"runtime": "release_year * 2"}, {"revenue": "1234567L"}],
)
def test_regression_returns_nulls_for_constant_or_collinear_columns(
    sample_warehouse, column
):
    fit_df = returns.revenue_driver_regression(
        PatchedMoviesWarehouse(sample_warehouse, **column)
    )
    assert collect_rows(fit_df, "coefficient", "r_squared") == [(None, None)] * 6


def test_break_even_beats_random_baseline_without_label_leakage(sample_warehouse):
    predictions_df = break_even.break_even_classifier(sample_warehouse)
    rows = collect_sorted_rows(predictions_df)
    positive_scores, negative_scores = (
        [p for _, outcome, p in rows if outcome == label] for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2
    assert auc >= 0.55
    assert break_even.area_under_roc(predictions_df) == pytest.approx(auc, abs=0.002)

    patched_warehouse = PatchedMoviesWarehouse(
        sample_warehouse, revenue="if(release_year >= 2015 AND revenue > 0, 1, revenue)"
    )
    patched_rows = collect_sorted_rows(
        break_even.break_even_classifier(patched_warehouse)
    )
    assert [row[2] for row in patched_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-9
    )


def test_break_even_falls_back_to_constant_probability_for_single_class(
    sample_warehouse,
):
    predictions_df = break_even.break_even_classifier(
        PatchedMoviesWarehouse(sample_warehouse, revenue="1L")
    )
    ((probability,),) = set(collect_sorted_rows(predictions_df, "probability"))
    assert 0 < probability < 0.1


@pytest.mark.parametrize(
    ("predict", "margin"),
    [(labels.predict_age_ratings, 0.08), (labels.predict_genres, 0.25)],
)
def test_label_predictions_beat_majority_class_baseline(
    sample_warehouse, predict, margin
):
    predictions_df = predict(sample_warehouse)
    rows = collect_rows(predictions_df, "labels", "predicted")
    label_counts = Counter(label for true_labels, _ in rows for label in true_labels)
    is_correct = [
        predicted in true_labels for true_labels, predicted in rows if true_labels
    ]
    assert {predicted for _, predicted in rows} <= set(label_counts)
    assert np.mean(is_correct) >= max(label_counts.values()) / len(is_correct) + margin
    assert labels.compute_accuracy(predictions_df) == (
        pytest.approx(np.mean(is_correct)),
        len(is_correct),
    )


def test_genre_prediction_uses_full_overview_and_is_case_insensitive(spark, tmp_path):
    sea_genres = [{"id": 1, "name": "Sea"}]
    space_genres = [{"id": 2, "name": "Space"}]
    movies = [
        {"id": 1, "overview": "große wave", "genres": sea_genres},
        {"id": 2, "overview": "rocket moon", "genres": space_genres},
        {"id": 3, "overview": "filler " * 10_000 + "GROSSE"},
        {"id": 4, "overview": "ROCKET!"},
        {"id": 5, "overview": " ", "genres": sea_genres},
    ]
    predictions_df = labels.predict_genres(
        DerivedWarehouse.at(spark, write_raw(tmp_path, movies=movies))
    )
    assert collect_sorted_rows(predictions_df, "movie_id", "predicted") == [
        (1, "Space"),
        (2, "Sea"),
        (3, "Sea"),
        (4, "Space"),
    ]


def _reference_kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 5, replace=False)
    ]
    for _ in range(60):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == n].mean(axis=0)
                for n in range(5)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_segments_have_low_kmeans_cost_and_are_numbered_by_size(sample_warehouse):
    movies_df = sample_warehouse.table(FACT_MOVIES).where(
        "budget > 0 AND vote_count >= 0"
    )
    movies_df = movies_df.selectExpr(
        "movie_id", "roi_capped", "vote_average", "ln(budget)", "ln(1 + vote_count)"
    ).dropna()
    inputs = np.array(collect_sorted_rows(movies_df), float)
    result = np.array(collect_sorted_rows(segments.movie_segments(sample_warehouse)))
    assert result[:, 0].tolist() == inputs[:, 0].tolist()
    points = (inputs[:, 1:] - inputs[:, 1:].mean(axis=0)) / inputs[:, 1:].std(axis=0)
    assignments = result[:, 1].astype(int) - 1
    distances = np.linalg.norm(
        points[:, None]
        - np.array([points[assignments == n].mean(axis=0) for n in range(5)]),
        axis=2,
    )
    assert np.bincount(assignments).tolist() == sorted(
        np.bincount(assignments), reverse=True
    )
    assert result[:, 2] == pytest.approx(
        distances[np.arange(len(assignments)), assignments]
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    assert (result[:, 2] ** 2).sum() <= 1.1 * min(
        _reference_kmeans_cost(points, seed) for seed in range(20)
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([9, 1, 1, 1, 1.01, 5, 7], [2, 1, 1, 1, 3, 4, 5]), ([3, 3], [1, 1]), ([4], [1])],
)
def test_assigns_one_segment_per_distinct_point_on_small_inputs(
    spark, tmp_path, ratings, expected
):
    movies = [
        {"id": n, "budget": 7, "revenue": 9, "vote_count": 3, "vote_average": r}
        for n, r in enumerate(ratings)
    ]
    rows = collect_sorted_rows(
        segments.movie_segments(
            DerivedWarehouse.at(spark, write_raw(tmp_path, movies=movies))
        )
    )
    assert rows == [
        (n, segment, pytest.approx(0)) for n, segment in enumerate(expected)
    ]


def test_suggestions_match_platform_genre_and_director_preferences(spark, tmp_path):
    movies = [
        {
            "id": n,
            "title": n,
            "genres": [{"id": n % 2}],
            "vote_average": 3 if n in (10, 11) else 7,
            "vote_count": 500,
        }
        for n in range(16)
    ]
    credits = [
        {"id": n, "crew_members": [{"id": 1, "job": "Director"}]} for n in (0, 2, 14)
    ]
    catalog = [
        {"id": n, "title": n, "netflix": 1 - n % 2, "hulu": n % 2} for n in range(10)
    ]
    warehouse = DerivedWarehouse.at(
        spark, write_raw(tmp_path, movies=movies, credits=credits, catalog=catalog)
    )
    suggestions = collect_rows(
        acquisition.platform_acquisition_suggestions(warehouse, k=2),
        "platform_name",
        "movie_id",
    )
    assert suggestions == [("Hulu", 13), ("Hulu", 15), ("Netflix", 14), ("Netflix", 12)]


def test_suggestions_exclude_movies_already_on_platform(sample_warehouse):
    suggestions = collect_sorted_rows(
        acquisition.platform_acquisition_suggestions(sample_warehouse),
        "platform_name",
        "movie_id",
    )
    assert len(set(suggestions)) == 100
    assert not set(suggestions) & set(
        collect_sorted_rows(
            matched_offers(sample_warehouse), "platform_name", "movie_id"
        )
    )
