"""Predict from pre-release features whether a movie will break even."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.models.returns import HAS_RELIABLE_FINANCIALS
from reelmart.models.traits import union_traits
from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import checkpoint, stage
from reelmart.warehouse.schema import COLLECTIONS, COMPANIES, GENRES
from reelmart.warehouse.star import Warehouse

FIRST_TEST_YEAR = 2015

_BRIDGE_TRAITS = {"genre": GENRES, "studio": COMPANIES, "franchise": COLLECTIONS}
_COLUMN_TRAITS = {
    "language": "xxhash64(original_language)",
    "season": "month(release_date)",
}
_TRAITS = (*_BRIDGE_TRAITS, *_COLUMN_TRAITS)
_FEATURES = ("scale", "in_franchise", *_TRAITS)
# Smooth each target encoding toward the global mean with this pseudo-count of average movies.
_PRIOR_MOVIES = 20
# Clipped so that a single misreported revenue cannot dominate a target encoding.
_LOG_RETURN = "least(greatest(ln(revenue / budget), -3), 3)"
_ROC_BINS = 10_000


def break_even_classifier(
    warehouse: Warehouse, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the break-even outcome and predicted probability for each movie from ``first_test_year`` onwards.

    A logistic regression is trained on the earlier movies. Its features are the budget, franchise
    membership, and target encodings of the genres, studios, franchise, language and release month.
    """
    examples = checkpoint(_with_features(warehouse, first_test_year))
    train_examples = examples.filter("NOT is_later")
    num_train, num_positive = train_examples.selectExpr(
        "count(*)", "count_if(broke_even)"
    ).first()
    log_odds = f"ln({num_positive + 1} / {num_train - num_positive + 1})"
    if 0 < num_positive < num_train:
        features = array_to_vector(F.array(*_FEATURES)).alias("features")
        train_df = train_examples.select(
            F.expr("double(broke_even) AS label"), features
        )
        model = LogisticRegression(
            regParam=1 / num_train, standardization=False, tol=1e-5
        ).fit(train_df)
        terms = (
            f"{weight}D * {feature}"
            for weight, feature in zip(model.coefficients, _FEATURES, strict=True)
        )
        log_odds = " + ".join([f"{model.intercept}D", *terms])
    return examples.filter("is_later").selectExpr(
        "movie_id", "broke_even", f"1 / (1 + exp(-({log_odds}))) AS probability"
    )


def _with_features(warehouse: Warehouse, first_test_year: int) -> DataFrame:
    """Build features, target-encoding each trait as the leave-one-out mean excess log return of its training movies."""
    warehouse.prepare(*_BRIDGE_TRAITS.values())
    movies, stats = stage(
        warehouse.movies.filter(HAS_RELIABLE_FINANCIALS).selectExpr(
            "movie_id",
            "revenue >= budget AS broke_even",
            f"release_year >= {first_test_year} AS is_later",
            f"CASE WHEN NOT is_later THEN {_LOG_RETURN} END AS result",
            "log10(budget / 1e7) AS scale",
            *(f"{sql} AS {kind}" for kind, sql in _COLUMN_TRAITS.items()),
        ),
        mean="coalesce(avg(result), 0)",
    )
    sources = [
        (kind, warehouse.links(bridge), bridge.key[1])
        for kind, bridge in _BRIDGE_TRAITS.items()
    ]
    sources += [(kind, movies, kind) for kind in _COLUMN_TRAITS]
    excess_returns = movies.selectExpr(
        "movie_id", f"result - {stats['mean']}D AS excess"
    )
    traits = checkpoint(
        skew_safe_join(union_traits(sources), excess_returns, ["movie_id"])
    )
    trait_stats = traits.groupBy("kind", "trait").agg(
        F.expr("sum(excess) AS total"), F.expr("count(excess) AS known")
    )
    target_encoding = f"(total - coalesce(excess, 0)) / (known - int(excess IS NOT NULL) + {_PRIOR_MOVIES})"
    movie_features = (
        skew_safe_join(traits, trait_stats, ["kind", "trait"])
        .groupBy("movie_id")
        .agg(
            F.expr("double(any(kind = 'franchise')) AS in_franchise"),
            *(
                F.expr(
                    f"sum({target_encoding}) FILTER (WHERE kind = '{kind}') AS {kind}"
                )
                for kind in _TRAITS
            ),
        )
    )
    return (
        movies.drop(*_COLUMN_TRAITS, "result")
        .join(movie_features, "movie_id", "left")
        .fillna(0, list(_FEATURES))
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC from binned probabilities, or return None unless both classes are present."""
    bins = predictions.groupBy(F.expr(f"floor(probability * {_ROC_BINS}) AS bin")).agg(
        F.expr("double(count_if(broke_even)) AS hits"),
        F.expr("double(count_if(NOT broke_even)) AS flops"),
    )
    # The unpartitioned window is safe because there is only one row per bin.
    ranked = bins.selectExpr(
        "*", "sum(flops) OVER (ORDER BY bin) - flops / 2 AS flops_below"
    )
    return ranked.selectExpr(
        "try_divide(sum(hits * flops_below), sum(hits) * sum(flops))"
    ).first()[0]
