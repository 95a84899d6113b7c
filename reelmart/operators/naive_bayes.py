"""A leave-one-out naive Bayes classifier: the prediction for a row never uses that row's own labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.sources.scratch import stage


def leave_one_out_predictions(
    examples: DataFrame, key: str, smoothing: float = 1.0
) -> DataFrame:
    """Add the ``predicted`` label to rows with a unique ``key`` and arrays of distinct ``tokens`` and ``labels``.

    The model consists of counts, so subtracting a row's own contribution gives exactly the model
    trained without it. Labelled rows therefore serve as a held-out test set at no extra cost. The
    prediction is null only if no other row has a label.

    The counts are stored as (token, label, seen) rows, so there may be any number of tokens and labels.
    Tokens must not be empty: the empty token is added to every row, and its counts are the label priors.
    """
    examples, _ = stage(examples)
    occurrences = examples.selectExpr(
        key, "labels", "size(tokens) AS length", "explode(tokens || array('')) AS token"
    )
    counts, _ = stage(
        occurrences.selectExpr("token", "length", "explode_outer(labels) AS label")
        .groupBy("token", "label")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("sum(length) FILTER (WHERE token = '') AS mass"),
        )
    )
    vocabulary_size = counts.select("token").distinct().count()

    # A label that occurs only in this row yields ln(0), which is null.
    base_cost_expr = f"length * ln((mass - own * length) / {smoothing}D + {vocabulary_size}) - ln(seen - own)"
    scores = (
        skew_safe_join(occurrences, counts.filter("label IS NOT NULL"), ["token"])
        .withColumn("own", F.expr("int(array_contains(labels, label))"))
        .groupBy(key, "label")
        .agg(
            F.expr(f"max({base_cost_expr}) FILTER (WHERE token = '') AS base"),
            F.expr(
                f"sum(if(token = '', 0, ln(1 + (seen - own) / {smoothing}D))) AS evidence"
            ),
        )
    )
    # Round the scores so that floating-point summation order cannot break a tie.
    best_label = F.expr(
        "min(struct(rint((base - evidence) * 1e7), label)).label AS predicted"
    )
    return examples.join(
        scores.filter("base IS NOT NULL").groupBy(key).agg(best_label), key, "left"
    )
