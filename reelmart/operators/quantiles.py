"""Exact percentiles of more values than one task can hold.

Spark's ``percentile`` collects all distinct values of a group in one task. A percentile does not
change when the values are clamped to a bracket around it, and clamping leaves few distinct values.
Quantile sketches first narrow that bracket, so the exact aggregate only sees values within it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_GROUPS = 256
# A sketch splits the bracket into this many equal-frequency bins; the next bracket spans about five.
_SKETCH_STEPS = 1000
_BRACKET_STEPS = 5

Bracket = tuple[float, float]


def exact_percentile(
    df: DataFrame,
    value_column: str,
    fraction: float,
    by: Sequence[str] = (),
    max_values: int = 500_000,
) -> Column:
    """Return an aggregate for ``df.groupBy(*by)``: the exact, linearly interpolated percentile of ``value_column``.

    This call scans ``df`` once, and once more for every further factor of 200 by which the largest group
    exceeds ``max_values``. It is meant for a few large groups and raises ``ValueError`` above ``MAX_GROUPS``.
    """
    value = F.col(value_column).cast("double")
    brackets: dict[tuple, Bracket] = {}
    while True:
        low, high = _get_bracket_bounds(by, brackets)
        group_stats = (
            df.select(
                *by, value.alias("_value"), low.alias("_low"), high.alias("_high")
            )
            .selectExpr(
                "*",
                "CASE WHEN _value > _low AND _value < _high THEN _value END AS _inside",
            )
            .groupBy(*by)
            .agg(
                F.expr("count(_value) AS total"),
                F.expr("count_if(_value <= _low) AS below"),
                F.expr("count(_inside) AS inside"),
                F.expr(
                    f"percentile_approx(_inside, array({', '.join(f'{step / _SKETCH_STEPS}D' for step in range(_SKETCH_STEPS))}),"
                    f" {4 * _SKETCH_STEPS}) AS steps"
                ),
            )
            .take(MAX_GROUPS + 1)
        )
        if len(group_stats) > MAX_GROUPS:
            raise ValueError(f"exact_percentile handles at most {MAX_GROUPS} groups")
        for stats in group_stats:
            key = tuple(stats[: len(by)])
            brackets[key] = _narrow_bracket(
                brackets.get(key, (-math.inf, math.inf)), stats, fraction
            )
        if all(
            stats.inside * _BRACKET_STEPS / _SKETCH_STEPS <= max_values
            for stats in group_stats
        ):
            low, high = _get_bracket_bounds(by, brackets)
            return F.percentile(
                F.when(value < low, low).when(value > high, high).otherwise(value),
                fraction,
            )


def _get_bracket_bounds(
    by: Sequence[str], brackets: dict[tuple, Bracket]
) -> tuple[Column, Column]:
    """Return the lower and upper bound of the bracket for each row's group."""
    low, high = map(F.lit, brackets.get((), (-math.inf, math.inf)))
    for key, bracket in brackets.items() if by else ():
        in_group = F.struct(*by) == F.struct(
            *(
                F.lit(key_value).alias(name)
                for name, key_value in zip(by, key, strict=True)
            )
        )
        low = F.when(in_group, bracket[0]).otherwise(low)
        high = F.when(in_group, bracket[1]).otherwise(high)
    return low, high


def _narrow_bracket(bracket: Bracket, stats: Row, fraction: float) -> Bracket:
    """Return a tighter bracket around the two ranks to interpolate, with a one-bin margin for sketch error."""
    if not stats.inside:
        return bracket
    position = fraction * (stats.total - 1) - stats.below
    low_index = math.floor(position) * _SKETCH_STEPS // stats.inside - 1
    high_index = (math.ceil(position) + 1) * _SKETCH_STEPS // stats.inside + 2
    low = (
        stats.steps[min(low_index, _SKETCH_STEPS - 1)] if low_index > 0 else bracket[0]
    )
    high = stats.steps[max(high_index, 1)] if high_index < _SKETCH_STEPS else bracket[1]
    return low, high
