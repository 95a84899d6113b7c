"""Rankings that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    k: int,
    rank_column: str,
    ranking: str = "row_number",
) -> DataFrame:
    """Return each group's rows ranked ``k`` or better under the SQL ordering ``order``.

    ``ranking`` is 'row_number', 'rank' or 'dense_rank'. For a filter placed directly on one of
    these, Spark keeps only each task's top rows before the shuffle, as long as ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank_expr = f"{ranking}() OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) AS {rank_column}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_column} <= {k}")


def top_n_with_rank_counts(
    df: DataFrame, value_column: str, tie_breaker: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows by ``value_column``, adding ``rows_below`` (rows with a lower value) and ``rows_in_all``.

    These two counts give a percent rank without a window over the whole table. Every row above
    the lowest returned value is itself returned, so a single aggregate covers the remaining rows.
    """
    top_rows = df.orderBy(F.desc(value_column), tie_breaker).limit(n)
    cutoff = top_rows.agg(F.min(value_column)).scalar()
    totals = df.select((F.col(value_column) < cutoff).alias("is_below")).selectExpr(
        "named_struct('everything', count(*), 'below', count_if(is_below))"
    )
    return top_rows.withColumn("_totals", totals.scalar()).selectExpr(
        *df.columns,
        f"""CASE WHEN {value_column} = min({value_column}) OVER () THEN _totals.below
                 ELSE _totals.everything - count(*) OVER (ORDER BY {value_column} DESC)
            END AS rows_below""",
        "_totals.everything AS rows_in_all",
    )
