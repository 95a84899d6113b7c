"""Categorical movie features (genres, people, studios, etc.) in long format, so one aggregation covers them all."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reelmart.sources.tables import union_all


def union_traits(sources: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union (kind, DataFrame, trait id SQL expression) sources into (movie_id, kind, trait) rows."""
    return union_all(
        df.selectExpr("movie_id", f"'{kind}' AS kind", f"{sql} AS trait")
        for kind, df, sql in sources
    )
