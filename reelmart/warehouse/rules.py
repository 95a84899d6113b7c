"""Row-level transformations from cleaned rows to warehouse rows: type casts, value corrections and the ID denylist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.arithmetic import round_to_type
from reelmart.functions.text import blank_to_null
from reelmart.warehouse.schema import (
    DENIED_MOVIE_IDS,
    FACT_MOVIES,
    FACT_STREAMING,
    Table,
)

MATCH_STATUS = "if(movie_id IS NULL, 'unmatched', 'matched')"

_FREE_TEXT_COLUMNS = ("title", "poster_path", "overview")
_BUDGET_RATIO_COLUMNS = ("roi", "roi_clean", "roi_capped", "rating_per_million_budget")


def denylist_condition(denied_ids: Sequence[int] = DENIED_MOVIE_IDS) -> str:
    """Return a SQL predicate that matches rows whose ``movie_id`` is denylisted."""
    return f"movie_id IN ({', '.join(map(str, denied_ids))})" if denied_ids else "false"


def drop_denied_ids(
    df: DataFrame, denied_ids: Sequence[int] = DENIED_MOVIE_IDS
) -> DataFrame:
    """Filter out rows for denylisted movies."""
    return df.filter(f"NOT {denylist_condition(denied_ids)}")


def conform_schema(df: DataFrame, table: Table, carry: Sequence[str] = ()) -> DataFrame:
    """Select the table's columns that are present in ``df``, in schema order and cast to the table's types.

    Numbers are rounded to the column's scale. Empty strings and values that cannot be cast become
    null, or the column's default if it has one. The ``carry`` columns are appended unchanged.
    """
    source_dtypes = dict(df.dtypes)
    columns = []
    for column, dtype in table.columns.items():
        if column not in source_dtypes:
            continue
        if source_dtypes[column] == "double":
            columns.append(round_to_type(column, dtype).alias(column))
            continue
        value_expr = (
            f"nullif({column}, '')"
            if dtype == "string"
            else f"try_cast({column} AS {dtype})"
        )
        if column in table.defaults:
            value_expr = (
                f"coalesce({value_expr}, CAST({table.defaults[column]} AS {dtype}))"
            )
        columns.append(F.expr(f"{value_expr} AS {column}"))
    return df.select(*columns, *carry)


def nullify_ratios_without_budget(movies: DataFrame) -> DataFrame:
    """Set budget ratios to null where the stored budget is null or 0, including budgets like 0.4 that round to 0."""
    ratios = [column for column in movies.columns if column in _BUDGET_RATIO_COLUMNS]
    return movies.withColumns(
        {ratio: F.expr(f"CASE WHEN budget != 0 THEN {ratio} END") for ratio in ratios}
    )


def to_movie_facts(movies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast cleaned movie rows to the fact schema, setting blank text and ratios without a budget to null."""
    typed_df = conform_schema(movies, FACT_MOVIES, carry)
    return nullify_ratios_without_budget(typed_df).withColumns(
        {column: blank_to_null(column) for column in _FREE_TEXT_COLUMNS}
    )


def to_title_facts(titles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add ``match_status`` to catalog rows and cast them to the fact schema. ``movie_id`` must already be final."""
    return conform_schema(
        titles.withColumn("match_status", F.expr(MATCH_STATUS)), FACT_STREAMING, carry
    )
