"""Profile the data that lenient cleaning silently drops."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import AGE_RATINGS
from reelmart.cleaning.movies import NUMERIC_COLUMNS
from reelmart.functions.literals import is_literal
from reelmart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_score,
)
from reelmart.sources.raw import CATALOG, CREDITS, MOVIES, RawData
from reelmart.sources.tables import union_all


def count_cells_by_validity(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Count the missing (null or empty), valid and malformed cells of each checked column in a single scan."""
    flags_df = df.select(
        *(
            F.expr(f"coalesce({column}, '') = '' AS {column}_missing")
            for column in checks
        ),
        *(is_valid.alias(f"{column}_valid") for column, is_valid in checks.items()),
    )
    count_structs = ", ".join(
        f"""struct('{column}' AS column_name, count_if({column}_missing) AS missing_cells,
                   count_if({column}_valid) AS valid_cells, count(*) AS cells)"""
        for column in checks
    )
    return flags_df.selectExpr(f"inline(array({count_structs}))").selectExpr(
        f"'{table_name}' AS table_name",
        "column_name",
        "missing_cells",
        "valid_cells",
        "cells - missing_cells - valid_cells AS malformed_cells",
    )


def raw_cell_quality(raw: RawData) -> DataFrame:
    """Run ``count_cells_by_validity`` on every raw column that is parsed during cleaning."""
    movie_checks = {
        column: parse_number(column).isNotNull() for column in NUMERIC_COLUMNS
    } | {
        "id": parse_integer("id").isNotNull(),
        "release_date": parse_date("release_date").isNotNull(),
        "genres": is_literal("genres", list),
        "production_companies": is_literal("production_companies", list),
        "belongs_to_collection": is_literal("belongs_to_collection", dict),
    }
    credit_checks = {
        "id": parse_integer("id").isNotNull(),
        "cast_members": is_literal("cast_members", list),
        "crew_members": is_literal("crew_members", list),
    }
    catalog_checks = {
        "age": F.col("age").isin(*AGE_RATINGS),
        "rotten_tomatoes": parse_score("rotten_tomatoes").isNotNull(),
    }
    return union_all(
        [
            count_cells_by_validity(raw.movies, MOVIES.name, movie_checks),
            count_cells_by_validity(raw.credits, CREDITS.name, credit_checks),
            count_cells_by_validity(raw.catalog, CATALOG.name, catalog_checks),
        ]
    )


def table_shapes(
    tables: Mapping[str, DataFrame], unpruned_widths: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each table's row and column counts. ``unpruned_widths`` overrides the column count of pruned tables."""
    column_counts = {name: len(df.columns) for name, df in tables.items()} | dict(
        unpruned_widths or {}
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{column_counts[name]} AS column_count",
        )
        for name, df in tables.items()
    )


def find_conflicting_records(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys whose rows conflict, where deduplicating to the first row would lose data.

    Each result row has the number of ``records``, the ``kept_row_no`` and ``conflicts``, a '|'-delimited
    list of the columns that differ. Null is treated as distinct from every non-null value.
    """
    conflict_exprs = ", ".join(
        f"if(min({column}_hash) < max({column}_hash), '{column}', NULL)"
        for column in columns
    )
    # Compare hashes to avoid shuffling long strings.
    hashed_df = df.selectExpr(
        key, "row_no", *(f"xxhash64({column}) AS {column}_hash" for column in columns)
    )
    key_stats_df = hashed_df.groupBy(key).agg(
        F.expr("count(*) AS records"),
        F.expr("min(row_no) AS kept_row_no"),
        F.expr(f"concat_ws('|', {conflict_exprs}) AS conflicts"),
    )
    return key_stats_df.filter("conflicts != ''")
