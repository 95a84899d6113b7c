"""Data quality checks on warehouse values: required names, relational database length limits and valid ranges."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import PLATFORMS
from reelmart.sources.tables import literal_table, store, union_all
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.schema import FACT_STREAMING, MOVIE_PLATFORMS, TABLES
from reelmart.warehouse.star import Warehouse

log = logging.getLogger(__name__)

FINDINGS = "audit_findings"
SUMMARY = "audit_summary"


class Check(NamedTuple):
    """A column check, with SQL expressions for the value to report (``observed``) and the violation (``offends``)."""

    column: str
    rule: str
    observed: str
    offends: str


def _not_null_check(column: str) -> Check:
    return Check(column, "missing", "NULL", f"{column} IS NULL")


def _max_length_check(column: str, most: int) -> Check:
    return Check(column, "too_long", f"length({column})", f"length({column}) > {most}")


def _max_text_bytes_check(column: str) -> Check:
    return Check(
        column, "too_long", f"octet_length({column})", f"octet_length({column}) > 65535"
    )


def _range_check(column: str, most: int | None = None) -> Check:
    return Check(
        column,
        "out_of_range",
        column,
        f"{column} < 0" + (f" OR {column} > {most}" if most else ""),
    )


# Column constraints by table.
CHECKS = {
    "fact_movies": (
        _not_null_check("title"),
        _max_length_check("title", 255),
        _max_length_check("poster_path", 255),
        _max_length_check("original_language", 10),
        _max_text_bytes_check("overview"),
        *map(_range_check, ("budget", "revenue", "runtime", "vote_count")),
        _range_check("vote_average", 10),
    ),
    "fact_streaming_movies": (
        _not_null_check("title"),
        _max_length_check("title", 500),
        _range_check("rt_score", 100),
        *(_range_check(platform.flag, 1) for platform in PLATFORMS),
        Check(
            "platform_count",
            "inconsistent",
            "platform_count",
            "platform_count != coalesce(offers, 0)",
        ),
    ),
    "dim_genres": (_not_null_check("genre_name"), _max_length_check("genre_name", 100)),
    "dim_collections": (
        _not_null_check("collection_name"),
        _max_text_bytes_check("collection_name"),
    ),
    "dim_companies": (
        _not_null_check("company_name"),
        _max_text_bytes_check("company_name"),
    ),
    "dim_people": (
        _not_null_check("person_name"),
        _max_length_check("person_name", 500),
    ),
    "bridge_movie_cast": (_max_length_check("character_name", 500),),
}


def find_check_violations(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, row_id, second_id, column_name, rule, observed) per violation, scanning each table once."""
    violation_dfs = []
    for name, checks in CHECKS.items():
        df = warehouse.table(TABLES[name])
        if name == FACT_STREAMING.name:
            platform_counts_df = (
                warehouse.links(MOVIE_PLATFORMS)
                .groupBy("streaming_id")
                .agg(F.expr("count(*) AS offers"))
            )
            df = df.join(platform_counts_df, "streaming_id", "left")
        first_key, second_key, *_ = *TABLES[name].key, "NULL"
        violation_exprs = ", ".join(
            f"if({check.offends}, struct('{check.column}', '{check.rule}', double({check.observed}) AS col3), NULL)"
            for check in checks
        )
        violation_dfs.append(
            df.filter(" OR ".join(check.offends for check in checks)).selectExpr(
                f"'{name}' AS table_name",
                f"{first_key} AS row_id",
                f"bigint({second_key}) AS second_id",
                f"inline(array_compact(array({violation_exprs}))) AS (column_name, rule, observed)",
            )
        )
    return union_all(violation_dfs)


def audit_warehouse(
    spark: SparkSession, warehouse_location: str, report_location: str
) -> DataFrame:
    """Check the published warehouse, save the violations and a per-check summary, and return the violations."""
    warehouse = PublishedWarehouse(spark, warehouse_location)
    violations_df = store(find_check_violations(warehouse), report_location, FINDINGS)
    counts = {
        row[:-1]: row[-1]
        for row in violations_df.groupBy("table_name", "column_name", "rule")
        .count()
        .collect()
    }
    check_keys = [
        (name, check.column, check.rule)
        for name, checks in CHECKS.items()
        for check in checks
    ]
    summary = [
        (*key, warehouse.record["row_counts"][key[0]], counts.get(key, 0))
        for key in check_keys
    ]
    for summary_row in summary:
        log.info("%s.%s, %s: %d rows checked, %d offend", *summary_row)
    schema = "table_name string, column_name string, rule string, checked_rows bigint, offending_rows bigint"
    store(literal_table(spark, summary, schema).coalesce(1), report_location, SUMMARY)
    return violations_df
