"""Check key constraints and compute control totals for the whole warehouse, reading only key columns.

Every row emits its primary key and its foreign key references. Grouping both by table and key
checks all constraints without a join. Bridge table keys are the most numerous and are never referenced,
so they are aggregated separately and need only one count instead of one per referencing table.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.tables import literal_table, union_all
from reelmart.warehouse.schema import FACT_MOVIES, TABLES, Table
from reelmart.warehouse.star import Warehouse

Totals = dict[str, dict[str, int | None]]

_TOTALS = {
    "row_count": "bigint",
    "key_sum": "decimal(38,0)",
    "movie_count": "bigint",
    "movie_id_sum": "decimal(38,0)",
}
_IS_TOTAL = f"figure IN {tuple(_TOTALS)}"


class IntegrityError(RuntimeError):
    """Raised when a warehouse violates a key constraint or its row counts do not reconcile."""


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, rule, violations) for each violated primary or foreign key constraint; empty if all pass."""
    violations_df = _compute_integrity_metrics(warehouse).filter(f"NOT {_IS_TOTAL}")
    return violations_df.selectExpr(
        "table_name", "figure AS rule", "bigint(amount) AS violations"
    )


def compute_validated_totals(warehouse: Warehouse) -> Totals:
    """Return each table's row count, sum of key columns, distinct movie count and sum of movie IDs.

    Raises ``IntegrityError`` if any primary or foreign key constraint is violated.
    """
    totals = {name: dict.fromkeys(_TOTALS, 0) for name in TABLES}
    violations = []
    for name, metric, value in _compute_integrity_metrics(warehouse).collect():
        if metric in _TOTALS:
            totals[name][metric] = int(value)
        else:
            violations.append(f"{name}: {metric} ({value} rows)")
    if violations:
        raise IntegrityError("; ".join(sorted(violations)))
    for table in TABLES.values():
        if "movie_id" not in table.columns:
            totals[table.name]["movie_count"] = None
    return totals


def build_totals_table(spark: SparkSession, totals: Totals) -> DataFrame:
    """Convert the result of ``compute_validated_totals`` to a DataFrame with one row per table."""
    rows = [
        (
            name,
            metrics["row_count"],
            Decimal(metrics["key_sum"]),
            metrics["movie_count"],
            Decimal(metrics["movie_id_sum"]),
        )
        for name, metrics in totals.items()
    ]
    return literal_table(
        spark, rows, ", ".join(["table_name string", *map(" ".join, _TOTALS.items())])
    )


def _get_foreign_keys(table: Table) -> dict[str, str]:
    """Return a table's foreign keys, including a title's nullable ``movie_id``. The movie table references itself."""
    return {
        **table.parents,
        **({"movie_id": FACT_MOVIES.name} if "movie_id" in table.columns else {}),
    }


def _compute_integrity_metrics(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, figure, amount) for every non-zero control total and violation count."""
    key_dfs, bridge_pk_dfs = [], []
    for table in TABLES.values():
        first_key, second_key, *_ = *table.key, "0"
        pk_expr = (
            f"'{table.name}', bigint({first_key}), bigint({second_key}), string(NULL)"
        )
        fk_exprs = [
            f"'{parent}', bigint({column}), 0L, '{table.name}'"
            for column, parent in _get_foreign_keys(table).items()
        ]
        df = warehouse.table(table)
        if table.parents:
            bridge_pk_dfs.append(_unpivot_keys(df, pk_expr))
            key_dfs.append(_unpivot_keys(df, *fk_exprs))
        else:
            key_dfs.append(_unpivot_keys(df, pk_expr, *fk_exprs))
    child_tables = [table.name for table in TABLES.values() if _get_foreign_keys(table)]
    return _aggregate_key_metrics(union_all(key_dfs), child_tables).union(
        _aggregate_key_metrics(union_all(bridge_pk_dfs), [])
    )


def _unpivot_keys(df: DataFrame, *key_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (owner, first_id, second_id, used_by)"
    )


def _aggregate_key_metrics(keys_df: DataFrame, child_tables: list[str]) -> DataFrame:
    by_key = keys_df.groupBy("owner", "first_id", "second_id")
    by_key = by_key.agg(
        F.expr("first_id IS NULL OR second_id IS NULL AS is_null"),
        F.expr("count_if(used_by IS NULL) AS declared"),
        *(
            F.expr(f"count_if(used_by = '{child}') AS {child}")
            for child in child_tables
        ),
    )
    first_id = "CAST(first_id AS DECIMAL(20, 0))"
    is_movie = f"owner = '{FACT_MOVIES.name}' AND NOT is_null"
    metrics = {
        ("owner", "'row_count'"): "declared",
        ("owner", "'key_sum'"): f"({first_id} + second_id) * declared",
        ("owner", "'null key'"): "if(is_null, declared, 0)",
        ("owner", "'repeated key'"): "if(is_null, 0, greatest(declared - 1, 0))",
    }
    for child in child_tables:
        metrics[f"'{child}'", "'movie_count'"] = f"int({is_movie} AND {child} > 0)"
        metrics[f"'{child}'", "'movie_id_sum'"] = (
            f"if({is_movie}, {first_id} * {child}, NULL)"
        )
        metrics[f"'{child}'", "'not in ' || owner"] = (
            f"if(declared = 0 AND NOT is_null, {child}, 0)"
        )
    sum_exprs = [
        F.expr(f"CAST(sum({expr}) AS DECIMAL(38, 0)) AS amount_{i}")
        for i, expr in enumerate(metrics.values())
    ]
    stack_args = ", ".join(
        f"{table}, {metric}, amount_{i}" for i, (table, metric) in enumerate(metrics)
    )
    stack_expr = f"stack({len(metrics)}, {stack_args}) AS (table_name, figure, amount)"
    return (
        by_key.groupBy("owner")
        .agg(*sum_exprs)
        .selectExpr(stack_expr)
        .filter("amount != 0")
    )
