"""Primary and foreign keys, enforced by transformations because Parquet has no constraints."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.session import run_concurrently, map_concurrently
from reelmart.sources.keyed import prune_to_batch_buckets
from reelmart.sources.scratch import stage

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_function: str,
    order: str,
    *extra_aggs: Column,
) -> DataFrame:
    # Aggregate each column separately rather than as a struct, so that unused columns are pruned from the scan.
    value_aggs = [
        F.expr(f"{agg_function}({column}, {order}) AS {column}")
        for column in rows.columns
        if column not in key
    ]
    return (
        rows.groupBy(*key).agg(*value_aggs, *extra_aggs)
        if value_aggs or extra_aggs
        else rows.distinct()
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest ``order`` for each key; tied rows must be identical.

    Duplicates are partially aggregated before the shuffle, so a hot key costs one row per task.
    """
    return _deduplicate_by_key(rows, key, "min_by", order)


def last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the largest ``order`` for each key; tied rows must be identical."""
    return _deduplicate_by_key(rows, key, "max_by", order)


def reset_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, leaving the rows and partitions unchanged."""
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys, keeping the columns of ``rows`` first.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a table just aggregated by the join key. It also skips the split if a
    later step relies on the partitioning, unless the session allows an extra shuffle; in other sessions
    the result's partitioning is hidden too. A side that Spark finds small enough is still broadcast instead.
    """
    key_aliases = {column: f"_{column}_key" for column in on}
    condition = F.expr(
        " AND ".join(f"{column} = {alias}" for column, alias in key_aliases.items())
    )
    joined = rows.join(
        reset_output_partitioning(other.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())
    return (
        joined
        if rows.sparkSession.conf.get(_FORCE_SKEW_JOIN_SETTING) == "true"
        else reset_output_partitioning(joined)
    )


def filter_to_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose join key appears in the batch.

    An outer or anti join can never broadcast its left side. This semi join can broadcast a small
    batch, so applying it first means that the table is only scanned rather than shuffled. If the table
    was stored using ``with_key_bucket``, only the pages that can contain the batch's keys are scanned.
    """
    return skew_safe_join(
        prune_to_batch_buckets(table, batch, on),
        batch.select(*on).distinct(),
        on,
        "left_semi",
    )


def _any_null_condition(key: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{column} IS NULL" for column in key) + ")"


def enforce_primary_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Drop rows with a null in the key, and keep the first row for each remaining key."""
    return first_per_key(rows.filter(f"NOT {_any_null_condition(key)}"), key, order)


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` exists in the parent, where it is the primary key."""
    return skew_safe_join(child, parent.select(key), [key], "left_semi")


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows that ``enforce_foreign_key`` rejects."""
    return skew_safe_join(child, parent.select(key), [key], "left_anti")


def find_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that are in the child but not in the parent.

    The result is usually small enough to broadcast even when the parent is not, so joining it avoids shuffling the child.
    """
    child_keys = child.select(key).filter(f"{key} IS NOT NULL").distinct()
    return stage(child_keys.join(parent.select(key), key, "left_anti"))[0]


def find_duplicate_key_prefixes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct first-column values of all duplicated keys. That column must not be null."""
    return stage(
        rows.groupBy(*key).count().filter("count > 1").select(key[0]).distinct()
    )[0]


def deduplicate_by_key_prefix(
    rows: DataFrame, prefixes: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` only to the rows matching ``prefixes``, the result of ``find_duplicate_key_prefixes``.

    ``deduplicate`` must only merge rows with the same key. When duplicates are rare the prefixes
    are broadcast, so all other rows pass through without a shuffle.
    """
    (prefix_column,) = prefixes.columns
    return find_orphan_rows(rows, prefixes, prefix_column).unionByName(
        deduplicate(enforce_foreign_key(rows, prefixes, prefix_column))
    )


def nullify_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Keep every child row, but set ``key`` to null where it is missing from the parent."""
    joined = skew_safe_join(
        child, parent.selectExpr(key, f"{key} AS _found"), [key], "left"
    )
    return joined.withColumn(key, F.col("_found")).drop("_found")


def audit_keys(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    parents: Mapping[str, DataFrame],
    denied: str = "false",
    known_missing: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return each key's first row, with the key's row count in ``copies`` and its validation status in ``verdict``.

    The status is the first that applies of 'null_key', 'denied' (the given condition holds),
    'orphan' (a column named in ``parents`` has a value missing from that parent) and 'loaded'.
    Pass ``known_missing`` to skip the search for those values: it maps each column to the result
    of ``find_missing_keys`` for these rows or a superset of them.
    """
    deduplicated = _deduplicate_by_key(
        rows, key, "min_by", order, F.expr("count(*) AS copies")
    )
    return _with_validation_status(
        deduplicated,
        key,
        _find_missing_parent_keys(rows, parents, known_missing),
        denied,
    )


def validate_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    parents: Mapping[str, DataFrame],
    denied: str = "false",
    known_missing: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a ``verdict`` to every row: the ``audit_keys`` status for a key's first row, and 'repeated_key' for later ones.

    ``order`` must be unique. Only the keys are aggregated. The rows are then joined only to the duplicate
    keys and the missing parent keys, so wide rows with few violations need no shuffle.
    """
    grouped = rows.filter(f"NOT {_any_null_condition(key)}").groupBy(*key)
    duplicate_keys = grouped.agg(
        F.expr(f"min({order}) AS _first"), F.expr("count(*) AS copies")
    ).filter("copies > 1")
    (first_occurrences, _), missing_keys = run_concurrently(
        rows.sparkSession,
        lambda: stage(duplicate_keys.drop("copies")),
        lambda: _find_missing_parent_keys(rows, parents, known_missing),
    )
    return _with_validation_status(
        skew_safe_join(rows, first_occurrences, key, "left"),
        key,
        missing_keys,
        denied,
        f"{order} != _first",
    ).drop("_first")


def _find_missing_parent_keys(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    known_missing: Mapping[str, DataFrame] | None,
) -> dict[str, DataFrame]:
    if known_missing is not None:
        return {column: known_missing[column] for column in parents}
    return map_concurrently(
        rows.sparkSession,
        lambda column: find_missing_keys(rows, parents[column], column),
        parents,
    )


def _with_validation_status(
    rows: DataFrame,
    key: Sequence[str],
    missing_keys: Mapping[str, DataFrame],
    denied: str,
    duplicate_condition: str = "false",
) -> DataFrame:
    flag_columns = [f"_{column}_missing" for column in missing_keys]
    for (column, missing_values), flag_column in zip(
        missing_keys.items(), flag_columns, strict=True
    ):
        rows = skew_safe_join(
            rows,
            missing_values.selectExpr(column, f"true AS {flag_column}"),
            [column],
            "left",
        )
    status_expr = f"""
        CASE WHEN {_any_null_condition(key)} THEN 'null_key'
             WHEN {duplicate_condition} THEN 'repeated_key'
             WHEN {denied} THEN 'denied'
             WHEN {" OR ".join(flag_columns) or "false"} THEN 'orphan'
             ELSE 'loaded'
        END"""
    return rows.withColumn("verdict", F.expr(status_expr)).drop(*flag_columns)
