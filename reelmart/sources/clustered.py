"""Z-order clustering for data skipping on multiple columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import stage
from reelmart.sources.tables import write_table

_BITS_PER_COLUMN = 4


def write_clustered(
    df: DataFrame,
    location: str,
    name: str,
    columns: Sequence[str],
    files: int | None = None,
) -> int:
    """Write a table Z-ordered by ``columns`` and return its row count.

    A plain sort would only help filters on its leading column. Instead, each column is split into
    quantile buckets and the bucket IDs are bit-interleaved, so each file covers a narrow range of
    every column and can be skipped using Parquet min/max statistics. A hash of the whole row is
    the final sort key, which spreads heavily skewed values across multiple files.
    """
    if not 0 < len(columns) * _BITS_PER_COLUMN < 64:
        raise ValueError(
            f"Cluster by 1 to {63 // _BITS_PER_COLUMN} columns, not {len(columns)}"
        )
    df, _ = stage(df)
    dtypes = dict(df.dtypes)
    numeric_exprs = [_to_sortable_number(column, dtypes[column]) for column in columns]
    quantiles = ", ".join(
        str(step / 2**_BITS_PER_COLUMN) for step in range(1, 2**_BITS_PER_COLUMN)
    )
    splits = df.selectExpr(
        *(
            f"percentile_approx({expr}, array({quantiles}), 1000)"
            for expr in numeric_exprs
        )
    ).first()

    numeric_cols = {
        f"_range_{index}": F.expr(expr) for index, expr in enumerate(numeric_exprs)
    }
    bucket_cols = {
        column: F.expr(_range_bucket_expr(column, bounds or []))
        for column, bounds in zip(numeric_cols, splits, strict=True)
    }
    z_value = " | ".join(
        f"shiftleft(bigint(getbit({column}, {bit})), {bit * len(columns) + len(columns) - 1 - index})"
        for index, column in enumerate(bucket_cols)
        for bit in range(_BITS_PER_COLUMN)
    )
    zorder_df = (
        df.withColumns(numeric_cols)
        .withColumns(bucket_cols)
        .selectExpr("*", f"{z_value} AS _cell", "hash(*) AS _tie")
    )
    sort_cols = ["_cell", *columns, "_tie"]
    zorder_df = (
        zorder_df.repartitionByRange(files, *sort_cols)
        if files
        else zorder_df.repartitionByRange(*sort_cols)
    )
    return write_table(
        zorder_df.sortWithinPartitions(*sort_cols).select(*df.columns), location, name
    )


def _to_sortable_number(column: str, sql_type: str) -> str:
    """Build a SQL expression that maps a column to a monotonically non-decreasing double."""
    if sql_type == "string":
        return f"double(conv(hex(rpad(binary({column}), 6)), 16, 10))"
    return f"double(unix_date({column}))" if sql_type == "date" else f"double({column})"


def _range_bucket_expr(column: str, bounds: Sequence[float]) -> str:
    """Build a SQL expression for a column's range bucket ID.

    Nulls go in the lowest bucket. A value that spans multiple buckets is assigned the middle one.
    """
    when_clauses = [f"WHEN {column} IS NULL THEN 0"]
    for bound in sorted(set(bounds)):
        when_clauses.append(
            f"WHEN {column} < double('{bound}') THEN {bounds.index(bound)}"
        )
        if bounds.count(bound) > 1:
            when_clauses.append(
                f"WHEN {column} = double('{bound}') THEN {bounds.index(bound) + bounds.count(bound) // 2}"
            )
    return f"CASE {' '.join(when_clauses)} ELSE {len(bounds)} END"
