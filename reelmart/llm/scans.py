"""Compute global ranks and running totals without moving the whole table to a single partition.

The table is range-partitioned and sorted. Each partition is scanned independently and offset by the total
of the preceding partitions. There is one row of totals per partition, which bounds the broadcast size.
Rows that tie on the sort key must be interchangeable, so that task retries produce the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.sources.scratch import stage

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, also used to spread out small but compute-heavy rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_sparse_rank(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a non-negative rank that increases in sort order, with gaps. Materialize the result before reusing it."""
    return rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())


def with_row_index(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add each row's zero-based index in sort order."""
    return compact_ranks(
        stage(with_sparse_rank(rows, order, output_col))[0], output_col
    )


def compact_ranks(rows: DataFrame, rank_col: str) -> DataFrame:
    """Convert materialized ranks from ``with_sparse_rank`` to zero-based row indices.

    Rows may have been filtered out since ranking, provided the last row of each partition remains.
    """
    local_index = F.col(rank_col).bitwiseAND((1 << _ROW_BITS) - 1)
    with_offsets = _with_partition_offsets(
        rows, rank_col, {rank_col: F.max(local_index) + 1}
    )
    return with_offsets.withColumn(
        rank_col, F.col(f"_{rank_col}_before") + local_index
    ).select(*rows.columns)


def with_running_totals(
    rows: DataFrame, order: Sequence[str | Column], **sum_exprs: str
) -> DataFrame:
    """Add a column for each named SQL expression, holding its sum over all preceding rows."""
    staged, _ = stage(with_sparse_rank(rows, order, "_rank"))
    with_offsets = _with_partition_offsets(
        staged, "_rank", {name: F.sum(F.expr(expr)) for name, expr in sum_exprs.items()}
    )
    partition_window = Window.partitionBy("_range").orderBy("_rank")
    totals = [
        (
            F.col(f"_{name}_before") + _exclusive_prefix_sum(expr, partition_window)
        ).alias(name)
        for name, expr in sum_exprs.items()
    ]
    return with_offsets.select(*rows.columns, *totals)


def _exclusive_prefix_sum(expr: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(F.expr(expr)).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _with_partition_offsets(
    rows: DataFrame, rank_col: str, aggregates: dict[str, Column]
) -> DataFrame:
    with_partition_id = rows.withColumn("_range", F.shiftright(rank_col, _ROW_BITS))
    partition_totals = with_partition_id.groupBy("_range").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    offsets = [
        _exclusive_prefix_sum(name, Window.orderBy("_range")).alias(f"_{name}_before")
        for name in aggregates
    ]
    return with_partition_id.join(
        F.broadcast(partition_totals.select("_range", *offsets)), "_range"
    )
