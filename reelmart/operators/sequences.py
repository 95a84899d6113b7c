"""Ordered windows over groups of any size.

A window partitioned by a key sends the whole group to one task. Here the rows are first range
partitioned by key and order into evenly sized *slices*, so that a large group spans many. Windows run
within each slice, and the results are then combined with the carry-over from the group's earlier slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import checkpoint


def with_sequence_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    lags: Mapping[str, tuple[str, int]] | None = None,
    totals: Mapping[str, str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``.

    ``order`` is ascending with nulls first. ``lags`` maps an output column to a source column and
    a lag offset. ``totals`` maps an output column to the source column of a running total, which
    includes the current row and its ties. ``slices`` overrides the number of slices that Spark would choose.
    """
    lags, totals = lags or {}, totals or {}
    partitioned = (
        df.repartitionByRange(slices, *by, *order)
        if slices
        else df.repartitionByRange(*by, *order)
    )
    slice_keys = ["_slice", *by]
    slice_window = _build_over_clause(slice_keys, order)
    full_slice_window = _build_over_clause(
        slice_keys, order, up_to="UNBOUNDED FOLLOWING"
    )
    group_window = _build_over_clause(by, ["_slice"])
    full_group_window = _build_over_clause(by, ["_slice"], up_to="UNBOUNDED FOLLOWING")
    prior_slices_window = _build_over_clause(by, ["_slice"], up_to="1 PRECEDING")

    local_exprs = [
        f"row_number() {slice_window} AS _position",
        f"count(*) {full_slice_window} AS _size",
    ]
    carry_exprs = [
        f"sum(_size) {prior_slices_window} AS _rows_before",
        f"sum(_size) {full_group_window} AS _group_size",
    ]
    output_exprs = [
        "_position + coalesce(_rows_before, 0) AS position",
        "coalesce(_group_size, _size) AS group_size",
    ]
    for name, column in totals.items():
        local_exprs.append(f"sum({column}) {slice_window} AS _{name}")
        carry_exprs.append(f"sum(_{name}) {prior_slices_window} AS _{name}_before")
        output_exprs.append(
            f"coalesce(_{name} + _{name}_before, _{name}, _{name}_before) AS {name}"
        )
    for name, (column, lag_offset) in lags.items():
        # Both arrays list values latest first, limited to the rows that exist.
        offsets = range(1, lag_offset + 1)
        lagged_values = ", ".join(
            f"lag({column}, {offset}) {slice_window}" for offset in offsets
        )
        local_exprs.append(
            f"slice(array({column}, {lagged_values}), 1, row_number() {slice_window}) AS _{name}"
        )
        prior_slice_tails = ", ".join(
            f"coalesce(lag(_{name}, {offset}) {group_window}, array())"
            for offset in offsets
        )
        carry_exprs.append(f"concat({prior_slice_tails}) AS _{name}_before")
        output_exprs.append(
            f"get(concat(_{name}, coalesce(_{name}_before, array())), {lag_offset}) AS {name}"
        )

    # Range boundaries are sampled, so checkpoint to ensure that both consumers see the same slices.
    sliced = checkpoint(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice").selectExpr(
            "*", *local_exprs
        )
    )
    carry_over = (
        sliced.filter("_position = _size")
        .selectExpr(
            *(f"{key} AS _carry_{key}" for key in slice_keys), "_size", *carry_exprs
        )
        .filter("_group_size > _size")
        .drop("_size")
    )
    # Only a slice's first and last group can span other slices, so at most two rows per slice are broadcast.
    join_condition = F.expr(
        " AND ".join(f"{key} <=> _carry_{key}" for key in slice_keys)
    )
    return sliced.join(F.broadcast(carry_over), join_condition, "left").selectExpr(
        *df.columns, *output_exprs
    )


def _build_over_clause(
    partition_by: Sequence[str], order: Sequence[str], up_to: str | None = None
) -> str:
    frame = f" ROWS BETWEEN UNBOUNDED PRECEDING AND {up_to}" if up_to else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)}{frame})"
