"""Platform availability history per title (SCD Type 2) and monthly catalog snapshots per platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.changes.table import IS_DELETED, VERSION_EXPR
from reelmart.cleaning.catalog import PLATFORMS, clean_catalog, unpivot_platforms
from reelmart.operators.keys import last_per_key
from reelmart.operators.sequences import with_sequence_columns
from reelmart.warehouse.rules import conform_schema
from reelmart.warehouse.schema import FACT_STREAMING


def build_availability_history(
    title_platforms: DataFrame, updates: DataFrame, slices: int | None = None
) -> DataFrame:
    """Return one row per title, platform and contiguous availability interval.

    Starts from the ``title_platforms`` snapshot and applies the catalog feed by event time, not arrival time.
    ``available_from`` is null if the interval predates the feed, and ``available_to`` is null if it is still open.
    """
    # A title's state is a bitmask of its platforms. The initial state has a null timestamp, so it sorts first.
    initial_states = title_platforms.groupBy("streaming_id").agg(
        F.expr("timestamp(NULL) AS changed_at"),
        F.expr("bit_or(shiftleft(1, platform_id)) AS mask"),
    )
    mask_expr = " + ".join(
        f"if({platform.raw_flag} = 1, {1 << platform.id}, 0)" for platform in PLATFORMS
    )
    updated_states = (
        updates.filter("id IS NOT NULL")
        .groupBy(F.expr("id AS streaming_id"), "changed_at")
        .agg(F.expr(f"max_by(if({IS_DELETED}, 0, {mask_expr}), update_id) AS mask"))
    )
    states = with_sequence_columns(
        initial_states.unionByName(updated_states),
        ["streaming_id"],
        ["changed_at"],
        lags={"previous": ("mask", 1)},
        slices=slices,
    )
    changed_flags = [
        f"getbit(mask ^ coalesce(previous, 0), {platform.id}) AS {platform.flag}"
        for platform in PLATFORMS
    ]
    transitions = unpivot_platforms(
        states.selectExpr("*", *changed_flags), "streaming_id", "changed_at"
    ).drop("platform_id")

    # Transitions alternate, so odd positions open an interval and even positions close it.
    partition_cols = ["streaming_id", "platform_name"]
    return (
        with_sequence_columns(
            transitions, partition_cols, ["changed_at"], slices=slices
        )
        .groupBy(*partition_cols, F.expr("int((position + 1) div 2) AS stay_no"))
        .agg(
            F.expr("max(changed_at) FILTER (WHERE position % 2 = 1) AS available_from"),
            F.expr("max(changed_at) FILTER (WHERE position % 2 = 0) AS available_to"),
        )
    )


def build_monthly_snapshots(
    titles: DataFrame, title_platforms: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return month-end title count, exclusives, mean score, gains and losses per platform and UTC month with changes.

    Titles are not forward-filled across months. Each month-end state contributes its delta from the title's
    previous state, and running sums over one row per month and platform give the totals.
    """
    flags = [platform.flag for platform in PLATFORMS]
    initial_flags = (
        F.expr(f"max(int(platform_id = {platform.id})) AS {platform.flag}")
        for platform in PLATFORMS
    )
    scores = titles.select("streaming_id", "rt_score")
    initial_states = (
        title_platforms.groupBy("streaming_id")
        .agg(*initial_flags)
        .join(scores, "streaming_id")
    )
    # Derive the month from epoch days so that it does not depend on the session time zone.
    month_expr = "trunc(date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))), 'month') AS month_start"
    records = clean_catalog(updates.filter("id IS NOT NULL")).selectExpr(
        "*", month_expr, VERSION_EXPR
    )
    records = conform_schema(
        records, FACT_STREAMING, carry=["month_start", "version", "is_deleted"]
    )
    month_end_states = last_per_key(
        records, ["streaming_id", "month_start"], "version"
    ).selectExpr(
        *scores.columns,
        "month_start",
        *(f"int({flag} = 1 AND NOT {IS_DELETED}) AS {flag}" for flag in flags),
    )

    states = month_end_states.unionByName(initial_states, allowMissingColumns=True)
    platform_metric_entries = ", ".join(
        f"""'{platform.name}', struct(
            {platform.flag} AS titles,
            {platform.flag} * int({" + ".join(flags)} = 1) AS exclusive_titles,
            {platform.flag} * int(rt_score IS NOT NULL) AS scored,
            {platform.flag} * coalesce(rt_score, 0) AS score)"""
        for platform in PLATFORMS
    )
    platform_states = (
        states.withColumn("shares", F.expr(f"map({platform_metric_entries})"))
        .withColumn(
            "earlier",
            F.expr("lag(shares) OVER (PARTITION BY streaming_id ORDER BY month_start)"),
        )
        .selectExpr("month_start", "earlier", "explode(shares) AS (platform_name, own)")
    )
    metrics = ("titles", "exclusive_titles", "scored", "score")
    delta_exprs = {
        metric: f"own.{metric} - coalesce(earlier[platform_name].{metric}, 0)"
        for metric in metrics
    }
    monthly_deltas = platform_states.groupBy("month_start", "platform_name").agg(
        *(F.expr(f"sum({delta_exprs[metric]}) AS {metric}") for metric in metrics),
        F.expr(f"count_if({delta_exprs['titles']} > 0) AS gained_titles"),
        F.expr(f"count_if({delta_exprs['titles']} < 0) AS lost_titles"),
    )
    cumulative_window = "OVER (PARTITION BY platform_name ORDER BY month_start)"
    return (
        monthly_deltas.withColumns(
            {metric: F.expr(f"sum({metric}) {cumulative_window}") for metric in metrics}
        )
        .filter("month_start IS NOT NULL")
        .selectExpr(
            "* EXCEPT (scored, score)",
            "try_divide(double(score), scored) AS avg_rt_score",
        )
    )
