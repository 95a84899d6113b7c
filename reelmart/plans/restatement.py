"""Rerun the reports after a warehouse change and compare the headline metrics and top-N lists with an earlier run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.reporting import run_business_reports, read_saved_report
from reelmart.sources import files
from reelmart.sources.tables import store, union_all

RESTATEMENT = "report_restatement"

# The reports to compare, mapped to their (grouping key, movie count) columns.
HEADLINE_REPORTS = {
    "yearly_profit_trend": ("release_year", "movies_released"),
    "genre_performance": ("genre_name", "movie_count"),
    "top_franchises": ("collection_name", "movies_in_franchise"),
    "top_directors": ("director", "movies_directed"),
    "top_lead_actors": ("actor", "movies"),
    "platform_performance": ("platform_name", "matched_titles"),
}
_SIDES = ("before", "after")
_METRICS = ("count", "profit", "rating", "roi")
_STATUS = """
    CASE WHEN before IS NULL THEN 'entered' WHEN after IS NULL THEN 'left' WHEN before = after THEN 'same'
         ELSE 'changed' END AS status"""


def restate_reports(
    spark: SparkSession,
    warehouse_location: str,
    earlier_location: str,
    report_location: str,
) -> DataFrame:
    """Regenerate all reports, save a comparison with the earlier reports alongside them, and return the comparison."""
    if files.qualify_path(spark, earlier_location) == files.qualify_path(
        spark, report_location
    ):
        raise ValueError(
            "The new reports must not replace the earlier ones that they are compared with"
        )
    before_df = _read_headline_metrics(spark, earlier_location, "before")
    run_business_reports(spark, warehouse_location, report_location)
    after_df = _read_headline_metrics(spark, report_location, "after")
    metric_exprs = (
        f"{side}.{metric} AS {metric}_{side}" for metric in _METRICS for side in _SIDES
    )
    return store(
        before_df.join(after_df, "key", "full").selectExpr(
            "key.*", _STATUS, *metric_exprs
        ),
        report_location,
        RESTATEMENT,
    )


def _read_headline_metrics(
    spark: SparkSession, report_location: str, side: str
) -> DataFrame:
    """Read per-group metrics from the saved reports. Keys and metrics are wrapped in structs for null-safe equality."""
    return union_all(
        read_saved_report(spark, report_location, name).select(
            F.expr(
                f"struct('{name}' AS report_name, string({key_column}) AS group_name) AS key"
            ),
            F.expr(
                f"struct({count_column} AS count, total_profit AS profit, avg_rating AS rating, avg_roi AS roi) AS {side}"
            ),
        )
        for name, (key_column, count_column) in HEADLINE_REPORTS.items()
    )
