"""Run the business reports against a single warehouse version and save the results."""

import logging
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import franchises, genres, people, platforms, profitability
from reelmart.session import map_concurrently
from reelmart.sources.manifest import Manifest, UnfinishedStageError
from reelmart.sources.scratch import stage
from reelmart.sources.tables import literal_table, read_table, write_table
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.star import Warehouse

log = logging.getLogger(__name__)

REPORT_STAGE = "run_business_reports"

# Slow reports and those that materialize a shared join are scheduled first so that later reports do not block on them.
BUSINESS_REPORTS = {
    report.__name__: report
    for report in (
        people.actor_rolling_rating,
        franchises.franchise_running_profit,
        franchises.sequel_rating_change,
        platforms.platform_top_genres,
        platforms.platform_year_trend,
        people.top_directors_by_genre,
        profitability.roi_percentile,
        genres.genre_rank_and_share,
        profitability.studio_profit_share,
        platforms.platform_top_scored,
        people.top_lead_actors,
        people.top_directors,
        platforms.platform_catalog_size,
        platforms.platform_overlap,
        platforms.exclusive_vs_multi,
        profitability.top_movies_by_decade,
        profitability.yearly_profit_trend,
        profitability.yoy_profit_growth,
        franchises.top_franchises,
        platforms.platform_performance,
        platforms.platform_profit_share,
        platforms.platform_top_profit,
        platforms.platform_avg_score,
        platforms.platform_age_mix,
        platforms.platform_genre_mix,
        genres.genre_performance,
        profitability.top_profit_movies,
        profitability.top_roi_movies,
    )
}
# Reports that can be filtered by a franchise or actor watchlist, mapped to their (name, sequence, metric) columns.
WATCHLIST_REPORTS = {
    "franchise_running_profit": (
        "collection_name",
        "movie_number_in_franchise",
        "running_franchise_profit",
    ),
    "actor_rolling_rating": ("actor", "movie_number", "rolling_avg_rating"),
}

Names = Sequence[str] | None


class _ReportRun(PublishedWarehouse):
    """A warehouse snapshot that materializes each shared join once and reuses it across reports."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._shared: dict[Callable, DataFrame] = {}
        self._building: dict[Callable, Lock] = {}

    def shared(self, build: Callable[[Warehouse], DataFrame]) -> DataFrame:
        with self._building.setdefault(build, Lock()):
            if build not in self._shared:
                self._shared[build], _ = stage(build(self))
        return self._shared[build]


def report_inputs(
    warehouse: PublishedWarehouse,
    names: Names = None,
    franchise_names: Names = None,
    actors: Names = None,
) -> list:
    """Return a report run's dependencies: the warehouse run ID and the selected reports, franchises and actors."""
    selections = (BUSINESS_REPORTS if names is None else names, franchise_names, actors)
    return [
        warehouse.record["run_id"],
        *(None if values is None else sorted(set(values)) for values in selections),
    ]


def run_business_reports(
    spark: SparkSession,
    warehouse_location: str,
    report_location: str,
    names: Names = None,
    franchise_names: Names = None,
    actors: Names = None,
) -> DataFrame:
    """Save each report in ``names`` (default: all) as a separate table and return their row and column counts.

    All reports read the warehouse version that is published when the run starts. ``franchise_names`` and
    ``actors`` filter the running profit and rolling rating reports by exact match; ``None`` disables the filter.
    """
    unknown = sorted(set(names or ()) - set(BUSINESS_REPORTS))
    if unknown:
        raise ValueError(f"Unknown reports: {', '.join(unknown)}")
    warehouse = _ReportRun(spark, warehouse_location)
    watchlists = dict(zip(WATCHLIST_REPORTS, (franchise_names, actors), strict=True))

    def save_report(name: str) -> tuple[str, int, int]:
        report = BUSINESS_REPORTS[name]
        report_df = (
            report(warehouse, watchlists[name])
            if name in watchlists
            else report(warehouse)
        )
        return (
            name,
            write_table(report_df, report_location, name),
            len(report_df.columns),
        )

    inputs = report_inputs(warehouse, names, franchise_names, actors)
    with Manifest(spark, report_location, REPORT_STAGE).writing(inputs) as record:
        shapes = map_concurrently(
            spark,
            save_report,
            (name for name in BUSINESS_REPORTS if names is None or name in names),
        )
        record.update(
            outputs=list(shapes),
            row_counts={name: row_count for name, row_count, _ in shapes.values()},
        )
    return literal_table(
        spark,
        sorted(shapes.values()),
        "report_name string, row_count bigint, column_count int",
    )


def read_saved_report(
    spark: SparkSession, report_location: str, name: str
) -> DataFrame:
    """Read a report saved by the latest run. Raises ``UnfinishedStageError`` unless that run completed and wrote it."""
    if name not in (
        Manifest(spark, report_location, REPORT_STAGE).finished() or {}
    ).get("outputs", ()):
        raise UnfinishedStageError(f"{report_location} holds no finished {name}")
    return read_table(spark, report_location, name)


def run_watchlist_reports(
    spark: SparkSession,
    warehouse_location: str,
    report_location: str,
    franchise_names: Names = None,
    actors: Names = None,
) -> DataFrame:
    """Save the franchise and actor watchlist reports and return the union of their rows.

    A watchlist name with no matches is logged and returned as a single row with ``movie_number`` 0.
    """
    run_business_reports(
        spark,
        warehouse_location,
        report_location,
        list(WATCHLIST_REPORTS),
        franchise_names,
        actors,
    )
    profits_df, ratings_df = (
        read_saved_report(spark, report_location, report).selectExpr(
            f"'{report}' AS report_name",
            f"{name_column} AS chosen_name",
            f"{sequence_column} AS movie_number",
            "movie_id",
            "title",
            "release_year",
            metric_column,
        )
        for report, (
            name_column,
            sequence_column,
            metric_column,
        ) in WATCHLIST_REPORTS.items()
    )
    matched_df = profits_df.unionByName(ratings_df, allowMissingColumns=True)
    watchlists = zip(WATCHLIST_REPORTS, (franchise_names, actors), strict=True)
    requested = {
        (report, name, 0)
        for report, watchlist in watchlists
        for name in watchlist or ()
    }
    requested = literal_table(
        spark, requested, "report_name string, chosen_name string, movie_number int"
    )
    unmatched_df = requested.join(
        matched_df, ["report_name", "chosen_name"], "left_anti"
    )
    for report, name, _ in unmatched_df.collect():
        log.warning("%s has no rows for %r", report, name)
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
