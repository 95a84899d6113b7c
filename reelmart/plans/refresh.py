"""Restartable end-to-end pipeline from the raw inputs to a validated warehouse and its reports."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning.extracts import CATALOG_STAGE, MOVIE_STAGE
from reelmart.plans import loading, preprocessing, reporting
from reelmart.sources.manifest import Manifest
from reelmart.sources.raw import RawData
from reelmart.warehouse.published import (
    DATABASE,
    LOAD_STAGE,
    PublishedWarehouse,
    read_version_metadata,
)

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    raw_location: str,
    clean_location: str,
    warehouse_location: str,
    report_location: str | None = None,
    database: str = DATABASE,
    updatable: bool = False,
) -> DataFrame:
    """Refresh the extracts, warehouse and reports, and return the warehouse's control totals.

    A stage is skipped if it has already completed with the same inputs. A restart therefore resumes
    at the interrupted stage, and a changed raw file reruns only its downstream stages.
    ``report_location`` defaults to ``reports`` under the warehouse location.
    A new full load supersedes any incremental changes applied to the previous one.
    """
    raw = RawData(spark, raw_location)
    report_location = report_location or f"{warehouse_location}/reports"

    def get_last_full_load() -> dict | None:
        record = read_version_metadata(spark, warehouse_location)
        record = record and read_version_metadata(
            spark, warehouse_location, record.get("base")
        )
        return record if record and (not updatable or "roi_cap" in record) else None

    _run_stage_if_stale(
        MOVIE_STAGE,
        Manifest(spark, clean_location, MOVIE_STAGE).finished,
        preprocessing.movie_inputs(raw),
        lambda: preprocessing.preprocess_movies(spark, raw_location, clean_location),
    )
    _run_stage_if_stale(
        CATALOG_STAGE,
        Manifest(spark, clean_location, CATALOG_STAGE).finished,
        preprocessing.catalog_inputs(raw, clean_location),
        lambda: preprocessing.preprocess_catalog(spark, raw_location, clean_location),
    )
    load_ran = _run_stage_if_stale(
        LOAD_STAGE,
        get_last_full_load,
        loading.load_inputs(spark, clean_location),
        lambda: loading.load_warehouse(
            spark, clean_location, warehouse_location, database, updatable=updatable
        ),
    )
    warehouse = PublishedWarehouse(spark, warehouse_location)
    if not load_ran:
        # Without a metastore, table registrations do not outlive the session that created them.
        warehouse.register(database)
    _run_stage_if_stale(
        reporting.REPORT_STAGE,
        Manifest(spark, report_location, reporting.REPORT_STAGE).finished,
        reporting.report_inputs(warehouse),
        lambda: reporting.run_business_reports(
            spark, warehouse_location, report_location
        ),
    )
    return warehouse.control_totals().drop("movie_id_sum")


def _run_stage_if_stale(
    name: str,
    get_completed_run: Callable[[], dict | None],
    inputs: list,
    run_stage: Callable[[], object],
) -> bool:
    """Run a stage if it is incomplete or its inputs changed, and return whether it ran. Always logs its row counts."""
    record = get_completed_run()
    is_stale = record is None or record["inputs"] != inputs
    if is_stale:
        run_stage()
        record = get_completed_run()
    log.info(
        "%s %s: %s", name, "done" if is_stale else "up to date", record["row_counts"]
    )
    return is_stale
