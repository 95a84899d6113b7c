"""Entry points that run each batch job, along with its upstream jobs, from a directory of raw inputs.

Outputs go to ``clean``, ``warehouse`` and ``reports`` under ``location``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning.queries import export_clean_movies
from reelmart.plans import (
    incremental,
    loading,
    preprocessing,
    refresh,
    reporting,
    restatement,
)
from reelmart.quality import limits
from reelmart.quality.quarantine import read_quarantine
from reelmart.sources.scratch import new_scratch_folder
from reelmart.warehouse.published import PublishedWarehouse


def preprocess_movies(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write the 20 movie and credit extracts and return their row and column counts."""
    location = location or new_scratch_folder(spark, "run")
    return preprocessing.preprocess_movies(spark, raw_location, f"{location}/clean")


def preprocess_catalog(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write the clean movie extract, then the three catalog extracts, and return the linked catalog rows."""
    location = location or new_scratch_folder(spark, "run")
    export_clean_movies(spark, raw_location, f"{location}/clean")
    return preprocessing.preprocess_catalog(spark, raw_location, f"{location}/clean")


def load_warehouse(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write all extracts, load the warehouse from them and return per-table load metrics."""
    location = location or new_scratch_folder(spark, "run")
    preprocessing.preprocess_movies(spark, raw_location, f"{location}/clean")
    preprocessing.preprocess_catalog(spark, raw_location, f"{location}/clean")
    return loading.load_warehouse(spark, f"{location}/clean", f"{location}/warehouse")


def run_business_reports(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse, save the 28 business reports and return their row and column counts."""
    location = location or new_scratch_folder(spark, "run")
    loading.load_directly(spark, raw_location, f"{location}/warehouse")
    return reporting.run_business_reports(
        spark, f"{location}/warehouse", f"{location}/reports"
    )


def refresh_end_to_end(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Run or resume the full refresh and return the control totals of the published tables."""
    location = location or new_scratch_folder(spark, "run")
    return refresh.refresh(
        spark,
        raw_location,
        f"{location}/clean",
        f"{location}/warehouse",
        f"{location}/reports",
    )


def rejected_rows(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Write all extracts, load them with quarantine enabled and return the rejected rows."""
    location = location or new_scratch_folder(spark, "run")
    preprocessing.preprocess_movies(spark, raw_location, f"{location}/clean")
    preprocessing.preprocess_catalog(spark, raw_location, f"{location}/clean")
    loading.load_warehouse(
        spark, f"{location}/clean", f"{location}/warehouse", quarantine=True
    )
    return read_quarantine(PublishedWarehouse(spark, f"{location}/warehouse"))


def audit_warehouse(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse, run the data quality checks and return every violation."""
    location = location or new_scratch_folder(spark, "run")
    loading.load_directly(spark, raw_location, f"{location}/warehouse")
    return limits.audit_warehouse(spark, f"{location}/warehouse", f"{location}/reports")


def refresh_incremental(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse, apply both change feeds and return each table's control totals and changed row counts."""
    location = location or new_scratch_folder(spark, "run")
    loading.load_directly(spark, raw_location, f"{location}/warehouse", updatable=True)
    return incremental.refresh_incremental(spark, raw_location, f"{location}/warehouse")


def report_restatement(
    spark: SparkSession, raw_location: str, location: str | None = None
) -> DataFrame:
    """Run the reports before and after applying both change feeds and return a comparison of the headline metrics."""
    location = location or new_scratch_folder(spark, "run")
    warehouse_location = f"{location}/warehouse"
    earlier_location = f"{location}/earlier_reports"
    loading.load_directly(spark, raw_location, warehouse_location, updatable=True)
    reporting.run_business_reports(
        spark, warehouse_location, earlier_location, list(restatement.HEADLINE_REPORTS)
    )
    incremental.refresh_incremental(spark, raw_location, warehouse_location)
    return restatement.restate_reports(
        spark, warehouse_location, earlier_location, f"{location}/reports"
    )
