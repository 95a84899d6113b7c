"""Stream files from an input directory and pass each micro-batch to a job."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.cleaning.catalog import MATCH_KEY
from reelmart.sources.keyed import stage_by_key
from reelmart.sources.raw import CATALOG_UPDATES, CREDITS, MOVIE_UPDATES, RawSource
from reelmart.streaming.cast import CastIngest
from reelmart.streaming.catalog import CatalogLinker, DailyMatchRate
from reelmart.streaming.yearly_profit import YearlyProfit
from reelmart.warehouse.derived import DerivedWarehouse

# Maps each stream name to its source and a job factory that takes a warehouse and a state location.
STREAMS = {
    "cast": (
        CREDITS,
        lambda dwh, path: CastIngest(
            path, stage_by_key(dwh.movies.select("movie_id"), ["movie_id"])
        ),
    ),
    "yearly-profit": (
        MOVIE_UPDATES,
        lambda dwh, path: YearlyProfit(dwh.spark, path).seed(dwh.movies),
    ),
    "link-catalog": (
        CATALOG_UPDATES,
        lambda dwh, path: CatalogLinker(path, _stage_match_index(dwh)),
    ),
    "daily-match-rate": (
        CATALOG_UPDATES,
        lambda dwh, path: DailyMatchRate(path, _stage_match_index(dwh)),
    ),
}


class StreamJob(Protocol):
    """A streaming job that stores its tables under ``location``. Batch processing must be idempotent.

    Records can arrive arbitrarily late, so no watermark could ever expire streaming state. Jobs
    therefore persist their state in their own Parquet tables instead of a state store.
    """

    location: str

    def process(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def read_raw_stream(
    spark: SparkSession, path: str, source: RawSource, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the raw source's schema."""
    reader = spark.readStream.schema(source.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(path)


def start(
    stream_df: DataFrame, job: StreamJob, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a job. It triggers every ``interval`` (e.g. '1 minute') if given, or stops once caught up."""
    writer = stream_df.writeStream.foreachBatch(job.process).option(
        "checkpointLocation", f"{job.location}/_progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available_batches(stream_df: DataFrame, job: StreamJob) -> DataFrame:
    """Process all data that has arrived since the job's last run and return its output table."""
    start(stream_df, job).awaitTermination()
    return job.read()


def run_stream(
    spark: SparkSession,
    name: str,
    raw_location: str,
    inbox_location: str,
    state_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on the inbox files, with the raw movies as reference data, and return its output table."""
    source, job_factory = STREAMS[name]
    job = job_factory(DerivedWarehouse.at(spark, raw_location), state_location)
    start(
        read_raw_stream(spark, inbox_location, source), job, interval
    ).awaitTermination()
    return job.read()


def _stage_match_index(warehouse: DerivedWarehouse) -> DataFrame:
    return stage_by_key(warehouse.match_index, MATCH_KEY)
