"""Materialize intermediate results. Most go to the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory, setting it up if needed."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        if not (current_dir or "").startswith(
            files.qualify_path(spark, shared_dir).rstrip("/") + "/"
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    _application_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(tables: Iterable[DataFrame]) -> Iterator[None]:
    """Persist the DataFrames within the block. The first job to read each one fills a columnar cache for later jobs.

    The cache is stored on executor disks rather than in memory, and lost partitions are recomputed.
    """
    with ExitStack() as stack:
        for df in tables:
            stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
        yield


def stage(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Write a staging table and return it with the row count and SQL aggregate ``metrics`` observed during the write.

    Use this instead of ``checkpoint`` in loops. A checkpoint inherits the planner's size estimate,
    which every join multiplies, whereas a written table is planned using its actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    staging_path = new_scratch_folder(spark, "stage")
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path), observation.get
