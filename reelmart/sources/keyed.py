"""A Parquet layout that supports key lookups without a full scan.

Each file is sorted by a hash bucket of the key and written with small pages. A filter on the bucket
can then skip non-matching pages using their statistics. The layout requires a sort per file but no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import new_scratch_folder

KEY_BUCKET = "key_bucket"
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}
_NUM_BUCKETS = 1 << 12


def with_key_bucket(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the ``KEY_BUCKET`` column and sort each partition by it, for writing with ``SMALL_PAGE_OPTIONS``."""
    return df.withColumn(KEY_BUCKET, _compute_bucket(key)).sortWithinPartitions(
        KEY_BUCKET
    )


def stage_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Write and return a scratch copy of a table, laid out for repeated key lookups across batches."""
    folder = new_scratch_folder(df.sparkSession, "keyed")
    bucketed_df = with_key_bucket(df, key)
    bucketed_df.write.options(**SMALL_PAGE_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(bucketed_df.schema).parquet(folder)


def prune_to_batch_buckets(
    table_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a table to the buckets of a batch's keys. A table without a bucket column is returned unchanged.

    The bucket IDs, at most ``_NUM_BUCKETS``, are collected to the driver and pushed down to the scan as literals.
    """
    if KEY_BUCKET not in table_df.columns:
        return table_df
    bucket_ids = ", ".join(
        str(bucket)
        for (bucket,) in batch_df.select(_compute_bucket(key)).distinct().collect()
    )
    return table_df.filter(
        f"{KEY_BUCKET} IN ({bucket_ids})" if bucket_ids else "false"
    ).drop(KEY_BUCKET)


def _compute_bucket(key: Sequence[str]) -> Column:
    # Cast to string so that equal numbers of different widths (e.g. int and bigint) hash to the same bucket.
    return F.pmod(
        F.xxhash64(*(F.col(column).cast("string") for column in key)),
        F.lit(_NUM_BUCKETS),
    ).cast("int")
