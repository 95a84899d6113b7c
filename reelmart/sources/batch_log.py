"""An append-only Parquet table of numbered batches with exactly-once writes."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import files
from reelmart.sources.keyed import KEY_BUCKET, SMALL_PAGE_OPTIONS, with_key_bucket

_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")
_COMMITTED = "_COMMITTED"


class _BatchRange(NamedTuple):
    first: int
    last: int


class BatchLog:
    """A log of batch ranges, each stored in a ``batches-<first>-<last>`` folder with a commit marker.

    Only committed folders are visible and they are immutable, so readers never see a partial batch.
    A batch replayed after a crash is detected by its ID. ``combine`` merges rows from multiple
    batches, for example by keeping the latest record per key or by summing counts. Every
    ``fan_in``-th batch compacts the preceding ranges, which keeps both read and write amplification
    logarithmic. If ``key`` is given, each range is sorted by key bucket for efficient lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 16,
        key: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.location = location
        self.combine = combine
        self.fan_in = fan_in
        self.key = key
        self._schema = None

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if the log is empty."""
        ranges = self._runs()
        return ranges[0].last + 1 if ranges else 0

    def append(
        self, df: DataFrame, batch_id: int | None = None, *, whole: bool = False
    ) -> None:
        """Append a batch, using the next batch ID by default. IDs up to the last committed one are skipped.

        If ``whole`` is set, run a full compaction so that the new folder contains the entire table.
        """
        ranges = self._runs()
        next_id = ranges[0].last + 1 if ranges else 0
        current_id = next_id if batch_id is None else batch_id
        if current_id < next_id:
            return
        compaction_size = 1
        while (current_id + 1) % (compaction_size * self.fan_in) == 0:
            compaction_size *= self.fan_in
        ranges_to_compact = [
            r for r in ranges if whole or r.last > current_id - compaction_size
        ]
        df = self.combine(df)
        if ranges_to_compact:
            df = self.combine(
                self._scan(ranges_to_compact).drop(KEY_BUCKET).unionByName(df)
            )
        self._commit(
            df,
            _BatchRange(
                ranges_to_compact[-1].first if ranges_to_compact else current_id,
                current_id,
            ),
        )

    def replace(self, df: DataFrame) -> None:
        """Commit a batch that supersedes all earlier batches."""
        self._commit(df, _BatchRange(0, self.next_batch_id()))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the combined rows of all batches, or of those with IDs below ``before``; None if there are none."""
        ranges = self._runs(before)
        if not ranges:
            return None
        df = self._scan(ranges).drop(KEY_BUCKET)
        return df if len(ranges) == 1 else self.combine(df)

    def scan(self, before: int | None = None) -> DataFrame | None:
        """Like ``read``, but skip ``combine`` and keep any key bucket column so that callers can filter first."""
        ranges = self._runs(before)
        return self._scan(ranges) if ranges else None

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.location}/batches-{batch_range.first}-{batch_range.last}"

    def _runs(self, before: int | None = None) -> list[_BatchRange]:
        """List the committed batch ranges that no later range supersedes, newest first."""
        matches = filter(
            None,
            map(
                _FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.location),
            ),
        )
        ranges = []
        for batch_range in sorted(
            (_BatchRange(*map(int, match.groups())) for match in matches),
            key=lambda r: -r.last,
        ):
            is_eligible = before is None or batch_range.last < before
            if is_eligible and files.exists(
                self.spark, f"{self._folder(batch_range)}/{_COMMITTED}"
            ):
                ranges.append(batch_range)
                before = batch_range.first
        return ranges

    def _scan(self, ranges: list[_BatchRange]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self._folder, ranges))

    def _commit(self, df: DataFrame, batch_range: _BatchRange) -> None:
        df, options = (
            (with_key_bucket(df, self.key), SMALL_PAGE_OPTIONS)
            if self.key
            else (df, {})
        )
        df.write.options(**options).parquet(self._folder(batch_range), mode="overwrite")
        files.write_text(self.spark, f"{self._folder(batch_range)}/{_COMMITTED}", "")
        self._schema = df.schema
