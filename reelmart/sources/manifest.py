"""A JSON manifest stored alongside a stage's output that records its completion status and input lineage."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from reelmart.sources import files

_MAX_RECORD_BYTES = 1 << 20


class UnfinishedStageError(RuntimeError):
    """Raised when a stage's output is missing, partially written, or was overwritten during a read."""


class Manifest:
    """A stage's manifest, cleared before any output is written and populated once all writes complete."""

    def __init__(self, spark: SparkSession, location: str, stage: str):
        self.spark = spark
        self.location = location
        self.stage = stage
        self._path = f"{location}/_{stage}.json"

    def finished(self) -> dict | None:
        """Return the last run's record if the run completed and its outputs still exist, otherwise None."""
        if not files.exists(self.spark, self._path):
            return None
        try:
            record = json.loads(
                files.read_file_head(self.spark, self._path, _MAX_RECORD_BYTES)
            )
        except ValueError:
            return None
        is_complete = record and set(record["outputs"]) <= set(
            files.list_child_names(self.spark, self.location)
        )
        return record if is_complete else None

    def run_id(self) -> str:
        """Return the completed run's ID, which downstream stages use to detect that their input was rebuilt."""
        record = self.finished()
        if record is None:
            raise UnfinishedStageError(
                f"{self.location} holds no finished output of {self.stage}"
            )
        return record["run_id"]

    @contextmanager
    def writing(self, inputs: list) -> Iterator[dict]:
        """Yield a new run record and commit it on success. The caller adds ``outputs`` and ``row_counts`` to it."""
        files.write_text(self.spark, self._path, "{}")
        record = {"run_id": uuid.uuid4().hex, "inputs": inputs}
        yield record
        files.write_text(self.spark, self._path, json.dumps(record, indent=2))
