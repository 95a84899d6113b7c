"""Versioned warehouse publishing. A location holds numbered versions, and readers see the latest committed one.

Published versions are immutable. A load writes a new version alongside them, validates its keys,
commits it, and only then points the catalog tables at it. A failure at any step therefore never
exposes a partially written table to readers.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelmart.quality.integrity import build_totals_table, compute_validated_totals
from reelmart.session import map_concurrently
from reelmart.sources import files
from reelmart.sources.manifest import Manifest, UnfinishedStageError
from reelmart.warehouse.schema import TABLES
from reelmart.warehouse.star import StoredWarehouse

LOAD_STAGE = "load_warehouse"
DATABASE = "reelmart"

_VERSION_PATTERN = re.compile(r"version-(\d+)-\w+")
# Prevents concurrent loads in one session from interleaving their updates to the same catalog tables.
_PUBLISH_LOCK = Lock()


class PublishedWarehouse(StoredWarehouse):
    """A snapshot of one committed version (the latest by default), unaffected by versions published later."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name_collation: str | None = None,
        version: str | None = None,
    ):
        metadata = read_version_metadata(spark, location, version)
        if metadata is None:
            raise UnfinishedStageError(
                f"{location} holds no finished {version or 'warehouse'}"
            )
        super().__init__(spark, f"{location}/{metadata['version']}", name_collation)
        self.root = location
        self.record = metadata

    def control_totals(self) -> DataFrame:
        """Return each table's row count and key sums, as recorded when this version was validated."""
        return build_totals_table(self.spark, self.record["totals"])

    def register(self, database: str = DATABASE) -> None:
        """Register this version's tables in the Spark catalog as ``database.table``."""
        spark = self.spark
        # Qualify the paths, since the catalog would resolve relative ones against its own directory.
        root_path, version_path = (
            files.qualify_path(spark, location)
            for location in (self.root, self.location)
        )

        def register_table(name: str) -> None:
            table = f"{database}.{name}"
            location = f"{version_path}/{name}"
            if not spark.catalog.tableExists(table):
                create_sql = f"CREATE TABLE IDENTIFIER(?) ({TABLES[name].schema}) USING parquet LOCATION ?"
                spark.sql(create_sql, [table, location])
            elif spark.catalog.getTable(table).tableType == "EXTERNAL":
                spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, location])
            else:
                raise FileExistsError(
                    f"Refusing to replace {table}: it was not published by a load"
                )

        with _PUBLISH_LOCK:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [database, root_path],
            )
            map_concurrently(spark, register_table, TABLES)


def read_version_metadata(
    spark: SparkSession, location: str, version: str | None = None
) -> dict | None:
    """Return the manifest metadata of a committed version (the latest by default), or None if there is none."""
    names = (
        [version] if version else [name for _, name in _list_versions(spark, location)]
    )
    return next(
        filter(
            None,
            (
                Manifest(spark, f"{location}/{name}", LOAD_STAGE).finished()
                for name in names
            ),
        ),
        None,
    )


@contextmanager
def publishing(
    spark: SparkSession, location: str, inputs: list[str], database: str
) -> Iterator[tuple[StoredWarehouse, dict]]:
    """Yield an empty warehouse and its metadata for a new version, then validate and publish it on success."""
    latest_number, _ = max(_list_versions(spark, location), default=(0, ""))
    version = f"version-{latest_number + 1}-{uuid.uuid4().hex[:8]}"
    staged_warehouse = StoredWarehouse(spark, f"{location}/{version}")
    with Manifest(spark, staged_warehouse.location, LOAD_STAGE).writing(
        inputs
    ) as metadata:
        yield staged_warehouse, metadata
        totals = compute_validated_totals(staged_warehouse)
        row_counts = {name: metrics["row_count"] for name, metrics in totals.items()}
        metadata.update(
            version=version, outputs=list(TABLES), row_counts=row_counts, totals=totals
        )
    PublishedWarehouse(spark, location).register(database)


def _list_versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Return (number, directory name) for every version, committed or not, latest first."""
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, files.list_child_names(spark, location))
    )
    return sorted(((int(match[1]), match[0]) for match in matches), reverse=True)
