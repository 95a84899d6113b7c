"""Incremental updates to the movie fact table from the movie change feed."""

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart.changes.table import VERSION_EXPR, MergeOnReadTable, to_change_records
from reelmart.cleaning.movies import clean_movies, with_metrics, with_roi_cap
from reelmart.operators.keys import last_per_key
from reelmart.sources import files
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.rules import drop_denied_ids, to_movie_facts
from reelmart.warehouse.schema import FACT_MOVIES


def get_latest_movie_facts(
    updates: DataFrame, roi_cap: float | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each movie's latest update as a fact row with ``version`` and ``is_deleted``, using full-load rules."""
    movies = with_roi_cap(with_metrics(drop_denied_ids(clean_movies(updates))), roi_cap)
    latest = last_per_key(movies.selectExpr("*", VERSION_EXPR), ["movie_id"], "version")
    return to_movie_facts(latest, carry=["version", "is_deleted", *carry])


class MovieFacts:
    """The stored movie fact table. The ROI cap is fixed at creation, so rows without updates never change."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = MergeOnReadTable(
            spark, f"{location}/{FACT_MOVIES.name}", "movie_id"
        )
        self._cap_file = f"{self.table.location}/_roi_cap.json"

    @classmethod
    def create(cls, warehouse: DerivedWarehouse, location: str) -> "MovieFacts":
        """Write a warehouse's movie facts as the initial snapshot."""
        facts = cls(warehouse.spark, location)
        facts.table.create(warehouse.table(FACT_MOVIES))
        files.write_text(
            facts.spark, facts._cap_file, json.dumps(warehouse.clean.roi_cap)
        )
        return facts

    @cached_property
    def roi_cap(self) -> float | None:
        return json.loads(files.read_file_head(self.spark, self._cap_file, 100))

    def merge(self, updates: DataFrame) -> None:
        """Merge a movie feed batch. Each record replaces the movie's entire row."""
        self.table.merge(
            to_change_records(
                get_latest_movie_facts(updates, self.roi_cap),
                "movie_id",
                list(FACT_MOVIES.columns),
            )
        )

    def read(self) -> DataFrame:
        """Return the current facts with ``last_update_id``, which is null for unchanged movies."""
        return self.table.read().selectExpr(
            *FACT_MOVIES.columns, "version.update_id AS last_update_id"
        )
