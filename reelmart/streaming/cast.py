"""Incrementally update the cast bridge table as credit files arrive."""

from pyspark.sql import DataFrame

from reelmart.cleaning.movies import clean_ids
from reelmart.cleaning.nested import SOURCE_ORDER, cast_mentions
from reelmart.operators.keys import (
    enforce_foreign_key,
    first_per_key,
    reset_output_partitioning,
    filter_to_batch_keys,
)
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.raw import CREDITS
from reelmart.sources.tables import literal_table
from reelmart.warehouse.rules import conform_schema
from reelmart.warehouse.schema import CAST


class CastIngest:
    """Ingests cast roles, keeping the one with the lowest ``row_no`` per key even if it arrives out of order."""

    def __init__(self, location: str, movies: DataFrame):
        self.location = location
        self.movies = movies
        self._roles = BatchLog(
            movies.sparkSession,
            f"{location}/{CAST.name}",
            lambda df: first_per_key(df, CAST.key, SOURCE_ORDER),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the roles from a micro-batch of raw credit rows."""
        self._roles.append(self._roles_of(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the cast bridge table with each role's ``source_row_no``."""
        roles_df = self._roles.read() or self._roles_of(
            literal_table(self.movies.sparkSession, [], CREDITS.schema)
        )
        return roles_df.selectExpr(
            *CAST.columns, f"{SOURCE_ORDER}.row_no AS source_row_no"
        )

    def _roles_of(self, raw_credits_df: DataFrame) -> DataFrame:
        credits_df = clean_ids(raw_credits_df)
        roles_df = conform_schema(
            cast_mentions(credits_df).filter("person_id IS NOT NULL"),
            CAST,
            carry=[SOURCE_ORDER],
        )
        valid_df = enforce_foreign_key(
            roles_df,
            filter_to_batch_keys(self.movies, credits_df, ["movie_id"]),
            "movie_id",
        )
        # Otherwise deduplication would reuse the join's partitioning, which puts all of a movie's roles in one task.
        return reset_output_partitioning(valid_df)
