"""Cleaned DataFrames for one set of raw inputs."""

from collections.abc import Iterable
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelmart.cleaning import catalog, movies, nested
from reelmart.operators.keys import (
    deduplicate_by_key_prefix,
    first_per_key,
    find_duplicate_key_prefixes,
)
from reelmart.session import run_concurrently, map_concurrently
from reelmart.sources.raw import RawData
from reelmart.sources.scratch import stage

_MOVIE_MENTION_EXTRACTORS = {
    "genres": nested.genre_mentions,
    "collections": nested.collection_mentions,
    "companies": nested.company_mentions,
}
_CREDIT_MENTION_EXTRACTORS = {
    "cast": nested.cast_mentions,
    "crew": nested.crew_mentions,
}
NESTED_KINDS = (*_CREDIT_MENTION_EXTRACTORS, *_MOVIE_MENTION_EXTRACTORS)
# The key columns that identify a mention within one movie.
_MENTION_KEY_COLUMNS = {
    "cast": ("person_id",),
    "crew": ("job", "person_id"),
    "genres": ("genre_id",),
    "collections": ("collection_id",),
    "companies": ("company_id",),
}


class CleanData:
    """Cleaned rows and mentions (exploded entries of nested columns), each built lazily and then reused."""

    def __init__(self, raw: RawData):
        self.raw = raw
        self.spark = raw.spark
        self._mentions: dict[str, DataFrame] = {}
        self._decoding = {kind: Lock() for kind in NESTED_KINDS}

    @classmethod
    def at(cls, spark: SparkSession, raw_location: str) -> "CleanData":
        """Create an instance for the raw inputs in a directory."""
        return cls(RawData(spark, raw_location))

    @cached_property
    def movie_rows(self) -> DataFrame:
        """All movie rows with a numeric id, with typed columns and row-level metrics."""
        return movies.with_metrics(movies.clean_movies(self.raw.movies))

    @cached_property
    def roi_cap(self) -> float | None:
        """The ROI cap, computed over all rows before deduplication."""
        return movies.roi_cap(self.movie_rows)

    @cached_property
    def first_movies(self) -> DataFrame:
        """Movies deduplicated by id, keeping the first row in source order."""
        return _deduplicate_by_movie_id(self._placed_movies)

    @cached_property
    def capped_movies(self) -> DataFrame:
        """``first_movies`` plus the two columns that depend on the ROI cap. Only duplicate ids' rows are grouped."""
        df = self._placed_movies
        duplicate_ids, cap = run_concurrently(
            self.spark,
            lambda: find_duplicate_key_prefixes(df, ["movie_id"]),
            lambda: self.roi_cap,
        )
        return movies.with_roi_cap(
            deduplicate_by_key_prefix(df, duplicate_ids, _deduplicate_by_movie_id), cap
        )

    @cached_property
    def credit_rows(self) -> DataFrame:
        """All credit rows with a numeric id."""
        return movies.clean_ids(self.raw.credits)

    @cached_property
    def catalog_rows(self) -> DataFrame:
        """All catalog rows, cleaned."""
        return catalog.clean_catalog(self.raw.catalog)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate movies for matching catalog titles."""
        return catalog.get_match_candidates(self.first_movies)

    def mentions(self, kind: str) -> DataFrame:
        """Return the mentions for one of ``NESTED_KINDS``, parsed once and materialized for all consumers."""
        with self._decoding[kind]:
            if kind not in self._mentions:
                self._mentions[kind], _ = stage(self._decoder(kind))
        return self._mentions[kind]

    def movies_with_repeats(self, kind: str) -> DataFrame:
        """Return the ids of movies with duplicate mentions of the given kind, within or across source records."""
        return find_duplicate_key_prefixes(
            self.mentions(kind), ["movie_id", *_MENTION_KEY_COLUMNS[kind]]
        )

    def decode(self, kinds: Iterable[str]) -> None:
        """Parse several nested columns concurrently."""
        map_concurrently(
            self.spark,
            self.mentions,
            (kind for kind in kinds if kind not in self._mentions),
        )

    @cached_property
    def people(self) -> DataFrame:
        """All mentions of actors, directors and producers."""
        self.decode(_CREDIT_MENTION_EXTRACTORS)
        return nested.union_people(self.mentions("cast"), self.mentions("crew"))

    @cached_property
    def _placed_movies(self) -> DataFrame:
        return self.movie_rows.withColumnRenamed("row_no", nested.SOURCE_ORDER)

    def _decoder(self, kind: str) -> DataFrame:
        if kind in _CREDIT_MENTION_EXTRACTORS:
            return _CREDIT_MENTION_EXTRACTORS[kind](self.credit_rows)
        return _MOVIE_MENTION_EXTRACTORS[kind](movies.clean_ids(self.raw.movies))


def _deduplicate_by_movie_id(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["movie_id"], nested.SOURCE_ORDER)
