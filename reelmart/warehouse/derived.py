"""Derive warehouse tables directly from raw inputs, without writing intermediate extracts."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cleaning import catalog
from reelmart.cleaning.clean_data import CleanData
from reelmart.cleaning.nested import (
    DIRECTOR,
    PRODUCER,
    SOURCE_ORDER,
    filter_named_collections,
    filter_by_job,
)
from reelmart.operators.keys import (
    deduplicate_by_key_prefix,
    enforce_foreign_key,
    enforce_primary_key,
    skew_safe_join,
    find_missing_keys,
    filter_to_batch_keys,
    find_orphan_rows,
)
from reelmart.warehouse import schema
from reelmart.warehouse.rules import (
    conform_schema,
    drop_denied_ids,
    denylist_condition,
    to_movie_facts,
    to_title_facts,
)
from reelmart.warehouse.schema import Table
from reelmart.warehouse.star import Warehouse

# Cleaned source rows for each dimension and bridge table, before deduplication to the first row per key.
_SOURCES = {
    "dim_genres": lambda clean: clean.mentions("genres"),
    "dim_collections": lambda clean: filter_named_collections(
        clean.mentions("collections")
    ),
    "dim_companies": lambda clean: clean.mentions("companies"),
    "dim_people": lambda clean: clean.people,
    "bridge_movie_genres": lambda clean: clean.mentions("genres"),
    "bridge_movie_collections": lambda clean: clean.mentions("collections"),
    "bridge_movie_companies": lambda clean: clean.mentions("companies"),
    "bridge_movie_cast": lambda clean: clean.mentions("cast"),
    "bridge_movie_directors": lambda clean: filter_by_job(
        clean.mentions("crew"), DIRECTOR
    ),
    "bridge_movie_producers": lambda clean: filter_by_job(
        clean.mentions("crew"), PRODUCER
    ),
    "bridge_movie_platforms": lambda clean: catalog.unpivot_platforms(
        clean.catalog_rows, "streaming_id", f"row_no AS {SOURCE_ORDER}"
    ),
}


def link_batch(titles_df: DataFrame, match_index: DataFrame) -> DataFrame:
    """Left join a batch of cleaned catalog rows to the match index to add ``movie_id``."""
    return skew_safe_join(
        titles_df,
        filter_to_batch_keys(match_index, titles_df, catalog.MATCH_KEY),
        catalog.MATCH_KEY,
        "left",
    )


def build_match_index(candidates_df: DataFrame) -> DataFrame:
    """Return the earliest candidate per match key, with a null ``movie_id`` if that movie is denylisted."""
    earliest_df = catalog.deduplicate_candidates(candidates_df)
    return earliest_df.withColumn(
        "movie_id", F.expr(f"CASE WHEN NOT {denylist_condition()} THEN movie_id END")
    )


class DerivedWarehouse(Warehouse):
    """Computes the same rows as a loaded warehouse on demand, for queries that need only a few tables.

    Only the inputs and columns that a query references are read and decoded.
    """

    def __init__(self, clean: CleanData, name_collation: str | None = None):
        super().__init__(clean.spark, name_collation)
        self.clean = clean
        self._keyed: dict[str, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, raw_location: str, name_collation: str | None = None
    ) -> "DerivedWarehouse":
        """Create a warehouse from the raw inputs in ``raw_location``."""
        return cls(CleanData.at(spark, raw_location), name_collation)

    def table(self, table: Table) -> DataFrame:
        if table is schema.FACT_MOVIES:
            return to_movie_facts(drop_denied_ids(self.clean.capped_movies))
        if table is schema.FACT_STREAMING:
            return self._linked_titles
        if table is schema.DIM_PLATFORMS:
            return catalog.dim_platforms(self.spark)
        return (
            self._bridge(table, self) if table.parents else self._first_per_key(table)
        )

    def offered(self, table: Table) -> DataFrame:
        """Return the source rows of a dimension or bridge with ``source_order``, before enforcing key constraints."""
        df = _SOURCES[table.name](self.clean)
        return df.selectExpr(
            *(column for column in table.columns if column in df.columns), SOURCE_ORDER
        )

    @cached_property
    def unknown_movies(self) -> DataFrame:
        """Movie IDs with credits but no movie row, computed from credit records rather than exploded roles."""
        return find_missing_keys(self.clean.credit_rows, self.movies, "movie_id")

    @cached_property
    def movies(self) -> DataFrame:
        return to_movie_facts(drop_denied_ids(self.clean.first_movies))

    @cached_property
    def titles(self) -> DataFrame:
        return conform_schema(self._first_titles, schema.FACT_STREAMING)

    def links(self, bridge: Table) -> DataFrame:
        return self._first_per_key(bridge)

    @cached_property
    def credits(self) -> DataFrame:
        self.clean.decode(["cast", "crew"])
        cast_df, crew_df = (
            self.clean.mentions(kind).select("movie_id", "person_id")
            for kind in ("cast", "crew")
        )
        return enforce_foreign_key(
            cast_df.union(crew_df).filter("person_id IS NOT NULL").distinct(),
            self.movies,
            "movie_id",
        )

    @cached_property
    def match_index(self) -> DataFrame:
        """Lookup table from match key to ``movie_id``."""
        return build_match_index(self.clean.candidates)

    @cached_property
    def _first_titles(self) -> DataFrame:
        return enforce_primary_key(
            self.clean.catalog_rows, schema.FACT_STREAMING.key, "row_no"
        )

    @cached_property
    def _linked_titles(self) -> DataFrame:
        return to_title_facts(
            skew_safe_join(
                self._first_titles, self.match_index, catalog.MATCH_KEY, "left"
            )
        )

    def _bridge(self, bridge: Table, parents: Warehouse) -> DataFrame:
        df = self.links(bridge)
        if bridge is schema.MOVIE_PLATFORMS:
            movie_ids_df = parents.table(schema.FACT_STREAMING).select(
                "streaming_id", "movie_id"
            )
            return df.join(movie_ids_df, "streaming_id").select(*bridge.columns)
        if bridge is schema.CAST:
            return find_orphan_rows(df, self.unknown_movies, "movie_id")
        # Only collections need a dimension foreign key check; the other dimensions contain every referenced ID.
        if bridge is schema.COLLECTIONS:
            df = enforce_foreign_key(
                df, parents.table(schema.DIM_COLLECTIONS), "collection_id"
            )
        return enforce_foreign_key(df, parents.movies, "movie_id")

    def _first_per_key(self, table: Table) -> DataFrame:
        if table.name not in self._keyed:
            df = self.offered(table)
            deduplicate = partial(
                enforce_primary_key, key=table.key, order=SOURCE_ORDER
            )
            if table is schema.CAST:
                # The cast table is large and wide, so only deduplicate roles in movies with a duplicate actor.
                movies_with_duplicates_df = self.clean.movies_with_repeats("cast")
                df = deduplicate_by_key_prefix(
                    df.filter("person_id IS NOT NULL"),
                    movies_with_duplicates_df,
                    deduplicate,
                )
            else:
                df = deduplicate(df)
            self._keyed[table.name] = conform_schema(df, table)
        return self._keyed[table.name]
