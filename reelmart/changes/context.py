"""State that a full load must persist alongside its 14 tables so that change feeds can be applied later."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelmart.cleaning.catalog import MATCH_KEY, with_match_key
from reelmart.cleaning.nested import SOURCE_ORDER
from reelmart.operators.keys import (
    enforce_foreign_key,
    enforce_primary_key,
    find_missing_keys,
)
from reelmart.session import map_concurrently
from reelmart.sources.tables import read_table, write_table
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.rules import conform_schema
from reelmart.warehouse.schema import (
    CAST,
    DIRECTORS,
    FACT_MOVIES,
    FACT_STREAMING,
    PRODUCERS,
    TABLES,
)
from reelmart.warehouse.star import StoredWarehouse

CREDIT_BRIDGES = (CAST, DIRECTORS, PRODUCERS)
MOVIE_KEYS = "movie_keys"
TITLE_KEYS = "title_keys"


class LoadContext(NamedTuple):
    """The cleaned rows of a load, before denylisted movies, orphan rows and duplicate credits are removed.

    ``unknown_movies`` holds the ids that have credits but no movie row, if the load has already computed them.
    """

    first_movies: DataFrame
    catalog_rows: DataFrame
    credit_links: Mapping[str, DataFrame]
    roi_cap: float | None
    unknown_movies: DataFrame | None = None

    @classmethod
    def of_raw_inputs(cls, warehouse: DerivedWarehouse) -> "LoadContext":
        """Build the context for a load that reads the raw inputs directly."""
        clean = warehouse.clean
        links = {bridge.name: warehouse.offered(bridge) for bridge in CREDIT_BRIDGES}
        catalog_rows = clean.catalog_rows.withColumnRenamed("row_no", SOURCE_ORDER)
        return cls(
            clean.first_movies,
            catalog_rows,
            links,
            clean.roi_cap,
            warehouse.unknown_movies,
        )

    @classmethod
    def of_extracts(
        cls, extracts: Mapping[str, DataFrame], roi_cap: float | None
    ) -> "LoadContext":
        """Build the context for a load from per-table extracts."""
        links = {bridge.name: extracts[bridge.name] for bridge in CREDIT_BRIDGES}
        return cls(
            extracts[FACT_MOVIES.name], extracts[FACT_STREAMING.name], links, roi_cap
        )

    def save(self, warehouse: StoredWarehouse, load_record: dict) -> None:
        """Write the movie and title match keys and the orphan credits, and add the ROI cap to ``load_record``."""
        deduped_titles = enforce_primary_key(
            self.catalog_rows, FACT_STREAMING.key, SOURCE_ORDER
        )
        movies, titles = map(with_match_key, (self.first_movies, deduped_titles))
        tables = {
            MOVIE_KEYS: movies.selectExpr(
                "movie_id", *MATCH_KEY, f"{SOURCE_ORDER} AS movie_order"
            ),
            TITLE_KEYS: titles.select("streaming_id", *MATCH_KEY),
            **self.credit_links,
        }

        def write_context_table(name: str) -> None:
            df = tables[name]
            if name in self.credit_links:
                # Filter to the orphan credits first, so that only those rows are grouped by key.
                missing_movie_ids = self.unknown_movies or find_missing_keys(
                    df, warehouse.movies, "movie_id"
                )
                orphan_credits = enforce_foreign_key(df, missing_movie_ids, "movie_id")
                df = conform_schema(
                    enforce_primary_key(orphan_credits, TABLES[name].key, SOURCE_ORDER),
                    TABLES[name],
                )
            write_table(df, f"{warehouse.location}/context", name)

        map_concurrently(warehouse.spark, write_context_table, tables)
        load_record["roi_cap"] = self.roi_cap


def build_context_table(warehouse: StoredWarehouse, name: str) -> DataFrame:
    """Read a saved context table: ``MOVIE_KEYS``, ``TITLE_KEYS``, or the orphan rows of the named credit bridge."""
    return read_table(warehouse.spark, f"{warehouse.location}/context", name)
