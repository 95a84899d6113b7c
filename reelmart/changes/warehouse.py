"""A view of a loaded warehouse with all merged batches of the movie and catalog change feeds applied."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.context import (
    CREDIT_BRIDGES,
    MOVIE_KEYS,
    TITLE_KEYS,
    build_context_table,
)
from reelmart.changes.links import (
    BRIDGE_SOURCE_COLUMNS,
    get_new_dimension_rows,
    with_bridge_entities,
)
from reelmart.changes.movies import get_latest_movie_facts
from reelmart.changes.table import IS_DELETED, VERSION_EXPR
from reelmart.cleaning.catalog import (
    MATCH_KEY,
    clean_catalog,
    unpivot_platforms,
    with_match_key,
)
from reelmart.operators.keys import (
    enforce_foreign_key,
    last_per_key,
    skew_safe_join,
    find_orphan_rows,
)
from reelmart.session import map_concurrently
from reelmart.sources import files
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.raw import CATALOG_UPDATES, MOVIE_UPDATES, RawSource
from reelmart.sources.scratch import stage
from reelmart.sources.tables import literal_table
from reelmart.warehouse.derived import build_match_index
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.rules import to_title_facts
from reelmart.warehouse.schema import (
    COLLECTIONS,
    FACT_MOVIES,
    FACT_STREAMING,
    MOVIE_PLATFORMS,
    TABLES,
    Table,
    get_bridge_dimension,
)
from reelmart.warehouse.star import Warehouse

_BRIDGE_BY_DIMENSION = {
    get_bridge_dimension(TABLES[name]).name: TABLES[name]
    for name in BRIDGE_SOURCE_COLUMNS
}


class FeedChangeLog:
    """A log of the latest cleaned change per key for one feed. Batch merges are atomic and idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: RawSource,
        key: str,
        clean: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.source = source
        self._clean = clean
        self._receipts = f"{location}/{source.name}/receipts"
        self._log = BatchLog(
            spark,
            f"{location}/{source.name}",
            lambda df: last_per_key(df, [key], "version"),
        )

    def merge(self, batch: DataFrame) -> None:
        """Append a feed batch, skipping it if a batch with the same update ids was already merged."""
        checksum_expr = "md5(concat_ws(':', count(*), sum(CAST(xxhash64(update_id) AS DECIMAL(20, 0)))))"
        marker_path = f"{self._receipts}/{self.source.name}-{batch.selectExpr(checksum_expr).first()[0]}"
        if not files.exists(self.spark, marker_path):
            self._log.append(self._clean(batch))
            files.write_text(self.spark, marker_path, "")

    def state(self) -> str:
        """Return a version token that changes whenever a batch is appended."""
        return f"{self.source.name}:{self._log.next_batch_id()}"

    def winners(self) -> DataFrame:
        """Return the latest upsert or delete for each changed key."""
        return self._log.read() or self._clean(
            literal_table(self.spark, [], self.source.schema)
        )


class WarehouseChangeLogs:
    """The change logs of both feeds, stored under the full load they apply to. Each full load starts new logs."""

    def __init__(self, published: PublishedWarehouse):
        spark = published.spark
        base_version = published.record.get("base")
        self.base = (
            PublishedWarehouse(spark, published.root, version=base_version)
            if base_version
            else published
        )
        if "roi_cap" not in self.base.record:
            raise ValueError(
                f"{published.root} cannot take changes, since it was not loaded as updatable"
            )
        location = f"{self.base.location}/changes"
        self.movies = FeedChangeLog(
            spark, location, MOVIE_UPDATES, "movie_id", self._movie_records
        )
        self.catalog = FeedChangeLog(
            spark, location, CATALOG_UPDATES, "streaming_id", _to_title_fact_records
        )

    def state(self) -> list[str]:
        """Return the base run id and the log version tokens that the updated warehouse depends on."""
        return [self.base.record["run_id"], self.movies.state(), self.catalog.state()]

    def applied(self) -> "ChangedWarehouse":
        """Return the warehouse with all merged batches applied. Reports can query it before it is published."""
        # Nearly every table reads the latest changes. Materialize them to deduplicate once and get accurate size stats.
        latest_changes = map_concurrently(
            self.base.spark,
            lambda log: stage(log.winners())[0],
            (self.movies, self.catalog),
        )
        return ChangedWarehouse(
            self.base, latest_changes[self.movies], latest_changes[self.catalog]
        )

    def _movie_records(self, updates: DataFrame) -> DataFrame:
        records = get_latest_movie_facts(
            updates,
            self.base.record["roi_cap"],
            carry=list(BRIDGE_SOURCE_COLUMNS.values()),
        )
        for name in BRIDGE_SOURCE_COLUMNS:
            records = with_bridge_entities(records, TABLES[name])
        return records.drop(*BRIDGE_SOURCE_COLUMNS.values())


def _to_title_fact_records(updates: DataFrame) -> DataFrame:
    records = clean_catalog(updates.filter("id IS NOT NULL")).selectExpr(
        "*", VERSION_EXPR, "bigint(NULL) AS movie_id"
    )
    return to_title_facts(records, carry=[*MATCH_KEY, "version", "is_deleted"]).drop(
        "movie_id", "match_status"
    )


class ChangedWarehouse(Warehouse):
    """The 14 tables of a full load with the latest change per key applied and every title relinked."""

    def __init__(
        self,
        base: PublishedWarehouse,
        movie_changes: DataFrame,
        title_changes: DataFrame,
    ):
        super().__init__(base.spark, base.name_collation)
        self.base = base
        self._movie_changes = movie_changes
        self._new_movies = movie_changes.filter(f"NOT {IS_DELETED}")
        self._title_changes = title_changes
        self._new_titles = title_changes.filter(f"NOT {IS_DELETED}")

    def table(self, table: Table) -> DataFrame:
        base_df = self.base.table(table)
        if table is FACT_MOVIES:
            return _replace_changed_rows(
                base_df, self._movie_changes, self._new_movies, "movie_id"
            )
        if table is FACT_STREAMING:
            return self._linked_titles
        if table is MOVIE_PLATFORMS:
            return self._bridge(table, self)
        if table in CREDIT_BRIDGES:
            resolved_credits = enforce_foreign_key(
                build_context_table(self.base, table.name), self._new_movies, "movie_id"
            )
            return _replace_changed_rows(
                base_df,
                self._movie_changes.filter(IS_DELETED),
                resolved_credits,
                "movie_id",
            )
        if table.name in BRIDGE_SOURCE_COLUMNS:
            changed_links = self._listed(table)
            if table is COLLECTIONS:
                changed_links = enforce_foreign_key(
                    changed_links,
                    self.table(get_bridge_dimension(table)),
                    "collection_id",
                )
            return _replace_changed_rows(
                base_df, self._movie_changes, changed_links, "movie_id"
            )
        if bridge := _BRIDGE_BY_DIMENSION.get(table.name):
            return base_df.union(
                get_new_dimension_rows(self._listed(bridge), base_df, bridge)
            )
        return base_df

    def links(self, bridge: Table) -> DataFrame:
        if bridge is not MOVIE_PLATFORMS:
            return self.table(bridge)
        changed_links = unpivot_platforms(self._new_titles, "streaming_id")
        return _replace_changed_rows(
            self.base.links(bridge), self._title_changes, changed_links, "streaming_id"
        )

    def _bridge(self, bridge: Table, parents: Warehouse) -> DataFrame:
        if bridge is not MOVIE_PLATFORMS:
            return self.table(bridge)
        title_movie_ids = parents.table(FACT_STREAMING).select(
            "streaming_id", "movie_id"
        )
        return (
            self.links(bridge)
            .join(title_movie_ids, "streaming_id")
            .select(*bridge.columns)
        )

    def _listed(self, bridge: Table) -> DataFrame:
        return self._new_movies.selectExpr(
            "movie_id", f"inline({bridge.name})", "version"
        )

    @cached_property
    def _linked_titles(self) -> DataFrame:
        """All titles, relinked. Match key ties go by original source order; new movies rank last, by id."""
        base_keys = build_context_table(self.base, MOVIE_KEYS)
        updated_keys = with_match_key(self._new_movies).join(
            base_keys.select("movie_id", "movie_order"), "movie_id", "left"
        )
        candidates = _replace_changed_rows(
            base_keys, self._movie_changes, updated_keys, "movie_id"
        ).filter("title_key != ''")
        ranked_candidates = candidates.withColumn(
            "movie_order", F.expr("struct(movie_order IS NULL, movie_order, movie_id)")
        )
        titles = self.base.titles.join(
            build_context_table(self.base, TITLE_KEYS), "streaming_id"
        )
        titles = _replace_changed_rows(
            titles, self._title_changes, self._new_titles, "streaming_id"
        )
        return to_title_facts(
            skew_safe_join(
                titles, build_match_index(ranked_candidates), MATCH_KEY, "left"
            )
        )


def _replace_changed_rows(
    base_df: DataFrame, changes: DataFrame, new_rows: DataFrame, key: str
) -> DataFrame:
    """Drop the ``base_df`` rows whose key appears in ``changes`` and append ``new_rows``."""
    return find_orphan_rows(base_df, changes, key).union(
        new_rows.select(*base_df.columns)
    )
