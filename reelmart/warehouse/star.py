"""Star schema interface used by reports, backed by stored tables or tables derived on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.keys import enforce_foreign_key, skew_safe_join
from reelmart.session import map_concurrently
from reelmart.sources.tables import read_table, write_table
from reelmart.warehouse.schema import (
    CAST,
    DIM_PLATFORMS,
    DIRECTORS,
    FACT_MOVIES,
    FACT_STREAMING,
    LOAD_WAVES,
    MOVIE_PLATFORMS,
    PRODUCERS,
    TABLES,
    Table,
    get_bridge_dimension,
)


class Warehouse(ABC):
    """Provides the 14 warehouse tables, plus narrower views that can be much cheaper to compute.

    Reports group by name, using exact comparison by default. With a ``name_collation`` such as
    'UNICODE_CI_AI_RTRIM', names that differ only in case, accents or trailing spaces are grouped together.
    """

    def __init__(self, spark: SparkSession, name_collation: str | None = None):
        self.spark = spark
        self.name_collation = name_collation

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return the DataFrame for one of the 14 warehouse tables."""

    def prepare(self, *tables: Table) -> None:
        """Initialize the given tables concurrently. This is only a performance optimization."""
        map_concurrently(
            self.spark,
            lambda name: self.table(TABLES[name]),
            (table.name for table in tables),
        )

    def shared(self, build: Callable[["Warehouse"], DataFrame]) -> DataFrame:
        """Build a DataFrame shared by several reports. Multi-report runs override this to build it only once."""
        return build(self)

    @property
    def movies(self) -> DataFrame:
        """The movie fact table without the two columns that depend on the ROI cap."""
        return self.table(FACT_MOVIES).drop("roi_capped", "roi_outlier_flag")

    @property
    def titles(self) -> DataFrame:
        """The streaming fact table without the movie match columns."""
        return self.table(FACT_STREAMING).drop("movie_id", "match_status")

    def links(self, bridge: Table) -> DataFrame:
        """Return a bridge table's own columns for joining to its fact table. May include orphaned rows."""
        return (
            self.table(bridge).drop("movie_id")
            if bridge is MOVIE_PLATFORMS
            else self.table(bridge)
        )

    @property
    def offers(self) -> DataFrame:
        """One (streaming_id, platform_id, platform_name) row per title and platform."""
        # Safe to broadcast: the platform key is a tinyint, so the dimension has at most 256 rows.
        return self.links(MOVIE_PLATFORMS).join(
            F.broadcast(self.table(DIM_PLATFORMS)), "platform_id"
        )

    @property
    def credits(self) -> DataFrame:
        """The distinct (movie_id, person_id) pairs of actors, directors and producers."""
        cast, directors, producers = (
            self.links(bridge).select(*bridge.key)
            for bridge in (CAST, DIRECTORS, PRODUCERS)
        )
        return enforce_foreign_key(
            cast.union(directors).union(producers).distinct(), self.movies, "movie_id"
        )

    def named_links(self, bridge: Table) -> DataFrame:
        """Return ``links`` joined to the names in the bridge's dimension table."""
        dimension_df = self._names(bridge)
        return skew_safe_join(self.links(bridge), dimension_df, bridge.key[1:])

    def along(
        self, movies: DataFrame, bridge: Table, condition: str = "true"
    ) -> DataFrame:
        """Join ``movies`` to the bridge rows that satisfy ``condition`` and add the dimension's name column."""
        return self.with_name(
            skew_safe_join(self.links(bridge).filter(condition), movies, ["movie_id"]),
            bridge,
        )

    def with_name(self, rows: DataFrame, bridge: Table) -> DataFrame:
        """Join ``rows`` on the bridge's dimension key to add the name that reports group by, collated if configured."""
        dimension_df = self._names(bridge)
        if self.name_collation:
            _, name_col = dimension_df.columns
            dimension_df = dimension_df.withColumn(
                name_col, F.collate(name_col, self.name_collation)
            )
        return skew_safe_join(rows, dimension_df, bridge.key[1:])

    def store(self, location: str, tables: Iterable[Table]) -> dict[str, int]:
        """Write the given tables under ``location``, overwriting existing ones, and return their row counts.

        Parent tables are written first so that bridge tables can read them back instead of recomputing them.
        """
        table_names = {table.name for table in tables}
        stored = StoredWarehouse(self.spark, location)
        row_counts = {}

        def write(name: str) -> int:
            table = TABLES[name]
            parents_stored = table.parents and table_names.issuperset(
                table.parents.values()
            )
            return write_table(
                self._bridge(table, stored) if parents_stored else self.table(table),
                location,
                name,
            )

        for stage in LOAD_WAVES:
            row_counts |= map_concurrently(
                self.spark,
                write,
                (table.name for table in stage if table.name in table_names),
            )
        return row_counts

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for use in ``spark.sql``."""
        for table in TABLES.values():
            self.table(table).createOrReplaceTempView(table.name)

    def _bridge(self, bridge: Table, parents: "Warehouse") -> DataFrame:
        """Return a bridge table, reading any parent tables it needs from ``parents``, which holds the same data."""
        return self.table(bridge)

    def _names(self, bridge: Table) -> DataFrame:
        return self.table(get_bridge_dimension(bridge))


class StoredWarehouse(Warehouse):
    """Reads tables stored under a location. Each table's files are listed once, so all readers see the same files."""

    def __init__(
        self, spark: SparkSession, location: str, name_collation: str | None = None
    ):
        super().__init__(spark, name_collation)
        self.location = location
        self._tables: dict[str, DataFrame] = {}

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._tables:
            self._tables.setdefault(
                table.name,
                read_table(self.spark, self.location, table.name, table.schema),
            )
        return self._tables[table.name]
