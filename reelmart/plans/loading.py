"""Load and publish the warehouse, either from extracts with row-level load metrics or directly from the raw inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.context import LoadContext
from reelmart.cleaning.extracts import (
    CATALOG_STAGE,
    EXTRACTS,
    MOVIE_STAGE,
    read_extract,
)
from reelmart.cleaning.nested import SOURCE_ORDER
from reelmart.operators.keys import (
    audit_keys,
    validate_rows,
    skew_safe_join,
    find_missing_keys,
    nullify_orphan_keys,
)
from reelmart.quality.quarantine import write_quarantine
from reelmart.session import map_concurrently
from reelmart.sources.clustered import write_clustered
from reelmart.sources.delimited import load_external_files
from reelmart.sources.manifest import Manifest, UnfinishedStageError
from reelmart.sources.raw import CATALOG, CREDITS, MOVIES
from reelmart.sources.scratch import kept_on_disk
from reelmart.sources.tables import literal_table, union_all, write_table
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.published import DATABASE, publishing
from reelmart.warehouse.rules import (
    conform_schema,
    denylist_condition,
    to_movie_facts,
    to_title_facts,
)
from reelmart.warehouse.schema import (
    CAST,
    FACT_MOVIES,
    FACT_STREAMING,
    LOAD_WAVES,
    LOOKUP_COLUMNS,
    MOVIE_PLATFORMS,
    TABLES,
    Table,
)
from reelmart.warehouse.star import StoredWarehouse

# The source extract for each table.
EXTRACT_BY_TABLE = {name: name for name in TABLES} | {FACT_MOVIES.name: "movies_clean"}

# Row counts by validation outcome. Each input row represents ``copies`` rows of the extract.
_LOAD_METRICS = {
    "offered_rows": "sum(copies)",
    "null_key_rows": "sum(if(verdict = 'null_key', copies, 0))",
    "repeated_key_rows": "sum(CASE verdict WHEN 'null_key' THEN 0 WHEN 'repeated_key' THEN copies ELSE copies - 1 END)",
    "denied_rows": "count_if(verdict = 'denied')",
    "orphan_rows": "count_if(verdict = 'orphan')",
    "loaded_rows": "count_if(verdict = 'loaded')",
}

LoadMetrics = dict[str, dict[str, int]]


def load_inputs(spark: SparkSession, clean_location: str) -> list[str]:
    """Return the upstream run IDs. The catalog must have been linked against the current movie extracts."""
    movies, catalog = (
        Manifest(spark, clean_location, stage) for stage in (MOVIE_STAGE, CATALOG_STAGE)
    )
    inputs = [movies.run_id(), catalog.run_id()]
    if inputs[0] not in catalog.finished()["inputs"]:
        raise UnfinishedStageError(
            f"The catalog extracts in {clean_location} are older than the movie extracts"
        )
    return inputs


def load_warehouse(
    spark: SparkSession,
    clean_location: str,
    warehouse_location: str,
    database: str = DATABASE,
    cluster: bool = False,
    quarantine: bool = False,
    updatable: bool = False,
) -> DataFrame:
    """Load the extracts as a new version of the 14 tables and return per-table load metrics.

    The load fails if an extract's row count differs from its manifest. ``cluster`` clusters the fact
    tables for selective lookups, at the cost of one extra shuffle each. ``quarantine`` saves the
    rejected rows, and ``updatable`` saves the load context needed to apply the change feeds later.
    """
    inputs = load_inputs(spark, clean_location)
    movies, catalog = (
        Manifest(spark, clean_location, stage).finished()
        for stage in (MOVIE_STAGE, CATALOG_STAGE)
    )
    expected_counts = movies["row_counts"] | catalog["row_counts"]
    if missing := sorted(set(EXTRACT_BY_TABLE.values()) - set(expected_counts)):
        raise UnfinishedStageError(
            f"{clean_location} holds no finished {', '.join(missing)}"
        )

    def read_source(name: str) -> DataFrame:
        return read_extract(
            spark, clean_location, EXTRACT_BY_TABLE[name], placed=quarantine
        )

    source_dfs = map_concurrently(spark, read_source, TABLES)
    # With quarantine enabled, each extract is reused for key validation, the table write and the rejected rows.
    to_persist = source_dfs.values() if quarantine else ()
    with publishing(spark, warehouse_location, inputs, database) as (
        draft,
        record,
    ), kept_on_disk(to_persist):
        record["accounts"] = load_metrics = _load_tables(
            source_dfs, draft, cluster, quarantine
        )
        for name, extract in EXTRACT_BY_TABLE.items():
            if (actual := load_metrics[name]["offered_rows"]) != expected_counts[
                extract
            ]:
                raise UnfinishedStageError(
                    f"{extract} holds {actual} rows, but {expected_counts[extract]} were written"
                )
        if updatable:
            LoadContext.of_extracts(source_dfs, movies["roi_cap"]).save(draft, record)
    return _build_metrics_table(spark, load_metrics)


def load_external_extracts(
    spark: SparkSession,
    clean_location: str,
    warehouse_location: str,
    database: str = DATABASE,
    cluster: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Load extracts written by an external tool and return per-table load metrics.

    Files may be CSV or TSV and may format integers like '862.0'. There is no manifest to validate
    against, so the caller must ensure they are complete. Otherwise behaves like ``load_warehouse``.
    """

    def read_source(name: str) -> DataFrame:
        extract = EXTRACT_BY_TABLE[name]
        return load_external_files(
            spark, clean_location, extract, EXTRACTS[extract].schema, SOURCE_ORDER
        )

    source_dfs = map_concurrently(spark, read_source, TABLES)
    # Persist what is scanned repeatedly: movies and bridges, or all tables with quarantine enabled. Skip the platform
    # bridge: persisting it would cast its movie IDs, which the load replaces and so need not be parseable.
    reused_tables = (
        table
        for table in TABLES.values()
        if quarantine or table.parents or table is FACT_MOVIES
    )
    to_persist = [
        source_dfs[table.name]
        for table in reused_tables
        if table is not MOVIE_PLATFORMS
    ]
    with publishing(spark, warehouse_location, [clean_location], database) as (
        draft,
        record,
    ), kept_on_disk(to_persist):
        record["accounts"] = load_metrics = _load_tables(
            source_dfs, draft, cluster, quarantine
        )
    return _build_metrics_table(spark, load_metrics)


def load_directly(
    spark: SparkSession,
    raw_location: str,
    warehouse_location: str,
    database: str = DATABASE,
    updatable: bool = False,
) -> DataFrame:
    """Publish the 14 tables directly from the raw inputs, without writing extracts, and return their row counts.

    This is cheaper when the extracts have no other consumers and rejected-row metrics are not needed.
    """
    warehouse = DerivedWarehouse.at(spark, raw_location)
    inputs = [warehouse.clean.raw.fingerprint(MOVIES, CREDITS, CATALOG)]
    with publishing(spark, warehouse_location, inputs, database) as (draft, record):
        row_counts = warehouse.store(draft.location, TABLES.values())
        if updatable:
            LoadContext.of_raw_inputs(warehouse).save(draft, record)
    return literal_table(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def _load_tables(
    source_dfs: Mapping[str, DataFrame],
    draft: StoredWarehouse,
    cluster: bool,
    quarantine: bool,
) -> LoadMetrics:
    """Validate and write each table, parent tables first, and return the load metrics."""
    validated_dfs, missing_keys = {}, {}

    def load_table(name: str) -> dict[str, int]:
        table = TABLES[name]
        # Movie and cast rows are wide and rarely duplicated, so only their keys are aggregated.
        # Quarantine needs a validation result for every row, which the load then reuses.
        if quarantine or table in (FACT_MOVIES, CAST):
            validated_dfs[name] = validate_rows(
                source_dfs[name], *_get_validation_rules(table, draft), missing_keys
            )
            df = validated_dfs[name].withColumn("copies", F.lit(1))
        else:
            df = audit_keys(
                source_dfs[name], *_get_validation_rules(table, draft), missing_keys
            )
        df, observation = _prepare_table_load(table, df, draft)
        if cluster and name in LOOKUP_COLUMNS:
            write_clustered(df, draft.location, name, LOOKUP_COLUMNS[name])
        else:
            write_table(df, draft.location, name)
        return observation.get

    load_metrics = {}
    for wave in LOAD_WAVES:
        missing_keys |= _find_missing_foreign_keys(wave, source_dfs, draft)
        load_metrics |= map_concurrently(
            draft.spark, load_table, (table.name for table in wave)
        )
    if quarantine:
        with_rejects = (
            name
            for name, counts in load_metrics.items()
            if counts["loaded_rows"] < counts["offered_rows"]
        )
        write_quarantine(
            draft, {name: validated_dfs[name] for name in with_rejects}, load_metrics
        )
    return load_metrics


def _find_missing_foreign_keys(
    wave: Sequence[Table],
    source_dfs: Mapping[str, DataFrame],
    warehouse: StoredWarehouse,
) -> dict[str, DataFrame]:
    """Return, per foreign key column, the values referenced in a load wave but missing from the parent table.

    Each parent is read once for all its bridges. Parents are checked sequentially so that no two jobs
    parse the same persisted extract concurrently.
    """
    parents = {
        column: TABLES[parent]
        for table in wave
        for column, parent in table.parents.items()
    }
    missing_keys = {}
    for column, parent in parents.items():
        fk_df = union_all(
            source_dfs[table.name].select(column)
            for table in wave
            if column in table.parents
        )
        missing_keys[column] = find_missing_keys(fk_df, warehouse.table(parent), column)
    return missing_keys


def _get_validation_rules(table: Table, warehouse: StoredWarehouse) -> tuple:
    """Return the primary key, sort order, parent tables and denylist condition used to validate a table."""
    parents = {
        column: warehouse.table(TABLES[parent])
        for column, parent in table.parents.items()
    }
    return (
        table.key,
        SOURCE_ORDER,
        parents,
        denylist_condition() if table is FACT_MOVIES else "false",
    )


def _prepare_table_load(
    table: Table, rows: DataFrame, warehouse: StoredWarehouse
) -> tuple[DataFrame, Observation]:
    """Build a table from its validated rows and return it with an Observation that collects load metrics on write."""
    if table is FACT_STREAMING:
        rows = nullify_orphan_keys(rows, warehouse.table(FACT_MOVIES), "movie_id")
    if table is MOVIE_PLATFORMS:
        links_df = warehouse.table(FACT_STREAMING).select("streaming_id", "movie_id")
        rows = skew_safe_join(rows.drop("movie_id"), links_df, ["streaming_id"], "left")

    # No shuffle follows the observation, so the counts stay correct when a task is retried.
    observation = Observation()
    metric_exprs = [
        F.expr(f"coalesce({agg_expr}, 0) AS {column}")
        for column, agg_expr in _LOAD_METRICS.items()
    ]
    rows = rows.observe(observation, *metric_exprs).filter("verdict = 'loaded'")
    transform = {
        FACT_MOVIES.name: to_movie_facts,
        FACT_STREAMING.name: to_title_facts,
    }.get(table.name)
    return transform(rows) if transform else conform_schema(rows, table), observation


def _build_metrics_table(spark: SparkSession, accounts: LoadMetrics) -> DataFrame:
    schema = ", ".join(
        ["table_name string", *(f"{column} bigint" for column in _LOAD_METRICS)]
    )
    return literal_table(
        spark, [(name, *metrics.values()) for name, metrics in accounts.items()], schema
    )
