"""Quarantine table that stores a load's rejected rows in full, alongside its tables, for later repair."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelmart.cleaning.nested import SOURCE_ORDER
from reelmart.quality.integrity import IntegrityError
from reelmart.sources.tables import literal_table, read_table, store, union_all
from reelmart.warehouse.star import StoredWarehouse

QUARANTINE = "rejected_rows"

# Lookup columns for rejected rows, each mapped to its data type and candidate source columns in an extract.
_LOOKUP_COLUMNS = {
    "movie_id": ("bigint", ["movie_id"]),
    "streaming_id": ("bigint", ["streaming_id"]),
    "dimension_id": (
        "bigint",
        ["genre_id", "collection_id", "company_id", "person_id", "platform_id"],
    ),
    "label": (
        "string",
        [
            "title",
            "character_name",
            "genre_name",
            "collection_name",
            "company_name",
            "person_name",
            "platform_name",
        ],
    ),
    "cast_order": ("int", ["cast_order"]),
}
_SCHEMA = ", ".join(
    [
        "table_name string",
        "reason string",
        *(f"{name} {dtype}" for name, (dtype, _) in _LOOKUP_COLUMNS.items()),
        "record string",
    ]
)


def write_quarantine(
    warehouse: StoredWarehouse,
    validated_dfs: Mapping[str, DataFrame],
    row_counts: Mapping[str, Mapping[str, int]],
) -> None:
    """Write the rejected rows from each table's ``validate_rows`` output and reconcile the row counts."""
    dfs = [
        literal_table(warehouse.spark, [], _SCHEMA),
        *(_build_quarantine_rows(name, df) for name, df in validated_dfs.items()),
    ]
    rejected_counts = dict(
        store(union_all(dfs), warehouse.location, QUARANTINE)
        .groupBy("table_name")
        .count()
        .collect()
    )
    for name, counts in row_counts.items():
        if (
            counts["loaded_rows"] + rejected_counts.get(name, 0)
            != counts["offered_rows"]
        ):
            raise IntegrityError(
                f"The loaded and rejected rows of {name} do not add up to those offered"
            )


def read_quarantine(warehouse: StoredWarehouse) -> DataFrame:
    """Read each rejected row's table name, reason, ids, label and full ``record`` as JSON."""
    return read_table(warehouse.spark, warehouse.location, QUARANTINE, _SCHEMA)


def _build_quarantine_rows(table_name: str, validated_df: DataFrame) -> DataFrame:
    columns = validated_df.drop(SOURCE_ORDER, "verdict").columns
    lookup_exprs = (
        f"CAST({next((source for source in sources if source in columns), 'NULL')} AS {dtype}) AS {name}"
        for name, (dtype, sources) in _LOOKUP_COLUMNS.items()
    )
    record_expr = f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')) AS record"
    rejected_df = validated_df.filter("verdict != 'loaded'")
    return rejected_df.selectExpr(
        f"'{table_name}' AS table_name", "verdict AS reason", *lookup_exprs, record_expr
    )
