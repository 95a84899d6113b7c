"""Read and write Parquet tables stored at ``<location>/<name>``."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.files import resolve_output_folder


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric named ``rows`` that the next write populates, avoiding a second pass.

    The metric is collected in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    return rows.observe(observation, F.expr("count(*) AS rows")), observation


def write_table(rows: DataFrame, location: str, name: str, **options) -> int:
    """Create or overwrite the table ``name`` and return the number of rows written."""
    rows, observation = counted(rows)
    options = {"compression": "zstd", **options}
    rows.write.options(**options).parquet(
        resolve_output_folder(rows.sparkSession, location, name), mode="overwrite"
    )
    return observation.get["rows"]


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a stored table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{location}/{name}")


def store(rows: DataFrame, location: str, name: str, **options) -> DataFrame:
    """Write the table ``name`` and return a DataFrame that reads it back."""
    write_table(rows, location, name, **options)
    return read_table(rows.sparkSession, location, name, rows.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
