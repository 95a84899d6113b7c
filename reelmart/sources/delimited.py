"""CSV and TSV readers and writers that preserve whitespace and special characters in fields."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from reelmart.sources import files
from reelmart.sources.tables import counted, literal_table

_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
QUOTE_OPTIONS = {**_NO_TRIM_OPTIONS, "escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_FORMAT = {**QUOTE_OPTIONS, "header": True, "lineSep": "\n", "multiLine": True}
# Quoting cannot be disabled, so use a line feed as the quote character: no field contains one.
TSV_FORMAT = {
    **_NO_TRIM_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "sep": "\t",
    "quote": "\n",
}
# Disable column pruning: Spark only validates a row's field count when it parses every column.
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
POSITION_BITS = 33
POSITION = f"monotonically_increasing_id() & {(1 << POSITION_BITS) - 1}"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def locate_columns(
    header: Sequence[str],
    columns: Sequence[str],
    aliases: Mapping[str, str],
    source: str,
) -> list[int]:
    """Return the index of each column in the header, matching by name and falling back to its alias."""
    resolved_names = [
        column if column in header else aliases.get(column) for column in columns
    ]
    missing = [
        column
        for column, name in zip(columns, resolved_names, strict=True)
        if name not in header
    ]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return [header.index(name) for name in resolved_names]


def export_csv(df: DataFrame, location: str, name: str) -> int:
    """Write ``name.csv`` as fully quoted UTF-8 files with headers and LF line endings; return the row count.

    Sort order is preserved across part files and can be recovered with ``load_typed_csv``.
    """
    df, observation = counted(df)
    folder = files.resolve_output_folder(df.sparkSession, location, f"{name}.csv")
    df.write.options(**CSV_FORMAT, quoteAll=True).csv(folder, mode="overwrite")
    return observation.get["rows"]


def load_typed_csv(
    spark: SparkSession, location: str, name: str, schema: str, order: str | None = None
) -> DataFrame:
    """Read ``name.csv`` with an explicit schema, treating empty fields as null.

    The read fails on a header that does not match the schema, a wrong field count or a type mismatch.
    If given, ``order`` names an extra column containing each row's position across all files.
    """
    df = (
        spark.read.options(**CSV_FORMAT, **_STRICT_READ_OPTIONS)
        .schema(schema)
        .csv(f"{location}/{name}.csv")
    )
    # Multi-line files are not splittable, so one task reads each file and positions follow its row order.
    return (
        _with_file_offset(df).selectExpr(*df.columns, f"_start + _position AS {order}")
        if order
        else df
    )


def export_tsv(df: DataFrame, location: str, name: str) -> int:
    """Write ``name.tsv`` as unquoted files with headers, replacing tabs and line breaks in strings with spaces."""
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    df, observation = counted(
        df.withColumns(
            {column: F.translate(column, "\t\r\n", "   ") for column in string_cols}
        )
    )
    folder = files.resolve_output_folder(df.sparkSession, location, f"{name}.tsv")
    df.write.options(**TSV_FORMAT, emptyValue="").csv(folder, mode="overwrite")
    return observation.get["rows"]


def load_typed_tsv(
    spark: SparkSession, location: str, name: str, schema: str
) -> DataFrame:
    """Read ``name.tsv`` with the same validation as ``load_typed_csv``, treating quotes and backslashes literally."""
    return (
        spark.read.options(**TSV_FORMAT, **_STRICT_READ_OPTIONS)
        .schema(schema)
        .csv(f"{location}/{name}.tsv")
    )


def load_external_files(
    spark: SparkSession, location: str, name: str, schema: str, order: str
) -> DataFrame:
    """Read an externally produced ``name.csv``, or else ``name.tsv``, adding each row's position as ``order``.

    Columns are resolved by name if the header has the schema's names, and otherwise by position. Integers
    may be formatted like '862.0'. The read fails on a wrong column count or a type mismatch.
    """
    formats = {
        f"{location}/{name}.csv": CSV_FORMAT,
        f"{location}/{name}.tsv": TSV_FORMAT,
    }
    path = next((path for path in formats if files.exists(spark, path)), None)
    if path is None:
        raise FileNotFoundError(f"{location} holds neither {name}.csv nor {name}.tsv")
    raw_df = spark.read.options(**formats[path], **_STRICT_READ_OPTIONS).csv(path)
    target_schema = StructType.fromDDL(schema)
    if len(raw_df.columns) != len(target_schema):
        raise MissingColumnsError(
            f"{path} has {len(raw_df.columns)} columns instead of {len(target_schema)}"
        )
    column_names = (
        raw_df.columns
        if set(raw_df.columns) == set(target_schema.names)
        else target_schema.names
    )
    if formats[path] is TSV_FORMAT:
        raw_df = _read_tsv_cells(spark, path, raw_df.columns)
    # A large TSV file is split across tasks that each number their own rows, so ordering needs the block offset.
    indexed_df = _with_file_offset(raw_df, "_metadata.file_block_start AS _block")
    indexed_df = indexed_df.toDF(
        *column_names, *indexed_df.columns[len(column_names) :]
    )

    cast_exprs = []
    for field in target_schema:
        column = field.name
        dtype = field.dataType.simpleString()
        value_expr = (
            rf"regexp_replace({column}, r'\.0*\z', '')"
            if isinstance(field.dataType, IntegralType)
            else column
        )
        error_expr = f"raise_error(concat('{name}.{column} cannot be read as {dtype}: ', {column}))"
        cast_exprs.append(
            f"if({column} IS NULL, NULL, coalesce(try_cast({value_expr} AS {dtype}), {error_expr})) AS {column}"
        )
    return indexed_df.selectExpr(
        *cast_exprs, f"struct(_start, _block, _position) AS {order}"
    )


def _read_tsv_cells(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Parse TSV files into string columns. Spark's CSV reader would skip a row of empty fields as a blank line."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        ~F.col("value").isin("", "\t".join(header))
    )
    fields = F.split("value", "\t")
    error_expr = F.raise_error(
        F.concat(F.lit(f"A row of {path} has the wrong number of columns: "), "value")
    )
    valid_fields = F.when(F.size(fields) == len(header), fields).otherwise(error_expr)
    return lines_df.select(
        *(
            F.nullif(valid_fields[i], F.lit("")).alias(f"cell_{i}")
            for i in range(len(header))
        )
    )


def _with_file_offset(scan_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add each row's ``_position`` in its partition and a ``_start`` offset that orders it after all earlier files."""
    paths = sorted(scan_df.inputFiles(), key=_natural_sort_key)
    # Normalize the join key: inputFiles() and _metadata.file_path format an empty URI host differently.
    offsets = [
        (path.replace(":///", ":/"), index << POSITION_BITS)
        for index, path in enumerate(paths)
    ]
    file_expr = "replace(_metadata.file_path, ':///', ':/') AS _file"
    indexed_df = scan_df.selectExpr(
        "*", *extra_exprs, f"{POSITION} AS _position", file_expr
    )
    offsets_df = literal_table(
        scan_df.sparkSession, offsets, "_file string, _start bigint"
    )
    return indexed_df.join(offsets_df, "_file", "left").drop("_file")


def _natural_sort_key(name: str) -> list:
    """Return a natural sort key, so that part-99999 sorts before part-100000."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"(\d+)", unquote(name)))
    ]
