"""Read raw CSV files whose columns may vary between files and whose line endings may vary within a file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.sources.delimited import (
    POSITION,
    POSITION_BITS,
    QUOTE_OPTIONS,
    MissingColumnsError,
    locate_columns,
)
from reelmart.sources.scratch import stage

# Raw field values that are read as null, in addition to the empty string.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Natural sort key: zero-pad the numbers in the path so that 'day 2' sorts before 'day 10'.
_NATURAL_ORDER = r"""
    regexp_replace(regexp_replace(url_decode(file), r'\d+', repeat('0', 20) || '$0'), r'0+(\d{20})', '$1')"""


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``row_no`` and the given columns (as strings) from a CSV file with a header, or a directory tree of them."""
    return RawCsv(spark, path).read(columns, aliases or {})


class RawCsv:
    """CSV reader that tracks each file's header. Files are opened only by tasks, never by the driver.

    A multiline CSV file is not splittable, so only one task can read it. Each file is therefore parsed
    into records once, and later passes read those from a splittable staging table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records, _ = stage(_records(spark, path))
        headers_df = self._records.groupBy("file").agg(
            F.expr("min(position) AS header_position"),
            F.expr(r"ltrim('\uFEFF', min_by(record, position)) AS header"),
        )
        self._headers, metrics = stage(
            headers_df.withColumn(
                "file_no",
                F.expr(f"row_number() OVER (ORDER BY {_NATURAL_ORDER}, file) - 1L"),
            ),
            width="max(regexp_count(header, ',')) + 1",
            unreadable=r"""min(if(contains(regexp_replace(header, '"[^"]*"', ''), '\r'), file, NULL))""",
        )
        if not metrics["rows"]:
            raise MissingColumnsError(f"{path} holds no file with a header")
        if metrics["unreadable"]:
            raise ValueError(
                f"The lines of {metrics['unreadable']} end in neither LF nor CR LF"
            )
        self._width = metrics["width"]
        layouts_df = self._headers.groupBy("header").agg(F.expr("min(file) AS file"))
        # Append a sentinel to mark the end of the header, since trailing column names may be empty.
        names = self._cells(F.concat("header", F.lit(",\0")), self._width + 1).alias(
            "names"
        )
        self._layouts = [
            (row.header, row.file, row.names[: row.names.index("\0")])
            for row in layouts_df.select("*", names).collect()
        ]

    @property
    def column_count(self) -> int:
        """The maximum number of columns in any file, excluding ``row_no``."""
        return max(len(names) - names.count("row_no") for _, _, names in self._layouts)

    def read(self, columns: Sequence[str], aliases: Mapping[str, str]) -> DataFrame:
        """Return one row per record, resolving columns from its file's header. Missing-value tokens become null.

        For files without a ``row_no`` column, it is generated from the full path order and the record's position.
        """
        indices_col = F.lit(None)
        for header, file, names in self._layouts:
            indices = [
                names.index("row_no") if "row_no" in names else -1,
                *locate_columns(names, columns, aliases, file),
            ]
            indices_col = F.when(F.col("header") == header, F.lit(indices)).otherwise(
                indices_col
            )
        joined_df = skew_safe_join(
            self._records,
            self._headers.withColumn("places", indices_col).drop("header"),
            ["file"],
        )
        df = joined_df.filter("position > header_position").withColumn(
            "cells", self._cells(F.col("record"), self._width)
        )

        generated_row_no = (
            f"shiftleft(file_no, {POSITION_BITS}) + position - header_position - 1"
        )
        null_tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
        return df.selectExpr(
            f"if(places[0] < 0, {generated_row_no}, bigint(cells[places[0]])) AS row_no",
            *(
                f"CASE WHEN cells[places[{i}]] NOT IN ({null_tokens}) THEN cells[places[{i}]] END AS `{column}`"
                for i, column in enumerate(columns, 1)
            ),
        )

    @staticmethod
    def _cells(record: Column, num_fields: int) -> Column:
        names = [f"cell_{i}" for i in range(num_fields)]
        options = {option: str(value) for option, value in QUOTE_OPTIONS.items()}
        parsed = F.from_csv(
            record, ", ".join(f"{name} string" for name in names), options
        )
        # Pass the struct through a lambda so that from_csv is evaluated once per record, not once per field.
        return F.transform(
            F.array(parsed), lambda fields: F.array(*(fields[name] for name in names))
        )[0]


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, position, record) with the raw text of each non-blank record, without its line ending.

    With a single-column schema, Spark treats any wider record as corrupt and returns its full text in the
    corrupt record column.
    """
    reader = spark.read.schema("only string, whole string").options(
        **QUOTE_OPTIONS,
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="whole",
        columnPruning=False,
        recursiveFileLookup=True,
    )
    requoted_expr = r"""concat('"', replace(regexp_replace(coalesce(only, ''), r'\r\z', ''), '"', '""'), '"')"""
    record_expr = rf"coalesce(ltrim('\n', whole), if(only = '\r', NULL, {requoted_expr})) AS record"
    return (
        reader.csv(path)
        .selectExpr(
            "_metadata.file_path AS file", f"{POSITION} AS position", record_expr
        )
        .dropna()
    )
