"""Schemas and readers for the raw inputs: three snapshots and two change data capture (CDC) feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.parsing import parse_integer
from reelmart.sources import files
from reelmart.sources.delimited import locate_columns
from reelmart.sources.raw_csv import RawCsv


@dataclass(frozen=True)
class RawSource:
    """The required columns and types of a raw input, and the header aliases its files may use."""

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


# Movie columns used by the jobs. All are ingested as strings.
_MOVIE_COLUMNS = dict.fromkeys(
    (
        "id",
        "title",
        "genres",
        "belongs_to_collection",
        "budget",
        "revenue",
        "release_date",
        "runtime",
        "vote_average",
        "vote_count",
        "popularity",
        "poster_path",
        "overview",
        "production_companies",
        "original_language",
    ),
    "string",
)
_CATALOG_COLUMNS = {
    "id": "bigint",
    "title": "string",
    "release_year": "int",
    "age": "string",
    "rotten_tomatoes": "string",
    "netflix": "int",
    "hulu": "int",
    "prime_video": "int",
    "disney_plus": "int",
}
# Maps column names to the headers used in the catalog's CSV files.
_CATALOG_HEADER_ALIASES = {
    "id": "ID",
    "title": "Title",
    "release_year": "Year",
    "age": "Age",
    "rotten_tomatoes": "Rotten Tomatoes",
    "netflix": "Netflix",
    "hulu": "Hulu",
    "prime_video": "Prime Video",
    "disney_plus": "Disney+",
}
_ROW_NUMBER_COLUMNS = {"row_no": "bigint"}
_CDC_COLUMNS = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    "is_deleted": "boolean",
}

MOVIES = RawSource("movies_metadata", _ROW_NUMBER_COLUMNS | _MOVIE_COLUMNS)
CREDITS = RawSource(
    "credits",
    _ROW_NUMBER_COLUMNS
    | {"id": "string", "cast_members": "string", "crew_members": "string"},
    {"cast_members": "cast", "crew_members": "crew"},
)
CATALOG = RawSource(
    "streaming_movies", _ROW_NUMBER_COLUMNS | _CATALOG_COLUMNS, _CATALOG_HEADER_ALIASES
)
MOVIE_UPDATES = RawSource("movie_updates", _CDC_COLUMNS | _MOVIE_COLUMNS)
CATALOG_UPDATES = RawSource(
    "catalog_updates", _CDC_COLUMNS | _CATALOG_COLUMNS, _CATALOG_HEADER_ALIASES
)


class RawData:
    """Reader for a folder of raw inputs, each stored as ``<name>.parquet`` or as ``<name>.csv`` with headers.

    Inputs are loaded lazily, so a job only requires the ones it reads. In the three snapshots,
    ``row_no`` is a record's position and determines the first occurrence during deduplication.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @cached_property
    def movies(self) -> DataFrame:
        return self.read(MOVIES)

    @cached_property
    def credits(self) -> DataFrame:
        return self.read(CREDITS)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read(CATALOG)

    @cached_property
    def movie_updates(self) -> DataFrame:
        return self.read(MOVIE_UPDATES)

    @cached_property
    def catalog_updates(self) -> DataFrame:
        return self.read(CATALOG_UPDATES)

    def path(self, source: RawSource) -> str:
        """Return an input's path, preferring Parquet over CSV if both exist."""
        for suffix in ("parquet", "csv"):
            path = f"{self.location}/{source.name}.{suffix}"
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.location} holds neither {source.name}.parquet nor {source.name}.csv"
        )

    def read(self, source: RawSource) -> DataFrame:
        """Read an input's required columns by name and cast them to their declared types; raise if any is missing."""
        path = self.path(source)
        if path.endswith(".parquet"):
            return select_columns(self.spark.read.parquet(path), source)
        csv_cols = [column for column in source.columns if column != "row_no"]
        int_exprs = {
            column: parse_integer(column)
            for column in csv_cols
            if source.columns[column].endswith("int")
        }
        return select_columns(
            RawCsv(self.spark, path)
            .read(csv_cols, source.headers)
            .withColumns(int_exprs),
            source,
        )

    def column_count(self, source: RawSource) -> int:
        """Return the number of columns in an input, including unused ones but excluding ``row_no``."""
        path = self.path(source)
        if path.endswith(".parquet"):
            return len(self.spark.read.parquet(path).drop("row_no").columns)
        return RawCsv(self.spark, path).column_count

    def fingerprint(self, *sources: RawSource) -> str:
        """Return a digest of file metadata that changes whenever an input file is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_expr = "concat(count(*), ':', hex(bit_xor(xxhash64(path, length, modificationTime))))"
        return (
            reader.load([self.path(source) for source in sources])
            .selectExpr(digest_expr)
            .first()[0]
        )


def select_columns(df: DataFrame, source: RawSource) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match the schema of ``source``."""
    header = df.columns
    positions = locate_columns(
        header, list(source.columns), source.headers, source.name
    )
    return df.selectExpr(
        *(
            f"try_cast(`{header[position]}` AS {dtype}) AS {column}"
            for (column, dtype), position in zip(
                source.columns.items(), positions, strict=True
            )
        )
    )
