"""Apply one corpus operator from the command line and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm import queries
from reelmart.llm.token_counts import count_tokens, list_token_files
from reelmart.session import build_session


def _token_counts(
    spark: SparkSession, location: str, separator: int, dtype: str, pattern: str
) -> DataFrame:
    return count_tokens(list_token_files(spark, location, pattern), separator, dtype)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        name: str, job, description: str, folder: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(name, help=description)
        options.set_defaults(job=job)
        options.add_argument("location", help=f"folder of {folder}")
        options.add_argument("--out", required=True, help="new folder for the result")
        return options

    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command(name, query, query.__doc__.splitlines()[0], "the corpus's tables")
    tokens = command(
        "token_counts",
        _token_counts,
        "Each document's tokens in flat token files.",
        "the token files",
    )
    tokens.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    tokens.add_argument("--dtype", default="<u2", help="NumPy type of an id")
    tokens.add_argument(
        "--pattern", default="*", help="read only the files whose names fit"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen job."""
    options = vars(_build_parser().parse_args(arguments))
    job, master, out = (options.pop(name) for name in ("job", "master", "out"))
    job(build_session(master), **options).write.parquet(out)
