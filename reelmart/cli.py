"""Run a job from the command line and print its summary."""

import argparse
import logging
from collections.abc import Sequence

from reelmart.plans import (
    incremental,
    loading,
    preprocessing,
    refresh,
    reporting,
    restatement,
)
from reelmart.quality.limits import audit_warehouse
from reelmart.registry import discover_queries, run_query
from reelmart.session import build_session
from reelmart.streaming.runner import STREAMS, run_stream
from reelmart.warehouse.published import DATABASE

_LOCATION_HELP = {
    "raw": "folder of the raw inputs, as <name>.parquet or <name>.csv",
    "clean": "folder of the clean extracts",
    "warehouse": "folder of the warehouse tables",
    "report": "folder of the saved reports",
    "earlier": "folder of the reports that were saved before the changes",
    "inbox": "folder in which Parquet files arrive",
    "state": "folder of a stream's tables and progress",
}
_MAX_DISPLAY_ROWS = 30


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job, *locations: str) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        cmd.set_defaults(job=job)
        for location in locations:
            cmd.add_argument(
                f"--{location}",
                dest=f"{location}_location",
                required=True,
                help=_LOCATION_HELP[location],
            )
        return cmd

    add_command("preprocess-movies", preprocessing.preprocess_movies, "raw", "clean")
    add_command("preprocess-catalog", preprocessing.preprocess_catalog, "raw", "clean")
    load_cmd = add_command("load", loading.load_warehouse, "clean", "warehouse")
    direct_load_cmd = add_command(
        "load-directly", loading.load_directly, "raw", "warehouse"
    )
    reports_cmd = add_command(
        "reports", reporting.run_business_reports, "warehouse", "report"
    )
    refresh_cmd = add_command("refresh", refresh.refresh, "raw", "clean", "warehouse")
    external_load_cmd = add_command(
        "load-external", loading.load_external_extracts, "clean", "warehouse"
    )
    apply_changes_cmd = add_command(
        "apply-changes", incremental.refresh_incremental, "raw", "warehouse"
    )
    watchlist_cmd = add_command(
        "watchlist", reporting.run_watchlist_reports, "warehouse", "report"
    )
    add_command(
        "restate", restatement.restate_reports, "warehouse", "earlier", "report"
    )
    add_command("audit", audit_warehouse, "warehouse", "report")

    reports_cmd.add_argument(
        "--only",
        dest="names",
        nargs="+",
        metavar="REPORT",
        help="run just these reports",
    )
    refresh_cmd.add_argument(
        "--report", dest="report_location", help=_LOCATION_HELP["report"]
    )
    for cmd in (load_cmd, external_load_cmd):
        cmd.add_argument(
            "--cluster",
            action="store_true",
            help="lay the fact tables out for selective lookups",
        )
        cmd.add_argument(
            "--quarantine",
            action="store_true",
            help="keep the rejected rows beside the tables",
        )
    for cmd in (load_cmd, direct_load_cmd, refresh_cmd):
        cmd.add_argument(
            "--updatable", action="store_true", help="keep what apply-changes needs"
        )
    for cmd in (
        load_cmd,
        direct_load_cmd,
        refresh_cmd,
        external_load_cmd,
        apply_changes_cmd,
    ):
        cmd.add_argument(
            "--database",
            default=DATABASE,
            help="database that lists the tables for SQL",
        )
    for cmd in (reports_cmd, watchlist_cmd):
        cmd.add_argument(
            "--franchises",
            dest="franchise_names",
            nargs="+",
            metavar="NAME",
            help="only these",
        )
        cmd.add_argument("--actors", nargs="+", metavar="NAME", help="only these")

    query_cmd = add_command("query", run_query, "raw")
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "--report", dest="report_location", help="folder in which to save the result"
    )
    stream_cmd = add_command("stream", run_stream, "raw", "inbox", "state")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--interval",
        help="keep polling, such as every '1 minute', rather than stop when caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    job = options.pop("job")
    master = options.pop("master")
    job(build_session(master), **options).show(_MAX_DISPLAY_ROWS, truncate=False)
