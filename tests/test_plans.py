"""End-to-end tests for the batch jobs, from raw files to saved reports, including restart and failure recovery."""

import csv
import json
import os
import shutil
from collections import Counter
from types import SimpleNamespace

import pytest

from reelmart import cli
from reelmart.cleaning import extracts
from reelmart.definitions import build_definition_sql
from reelmart.plans import incremental, loading, preprocessing, queries, reporting
from reelmart.quality.quarantine import read_quarantine
from reelmart.reports.platforms import platform_overlap
from reelmart.session import map_concurrently
from reelmart.sources import raw
from reelmart.sources.manifest import UnfinishedStageError
from reelmart.sources.tables import write_table
from reelmart.warehouse.derived import DerivedWarehouse
from reelmart.warehouse.published import PublishedWarehouse
from reelmart.warehouse.schema import TABLES
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import SOURCES, assert_matches_sql, collect_sorted_rows, write_raw

STAGES = [
    "preprocess_movies",
    "preprocess_catalog",
    "load_warehouse",
    "run_business_reports",
]
ALL_OPTIONS_ENABLED = {"cluster": True, "quarantine": True, "updatable": True}


def _write_csv(directory, source, records):
    columns = [column for column in source.columns if column != "row_no"]
    with open(
        directory / f"{source.name}.csv", "w", newline="", encoding="utf-8"
    ) as file:
        header = [source.headers.get(column, column) for column in columns]
        csv.writer(file).writerows(
            [
                header,
                *([record.get(column) for column in columns] for record in records),
            ]
        )


def _read_run_ids(directory):
    return {
        path.stem[1:]: json.loads(path.read_text()).get("run_id")
        for path in sorted(directory.rglob("_*.json"))
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run all four stages in sequence on the edge-case inputs, written as plain CSV files."""
    csv_dir = tmp_path_factory.mktemp("csv")
    output_dir = tmp_path_factory.mktemp("out")
    for name in ("movies", "credits", "catalog"):
        _write_csv(csv_dir, SOURCES[name], EDGE_CASE_INPUTS[name])
    results = [
        preprocessing.preprocess_movies(spark, str(csv_dir), f"{output_dir}/clean"),
        preprocessing.preprocess_catalog(spark, str(csv_dir), f"{output_dir}/clean"),
        loading.load_warehouse(
            spark,
            f"{output_dir}/clean",
            f"{output_dir}/warehouse",
            "odd_rows",
            **ALL_OPTIONS_ENABLED,
        ),
        reporting.run_business_reports(
            spark, f"{output_dir}/warehouse", f"{output_dir}/reports"
        ),
    ]
    # Write the same rows as tables for the SQL definitions. An empty CSV title is read as null, so match that here.
    catalog = [
        record | {"title": record["title"] or None}
        for record in EDGE_CASE_INPUTS["catalog"]
    ]
    tables_dir = write_raw(
        tmp_path_factory.mktemp("tables"), **EDGE_CASE_INPUTS | {"catalog": catalog}
    )
    return SimpleNamespace(
        files=csv_dir,
        out=output_dir,
        tables=tables_dir,
        results=dict(zip(STAGES, results, strict=True)),
    )


@pytest.fixture
def out(run, tmp_path):
    """Return a copy of the pipeline outputs that a test can safely modify or corrupt."""
    return shutil.copytree(
        run.out, tmp_path / "out", ignore=shutil.ignore_patterns("*.crc")
    )


@pytest.fixture
def one_report(monkeypatch):
    monkeypatch.setattr(
        reporting, "BUSINESS_REPORTS", {"platform_overlap": platform_overlap}
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_matches_sql_definition(run, stage):
    assert_matches_sql(
        run.results[stage].toArrow(), build_definition_sql(stage), run.tables
    )


def test_preprocess_catalog_matches_sql_definition_on_sample_data(spark, sample_data):
    linked_df = queries.preprocess_catalog(spark, sample_data)
    assert_matches_sql(
        linked_df.toArrow(), build_definition_sql("preprocess_catalog"), sample_data
    )


def test_published_tables_match_derived_tables(spark, run):
    derived_warehouse = DerivedWarehouse.at(spark, run.tables)
    df_pairs = {
        name: (spark.table(f"odd_rows.{name}"), derived_warehouse.table(table))
        for name, table in TABLES.items()
    }
    contents = map_concurrently(
        spark,
        lambda name: [(df.dtypes, collect_sorted_rows(df)) for df in df_pairs[name]],
        df_pairs,
    )
    for name, (published, expected) in contents.items():
        assert published == expected, name


def test_register_resolves_relative_path(spark, run):
    PublishedWarehouse(spark, os.path.relpath(run.out / "warehouse")).register(
        "relative"
    )
    assert spark.table("relative.dim_platforms").count() == 4


def test_register_does_not_drop_managed_table(spark, run):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.dim_people")
    with pytest.raises(FileExistsError):
        PublishedWarehouse(spark, str(run.out / "warehouse")).register("occupied")
    assert spark.table("occupied.dim_people").count() == 3


def test_saved_reports_match_sql_definitions(spark, run):
    report_shapes = collect_sorted_rows(run.results["run_business_reports"])
    assert len(report_shapes) == 28
    for name, row_count, column_count in report_shapes:
        saved_report = spark.read.parquet(f"{run.out}/reports/{name}").toArrow()
        assert (
            assert_matches_sql(saved_report, build_definition_sql(name), run.tables),
            saved_report.num_columns,
        ) == (row_count, column_count)


def test_refresh_skips_completed_stages(spark, run, out):
    totals_df = queries.refresh_end_to_end(spark, str(run.files), str(out))
    assert_matches_sql(
        totals_df.toArrow(), build_definition_sql("refresh_end_to_end"), run.tables
    )
    assert _read_run_ids(out) == _read_run_ids(run.out)
    assert spark.table("reelmart.dim_platforms").count() == 4


@pytest.mark.usefixtures("one_report")
def test_refresh_resumes_from_failed_stage(spark, run, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    output_dir = shutil.copytree(
        run.out, tmp_path / "out", ignore=shutil.ignore_patterns("*.crc", "warehouse")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(loading, "write_table", fail)
        loading.load_warehouse(spark, f"{output_dir}/clean", f"{output_dir}/warehouse")
    with pytest.raises(UnfinishedStageError):
        reporting.run_business_reports(
            spark, f"{output_dir}/warehouse", f"{output_dir}/reports"
        )

    totals_df = queries.refresh_end_to_end(spark, str(run.files), str(output_dir))
    assert_matches_sql(
        totals_df.toArrow(), build_definition_sql("refresh_end_to_end"), run.tables
    )
    assert [
        _read_run_ids(output_dir)[stage] == _read_run_ids(run.out)[stage]
        for stage in STAGES
    ] == [True, True, False, False]


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (
            lambda df: df.filter("raise_error('made-up failure') IS NULL"),
            "made-up failure",
        ),
        (
            lambda df: df.union(df.sparkSession.sql("VALUES (NULL, NULL)")),
            "dim_genres: null key",
        ),
    ],
)
def test_failed_or_invalid_reload_leaves_published_tables_unchanged(
    spark, out, monkeypatch, damage, error
):
    def write_corrupted_table(df, location, name):
        return write_table(damage(df) if name == "dim_genres" else df, location, name)

    published_warehouse = PublishedWarehouse(spark, f"{out}/warehouse")
    published_warehouse.register("reloaded")
    monkeypatch.setattr(loading, "write_table", write_corrupted_table)
    with pytest.raises(Exception, match=error):
        loading.load_warehouse(spark, f"{out}/clean", f"{out}/warehouse", "reloaded")
    assert (
        PublishedWarehouse(spark, f"{out}/warehouse").record
        == published_warehouse.record
    )
    assert [
        spark.table(f"reloaded.{name}").count()
        for name in ("dim_genres", "fact_movies")
    ] == [4, 17]


def test_load_rejects_extracts_after_failed_overwrite(spark, run, out, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(extracts, "export_csv", fail)
        queries.preprocess_catalog(spark, run.tables, str(out))
    with pytest.raises(UnfinishedStageError):
        loading.load_warehouse(spark, f"{out}/clean", f"{out}/warehouse")


def test_load_rejects_truncated_extract(spark, out):
    for part_file in out.glob("clean/bridge_movie_platforms.csv/part-*"):
        part_file.write_text(part_file.read_text().splitlines(keepends=True)[0])
    with pytest.raises(
        UnfinishedStageError, match="bridge_movie_platforms holds 0 rows"
    ):
        loading.load_warehouse(spark, f"{out}/clean", f"{out}/warehouse")


def test_quarantined_rows_reconcile_with_load_counts_and_preserve_values(spark, run):
    quarantine_df = read_quarantine(PublishedWarehouse(spark, f"{run.out}/warehouse"))
    load_counts = {
        name: counts
        for name, *counts in collect_sorted_rows(run.results["load_warehouse"])
    }
    reasons = ("null_key", "repeated_key", "denied", "orphan")
    expected = {
        (name, reason): counts[1 + n]
        for name, counts in load_counts.items()
        for n, reason in enumerate(reasons)
    }
    assert Counter(
        collect_sorted_rows(quarantine_df, "table_name", "reason")
    ) == Counter(expected)
    assert load_counts["fact_movies"] == [18, 0, 0, 1, 0, 17]
    assert load_counts["fact_streaming_movies"] == [13, 1, 4, 0, 0, 8]
    assert load_counts["bridge_movie_cast"] == [47, 2, 1, 0, 1, 43]
    assert collect_sorted_rows(
        quarantine_df.filter("table_name = 'bridge_movie_cast'").drop(
            "table_name", "record"
        )
    ) == [
        ("null_key", 1, None, None, None, None),
        ("null_key", 1, None, None, "Lead", 0),
        ("orphan", 82663, None, 24, "Lead", 0),
        ("repeated_key", 1, None, 20, "Lead", 1),
    ]
    ((record,),) = collect_sorted_rows(
        quarantine_df.filter("table_name = 'dim_genres' AND dimension_id = 4"), "record"
    )
    assert json.loads(record) == {"genre_id": 4, "genre_name": "Later"}


def test_warehouse_loaded_from_extracts_supports_incremental_refresh(spark, run, out):
    PublishedWarehouse(spark, f"{out}/warehouse").register("changed")
    changed_movies_sql = (
        "SELECT movie_id FROM changed.fact_movies WHERE movie_id IN (1, 77)"
    )
    assert collect_sorted_rows(spark.sql(changed_movies_sql)) == [(1,)]
    change_counts_df = incremental.refresh_incremental(
        spark, run.tables, f"{out}/warehouse", "changed", batches=1
    )
    assert collect_sorted_rows(spark.sql(changed_movies_sql)) == [(77,)]
    assert_matches_sql(
        change_counts_df.toArrow(),
        build_definition_sql("refresh_incremental"),
        run.tables,
    )


def test_fingerprint_changes_when_raw_file_changes(spark, tmp_path):
    fingerprints = []
    for records in (EDGE_CASE_INPUTS["catalog"], EDGE_CASE_INPUTS["catalog"][1:]):
        _write_csv(tmp_path, raw.CATALOG, records)
        fingerprints += [
            raw.RawData(spark, str(tmp_path)).fingerprint(raw.CATALOG) for _ in range(2)
        ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]


@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text[:20],
        lambda text: text.replace('"run_id": "', '"run_id": "new'),
    ],
)
def test_load_rejects_truncated_or_mismatched_manifest(spark, out, damage):
    manifest_path = out / "clean" / "_preprocess_movies.json"
    manifest_path.write_text(damage(manifest_path.read_text()))
    with pytest.raises(UnfinishedStageError):
        loading.load_warehouse(spark, f"{out}/clean", f"{out}/warehouse")


def test_cli_runs_only_selected_reports(run, tmp_path, capsys):
    args = [
        "reports",
        "--warehouse",
        f"{run.out}/warehouse",
        "--report",
        str(tmp_path),
        "--only",
    ]
    cli.main([*args, "platform_overlap"])
    assert "platform_overlap" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "platform_overlap"
    ]
    with pytest.raises(ValueError, match="no_such_report"):
        cli.main([*args, "no_such_report"])


def test_cli_watchlist_filters_by_franchise_and_actor(spark, run, tmp_path, caplog):
    watchlist_args = [
        "--franchises",
        "Saga",
        "saga",
        "Saga",
        "--actors",
        "Same",
        "O'Neil, Jr.",
    ]
    cli.main(
        [
            "watchlist",
            "--warehouse",
            f"{run.out}/warehouse",
            "--report",
            str(tmp_path),
            *watchlist_args,
        ]
    )
    report_filters = {
        "franchise_running_profit": "collection_name = 'Saga'",
        "actor_rolling_rating": "actor = 'Same'",
    }
    for report, condition in report_filters.items():
        full_report_df = spark.read.parquet(f"{run.out}/reports/{report}")
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{report}"))
            == collect_sorted_rows(full_report_df.filter(condition))
            != []
        )
    assert sorted(message.rpartition(" for ")[2] for message in caplog.messages) == [
        '"O\'Neil, Jr."',
        "'saga'",
    ]


def test_cli_audits_warehouse(spark, run, tmp_path):
    cli.main(
        ["audit", "--warehouse", f"{run.out}/warehouse", "--report", str(tmp_path)]
    )
    summary_df = spark.read.parquet(f"{tmp_path}/audit_summary")
    title_checks_df = summary_df.filter(
        "table_name = 'fact_movies' AND column_name = 'title'"
    )
    assert collect_sorted_rows(
        title_checks_df, "rule", "checked_rows", "offending_rows"
    ) == [("missing", 17, 2), ("too_long", 17, 0)]


def test_cli_saves_single_query_result(spark, odd_data, tmp_path):
    cli.main(
        ["query", "platform_overlap", "--raw", odd_data, "--report", str(tmp_path)]
    )
    saved_df = spark.read.parquet(str(tmp_path / "platform_overlap"))
    assert_matches_sql(
        saved_df.toArrow(), build_definition_sql("platform_overlap"), odd_data
    )
