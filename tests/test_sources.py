"""Tests for file readers and writers. The malformed files are synthetic."""

import csv
import gzip
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.sources.batch_log import BatchLog
from reelmart.sources.clustered import write_clustered
from reelmart.sources.delimited import (
    MissingColumnsError,
    export_csv,
    export_tsv,
    load_typed_csv,
    load_typed_tsv,
)
from reelmart.sources.raw import CATALOG, RawData
from reelmart.sources.raw_csv import read_raw_csv
from reelmart.sources.scratch import checkpoint, new_scratch_folder, stage
from reelmart.sources.tables import literal_table
from tests.support import collect_rows, collect_sorted_rows

TEXT_FRAGMENTS = ["", " ", ",", '"', "\\", "\r", "\n", "\t", "#", "é", "None", "\0"]
SAMPLE_TEXTS = sorted(
    {"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)}
)
SCHEMA = "id bigint, text string"
MALFORMED_CSV_CONTENTS = [
    "text,id\n1,2\n",
    "id,text,more\n",
    "id,text\n1,a,b\n",
    "id,text\n1\n",
    "id,text\nx,a\n",
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    assert export_csv(
        literal_table(spark, enumerate(SAMPLE_TEXTS), SCHEMA), str(tmp_path), "texts"
    ) == len(SAMPLE_TEXTS)
    loaded_df = load_typed_csv(spark, str(tmp_path), "texts", SCHEMA)
    assert collect_sorted_rows(loaded_df) == [
        (n, text or None) for n, text in enumerate(SAMPLE_TEXTS)
    ]


def test_csv_export_quotes_all_fields_and_overwrites_on_rerun(spark, tmp_path):
    for rows in ([(9, "old")], [(1, 'a"b'), (2, None)]):
        export_csv(
            literal_table(spark, rows, SCHEMA).coalesce(1), str(tmp_path), "texts"
        )
    (part_file,) = (tmp_path / "texts.csv").glob("part-*")
    assert part_file.read_bytes() == b'"id","text"\n"1","a""b"\n"2",""\n'


def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "texts.csv").write_text("kept by hand")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path), "texts")
    assert (tmp_path / "texts.csv").read_text() == "kept by hand"


def test_extract_sort_order_is_recovered_across_part_files(spark, tmp_path):
    df = spark.range(3000).selectExpr("id", "repeat('x', int(id % 50)) AS text")
    export_csv(
        df.repartitionByRange(20, F.desc("id")).sortWithinPartitions(F.desc("id")),
        str(tmp_path),
        "texts",
    )
    loaded_df = load_typed_csv(spark, str(tmp_path), "texts", SCHEMA, order="position")
    assert collect_rows(loaded_df.orderBy("position"), "id") == [
        (n,) for n in reversed(range(3000))
    ]


def test_tsv_round_trip_replaces_only_tabs_and_line_breaks(spark, tmp_path):
    export_tsv(
        literal_table(spark, enumerate(SAMPLE_TEXTS), SCHEMA), str(tmp_path), "texts"
    )
    expected_texts = [
        text.translate(str.maketrans("\t\r\n", "   ")) or None for text in SAMPLE_TEXTS
    ]
    assert collect_sorted_rows(
        load_typed_tsv(spark, str(tmp_path), "texts", SCHEMA)
    ) == list(enumerate(expected_texts))


@pytest.mark.parametrize(
    ("suffix", "load"), [("csv", load_typed_csv), ("tsv", load_typed_tsv)]
)
@pytest.mark.parametrize("content", MALFORMED_CSV_CONTENTS)
def test_typed_loads_reject_schema_mismatches(spark, tmp_path, suffix, load, content):
    (tmp_path / f"texts.{suffix}").write_text(
        content.replace(",", "\t") if suffix == "tsv" else content
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(spark, str(tmp_path), "texts", SCHEMA).select("id").collect()


def test_raw_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "day 2 [a].csv").write_bytes(
        b'\xef\xbb\xbfid,title\r\n1," a\r\nb"\r\n2,N/A\r\n'
    )
    (tmp_path / "day 10.csv.gz").write_bytes(
        gzip.compress(b',title,id,,a.b\n0,"c\\""",3,,\n1, NA\n')
    )
    (tmp_path / "day 11.csv").write_bytes(b"")
    df = read_raw_csv(spark, str(tmp_path), ["id", "title"]).orderBy("row_no")
    assert collect_rows(df, "id", "title") == [
        ("1", " a\r\nb"),
        ("2", None),
        ("3", 'c\\"'),
        (None, " NA"),
    ]


def test_raw_csv_reads_same_named_files_in_different_directories_once_each(
    spark, tmp_path
):
    for index, directory in enumerate(("day=1", "day=2", "plain/deeper")):
        (tmp_path / directory).mkdir(parents=True)
        (tmp_path / directory / "data.csv").write_text(
            f"id\n{2 * index}\n{2 * index + 1}\n"
        )
    rows = collect_sorted_rows(read_raw_csv(spark, str(tmp_path), ["id"]))
    assert list(dict(rows).values()) == [value for _, value in rows] == list("012345")


@pytest.mark.parametrize(
    "header", [b"id,title\r\n", b"id,title\n", b"\r\n\nid,title\n"]
)
def test_raw_csv_accepts_mixed_line_endings(spark, tmp_path, header):
    (tmp_path / "mixed.csv").write_bytes(
        header + b'1,a\r\n2,b\n\r\n3,NA\r\n\n4,"d\r"\r\n5,"e\r"\n6,f'
    )
    df = read_raw_csv(spark, str(tmp_path), ["id", "title"]).orderBy("row_no")
    assert collect_rows(df, "id", "title") == list(
        zip("123456", ["a", "b", None, "d\r", "e\r", "f"], strict=True)
    )


def test_raw_csv_preserves_special_characters_in_large_file(spark, tmp_path):
    records = [
        (text, "x" * (3_000_000 if n == 9 else 2 * n + 1), text)
        for n, text in enumerate(SAMPLE_TEXTS)
    ]
    with open(tmp_path / "large.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("first", "filler", "last"), *records])
    df = (
        read_raw_csv(spark, str(tmp_path), ["first", "filler", "last"])
        .orderBy("row_no")
        .drop("row_no")
    )
    assert collect_rows(df) == [
        tuple(None if value in ("", "None") else value for value in record)
        for record in records
    ]


def test_single_column_csv_keeps_empty_values_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "narrow.csv").write_bytes(b'\xef\xbb\xbfid\r\n""\r\n\r\n"a,""b"\r\n')
    assert collect_sorted_rows(read_raw_csv(spark, str(tmp_path), ["id"]), "id") == [
        (None,),
        ('a,"b',),
    ]


def test_raw_csv_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"id,title\r1,a\r")
    with pytest.raises(ValueError, match="neither LF nor CR LF"):
        read_raw_csv(spark, str(tmp_path), ["id"])


def test_catalog_csv_is_read_with_source_column_names(spark, tmp_path):
    (tmp_path / "streaming_movies.csv").write_text(
        ",ID,Title,Year,Age,Rotten Tomatoes,Netflix,Hulu,Prime Video,Disney+,Type\n0,7,Up,2009.0,all,90/100,0,x,0,1,0\n"
    )
    assert collect_sorted_rows(RawData(spark, str(tmp_path)).catalog) == [
        (0, 7, "Up", 2009, "all", "90/100", 0, None, 0, 1)
    ]
    assert RawData(spark, str(tmp_path)).column_count(CATALOG) == 11


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    (tmp_path / "credits.csv").write_text("id,cast\n1,[]\n")
    spark.range(1).write.parquet(str(tmp_path / "movies_metadata.parquet"))
    raw = RawData(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="crew_members"):
        raw.credits.count()
    with pytest.raises(MissingColumnsError, match="title"):
        raw.movies.count()
    with pytest.raises(FileNotFoundError, match="streaming_movies"):
        raw.catalog.count()


def test_clustering_enables_file_skipping_on_each_clustering_column(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id",
        "nullif(pmod(hash(id), 1000), 7) AS amount",
        "chr(97 + pmod(hash(id, 1), 26)) AS letter",
    )
    assert (
        write_clustered(df, str(tmp_path), "facts", ["amount", "letter"], files=16)
        == 20_000
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "facts"))
    ) == collect_sorted_rows(df)
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in (tmp_path / "facts").glob("part-*")
    ]
    for column_index, lookup_value in ((1, 100), (2, "c")):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= lookup_value <= stats.max for stats in column_stats)
            <= len(column_stats) // 2
        )


def _sum_per_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_batch_log_appends_idempotently_and_compacts_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), _sum_per_key, fan_in=2)
    assert log.read() is None
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        log.append(
            literal_table(spark, [("a", 10**batch_id)], "key string, n bigint"),
            batch_id,
        )
    assert collect_sorted_rows(log.read()) == [("a", 11111)]
    assert collect_sorted_rows(log.read(before=3)) == [("a", 111)]
    assert {path.split("/")[-2] for path in log.scan().inputFiles()} == {
        "batches-0-3",
        "batches-4-4",
    }


def test_batch_log_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(spark.range(1))
    spark.range(50, 60).write.parquet(str(tmp_path / "batches-1-1"))
    assert collect_sorted_rows(log.read()) == [(0,)]
    log.append(spark.range(1, 2), 1)
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]


def test_scratch_space_uses_configured_checkpoint_dir(spark, spark_settings, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with spark_settings(settings):
        assert (
            checkpoint(spark.range(3)).count() == stage(spark.range(3))[1]["rows"] == 3
        )
    assert sorted(path.name.partition("-")[0] for path in tmp_path.glob("*/*")) == [
        "rdd",
        "stage",
    ]


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "any")
