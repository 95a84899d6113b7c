"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelmart.definitions import build_definition_sql
from reelmart.llm import cli, queries
from reelmart.llm.recipe import DOCUMENT_COLUMNS, read_corpus_table
from reelmart.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from reelmart.sources.scratch import stage
from tests.support import collect_sorted_rows


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _read_column_by_doc_id(location, table_name, column):
    table = pq.read_table(f"{location}/{table_name}.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_data):
    return _read_column_by_doc_id(sample_data, "documents", "text")


def test_secret_spans(spark, sample_data, texts):
    rows = collect_sorted_rows(queries.secret_spans(spark, sample_data))
    assert len(rows) == len(texts) and any(row[1] for row in rows)
    for doc_id, n_assign, n_access, n_hex, digest, spans in rows:
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", texts[doc_id])
        ]
        assert hex_spans == re.findall(r"hex:\d+:\d+", spans) and digest == _sha256(
            spans
        )
        assert (n_assign, n_access, n_hex) == (
            spans.count("assign"),
            spans.count("access"),
            len(hex_spans),
        )


def test_token_round_trip(spark, sample_data, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_data)) == sorted(
        (doc_id, len(ids), _sha256(",".join(map(str, ids))), _sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    )


def test_exact_copies_cli_output_matches_sql_definition(spark, sample_data, tmp_path):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(build_definition_sql("exact_copies")).fetchall())
    cli.main(["exact_copies", sample_data, "--out", str(tmp_path / "copies")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "copies"))) == expected


def test_source_mix(spark, sample_data, texts):
    rows = collect_sorted_rows(queries.source_mix(spark, sample_data))
    words_by_source = Counter()
    targets = {}
    for doc_id, doc_words, _, target, sampled_words, source in rows:
        assert 0 <= sampled_words <= 2 * doc_words == 2 * len(texts[doc_id].split())
        words_by_source[source] += sampled_words
        targets[source] = target
    assert words_by_source == pytest.approx(targets, rel=0.002)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(text.split()) for text in texts.values())
    )


def test_toxicity_on_held_out_labels(spark, sample_data):
    location = str(Path(sample_data).with_name("sf0.1"))
    labels = _read_column_by_doc_id(location, "labels", "toxic")
    rows = collect_sorted_rows(queries.toxicity_scores(spark, location))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    toxic, predicted = np.array(
        [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    ).T
    assert (toxic & predicted).sum() / max(toxic.sum(), predicted.sum()) > 0.95


def test_each_pipeline_stage_produces_expected_output(spark, sample_data, texts):
    docs_df = read_corpus_table(spark, sample_data, "documents")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df, _ = stage(transform(spark, docs_df, sample_data))
        assert (
            tuple(docs_df.columns) == DOCUMENT_COLUMNS
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(collect_sorted_rows(docs_df, "doc_id", "text"))
    non_toxic, line_deduped, doc_deduped, mixed = stage_outputs

    labels = _read_column_by_doc_id(sample_data, "labels", "toxic")
    non_toxic_by_id = dict(non_toxic)
    assert (
        np.mean(
            [(doc_id in non_toxic_by_id) != toxic for doc_id, toxic in labels.items()]
        )
        > 0.97
    )
    assert dict(line_deduped).keys() == non_toxic_by_id.keys()
    long_line_counts = [
        Counter(
            line for _, text in rows for line in text.split("\n") if len(line) > 100
        )
        for rows in stage_outputs[:2]
    ]
    assert max(long_line_counts[0].values()) > 1 and long_line_counts[
        1
    ] == dict.fromkeys(long_line_counts[0], 1)
    assert set(doc_deduped) < set(line_deduped) and len(
        {text for _, text in doc_deduped}
    ) == len(doc_deduped)
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.001)

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_data)
    assert collect_sorted_rows(tokens_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id, _ in mixed
    ]


EDGE_CASE_TEXTS = {
    0: None,
    1: "",
    2: "a b",
    3: "a b",
    None: "c d",
    4: "very long " * 100_000,
}


@pytest.mark.parametrize(
    ("texts", "survivors"), [({}, set()), (EDGE_CASE_TEXTS, {2, None, 4})]
)
def test_pipeline_handles_empty_and_edge_case_tables(
    spark, sample_data, tmp_path, texts, survivors
):
    records = {
        "documents": [{"doc_id": n, "text": text} for n, text in texts.items()] * 2,
        "labels": [],
    }
    for name, rows in records.items():
        schema = pq.read_schema(f"{sample_data}/{name}.parquet").append(
            pa.field("document", pa.int8())
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    } == survivors
