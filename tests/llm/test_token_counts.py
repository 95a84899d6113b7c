"""Tests for the separator scan against a token-by-token reference implementation."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelmart.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

SEPARATOR = 0x0102


def _reference_document_spans(tokens):
    spans, start = [], 0
    for offset, token in enumerate(tokens):
        if token == SEPARATOR:
            spans.append((start, offset - start, True))
            start = offset + 1
    return spans + [(start, len(tokens) - start, False)] * (start < len(tokens))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 1 << 22)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "mixed 100%.bin": np.random.default_rng(0)
        .choice([SEPARATOR, 0x0200, 0x0001, 9], 500)
        .tolist(),
        "long.bin": [5] * 300 + [SEPARATOR, SEPARATOR] + [5] * 200,
        "deeper/long.bin": [SEPARATOR, *[5] * 5, SEPARATOR],
        "open.bin": [5] * 70,
        "empty.bin": [],
    }
    (tmp_path / "deeper").mkdir()
    (tmp_path / "notes.txt").write_text("odd")
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path), "*.bin"), SEPARATOR, dtype, block_tokens
    )
    assert collect_sorted_rows(counts_df) == [
        (f"file:{tmp_path}/{name}", doc_index, *span)
        for name in sorted(files)
        for doc_index, span in enumerate(_reference_document_spans(files[name]))
    ]


def test_handles_edge_case_file_listings(spark, tmp_path):
    path = f"file:{tmp_path}/tokens.bin"
    np.array([1, 2, SEPARATOR], "<u2").tofile(tmp_path / "tokens.bin")

    def run_count(rows):
        files_df = documents(spark, rows, "path string, bytes bigint")
        return count_tokens(files_df.withColumn("length", files_df.bytes), SEPARATOR)

    assert collect_sorted_rows(
        run_count([(path, 6), (path, 6), (None, 6), (path, None)])
    ) == [(path, 0, 0, 2, True)]
    assert collect_sorted_rows(run_count([])) == []
    with pytest.raises(PySparkException, match="not whole ids"):
        run_count([(path, 5)])
