"""Tests for the suffix array and line deduplication, using brute-force implementations as the reference."""

import random
from os.path import commonprefix

import pytest

from reelmart.llm.line_dedup import remove_repeated_lines
from reelmart.llm.suffix_array import build_suffix_array
from reelmart.sources.tables import literal_table
from tests.llm.corpus import documents, numbered_documents, random_text
from tests.support import get_executed_plan, collect_sorted_rows


def _brute_force_dedup(texts, min_lines, min_chars):
    """Deduplicate by comparing every run of consecutive non-blank lines with every earlier run."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        line_nos = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ]
        non_blank, duplicates = [
            lines[line_no].strip(" \t\r") for line_no in line_nos
        ], set()
        for start in range(len(non_blank)):
            runs = [
                tuple(non_blank[start:end])
                for end in range(start + 1, len(non_blank) + 1)
            ]
            for run in seen.intersection(runs):
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    duplicates.update(range(start, start + len(run)))
            seen.update(runs)
        removed = {
            n
            for i in duplicates
            for n in range(
                line_nos[i], line_nos[i + 1] if i + 1 in duplicates else line_nos[i] + 1
            )
        }
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def test_suffix_order_and_lcp_match_brute_force(spark, spark_settings):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(40)]
    sequences += [
        [0] * 29,
        [0, 1] * 14 + [2],
        [2] + [0, 1] * 13,
        sequences[0],
        [1, *[0, 1] * 11, 1, 2],
    ]
    rows, suffixes = [], []
    for sequence_id, symbols in enumerate(sequences):
        start = 100 * sequence_id
        for i, symbol in enumerate(symbols):
            rows.append(
                (
                    start + i,
                    start,
                    start + len(symbols),
                    symbol,
                    symbols[i - 1] if i else None,
                )
            )
            suffixes.append((symbols[i:], start + i))
    suffixes.sort()
    expected = [
        (
            rank,
            position,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, position) in enumerate(suffixes)
    ]
    symbols_df = literal_table(
        spark,
        rows,
        "position bigint, start bigint, end bigint, symbol bigint, before bigint",
    )
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(build_suffix_array(symbols_df)) == expected


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 100), (5, 12)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        "a",
        "b",
        "cc",
        " cc\r",
        "",
        "  ",
        "déjà vu",
        "x" * 60,
        "y" * 99,
        "z" * 100,
    ]
    texts = [
        "\n".join(
            rng.choice(line_pool) if rng.random() < 0.85 else random_text(rng, 3)
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(120)
    ]
    result_df = remove_repeated_lines(
        numbered_documents(spark, texts), min_lines, min_chars
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(_brute_force_dedup(texts, min_lines, min_chars))
    )


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark):
    passage = random_text(random.Random(0), 51)
    long_line = "w" * 2_000_000
    rows = [
        (None, f"first\n{passage}"),
        (1, f"own\n{passage}\nend"),
        (2, None),
        (3, ""),
        (4, "a\nb\nc"),
        (4, "a\nb\nc"),
        (5, "a\n\nb\nc\n"),
        (6, "a\nb\nend"),
        (7, f"{long_line}\n{long_line}"),
        (8, passage),
        (8, "unlike the other 8"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS removed_runs")
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    runs_expr = "transform(removed_runs, run -> array(run.first_line, run.last_line))"
    assert collect_sorted_rows(result_df.selectExpr("doc_id", "text", runs_expr)) == [
        (None, f"first\n{passage}", []),
        (1, "own\nend", [[1, 1]]),
        (2, None, []),
        (3, "", []),
        (4, "a\nb\nc", []),
        (4, "a\nb\nc", []),
        (5, "", [[0, 3]]),
        (6, "a\nb\nend", []),
        (7, long_line, [[1, 1]]),
        (8, "", [[0, 0]]),
        (8, "unlike the other 8", []),
    ]
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
