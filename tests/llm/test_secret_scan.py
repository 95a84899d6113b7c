"""Tests for the secret scanner, using a full-text regex scan as the reference. All credentials are fake."""

import hashlib
import random
import re
import zlib

from reelmart.llm import checksums
from reelmart.llm.secret_scan import BASE_RULES, find_secrets
from tests.llm.corpus import documents, numbered_documents
from tests.support import collect_sorted_rows


def _encode_digits(value, alphabet, width):
    return "".join(
        alphabet[value // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def _scan_spans(spark, texts):
    rows = collect_sorted_rows(
        find_secrets(numbered_documents(spark, texts)), "doc_id", "secrets"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def _scan_without_prefilter(text):
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(BASE_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= rule.min_length
    ]
    return [
        (BASE_RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(spans)
    ]


def test_finds_expected_spans_in_known_examples(spark):
    cases = {
        f'\U0001f600 Token = "{"ab" * 12}"': [("assign", 2, 35), ("hex", 11, 35)],
        f"API_KEY':AKIA{'7' * 16}!": [("assign", 0, 29), ("access", 9, 29)],
        f"passwd=short AKIA{'X' * 15} {'f' * 23} {'F' * 30}": [],
        "token:token: swallowed": [],
        "to\N{KELVIN SIGN}en=abcdefgh": [],
    }
    assert _scan_spans(spark, cases) == list(cases.values())


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    assert _scan_spans(spark, ["my password: abcdef", "my password: abcde"]) == [
        [("assign", 3, 19)],
        [],
    ]


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    fragments = "PassWord passwd secret secretoken token api_key APIKEY AKIA akia é \U0001f600 = : ' \"".split()
    fragments += [" ", "\n", "=", "0123456789ab", "deadbeef", "ABCDEFGH23", "x/y+"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(3_000)
    ]
    expected = list(map(_scan_without_prefilter, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert _scan_spans(spark, texts) == expected


def test_detects_only_keys_with_valid_checksums(spark):
    body = "MadeUpForTheTest" + "x" * 14
    body_with_checksum = body + _encode_digits(
        zlib.crc32(body.encode()), checksums.BASE62_ALPHABET, 6
    )
    payload = (
        bytes.fromhex("0488ade4")
        + bytes(9)
        + b"made up for this test only".ljust(65, b"!")
    )
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    keys = {
        "github_token": f"ghp_{body_with_checksum}",
        "npm_token": f"npm_{body_with_checksum}",
        "wallet_key": _encode_digits(
            int.from_bytes(payload_with_checksum), checksums.BASE58_ALPHABET, 111
        ),
    }
    texts = [f"é {key} {key[:20]}Z{key[21:]}" for key in keys.values()]
    assert _scan_spans(spark, texts) == [
        [(kind, 2, 2 + len(key))] for kind, key in keys.items()
    ]


def test_bech32_accepts_published_test_vector_and_rejects_altered_copy():
    test_vector = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    assert checksums.has_bech32(test_vector.upper())
    assert not checksums.has_bech32(test_vector.replace("qpz", "qpp"))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000 + "secret=abcdef"
    docs_df = documents(
        spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]
    ).selectExpr("*", "1 AS secrets")
    result_df = find_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "secrets.start") == [
        (None, []),
        (1, []),
        (2, [2_000_000]),
        (2, [2_000_000]),
    ]
    assert _scan_spans(spark, []) == []
