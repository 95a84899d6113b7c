"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import sys
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelmart.llm.bpe import decode, encode, round_trip
from reelmart.llm.vocabulary import DEFAULT_TOKENIZER_FILE, load_vocabulary
from tests.llm.corpus import documents, numbered_documents, random_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.mark.parametrize("special_tokens", [True, False])
def test_encode_matches_reference_and_round_trips(
    spark, vocabulary, tokenizer, special_tokens
):
    rng = random.Random(0)
    fragments = [
        *"the ing 's 't 're 'll 'S ' s l r e 12 ½ é 世界 \U0001f600 !? <|endoftext|> <| |>".split(),
        *"   \n\t\r",
    ]
    fragments += [
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "\N{ZERO WIDTH SPACE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\xad",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4_000)
    ]
    code_points = [
        cp for cp in range(0, sys.maxunicode, 7) if not 0xD800 <= cp <= 0xDFFF
    ]
    texts += [
        "".join(f"{chr(cp)}'s" for cp in code_points[:40_000]),
        "a" * 300_001,
        " " * 999,
        "=-" * 700,
    ]
    texts += [random_text(rng, 400).replace(" ", ""), random_text(rng, 250_000)]
    tokenizer.encode_special_tokens = not special_tokens
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    result_df = decode(
        encode(numbered_documents(spark, texts), vocabulary, special_tokens), vocabulary
    )
    _, token_ids, decoded = map(
        list,
        zip(
            *collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded"),
            strict=True,
        ),
    )
    assert (token_ids, decoded) == (expected, texts)


def test_decode_matches_reference_for_invalid_sequences_and_unknown_ids(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice((256, 52_000))) for _ in range(12)]
        for _ in range(500)
    ]
    tokens_df = documents(
        spark, list(enumerate(sequences)), "doc_id bigint, token_ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted_rows(
        decode(tokens_df, vocabulary), "doc_id", "decoded"
    ) == list(enumerate(expected))


def test_handles_edge_case_rows(spark, vocabulary):
    docs_df = documents(spark, [(None, None), (1, ""), (2, "Hi"), (2, "Hi")])
    docs_df = docs_df.selectExpr("*", "'old' AS token_ids", "0 AS decoded")
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(round_trip(docs_df, vocabulary))
    assert collect_sorted_rows(result_df, "token_ids", "decoded") == [
        ([], ""),
        ([], ""),
        ([17250], "Hi"),
        ([17250], "Hi"),
    ]
    tokens_df = documents(
        spark, [(None,), ([None, 17250, -1, 2**40],)], "token_ids array<bigint>"
    )
    assert collect_sorted_rows(decode(tokens_df, vocabulary), "decoded") == [
        ("",),
        ("Hi",),
    ]
    assert (
        collect_sorted_rows(
            decode(encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
