"""Encode and decode text with byte-level BPE.

Texts are pre-tokenized into words, and merges never cross word boundaries. Each distinct word in a
batch is merged once, using the segment trees in ``merge_tree``. Encoding and decoding are both
narrow transformations with no shuffle.
"""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from reelmart.llm.columns import to_code_points, sliced_udf, sanitize_text
from reelmart.llm.merge_tree import merge_words
from reelmart.llm.vocabulary import Vocabulary

_BLANK, _LETTER, _NUMBER = 1, 2, 3
# Contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    special_tokens: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text, with no added tokens, truncation or padding.

    Special token strings map to their ids, or are encoded as ordinary text if ``special_tokens`` is false.
    Rows are encoded independently, including duplicates. A null or empty text yields no tokens.
    Other columns pass through unchanged, including nulls, but an existing ``token_ids`` is overwritten.
    There is no limit on text length, and an empty DataFrame yields an empty result.
    """
    char_classes = _build_character_classes()
    special_ids = vocabulary.special if special_tokens else {}
    encode_udf = sliced_udf(
        lambda batch: _encode(batch.to_pylist(), vocabulary, special_ids, char_classes),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text for each list of token ids, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null or empty list yields
    an empty string. Other columns pass through unchanged, but an existing ``decoded`` is overwritten.
    """
    id_lists = F.coalesce(F.col(token_ids_col).try_cast("array<int>"), F.array())
    return df.withColumn(
        "decoded",
        sliced_udf(lambda batch: _decode(batch, vocabulary), "string")(id_lists),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, using one Python worker per task instead of two."""
    char_classes = _build_character_classes()

    def encode_and_decode(batch: pa.Array) -> pa.StructArray:
        id_lists = _encode(
            batch.to_pylist(), vocabulary, vocabulary.special, char_classes
        )
        return pa.StructArray.from_arrays(
            [id_lists, _decode(id_lists, vocabulary)], ["ids", "text"]
        )

    round_trip_udf = sliced_udf(
        encode_and_decode, "struct<ids: array<int>, text: string>"
    )
    result_df = docs.withColumn("token_ids", round_trip_udf(sanitize_text(text_col)))
    return result_df.withColumns(
        {
            "token_ids": result_df["token_ids.ids"],
            "decoded": result_df["token_ids.text"],
        }
    )


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = id_lists.offsets.to_numpy()
    tokens = pa.concat_arrays([vocabulary.tokens, pa.array([b""])])
    token_bytes = tokens.take(np.minimum(ids.astype(np.uint32), vocabulary.padding))
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets - offsets[0], token_bytes), b""
    )
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )


def _build_character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as whitespace, letter, number or other (0).

    Each Unicode version adds letters, so the classes come from ``tokenizers``, which defines the vocabulary format.
    """
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for plane in np.arange(len(char_classes), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for class_id, negated_pattern in (
            (_BLANK, r"\S+"),
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
        ):
            char_classes[
                to_code_points(
                    Replace(Regex(negated_pattern), "").normalize_str(characters)
                )
            ] = class_id
    return char_classes


def _encode(
    texts: list[str],
    vocabulary: Vocabulary,
    special_ids: dict[str, int],
    classes: np.ndarray,
) -> pa.ListArray:
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    spans = _find_special_token_spans(texts, offsets, list(special_ids))
    starts = _find_word_starts(
        to_code_points(joined),
        np.concatenate([offsets, spans[:, 0], spans[:, 1]]),
        classes,
    )
    for start, end, _ in spans:
        starts[start + 1 : end] = False
    starts = np.flatnonzero(starts)

    data = joined.encode()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[starts].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, buffers
    ).dictionary_encode()

    merged = merge_words(words.dictionary, vocabulary)
    indices = words.indices.to_numpy().copy()
    indices[np.searchsorted(starts, spans[:, 0])] = len(merged) + spans[:, 2]
    encoded = pa.concat_arrays(
        [merged, pa.array([[id_] for id_ in special_ids.values()], merged.type)]
    ).take(indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(starts, offsets)), encoded.values
    )


def _find_special_token_spans(
    texts: list[str], offsets: np.ndarray, special_tokens: list[str]
) -> np.ndarray:
    """Return (start, end, token index) for each special token in the concatenated texts; the longest match wins."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = [
        (offset + match.start(), offset + match.end(), special_tokens.index(match[0]))
        for offset, text in zip(offsets, texts if special_tokens else [], strict=False)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 3)


def _find_word_starts(
    code_points: np.ndarray, boundaries: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts, plus the end position. Words never cross ``boundaries``.

    A word is a contraction or a run of one character class. When whitespace precedes a word, its last
    character is split off: a space is prefixed to that word, and any other whitespace becomes its own word.
    """
    class_ids = char_classes[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    starts = is_boundary.copy()
    starts[1:-1] |= class_ids[1:] != class_ids[:-1]
    whitespace_ends = np.flatnonzero(
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK) & ~is_boundary[1:-1]
    )
    starts[whitespace_ends] = True
    starts[whitespace_ends[code_points[whitespace_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts
