"""Load a pretrained byte-level BPE vocabulary from a tokenizer JSON file into flat arrays."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# An odd multiplier larger than any token id keeps pair keys unique and well distributed in a hash table.
_PAIR_KEY_MULTIPLIER = 0x9E3779B1


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding. They take about 30 bytes per token and are shipped with the job."""

    tokens: pa.BinaryArray
    """Token bytes, indexed by token id."""
    byte_ids: np.ndarray
    """Token id of each single byte."""
    pairs: pd.Index
    """Key of each mergeable pair, indexed by merge rank."""
    merged: np.ndarray
    """Token id produced by each merge, indexed by merge rank."""
    special: dict[str, int]
    """Ids of the special tokens, which are never split or merged."""

    @property
    def padding(self) -> int:
        """The padding id, which belongs to no token and appears in no merge."""
        return len(self.tokens)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or the total number of merges if the pair is not mergeable."""
        indices = self.pairs.get_indexer(_pair_keys(left, right))
        return np.where(indices < 0, len(self.merged), indices)

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair; the scalar version of ``ranks``."""
        key = left * _PAIR_KEY_MULTIPLIER + right
        return self.pairs.get_loc(key) if key in self.pairs else len(self.merged)


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a byte-level BPE tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in the TOKENIZER_DIR directory.

    Raises ``ValueError`` if the file configures any other text processing, to avoid encoding incorrectly.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = config["model"]["vocab"]
    byte_chars = _bytes_to_unicode()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    to_latin1 = {ord(char): byte for byte, char in enumerate(byte_chars)}
    tokens = {
        vocab[token]: token.translate(to_latin1).encode("latin-1")
        for token in vocab.keys() - special_tokens.keys()
    }
    tokens |= {token_id: token.encode() for token, token_id in special_tokens.items()}
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32)
        .reshape(-1, 3)
        .T
    )
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
        pairs=pd.Index(_pair_keys(left, right)),
        merged=merged.copy(),
        special=special_tokens,
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * _PAIR_KEY_MULTIPLIER + right


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the file: printable bytes to themselves, others to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, model_options))
        )
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    )
