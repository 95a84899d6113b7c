"""Detect credentials in text so that models do not memorize them during training.

Detection has three steps, each run on fewer candidates than the last. An Aho-Corasick automaton finds the
keywords of all rules in a single pass. A rule's regex is then tried only at its keyword hits, anchored at
the keyword. Finally, formats that embed a checksum are validated. The scan is a narrow transformation
with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm import checksums
from reelmart.llm.columns import sliced_udf, sanitize_text

# A fold table is a byte translation table that normalizes both text and keywords before matching.
CASE_FOLD_TABLE = bytes(range(256)).lower()
# Map every hex digit to "0" so that a run of hex digits can be matched as a keyword.
HEX_DIGIT_FOLD_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Rule(NamedTuple):
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ASCII keywords, after normalization with ``fold``.

    A span covers the whole match, so an assignment's span includes the variable name. ``min_length`` and
    ``checksum`` apply to the secret itself: the pattern's last group, or the whole match if it has none.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None
    fold: bytes = CASE_FOLD_TABLE


# Secrets detected by pattern alone: assigned values, cloud access keys and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24, fold=HEX_DIGIT_FOLD_TABLE),
)
# Published formats that can be validated with an embedded checksum.
CHECKSUM_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36,}",
        checksum=checksums.has_crc32,
    ),
    Rule("npm_token", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=checksums.has_crc32),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{checksums.BASE58_ALPHABET}]{{107}}",
        checksum=checksums.has_base58check,
    ),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32_ALPHABET.upper()}]{{58}}",
        checksum=checksums.has_bech32,
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans, sorted by start offset and then by rule order.

    Offsets are in code points, and ends are exclusive. Each rule takes its leftmost non-overlapping matches,
    then drops those that are too short or fail the checksum. Spans from different rules may overlap.

    Every row is scanned independently, including duplicates. Null or empty text has no spans. Other
    columns pass through unchanged, including nulls, but an existing ``secrets`` column is overwritten.
    Texts of any length are scanned in full, and empty input produces empty output.
    """
    automata = _build_automata(rules)
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(document: str) -> list[tuple[str, int, int]]:
        matches, last_match_end = [], [0] * len(rules)
        for position, rule_index in _find_keyword_hits(automata, document):
            if position >= last_match_end[rule_index] and (
                match := patterns[rule_index].match(document, position)
            ):
                rule = rules[rule_index]
                secret = match[match.re.groups]
                last_match_end[rule_index] = match.end()
                if len(secret) >= rule.min_length and (
                    not rule.checksum or rule.checksum(secret)
                ):
                    matches.append((match.start(), rule_index, match.end()))
        return [
            (rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(matches)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), _SPANS_TYPE)

    scan_udf = sliced_udf(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text(text_col)))


def _fold_text(text: str, fold: bytes) -> str:
    # Each non-ASCII character becomes a single "?", which preserves offsets.
    return text.encode("ascii", "replace").translate(fold).decode("ascii")


def _build_automata(rules: Sequence[Rule]) -> dict[bytes, ahocorasick.Automaton]:
    """Build one automaton per fold table, mapping each keyword to its length and the indices of the rules it triggers."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[rule.fold, _fold_text(keyword, rule.fold)].append(
                rule_index
            )
    automata = {fold: ahocorasick.Automaton() for fold, _ in rules_by_keyword}
    for (fold, keyword), rule_indices in rules_by_keyword.items():
        automata[fold].add_word(keyword, (len(keyword), rule_indices))
    for automaton in automata.values():
        automaton.make_automaton()
    return automata


def _find_keyword_hits(
    automata: dict[bytes, ahocorasick.Automaton], text: str
) -> list[tuple[int, int]]:
    """Return (start offset, rule index) for every keyword occurrence, sorted by offset."""
    return sorted(
        (end_index + 1 - length, rule_index)
        for fold, automaton in automata.items()
        for end_index, (length, rule_indices) in automaton.iter(_fold_text(text, fold))
        for rule_index in rule_indices
    )
