"""Decode cells that hold Python literals, such as ``[{'id': 7, 'name': "O'Neil", 'photo': None}]``.

Such text is close to JSON but not JSON. About 99 cells in 100 are *regular*: flat records of
text, integers and ``None``, spaced the way Python prints them. One pattern recognises those,
and two plain replacements then make them JSON inside the JVM. Only the remaining cells are
sent to Python, whose own reader decides whether they are valid and what they hold.
"""

import ast
import json
import warnings
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Maps each record key to extract to its expected Python type, int or str.
Fields = Mapping[str, type]

_MALFORMED_JSON = "null"


def decode_list(column: str, fields: Fields) -> Column:
    """Parse a list literal into an array of structs of ``fields``; null if the value is not a list.

    ``None`` elements are dropped, and other non-dict elements become a struct of nulls.
    A field is null unless its value has the expected type; digit strings are accepted as integers.
    """
    return _decode(column, list, fields)


def decode_record(column: str, fields: Fields) -> Column:
    """Parse a dict literal into a struct of ``fields``, as in ``decode_list``; null if the value is not a dict."""
    return F.get(_decode(column, dict, fields), 0)


def is_literal(column: str, literal_type: type) -> Column:
    """Check whether the value is a well-formed ``list`` or ``dict`` literal, regardless of its contents."""
    return _to_json_array(column, literal_type, {}) != _MALFORMED_JSON


def _decode(column: str, literal_type: type, fields: Fields) -> Column:
    fields_ddl = ", ".join(
        f"`{key}`: {'bigint' if dtype is int else 'string'}"
        for key, dtype in fields.items()
    )
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    return F.from_json(
        _to_json_array(column, literal_type, fields),
        f"array<struct<{fields_ddl}>>",
        options,
    )


def _to_json_array(column: str, literal_type: type, fields: Fields) -> Column:
    """Convert the literal to a JSON array of records, wrapping a single dict in a one-element array."""
    literal = F.col(column)
    fallback_input = F.when(
        ~literal.rlike(_build_fast_path_pattern(literal_type, fields)), literal
    )
    fast_path_expr = rf"replace(replace({column}, ': None', ': null'), r'\x', r'\u00')"
    if literal_type is dict:
        fast_path_expr = f"concat('[', {fast_path_expr}, ']')"
    return F.coalesce(
        _make_fallback_parser(literal_type, dict(fields))(fallback_input),
        F.expr(fast_path_expr),
    )


def _build_fast_path_pattern(literal_type: type, fields: Fields) -> str:
    """Build a regex for the literals that the two replacements convert to JSON with the expected types.

    Strings must not contain ``: None`` or an escaped backslash before an ``x``, since the replacements
    would corrupt them. Repeated groups are possessive, so matching takes linear time and constant stack
    space for any input length. Character runs are not possessive, because Java matches them faster that way.
    """
    escape = r"""\\(?:['"nrt]|\\(?!x)|x\p{XDigit}{2}|u\p{XDigit}{4})"""

    def exclude_keys_of_type(excluded_type: type) -> str:
        """Build negative lookbehinds, placed after a value's first character, that reject keys of this type."""
        return "".join(
            f"(?<!'{key}': .)"
            for key, dtype in fields.items()
            if dtype is excluded_type
        )

    def string_pattern(quote: str) -> str:
        plain = rf"[^{quote}\\:\n\r\x00]*"
        return f"{quote}{exclude_keys_of_type(int)}{plain}(?:{quote}|(?:(?::(?! None)|{escape}){plain})++{quote})"

    integer = rf"\d{exclude_keys_of_type(str)}(?:(?<!0)\d{{1,17}})?"
    entry = (
        r"'\w+': (?:"
        + "|".join([string_pattern("'"), integer, "None", string_pattern('"')])
        + ")"
    )
    record = rf"\{{(?:{entry}(?:, {entry})*+)?+\}}"
    return (
        rf"\A{record}\z"
        if literal_type is dict
        else rf"\A\[(?:{record}(?:, {record})*+)?+\]\z"
    )


def _make_fallback_parser(literal_type: type, fields: dict[str, type]):
    """Create a UDF that converts any literal to JSON. It is pickled by value, so executors don't need this package."""

    def coerce_value(value, dtype):
        if (
            dtype is int
            and isinstance(value, str)
            and value.isascii()
            and value.isdigit()
        ):
            digits = value.lstrip("0") or "0"
            value = int(digits) if len(digits) < 20 else None
        is_valid = type(value) is dtype and (dtype is str or -(2**63) <= value < 2**63)
        return value if is_valid else None

    def extract_fields(element):
        record = element if isinstance(element, dict) else {}
        return {
            key: coerce_value(record.get(key), dtype) for key, dtype in fields.items()
        }

    def to_json(text):
        try:
            value = ast.literal_eval(text.strip(" \t\r\n"))
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            RecursionError,
            MemoryError,
        ):
            return _MALFORMED_JSON
        if not isinstance(value, literal_type):
            return _MALFORMED_JSON
        elements = value if literal_type is list else [value]
        return json.dumps(
            [extract_fields(element) for element in elements if element is not None]
        )

    @F.arrow_udf(StringType())
    def parse_literals(batch: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [None if text is None else to_json(text) for text in batch.to_pylist()],
                pa.string(),
            )

    return parse_literals
