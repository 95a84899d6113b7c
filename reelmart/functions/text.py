"""Text normalization for matching titles and names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def title_key(column: str) -> Column:
    """Lowercase a title and trim leading and trailing Unicode whitespace."""
    return F.btrim(F.lower(column), F.lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def letters_and_digits(column: str) -> Column:
    """Lowercase a title and keep only Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", "")


def blank_to_null(column: str) -> Column:
    """Replace empty or all-space strings with null, leaving other values untrimmed."""
    return F.expr(f"CASE WHEN trim({column}) != '' THEN {column} END")


def folded_name(column: str) -> Column:
    """Lowercase a name and strip accents and trailing spaces.

    Spark has no Unicode decomposition, so non-ASCII names are normalized to NFKD in an Arrow UDF.
    """

    @F.arrow_udf(StringType())
    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFKD")

    non_ascii = F.expr(
        f"CASE WHEN octet_length({column}) > length({column}) THEN {column} END"
    )
    unaccented = F.coalesce(
        F.regexp_replace(normalize_nfkd(non_ascii), r"\p{M}+", ""), F.col(column)
    )
    return F.rtrim(F.lower(unaccented))
