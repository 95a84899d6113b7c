"""Lenient parsers for raw string columns: invalid values become null, never zero or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept 'NaN', '1d', '0x1p3' and '2020-1', so validate the format first.
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_DECIMAL_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_number(text: str) -> Column:
    """Parse a decimal string with optional sign, fraction and exponent as a finite double."""
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"
    )


def parse_integer(text: str) -> Column:
    """Parse a number and truncate it toward zero. Exact over the full 64-bit range; null on overflow."""
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
             WHEN {text} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
             WHEN {magnitude} < 1 THEN 0
             WHEN {magnitude} < 1e19 THEN try_cast(try_cast({text} AS DECIMAL(38, 19)) AS BIGINT)
        END""")


def parse_date(text: str, pattern: str | None = None) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format, or in the given Spark datetime pattern."""
    if pattern:
        return F.try_to_date(F.expr(text), pattern)
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def parse_score(text: str) -> Column:
    """Parse the number before the first slash without rescaling: '98/100' is 98, and '7/10' is 7, not 70."""
    return parse_number(f"substring_index({text}, '/', 1)")
