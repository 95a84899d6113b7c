"""Deterministic means, ratios and rounding, unaffected by floating-point error or row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Used as the rounding offset, because adding exactly 0.5 would incorrectly round this value up to 1.
_JUST_UNDER_HALF = math.nextafter(0.5, 0)


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return the exact quotient rounded half away from zero, as a double; null for a zero denominator.

    Decimal division rounds its last digit, so rounding again can give the wrong result near a tie.
    Truncating the quotient to ``places + 1`` decimal places first avoids this double rounding.
    """
    scale = 10 ** (places + 1)
    scaled = f"CAST({numerator} AS DECIMAL(32, 6)) * {scale}"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return F.expr(f"double(round({truncated} / {scale}, {places}))")


def rounded_percent(part: str, total: str, places: int = 2) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``; both must be integers."""
    return rounded_ratio(f"CAST({part} AS DECIMAL(22, 0)) * 100", total, places)


def rounded_mean(column: str) -> Column:
    """Aggregate function: return the exact mean of a decimal column, rounded to two decimal places."""
    return rounded_ratio(f"sum({column})", f"count({column})")


def unrounded_mean(column: str) -> Column:
    """Aggregate function: return the mean of a decimal column at full double precision."""
    return F.expr(f"try_divide(double(sum({column})), count({column}))")


def round_to_type(column: str, sql_type: str) -> Column:
    """Round a double's decimal representation half away from zero to ``sql_type``; null on overflow.

    For example, 6.525 rounds to 6.53 even though the nearest double is slightly below 6.525.
    """
    if sql_type not in _INTEGER_TYPES:
        return F.expr(f"try_cast({column} AS {sql_type})")
    # Ties at .5 are exact in binary, so rounding to an integer needs no conversion to decimal.
    rounded = (
        f"try_cast({column} + signum({column}) * {_JUST_UNDER_HALF}D AS {sql_type})"
    )
    if sql_type != "bigint":
        return F.expr(rounded)
    # Above 2^53 several integers map to one double, which prints as the one with the most trailing zeros.
    candidates = (f"round(floor({column}), -{num_zeros})" for num_zeros in (4, 3, 2, 1))
    return F.expr(f"""
        CASE WHEN abs({column}) < {2**53}D THEN {rounded}
             WHEN abs({column}) >= {2**63}D THEN NULL
             {" ".join(f"WHEN {candidate} = {column} THEN {candidate}" for candidate in candidates)}
             ELSE floor({column})
        END""")
