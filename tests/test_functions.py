"""Tests for the parsing, rounding and text normalization functions. The malformed values are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from reelmart.functions.arithmetic import round_to_type, rounded_percent, rounded_ratio
from reelmart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_score,
)
from reelmart.functions.text import (
    blank_to_null,
    folded_name,
    letters_and_digits,
    title_key,
)
from reelmart.sources.tables import literal_table
from tests.support import evaluate, collect_rows

NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1,500",
        "$3M",
        "1e",
        ".",
        "-",
        "1 2",
        "1e999",
    ]
    + ["\N{ARABIC-INDIC DIGIT THREE}", "\N{NO-BREAK SPACE}5", "5\x00", "1997-08-20"]
)
CASES = {
    parse_number: {
        "12": 12,
        " -2.5e6\n": -2.5e6,
        "+.5": 0.5,
        "7.": 7,
        "0012": 12,
        "1E-3": 0.001,
        **NON_NUMERIC_CASES,
    },
    parse_integer: {
        "13.7": 13,
        "-13.7": -13,
        " 013\t": 13,
        "+5.": 5,
        ".9": 0,
        "1.25e2": 125,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.3e18": None,
        **NON_NUMERIC_CASES,
    },
    parse_date: {
        "1995-10-30": date(1995, 10, 30),
        "2000-02-29": date(2000, 2, 29),
        **dict.fromkeys(
            [
                None,
                "1995-02-30",
                "1995-1-3",
                "1995",
                " 1995-10-30",
                "1995-10-30\n",
                "0000-01-01",
            ]
        ),
    },
    parse_score: {
        "98/100": 98,
        "7 / 10": 7,
        "85": 85,
        "85%": None,
        "/100": None,
        "x/100": None,
        None: None,
    },
    title_key: {
        "\tThe  ÉND\xa0\N{IDEOGRAPHIC SPACE}": "the  énd",
        "ΟΔΟΣ": "οδος",
        " ": "",
        None: None,
    },
    letters_and_digits: {
        "Léon: the Pro-2!": "léonthepro2",
        "映画 ½": "映画",
        "?!": "",
        None: None,
    },
    blank_to_null: {"": None, "  ": None, "\t": "\t", " a ": " a ", None: None},
    folded_name: {
        "ÉVA  ": "eva",
        " Eva\xa0": " eva",
        "Søren": "søren",
        "ﬁn": "fin",
        "Eva\t": "eva\t",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert (
        dict(zip(cases, evaluate(spark, function("cell"), cases), strict=True)) == cases
    )


def test_parse_date_accepts_custom_format(spark):
    assert evaluate(spark, parse_date("cell", "dd/MM/yyyy"), ["18/02/2024", "x"]) == [
        date(2024, 2, 18),
        None,
    ]


@pytest.mark.parametrize(
    ("sql_type", "step", "limit"),
    [("int", "1", 2**31), ("bigint", "1", 2**63), ("decimal(4,2)", "0.01", 100)],
)
def test_rounds_doubles_half_up_by_decimal_representation(spark, sql_type, step, limit):
    rng = random.Random(1)
    values = [
        0.5,
        -0.5,
        2.5,
        0.49999999999999994,
        6.525,
        1.005,
        99.995,
        2147483647.5,
        2.0**52 + 1,
        2.0**63,
        1e25,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(20) for _ in range(2000)]
    rounded = [
        Decimal(repr(value)).quantize(Decimal(step), ROUND_HALF_UP) for value in values
    ]
    expected = [value if abs(value) < limit else None for value in rounded]
    actual = evaluate(
        spark, round_to_type("cell", sql_type), [*values, math.inf, None], "double"
    )
    assert actual == [*expected, None, None]


def test_ratios_avoid_double_rounding(spark):
    near_tie = (10**15 * 1005 - 1, 10**18)
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (1, -3),
        (2**62, 1),
        near_tie,
        (1, 0),
        (None, 1),
    ]
    df = literal_table(spark, pairs, "a bigint, b bigint")

    def round_half_up(value):
        return math.copysign(
            float(Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100)), value
        )

    expected = [
        (
            (round_half_up(Fraction(a, b)), round_half_up(Fraction(100 * a, b)))
            if a and b
            else (None, None)
        )
        for a, b in pairs
    ]
    assert (
        collect_rows(
            df.select(
                rounded_ratio("a", "b").alias("x"), rounded_percent("a", "b").alias("y")
            )
        )
        == expected
    )
