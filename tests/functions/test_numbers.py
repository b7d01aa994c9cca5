import math

import pytest

from tablewright.functions import numbers
from tests.support import check, evaluate


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {"12": 12.0, "-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0, "1e-999": 0.0}
    invalid = [
        "4d",
        "95f",
        "nan",
        "Infinity",
        "1e999",
        "0x1p3",
        "1,020",
        " 1",
        "1\n",
        "",
        ".",
        "1e",
        "٢٤٠",
        None,
    ]
    check(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {
        "007": 7,
        "+3": 3,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    check(
        spark,
        numbers.parse_integer,
        valid | dict.fromkeys(["9223372036854775808", "4.0", "1e2", " 4", "4L", ""]),
    )


def test_parse_whole_number_accepts_decimal_and_scientific_notation(spark):
    valid = {
        "4": 4,
        "4.0": 4,
        "4.": 4,
        ".0": 0,
        "4e2": 400,
        "2.5e1": 25,
        "9007199254740993.0": 2**53 + 1,
    }
    check(
        spark,
        numbers.parse_whole_number,
        valid | dict.fromkeys(["4.5", "1e19", "9223372036854775808", "4d", "nan"]),
    )


@pytest.mark.parametrize("parse", [numbers.parse_number, numbers.parse_whole_number])
def test_padded_parsing_trims_only_ascii_whitespace(spark, parse):
    cases = {
        "\t\v 4 \f\r\n": 4,
        " 4.0 ": 4,
        " 4e0\t": 4,
        "\N{NO-BREAK SPACE}4": None,
        "\x014": None,
        "4 4": None,
        " ": None,
    }
    check(spark, lambda text: parse(text, padded=True), cases)


def test_round_to_tenth_matches_python_round(spark):
    values = [thousandths / 1000 for thousandths in range(-3000, 20001)] + [
        1e15 + 0.25,
        1.7e305,
        -1.7e308,
    ]
    assert evaluate(spark, numbers.round_to_tenth, values, "double") == [
        round(value, 1) for value in values
    ]


def test_snap_to_nearest_level_breaks_ties_downward(spark):
    cases = {
        5.0: 4,
        7.0: 6,
        10.0: 8,
        11.0: 12,
        5.01: 6,
        -1e300: 4,
        1e300: 12,
        None: None,
    }
    check(
        spark,
        lambda value: numbers.snap_to_nearest_level(value, [12, 4, 8, 6]),
        cases,
        "double",
    )


def test_sigmoid_and_softplus_do_not_overflow(spark):
    check(spark, numbers.sigmoid, {-1e4: 0.0, 0.0: 0.5, 1e4: 1.0}, "double")
    check(
        spark,
        numbers.softplus,
        {-1e4: 0.0, 0.0: pytest.approx(math.log(2)), 1e4: 1e4},
        "double",
    )
