"""The malformed prices, seats and locations here are made up for the tests."""

from tablewright.functions import text
from tablewright.plans.listings.cleaner import parse_prices
from tests.support import check, make_df


def test_parse_prices_requires_three_character_currency_and_amount(spark):
    valid = {
        "SAR 45,000": ("SAR", 45000.0),
        " USD\t\t12.5\n": ("USD", 12.5),
        "aed\N{NO-BREAK SPACE}-1,0,0": ("aed", -100.0),
        "€😀$\N{EM SPACE}0": ("€😀$", 0.0),
    }
    invalid = [
        "Ask dealer",
        "US 10",
        "USDT 10",
        "AED 1 - 2",
        "AED nan",
        "QAR 95f",
        "AED ,",
        "AED",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid, (None, None))
    prices_df = parse_prices(
        make_df(spark, [(price, price) for price in cases], "text string, price string")
    )
    assert {
        row.text: (row.currency, row.amount) for row in prices_df.collect()
    } == cases


def test_parse_unit_count_requires_full_match(spark):
    invalid = [
        "5 seater",
        " 5 Seater",
        "5  Seater",
        "5 Seater\n",
        "5",
        "٥ Seater",
        "9" * 20 + " Seater",
    ]
    check(
        spark,
        lambda value: text.parse_unit_count(value, "Seater"),
        {"12 Seater": 12} | dict.fromkeys(invalid),
    )


def test_number_label_omits_decimals_for_whole_numbers(spark):
    check(
        spark,
        text.number_label,
        {43.0: "43", -0.0: "0", 83001104800.0: "83001104800", 1.5: "1.5"},
        "double",
    )
