"""Test the listing cleaning rules against hand-computed values."""

import pytest

from tablewright.operators.outliers import IqrBounds
from tablewright.operators.scaling import Scaler
from tablewright.plans.listings.cleaner import (
    SPECIFICATIONS,
    ListingCleaner,
    fit_fill_values,
    parse_listings,
)
from tablewright.sources.catalog import LISTINGS
from tests.support import make_df, collect_rows

DEFAULT_LISTING = {
    "price": "USD 100",
    "engine_capacity": "2.0",
    "cylinder": "4",
    "horse_power": "100",
    "top_speed": "200",
    "seats": "5 Seater",
}


def parse_test_listings(spark, *overrides):
    rows = [
        (i, "car", *(DEFAULT_LISTING | override).values(), "brand", "market")
        for i, override in enumerate(overrides)
    ]
    return parse_listings(make_df(spark, rows, LISTINGS.ddl))


def collect_column(df, column):
    return [value for _, value in collect_rows(df.select("listing_id", column))]


def test_engine_capacity_is_converted_from_cc_only_above_1000(spark):
    capacities = {
        "1000": 1000.0,
        "1001": 1.0,
        "1598": 1.6,
        "1150": 1.1,
        "2450": 2.5,
        " 3 ": 3.0,
        "0": 0.0,
        "2.0L": None,
    }
    listings_df = parse_test_listings(
        spark, *({"engine_capacity": text} for text in capacities)
    )
    assert collect_column(listings_df, "engine_capacity") == list(capacities.values())


def test_lowercase_currency_code_is_parsed_as_unknown_currency(spark):
    prices = {
        "KWD 1,000": ("KWD", 1000.0, 3300.0),
        "EGP\t500": ("EGP", 500.0, 16.0),
        "kwd 1,000": ("kwd", 1000.0, None),
        "KWD 1 - 2": (None, None, None),
        "KD 5": (None, None, None),
        "KWD TBD": (None, None, None),
    }
    listings_df = parse_test_listings(spark, *({"price": text} for text in prices))
    actual = collect_rows(
        listings_df.select("listing_id", "currency", "amount", "price_usd")
    )
    assert [row[1:] for row in actual] == list(prices.values())


@pytest.mark.parametrize(
    ("values", "rounded", "cylinders", "truncated"),
    [
        ((3, 4), 4, 4, 3),
        ((4, 5), 4, 4, 4),
        ((4, 6), 5, 4, 5),
        ((5, 6), 6, 6, 5),
        ((8, 12), 10, 8, 10),
    ],
)
def test_fill_values_are_rounded_half_to_even_or_truncated(
    spark, values, rounded, cylinders, truncated
):
    overrides = [
        dict.fromkeys(SPECIFICATIONS[:-1], str(value)) | {"seats": f"{value} Seater"}
        for value in (*values, "?")
    ]
    fill_values = fit_fill_values(parse_test_listings(spark, *overrides))
    assert [fill_values[name] for name in SPECIFICATIONS] == [
        rounded,
        cylinders,
        rounded,
        truncated,
        truncated,
    ]


def test_drop_reason_is_first_failing_rule(spark):
    bounds = {
        "top_speed": IqrBounds(190.0, 210.0),
        "horse_power": IqrBounds(90.0, 110.0),
        "engine_capacity": IqrBounds(2.0, 2.0),
        "price_z": IqrBounds(-1.0, 1.0),
    }
    cleaner = ListingCleaner(
        {"top_speed": 200}, Scaler({"price_usd": 100.0}, {"price_usd": 10.0}), bounds
    )
    cases = [
        ("kept", {"top_speed": "240", "horse_power": "60", "price": "USD 140"}),
        ("kept", {"top_speed": "fast"}),
        ("no_price", {"price": "TBD", "top_speed": "999"}),
        ("top_speed", {"top_speed": "241", "horse_power": "999"}),
        ("horse_power", {"horse_power": "59", "engine_capacity": "9"}),
        ("engine_capacity", {"engine_capacity": "2.1", "price": "XYZ 1"}),
        ("unknown_currency", {"price": "XYZ 1"}),
        ("price_z", {"price": "USD 141"}),
    ]
    expected_outcomes, overrides = zip(*cases)
    listings_df = parse_test_listings(spark, *overrides)
    assert collect_column(cleaner.complete(listings_df), cleaner.outcome()) == list(
        expected_outcomes
    )
    assert collect_column(cleaner.clean(listings_df), "price_z") == [4.0, 0.0]
