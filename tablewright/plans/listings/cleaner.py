"""Cleaning rules for listings: parse the raw text, then apply parameters fitted on a full table."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, rint, struct, when

from tablewright.functions.columns import with_columns_once
from tablewright.functions.numbers import (
    parse_number,
    parse_whole_number,
    round_to_tenth,
)
from tablewright.functions.text import parse_unit_count, extract_money_tokens
from tablewright.operators.imputation import fill_constants
from tablewright.operators.outliers import (
    IqrBounds,
    compute_sequential_bounds,
    filter_within_bounds,
)
from tablewright.operators.scaling import Scaler, fit_scaler
from tablewright.sources.outputs import load_parameters, save_parameters

SPECIFICATIONS = (
    "engine_capacity",
    "cylinder",
    "horse_power",
    "top_speed",
    "num_seats",
)
TRIMMED_SPECIFICATIONS = ("top_speed", "horse_power", "engine_capacity")
STANDARD_CYLINDERS = (4, 6, 8, 12)
# Cubic centimetres per litre. Also used as a threshold: larger engine sizes are assumed to be in cc.
CC_PER_LITRE = 1_000
# US dollars per unit of each known currency.
USD_EXCHANGE_RATES = {
    "USD": 1.0,
    "SAR": 0.27,
    "EGP": 0.032,
    "BHD": 2.65,
    "QAR": 0.27,
    "OMR": 2.6,
    "KWD": 3.3,
    "AED": 0.27,
}


def parse_specifications(listings_df: DataFrame) -> DataFrame:
    """Parse the specification strings into numbers, with engine sizes in litres; unparseable values become null."""
    spec_exprs = {
        name: parse_whole_number(col(name), padded=True)
        for name in ("cylinder", "horse_power", "top_speed")
    }
    spec_exprs["engine_capacity"] = parse_number(col("engine_capacity"), padded=True)
    spec_exprs["num_seats"] = parse_unit_count(col("seats"), "Seater")
    capacity = col("engine_capacity")
    return (
        listings_df.withColumns(spec_exprs)
        .withColumn(
            "engine_capacity",
            when(capacity > CC_PER_LITRE, capacity / CC_PER_LITRE).otherwise(capacity),
        )
        .withColumn("engine_capacity", round_to_tenth(capacity))
        .drop("seats")
    )


def parse_prices(listings_df: DataFrame) -> DataFrame:
    """Split the price string into ``currency`` and ``amount``, and add ``price_usd`` where the currency is known."""
    rates = map_from_arrays(
        lit(list(USD_EXCHANGE_RATES)), lit(list(USD_EXCHANGE_RATES.values()))
    )
    currency_code, amount_text = extract_money_tokens(col("price"))
    return (
        listings_df.withColumn("amount_text", amount_text)
        .transform(with_columns_once, {"amount": parse_number(col("amount_text"))})
        .withColumn("currency", when(col("amount").isNotNull(), currency_code))
        .withColumn("price_usd", col("amount") * rates[col("currency")])
        .drop("price", "amount_text")
    )


def parse_listings(listings_df: DataFrame) -> DataFrame:
    """Parse specifications and prices. The transformation is stateless, so it also works on streaming DataFrames."""
    return parse_prices(parse_specifications(listings_df))


def _compute_exact_means(parsed_df: DataFrame) -> dict[str, Fraction]:
    """Return the means as exact fractions, so that rounding them does not depend on summation order."""
    integer_exprs = {name: col(name).cast("decimal(20,0)") for name in SPECIFICATIONS}
    integer_exprs["engine_capacity"] = rint(col("engine_capacity") * 10)
    sums_and_counts = parsed_df.agg(
        *(struct(F.sum(value), F.count(name)) for name, value in integer_exprs.items())
    ).first()
    return {
        name: Fraction(total) / count / (10 if name == "engine_capacity" else 1)
        for name, (total, count) in zip(integer_exprs, sums_and_counts)
        if count
    }


def fit_fill_values(parsed_df: DataFrame) -> dict[str, int]:
    """Return an integer imputation value for each specification that is not entirely null.

    The value is the mean, truncated for seats and top speed and otherwise rounded half to even. The cylinder
    value is then snapped to the nearest standard count.
    """
    fill_values = {
        name: math.trunc(mean) if name in ("num_seats", "top_speed") else round(mean)
        for name, mean in _compute_exact_means(parsed_df).items()
    }
    if "cylinder" in fill_values:
        _, fill_values["cylinder"] = min(
            (abs(count - fill_values["cylinder"]), count)
            for count in STANDARD_CYLINDERS
        )
    return fill_values


def fit_price_scaler(parsed_df: DataFrame) -> Scaler:
    """Fit a scaler using the mean and sample standard deviation of the USD prices, including outliers."""
    return fit_scaler(parsed_df, ["price_usd"], "sample-z-score")


def filter_valid_prices(parsed_df: DataFrame) -> DataFrame:
    """Drop listings with an unparseable price; listings in an unknown currency are kept."""
    return parsed_df.where(col("amount").isNotNull())


@dataclass(frozen=True)
class ListingCleaner:
    """Fitted fill values, price scaler and outlier bounds, applied to the output of ``parse_listings``."""

    fills: Mapping[str, int]
    price_scaler: Scaler
    fences: Mapping[str, IqrBounds]

    @classmethod
    def fit(cls, parsed_df: DataFrame) -> Self:
        """Fit the fill values on all listings, then the scaler and outlier bounds on those with a valid price."""
        base_cleaner = cls(fit_fill_values(parsed_df), fit_price_scaler(parsed_df), {})
        bounds = compute_sequential_bounds(
            filter_valid_prices(base_cleaner.complete(parsed_df)),
            [*TRIMMED_SPECIFICATIONS, "price_z"],
        )
        return replace(base_cleaner, fences=bounds)

    def complete(self, parsed_df: DataFrame) -> DataFrame:
        """Impute missing specifications and add ``price_z`` without dropping any rows."""
        return fill_constants(parsed_df, self.fills).withColumn(
            "price_z", self.price_scaler.scaled("price_usd")
        )

    def clean(self, parsed_df: DataFrame) -> DataFrame:
        """Apply ``complete``, then keep the listings that have a valid price and are within all outlier bounds."""
        return filter_within_bounds(
            filter_valid_prices(self.complete(parsed_df)), self.fences
        )

    def outcome(self) -> Column:
        """Label each row from ``complete`` with the first reason ``clean`` drops it, or 'kept' if there is none."""
        reason = when(col("amount").isNull(), "no_price")
        for name in TRIMMED_SPECIFICATIONS:
            reason = reason.when(~self.fences[name].contain(name), name)
        reason = reason.when(col("price_usd").isNull(), "unknown_currency")
        return reason.when(
            ~self.fences["price_z"].contain("price_z"), "price_z"
        ).otherwise("kept")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted parameters to ``path``."""
        save_parameters(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a fitted cleaner from ``path``."""
        params = load_parameters(spark, path)
        bounds = {
            name: IqrBounds(**quartiles) for name, quartiles in params["fences"].items()
        }
        return cls(params["fills"], Scaler(**params["price_scaler"]), bounds)
