"""Parse and round numbers. Invalid input yields null, even in ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    substring_index,
    try_divide,
    when,
)

# Spark's cast also accepts '4d', 'nan' and control characters, so validate the text with a regex first.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INTEGER = r"[+-]?+[0-9]++"
_LONG_LIMIT = 2.0**63
# At or above this magnitude, adjacent doubles are more than 0.1 apart.
_MAX_ROUNDABLE_MAGNITUDE = 2.0**49


def _anchor_pattern(pattern: str, padded: bool) -> str:
    return rf"\A\s*+{pattern}\s*+\z" if padded else rf"\A{pattern}\z"


def parse_number(text: Column, padded: bool = False) -> Column:
    """Parse a finite decimal (sign, ASCII digits, point, exponent); ``padded`` allows surrounding ASCII whitespace."""
    # Modulo infinity leaves finite values unchanged and turns an overflow to infinity into NaN.
    finite = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_anchor_pattern(_DECIMAL, padded)), finite)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer written as digits with an optional sign."""
    return when(
        text.rlike(_anchor_pattern(_INTEGER, padded=False)), text.try_cast("bigint")
    )


def parse_whole_number(text: Column, padded: bool = False) -> Column:
    """Parse a 64-bit integer in any format that ``parse_number`` accepts, such as '4', '4.0' or '4e2'."""
    is_plain_integer = text.rlike(_anchor_pattern(rf"{_INTEGER}(?:\.0*+)?+", padded))
    number = text.try_cast("double")
    is_whole = (
        text.rlike(_anchor_pattern(_DECIMAL, padded))
        & (number % 1 == 0)
        & (F.abs(number) < _LONG_LIMIT)
    )
    # Cast plain integers directly, since going through double would lose precision for large values.
    integer_part = substring_index(text, ".", 1)
    return when(is_plain_integer, integer_part.try_cast("bigint")).when(
        is_whole, number.try_cast("bigint")
    )


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal, half to even, as Python does: 1.15 gives 1.1, 2.45 gives 2.5.

    ``bround`` uses the shortest decimal representation instead, and gives different results for both examples.
    """
    tenths = value * 10
    nearest = rint(tenths)
    # 2x and 8x are exact, so this recovers the exact rounding error of 10x, which breaks apparent ties.
    rounding_error = value * 2 - (tenths - value * 8)
    return (
        when(F.abs(value) >= _MAX_ROUNDABLE_MAGNITUDE, value)
        .when(
            F.abs(tenths - nearest) == 0.5,
            rint(tenths + signum(rounding_error) * 0.25) / 10,
        )
        .otherwise(nearest / 10)
    )


def snap_to_nearest_level(value: Column, levels: Sequence[float]) -> Column:
    """Return the level closest to ``value``, choosing the lower one on a tie. Nulls are preserved."""
    sorted_levels = sorted(levels)
    snapped = when(value.isNull(), None)
    for level, next_level in zip(sorted_levels, sorted_levels[1:]):
        snapped = snapped.when(value <= (level + next_level) / 2, level)
    return snapped.otherwise(sorted_levels[-1])


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(value: Column) -> Column:
    """Return 1 / (1 + exp(-value))."""
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Return ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
