"""Parse free-text fields: prices, counts with a unit, and point coordinates."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    rint,
    substring_index,
    when,
)

# Unicode whitespace characters.
_WHITESPACE_CHARS = (
    r"\s\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Matching printable ASCII first is a fast path that skips the whitespace list for most text.
_SPACE = f"[{_WHITESPACE_CHARS}]"
_NOT_SPACE = f"[!-~[^{_WHITESPACE_CHARS}]]"
_MONEY_PATTERN = (
    rf"\A{_SPACE}*+({_NOT_SPACE}{{3}}){_SPACE}++({_NOT_SPACE}++){_SPACE}*+\z"
)
_COORDINATE_PATTERN = rf"{_SPACE}++[()]*+([-+.0-9eE]++)[()]*+"
_POINT_PATTERN = rf"\A{_SPACE}*+{_NOT_SPACE}++{_COORDINATE_PATTERN}{_COORDINATE_PATTERN}(?:{_SPACE}|\z)"


def extract_money_tokens(text: Column) -> tuple[Column, Column]:
    """Split a price like 'SAR 61,900' into its three-character currency code and its amount without commas.

    Both are empty strings unless the text consists of exactly two such tokens.
    """
    return regexp_extract(text, _MONEY_PATTERN, 1), replace(
        regexp_extract(text, _MONEY_PATTERN, 2), lit(",")
    )


def parse_unit_count(text: Column, unit: str) -> Column:
    """Parse the count from text like '5 Seater', which must be exactly digits, one space and ``unit``."""
    return when(
        text.rlike(rf"\A[0-9]++ {re.escape(unit)}\z"),
        substring_index(text, " ", 1).try_cast("bigint"),
    )


def extract_coordinate_tokens(text: Column) -> tuple[Column, Column]:
    """Return the second and third tokens of a text like 'POINT (-122.3 47.6)', parentheses stripped.

    Both are empty unless both consist of the characters of numbers.
    """
    return regexp_extract(text, _POINT_PATTERN, 1), regexp_extract(
        text, _POINT_PATTERN, 2
    )


def number_label(value: Column) -> Column:
    """Format a double as a category label, omitting the decimals for whole numbers."""
    integer_value = when(value == rint(value), value.try_cast("decimal(38,0)"))
    return coalesce(integer_value.cast("string"), value.cast("string"))
