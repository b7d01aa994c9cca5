"""Split single CSV lines according to RFC 4180 and parse their fields into typed values.

``from_csv`` silently repairs malformed quoting, so lines are matched with regular expressions instead.
The quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tablewright.functions.numbers import parse_integer, parse_number

# Field values treated as missing.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD},)++\z"), fields
    )


def quote_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it if it is empty or contains a quote, comma or control character."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when((text == "") | text.rlike(r'[",\x00-\x1F]'), quoted).otherwise(text)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_record`` field and unescape doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null. Matching is case-sensitive and does not trim whitespace."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text strictly as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return parse_number(text).try_cast(data_type)
    return text.try_cast(data_type)
