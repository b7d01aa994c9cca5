"""The broken lines here are made up for the tests."""

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright.operators.csv_lines import (
    infer_line_types,
    parse_lines,
    with_inferred_types,
)
from tests.support import make_df, physical_plan, collect_rows

LONG_TEXT = 'a,"' * 50_000
ACCEPTED_LINES = {
    "a,1,2.5": ("a", 1, 2.5),
    '"a, ""b""","7","1e3"': ('a, "b"', 7, 1000.0),
    '"back\\",-1,+.5': ("back\\", -1, 0.5),
    " a ": (" a ", None, None),
    '"NA",#N/A,""': (None, None, None),
    ",,": (None, None, None),
    '""""': ('"', None, None),
    '"' + LONG_TEXT.replace('"', '""') + '",1': (LONG_TEXT, 1, None),
}
REJECTED_LINES = {
    '"open,1,2': "broken quoting",
    'a"b,1,2': "broken quoting",
    '"a"b,x,2,4': "broken quoting",
    "a,x,2,": "too many fields",
    "a,1.0,x": "count is no bigint",
    "a, 1,2": "count is no bigint",
    "a,1,39900d": "price is no double",
    "a,1,1e999": "price is no double",
}


def make_parser_args(spark, lines):
    return (
        make_df(spark, enumerate(lines), "no int, line string"),
        "line",
        col("no") == 0,
    )


def parse_test_lines(spark, lines):
    return parse_lines(
        *make_parser_args(spark, lines),
        StructType.fromDDL("name string, count bigint, price double"),
    )


def test_each_line_is_skipped_accepted_or_rejected_independently(spark):
    rows = parse_test_lines(
        spark, ["Name,Count,Price", "", *ACCEPTED_LINES, *REJECTED_LINES]
    ).collect()
    by_status = {
        status: [row for row in rows if row.status == status]
        for status in ("skipped", "accepted", "rejected")
    }
    assert {row.no for row in by_status["skipped"]} == {0, 1}
    assert {
        row.line: (row.name, row["count"], row.price) for row in by_status["accepted"]
    } == ACCEPTED_LINES
    assert {row.line: row.reason for row in by_status["rejected"]} == REJECTED_LINES


def test_filter_does_not_duplicate_parsing_in_plan(spark):
    assert (
        physical_plan(
            parse_test_lines(spark, ["a"]).where("status = 'accepted'")
        ).count("regexp_extract_all")
        == 1
    )


def test_types_are_inferred_from_all_parseable_lines(spark):
    lines = [
        'Whole,"With, gap",Decimal,Text,Empty',
        "1,2,3,4",
        '"5",NA,0.5,4d,',
        "",
        'x,"x',
        "x,x,x,x,x,x",
    ]
    assert collect_rows(infer_line_types(*make_parser_args(spark, lines))) == [
        (1, "Whole", "bigint", 0, 2, 0),
        (2, "With, gap", "double", 1, 1, 0),
        (3, "Decimal", "double", 0, 2, 0),
        (4, "Text", "string", 0, 1, 1),
        (5, "Empty", "double", 2, 0, 0),
    ]


def test_string_columns_are_cast_to_inferred_types(spark):
    typed_df = with_inferred_types(
        make_df(
            spark,
            [("1", "2", "3"), ("4", None, "x")],
            "`a.b` string, c string, d string",
        )
    )
    assert typed_df.dtypes == [("a.b", "bigint"), ("c", "double"), ("d", "string")]
    assert sorted(typed_df.collect()) == [(1, 2.0, "3"), (4, None, "x")]
