"""Test CSV writing and round trips with synthetic edge-case values."""

import csv

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.sources import csv_files
from tablewright.sources.outputs import OutputFolder
from tests.support import make_df, collect_rows

EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        " a ",
        "\t",
        "NA",
        "null",
        "007",
        "#hash",
        "\N{ZERO WIDTH NO-BREAK SPACE}mark",
        "é😀",
        "x" * 100_000,
    ),
    *('"', '""', '"a', 'a"', 'a,"b"', ",", "\\", '\\"', "a\\", "\\N", "\0", "a\0b"),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "a\n\nb",
        "a\r",
        "\x85\N{LINE SEPARATOR}",
    ),
]
TEXTS = st.lists(
    st.none() | st.text(' \t\n\r\0",\\#aé😀', max_size=8), min_size=100, max_size=100
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_VALUES)
def test_round_trip_preserves_strings(spark, texts):
    rows = [(text, i, text, text) for i, text in enumerate(texts)]
    df = make_df(spark, rows, "`first one` string, no int, `a.b` string, last string")
    assert collect_rows(OutputFolder(spark).write_csv("texts.csv", df), "no") == rows


def test_round_trip_preserves_numeric_precision(spark):
    rows = [(-(2**63), 0.1 + 0.2), (0, None), (1, 5e-324), (2**63 - 1, 83001104800.0)]
    assert (
        collect_rows(
            OutputFolder(spark).write_csv(
                "numbers.csv", make_df(spark, rows, "a bigint, b double")
            )
        )
        == rows
    )


def test_output_is_readable_by_standard_csv_parser(spark, tmp_path):
    OutputFolder(spark, tmp_path).write_csv(
        "texts.csv",
        make_df(spark, enumerate(EDGE_CASE_VALUES), "no int, text string", 1),
    )
    [path] = (tmp_path / "texts.csv").glob("*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        actual = {
            int(record["no"]): record["text"]
            for record in csv.DictReader(file, strict=True)
        }
    assert actual == {i: text or "" for i, text in enumerate(EDGE_CASE_VALUES)}


def test_write_overwrites_existing_output(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write_csv("rows.csv", spark.range(10))
    assert output.write_csv("rows.csv", spark.range(3)).count() == 3
    assert output.write_csv("rows.csv", spark.range(0)).count() == 0


def test_records_end_in_crlf_and_every_file_has_the_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    csv_files.write_csv(
        spark.range(3, numPartitions=1).selectExpr("id", r"'a\nb' AS `c,d`"),
        str(tmp_path / "rows"),
    )
    contents = [
        path.read_bytes() for path in sorted((tmp_path / "rows").glob("part-*"))
    ]
    assert contents == [
        b'id,"c,d"\r\n0,"a\nb"\r\n1,"a\nb"\r\n',
        b'id,"c,d"\r\n2,"a\nb"\r\n',
    ]
