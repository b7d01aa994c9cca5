"""The awkward and the broken files here are made up for the tests."""

import csv

import pytest

from tablewright.plans.exports.ingestion import profile_csv
from tablewright.session import temporary_setting
from tablewright.sources.csv_records import RECORD_NO, read_csv_text, read_numbered_csv
from tests.support import collect_rows

NOTES = [
    "a",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n\n",
    "ends\r",
    'say "hi",\r\n"bye"',
    "no,note\r\n1,x\r\n" * 200,
    "\\",
    "é😀",
]


def write_csv_files(tmp_path, *contents):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_input_splits(spark, tmp_path, line_end):
    rows = [(str(i), NOTES[i % len(NOTES)]) for i in range(50)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            [("no", "note"), *rows]
        )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "997"):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        actual = collect_rows(
            read_numbered_csv(spark, str(tmp_path)).select("no", "note", RECORD_NO),
            RECORD_NO,
        )
    assert actual == [(*row, record_no) for record_no, row in enumerate(rows, start=2)]


def test_handles_null_tokens_short_records_and_empty_lines(spark, tmp_path):
    path = write_csv_files(
        tmp_path,
        '\r\nCar Name,Seats\r\n"a, ""b""",N/A\r\n\r\nb,na\nc,""\nd',
        "Car Name,Seats\n",
    )
    assert collect_rows(read_csv_text(spark, path)) == [
        ('a, "b"', None),
        ("b", "na"),
        ("c", None),
        ("d", None),
    ]


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (["a\n1\n", "b\n1\n"], "same"),
        (['a\n"1\n2\n'], "never closed"),
        (["a\n1\n2,3\n"], "Record 3 of"),
    ],
)
def test_malformed_files_raise(spark, tmp_path, contents, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv_text(spark, write_csv_files(tmp_path, *contents)).collect()


def test_profile_reports_types_null_counts_and_statistics(spark, tmp_path):
    path = write_csv_files(
        tmp_path,
        'id,x.y,id,\n1,1.5,"é\r\n""",NA\n3,,7\n',
        'id,x.y,id,\r\n"8",2.5,,\r\n4',
    )
    assert collect_rows(profile_csv(spark, path)) == [
        (1, "id_0", "bigint", 4, 0, 0.0, 1, 4.0, 3.5, pytest.approx((26 / 3) ** 0.5)),
        (2, "x.y", "double", 4, 2, 50.0, 3, 2.0, 2.0, pytest.approx(0.5**0.5)),
        (3, "id_2", "string", 4, 2, 50.0, 4, None, None, None),
        (4, "_3", "double", 4, 4, 100.0, None, None, None, None),
    ]
