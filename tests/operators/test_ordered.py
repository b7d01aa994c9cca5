import numpy as np
import pandas as pd
import pytest

from tablewright.operators.ordered import RANGE_COLUMN, RangePartitionedRows
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("descending", [False, True])
def test_window_functions_span_range_partitions(spark, descending):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(["hot", "b", "c"], 600, p=[0.9, 0.09, 0.01]),
            "the.key": rng.standard_cauchy(600),
            "amount": rng.integers(0, 9, 600),
        }
    )
    partitioned = RangePartitionedRows.by_number(
        spark.createDataFrame(pdf), "the.key", ["group"], descending
    )
    assert (
        partitioned.rows.groupBy(RANGE_COLUMN).count().toPandas()["count"].max() < 100
    )
    actual_df = (
        partitioned.with_running_totals(["amount"])
        .with_next_values(["amount"])
        .with_row_numbers("place")
        .result()
    )

    pdf = pdf.sort_values("the.key", ascending=not descending, ignore_index=True)
    amounts = pdf.groupby("group").amount
    expected = pdf.assign(
        amount_total=amounts.transform("sum"),
        amount_running=amounts.cumsum(),
        amount_next=amounts.shift(-1),
        place=amounts.cumcount() + 1,
    )
    pd.testing.assert_frame_equal(
        actual_df.toPandas().sort_values(
            "the.key", ascending=not descending, ignore_index=True
        ),
        expected,
    )


def test_bigint_keys_beyond_double_precision_preserve_order(spark):
    keys = [-(2**63), 0, *range(2**63 - 4, 2**63)]
    df = make_df(
        spark, zip(keys, [None, "a", None, "b", None, "c"]), "key bigint, text string"
    )
    filled_df = (
        RangePartitionedRows.by_number(df, "key").with_gaps_filled(["text"]).result()
    )
    assert [text for _, text in collect_rows(filled_df)] == [
        None,
        "a",
        "a",
        "b",
        "b",
        "c",
    ]


def test_row_numbers_follow_code_point_order_across_partitions(
    spark, without_adaptive_execution
):
    texts = sorted(
        [
            "",
            " ",
            "Z",
            "a",
            "é",
            "e\N{COMBINING ACUTE ACCENT}",
            "\U0000ffff",
            "😀",
            *map(str, range(50)),
        ]
    )
    partitioned = RangePartitionedRows.by_sorting(
        make_df(spark, [(text,) for text in texts], "text string"), ["text"]
    )
    assert partitioned.rows.select(RANGE_COLUMN).distinct().count() > 1
    numbered_df = partitioned.with_row_numbers("place").result()
    assert collect_rows(numbered_df, "place") == [
        (text, i + 1) for i, text in enumerate(texts)
    ]
