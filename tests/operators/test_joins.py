from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, lit

from tablewright.operators import joins
from tests.support import make_df, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one join key and a tenth have a null key."""
    rows = [
        (i, None if i % 10 == 1 else "hot" if i % 2 == 0 else f"key {i % 7}")
        for i in range(2000)
    ]
    return make_df(spark, rows, "no int, key string")


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [("hot", 1), ("hot", 2), ("key 3", 3), ("unused", 4)],
        "key string, value int",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_below_size_threshold(
    skewed, lookup, monkeypatch, how
):
    expected = Counter(skewed.join(lookup, "key", how).collect())
    broadcast_df = joins.join_lookup(skewed, lookup, ["key"], how)
    assert (
        "SortMergeJoin" not in physical_plan(broadcast_df)
        and Counter(broadcast_df.collect()) == expected
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    salted_df = joins.join_lookup(skewed, lookup, ["key"], how)
    assert (
        "SortMergeJoin" in physical_plan(salted_df)
        and Counter(salted_df.collect()) == expected
    )


def test_broadcast_size_estimate_includes_string_and_array_lengths(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    single_row_df = spark.range(1)
    assert joins.can_broadcast(single_row_df)
    assert not joins.can_broadcast(single_row_df.withColumn("text", lit("x" * 2000)))
    assert not joins.can_broadcast(
        single_row_df.withColumn("numbers", array_repeat(lit(1.0), 200))
    )


@pytest.mark.parametrize(
    "max_hot_keys", [joins.MAX_HOT_KEYS, 2], ids=["all listed", "list overflows"]
)
def test_hot_keys_are_cogrouped_in_bounded_shards(
    skewed, lookup, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)

    def count_shard_rows(key, left, right):
        return pa.table(
            {
                "key": pa.array([key[0].as_py()], pa.string()),
                "rows": [left.num_rows],
                "partners": [right.num_rows],
            }
        )

    shards_df = joins.cogroup_in_shards(skewed, lookup, ["key"], 100, 4).applyInArrow(
        count_shard_rows, "key string, rows long, partners long"
    )
    shard_sizes = shards_df.toPandas()
    assert shard_sizes.rows.sum() == 2000 and shard_sizes.rows.max() < 150
    assert set(shard_sizes[shard_sizes.key == "hot"].partners) == {2}
