from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.support import parcels
from tablewright.llm.support.arrays import Grouping
from tablewright.llm.support.components import connected_components
from tablewright.llm.support.documents import lower_ascii, deduplicate_documents
from tablewright.llm.support.hashing import (
    valid_window_mask,
    encode_utf8,
    hash_windows,
    hash_words,
)
from tablewright.llm.support.parcels import (
    decode_text_block,
    serialize_columns,
    build_text_blocks,
    deserialize_columns,
)
from tablewright.llm.support.sharded import (
    BlockTable,
    ShardLayout,
    LookupRequest,
    ShardedTable,
)
from tablewright.sources.scratch import Workspace
from tests.llm.corpora import documents, make_corpus, make_random_text, words
from tests.support import check, make_df, collect_rows

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=6)
LONGS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=20)


def are_one_to_one(left, right):
    return len(set(zip(left, right, strict=True))) == len(set(left)) == len(set(right))


@settings(deadline=None)
@given(st.lists(LONGS | LONGS.map(sorted), max_size=4), st.binary())
def test_column_serialization_round_trips(int_columns, content):
    columns = [
        *(np.array(values, np.int64) for values in int_columns),
        np.frombuffer(content, np.uint8),
    ]
    assert [
        values.tolist() for values in deserialize_columns(serialize_columns(columns))
    ] == [*int_columns, list(content)]


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = hash_words(encode_utf8(pa.array(["skipped", *texts], pa.string())[1:]))
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    assert are_one_to_one(
        hashes.values.tolist(), [word for text in texts for word in words(text)]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_window_hashes_are_consistent_and_collision_free(texts, length):
    content = encode_utf8(pa.array(texts, pa.string()))
    windows = [
        text[start : start + length]
        for text in content.to_buffers()
        for start in range(len(text) - length + 1)
    ]
    assert are_one_to_one(
        hash_windows(content.values, length)[
            valid_window_mask(content, length)
        ].tolist(),
        windows,
    )


def test_grouping_handles_composite_keys_wider_than_64_bits():
    keys = np.random.default_rng(0).integers(0, 3, (4, 200)) * 2**31
    groups = Grouping.by(list(keys))
    np.testing.assert_array_equal(groups.one_of_each(keys), np.unique(keys, axis=1))


def test_lower_ascii_leaves_non_ascii_unchanged(spark):
    check(spark, lower_ascii, {"ABC": "abc", "ÉTÉ": "ÉtÉ", "İK": "İk", None: None})


def test_drops_null_ids_and_deduplicates_by_id(spark):
    assert collect_rows(deduplicate_documents(documents(spark, {7: "b", 8: None}))) == [
        (7, "b"),
        (8, None),
    ]


def test_sharded_lookup_returns_counts_with_limited_fan_out(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    texts = make_corpus(
        f"hot {make_random_text(seed, 150, 'ab')} hot" for seed in range(30)
    )
    layout = ShardLayout(
        n_key_columns=1, reducers=[np.add], n_shards=11, n_partitions=2
    )

    def extract_entries(block):
        hashes = hash_words(decode_text_block(block)[1]).values
        return [hashes, np.ones_like(hashes)]

    def emit_counts(_, block, values):
        doc_ids, content = decode_text_block(block)
        counts = pa.ListArray.from_arrays(hash_words(content).offsets, values[0][0])
        yield pa.record_batch({"doc_id": doc_ids, "counts": counts})

    with Workspace(spark) as workspace:
        blocks = BlockTable.measured(
            workspace.stage(
                build_text_blocks(deduplicate_documents(documents(spark, texts)))
            )
        )
        table = ShardedTable(
            layout,
            workspace.stage(
                layout.combine(blocks.contributions(layout, extract_entries))
            ),
            1,
        )
        lookup = LookupRequest(table, lambda block: extract_entries(block)[:1])
        actual = dict(
            blocks.with_values(
                [lookup], emit_counts, "doc_id bigint, counts array<bigint>"
            ).collect()
        )
    word_counts = Counter(word for text in texts.values() for word in words(text))
    assert blocks.n_blocks > 9 and actual == {
        doc_id: [word_counts[word] for word in words(text)]
        for doc_id, text in texts.items()
    }


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    with Workspace(spark) as workspace:
        roots = dict(
            connected_components(
                make_df(spark, edges, "a bigint, b bigint"), workspace
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )
