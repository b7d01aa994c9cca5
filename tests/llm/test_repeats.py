import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.queries import repeated_bytes
from tablewright.llm.repeats import maximal_repeats, remove_repeats
from tablewright.llm.support import passages
from tablewright.llm.support.arrays import RaggedArray
from tablewright.llm.support.documents import deduplicate_documents
from tablewright.llm.support.suffix_array import LcpIntervalTree
from tablewright.sources.scratch import Workspace
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_corpus,
    make_random_text,
)

TEXTS = st.lists(
    st.text("ab", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_removal_masks(contents, length):
    """For each text, yield a mask of the bytes covered by windows that occur in an earlier text."""
    seen_windows = set()
    for content in contents:
        windows = [
            content[start : start + length]
            for start in range(len(content) - length + 1)
        ]
        mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows):
            if window in seen_windows:
                mask[start : start + length] = True
        seen_windows.update(windows)
        yield mask


def compute_expected_results(texts, length):
    contents = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    for (doc_id, content), mask in zip(
        contents.items(), brute_force_removal_masks(contents.values(), length)
    ):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(content), list(map(tuple, spans.tolist())), np.frombuffer(
            content, np.uint8
        )[~mask].tobytes()


def make_repetitive_corpus():
    shared_passage = make_random_text(1, 12, "abcé")
    original = make_random_text(2, 150)
    return make_corpus(
        [
            *(
                f"{make_random_text(seed, 6)}{shared_passage}{make_random_text(seed + 50, 6)}"
                for seed in range(10, 50)
            ),
            *(apply_random_edits(original, seed, seed % 5) for seed in range(15)),
            *["é" + "x" * 49, "ĩ" + "x" * 49, "ab" * 200, "ba" * 70, "a" * 60],
            *[
                f"{make_random_text(3, 30)} {make_random_text(3, 30)}",
                make_random_text(4, 3_000),
                make_random_text(4, 3_000)[-70:],
                make_random_text(5, 30)[:49],
                make_random_text(5, 30),
            ],
        ]
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(2, 10))
def test_lcp_tree_finds_all_maximal_repeats_and_occurrences(contents, min_length):
    texts = RaggedArray.from_buffers(contents, np.uint8)
    occurrences = defaultdict(list)
    for text_index, content in enumerate(contents):
        for start in range(len(content)):
            for end in range(start + min_length, len(content) + 1):
                left_context = content[:start][-1:] or text_index
                right_context = content[end:][:1] or text_index
                occurrences[content[start:end]].append(
                    (texts.offsets[text_index] + start, left_context, right_context)
                )
    expected = []
    for repeat, actual in occurrences.items():
        positions, left_context, right_context = zip(*actual)
        if len(set(left_context)) > 1 and len(set(right_context)) > 1:
            expected.append((len(repeat), sorted(positions)))
    actual = LcpIntervalTree.of(texts, min_length).maximal_repeats()
    assert sorted(
        (length, sorted(positions)) for length, positions in actual
    ) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(2, 10))
def test_longest_earlier_repeats_cover_all_duplicate_bytes(contents, min_length):
    texts = RaggedArray.from_buffers(contents, np.uint8)
    tree = LcpIntervalTree.of(texts, min_length)
    mask = np.zeros(len(texts.values), bool)
    for start, length in zip(
        tree.positions, tree.longest_earlier_repeats(texts.owners()[tree.positions])
    ):
        mask[start : start + length] = True
    np.testing.assert_array_equal(
        mask, np.concatenate(list(brute_force_removal_masks(contents, min_length)))
    )


def test_remove_repeats_matches_brute_force(spark, tiny_tasks):
    texts = make_repetitive_corpus()
    assert sorted(remove_repeats(documents(spark, texts)).collect()) == list(
        compute_expected_results(texts, 50)
    )


def test_frequent_passage_is_split_across_bounded_shards(spark, tiny_tasks):
    def defer_split_shards(passages_df):
        return passages_df.where("n_parts = 1").select(
            "shard", "content"
        ), passages_df.where("n_parts > 1")

    contents_by_shard = defaultdict(set)
    docs = deduplicate_documents(documents(spark, make_repetitive_corpus()))
    with Workspace(spark) as workspace:
        for shard, content in passages.scan_passages(
            docs, 50, defer_split_shards, workspace
        ).collect():
            if len(set(content)) > 1:
                contents_by_shard[shard].add(content)
    assert (
        max(sum(map(len, contents)) for contents in contents_by_shard.values())
        <= passages.BYTES_PER_PART
    )


def test_repeat_groups_list_every_occurrence(spark):
    passage = make_random_text(1, 40)
    substring = passage[60:160]
    texts = {
        1: f"1{passage}1",
        2: f"22{passage}2",
        3: f"22{passage}2",
        4: f"4{substring}5{substring}6",
        5: make_random_text(2, 40),
        6: None,
    }
    groups = defaultdict(set)
    for row in maximal_repeats(documents(spark, texts)).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    assert groups[hashlib.sha256(passage.encode()).hexdigest(), len(passage)] == {
        (1, 1),
        (2, 2),
        (3, 2),
    }
    assert groups[hashlib.sha256(substring.encode()).hexdigest(), 100] == {
        (1, 61),
        (2, 62),
        (3, 62),
        (4, 1),
        (4, 102),
    }
    assert {doc_id for members in groups.values() for doc_id, _ in members} == {
        1,
        2,
        3,
        4,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, {})).collect() == []


def test_query_matches_brute_force(spark, data_dir, given_texts):
    actual = collect_by_doc_id(repeated_bytes(spark, data_dir))
    for doc_id, n_bytes, spans, remaining in compute_expected_results(given_texts, 50):
        assert actual.pop(doc_id) == (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
    assert not actual
