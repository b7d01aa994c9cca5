import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import sql
from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.queries import near_duplicate_groups
from tablewright.llm.spot_signatures import link_by_length_partitions
from tablewright.llm.support.arrays import RaggedArray
from tablewright.llm.support.signature_tree import (
    link_by_signature_tree,
    iter_candidate_leaf_pairs,
    build_signature_tree,
    build_token_bitmaps,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    brute_force_components,
    make_corpus,
    make_random_text,
    words,
)
from tests.support import assert_matches_sql


def as_ragged(sets):
    return RaggedArray.with_sizes(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        [len(tokens) for tokens in sets],
    )


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


@pytest.mark.parametrize("matcher", [link_by_signature_tree, link_by_length_partitions])
@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.sampled_from(["1/3", "4/5", "9/10", "1"]),
)
def test_matcher_links_exactly_the_similar_candidate_pairs(
    matcher, seed, n_sets, threshold
):
    rng = np.random.default_rng(seed)
    sets = [
        {0, *np.flatnonzero(rng.random(rng.integers(90)) < 0.93).tolist()}
        for _ in range(n_sets)
    ]
    candidate_mask = np.triu(rng.random((n_sets, n_sets)) < 0.9, 1)
    candidate_mask |= candidate_mask.T
    linked = matcher(as_ragged(sets), candidate_mask, Fraction(threshold))
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    is_similar = [
        [
            len(left & right) * denominator >= numerator * len(left | right)
            for right in sets
        ]
        for left in sets
    ]
    np.testing.assert_array_equal(linked | linked.T, candidate_mask & is_similar)


def test_signature_tree_prunes_dissimilar_nodes():
    sets = as_ragged(
        [
            {*range(100 * cluster, 100 * cluster + 50), 10**6}
            for cluster in range(16)
            for _ in range(32)
        ]
    )
    leaf_pairs = list(
        iter_candidate_leaf_pairs(
            build_signature_tree(sets, build_token_bitmaps(sets)), Fraction(4, 5)
        )
    )
    assert len(leaf_pairs) == 16 and all(left is right for left, right in leaf_pairs)


def test_join_matches_brute_force(spark, tiny_tasks):
    original = make_random_text(1, 120)
    sliding_words = make_random_text(2, 200).split()
    footer = make_random_text(3, 60)
    texts = make_corpus(
        [
            *[original] * 30,
            *(apply_random_edits(original, seed, seed % 4) for seed in range(40)),
            *(
                " ".join(sliding_words[start : start + 100])
                for start in range(0, 60, 4)
            ),
            *(f"{make_random_text(seed, seed)}\n{footer}" for seed in range(20)),
            *[
                make_random_text(4, 5_000),
                apply_random_edits(make_random_text(4, 5_000), 0, 20).upper(),
            ],
        ]
    )
    actual = collect_by_doc_id(
        jaccard_join(documents(spark, texts), shingle_words=5, similarity=0.8)
    )
    expected = brute_force_components(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, 0.8
    )
    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == expected


def test_components_are_complete_without_counting_links(spark, tiny_tasks):
    # Sixty near-duplicates, plus twenty pairs that share their vocabulary but match only within the pair.
    shared_words = make_random_text(1, 100).split()
    variants = [random.Random(seed).sample(shared_words, 70) for seed in range(20)]
    texts = [
        *(" ".join(shared_words[:i] + shared_words[i + 1 :]) for i in range(60)),
        *map(" ".join, variants),
    ]
    texts = dict(enumerate([*texts, *(" ".join(variant[1:]) for variant in variants)]))
    actual_df = jaccard_join(
        documents(spark, texts), shingle_words=1, similarity=0.9, count_links=False
    )
    expected = brute_force_components(
        {doc_id: shingles(text, 1) for doc_id, text in texts.items()}, 0.9
    )
    assert len({root for _, root, _ in expected.values()}) == 21
    assert sorted(actual_df.collect()) == [
        (doc_id, size, root) for doc_id, (size, root, _) in expected.items()
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g h i j",
        2: "a b c d e f g h i",
        3: "k l m n o p q r s",
        4: "k l m n o p q r",
    }
    actual = collect_by_doc_id(
        jaccard_join(documents(spark, texts), shingle_words=1, similarity=0.9)
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(documents(spark, {})).collect() == []


@pytest.mark.parametrize(
    "settings", [{"similarity": 0}, {"similarity": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, {}), **settings)


def test_query_matches_reference_sql(spark, data_dir, database):
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), database, sql.NEAR_DUPLICATE_GROUPS
    )
