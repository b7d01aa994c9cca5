import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewright.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    SpotSignatures,
    fingerprint,
    fingerprint_similarity,
    near_duplicates,
)
from tablewright.llm.support.hashing import encode_utf8, hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    brute_force_components,
    make_corpus,
    make_random_text,
    words,
)
from tests.support import make_df, collect_rows


def make_article(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, word, word, "the", "is", "of"])
        for word in make_random_text(seed, n_words).split()
    )


def signatures(text, chain_length=3, distance=1, window=20):
    tokens = words(text, f"[^ \t-\r{re.escape(string.punctuation)}]+")
    anchors = {position for position, word in enumerate(tokens) if word in ANCHORS}
    hashes = hash_words(encode_utf8(pa.array([" ".join(tokens)]))).values
    spans = (range(start, start + window) for start in range(len(tokens) - window + 1))
    fallback_anchors = {
        min(span, key=hashes.item) for span in spans if anchors.isdisjoint(span)
    }
    spots = sorted(anchors | fallback_anchors) or range(len(tokens))
    chains = (
        [word for word in tokens[spot + 1 :] if word not in ANCHORS + STOP_WORDS]
        for spot in spots
    )
    return {
        (tokens[spot], *chain[distance - 1 :: distance][:chain_length])
        for spot, chain in zip(spots, chains)
    }


def compare_pairs(spark, pairs, at_least=0.0):
    df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, one string, other string",
    )
    similarity = fingerprint_similarity(
        fingerprint(col("one")), fingerprint(col("other")), at_least
    )
    return [value for _, value in collect_rows(df.select("no", similarity))]


def test_chains_skip_stop_words():
    expected = {("a", "rally", "kick"), ("a", "weeklong", "campaign"), ("the", "south")}
    assert (
        signatures(
            "At a rally to kick a weeklong campaign for the South.", chain_length=2
        )
        == expected
    )


@pytest.mark.parametrize(("chain_length", "distance"), [(3, 1), (2, 2)])
def test_signatures_match_reference(chain_length, distance):
    texts = [
        *(apply_random_edits(make_article(1, 80), seed, seed) for seed in range(6)),
        make_random_text(2, 9),
        "the",
        *EDGE_CASE_TEXTS,
    ]
    signature_sets = SpotSignatures(
        chain_length=chain_length, distance=distance
    ).sets_of(encode_utf8(pa.array(texts)))
    actual = [set(signature_sets[i].tolist()) for i in range(len(texts))]
    expected = [signatures(text, chain_length, distance) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


@pytest.mark.parametrize("n_words", [50, 300])
def test_fallback_signatures_are_stable_when_anchor_is_added(n_words):
    text = make_random_text(3, n_words)
    texts = [text, f"{text} the {make_random_text(4, 5)}"]
    signature_sets = SpotSignatures().sets_of(encode_utf8(pa.array(texts)))
    before = set(signature_sets[0].tolist())
    after = set(signature_sets[1].tolist())
    assert len(before & after) >= 0.6 * len(before | after)
    assert [len(before), len(after)] == [len(signatures(variant)) for variant in texts]


def test_similarity_ignores_navigation_and_reflects_content_overlap(spark):
    text = make_article(1, 3_000)
    unrelated = make_article(2, 3_000)
    mixed = text[:10_000] + unrelated[:5_000]
    mixed_similarity, unrelated_similarity = (
        len(signatures(text) & other) / len(signatures(text) | other)
        for other in map(signatures, (mixed, unrelated))
    )
    pairs = [
        (text, f"Home | News | Login\n{text}"),
        (text, mixed),
        (text, unrelated),
        (None, ""),
        (None, text),
    ]
    assert (
        unrelated_similarity < 0.001
        and 0.3 < mixed_similarity < 0.7
        and compare_pairs(spark, pairs)
        == [1, mixed_similarity, unrelated_similarity, 1, 0]
    )
    assert compare_pairs(spark, [(text, mixed), (text, text[:100])], at_least=0.8) == [
        0,
        0,
    ]


def test_near_duplicates_match_brute_force(spark, tiny_tasks):
    texts = make_corpus(
        [
            apply_random_edits(make_article(seed % 3, 150), seed, seed % 7)
            for seed in range(60)
        ]
    )
    actual = collect_by_doc_id(near_duplicates(documents(spark, texts), similarity=0.7))
    expected = brute_force_components(
        {doc_id: signatures(text) for doc_id, text in texts.items()}, 0.7
    )
    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_pairs(spark, []) == []
        and near_duplicates(documents(spark, {})).collect() == []
    )
