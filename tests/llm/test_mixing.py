from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tablewright.llm import mixing
from tablewright.llm.mixing import mix_sources
from tablewright.llm.queries import mixed_words
from tests.llm.corpora import documents, make_corpus, make_random_text, words
from tests.support import make_df

WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes, weights, volume, max_epochs):
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    targets, budget, uncapped = (
        dict.fromkeys(sizes, 0),
        volume * sum(sizes.values()),
        set(weights) & set(sizes),
    )
    while uncapped:
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped or shares
        budget, uncapped = budget - sum(capped.values()), uncapped - set(
            capped or shares
        )
    return targets


def assert_meets_targets(rows, texts, weights, volume, max_epochs):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_capped_targets(sizes, weights, volume, max_epochs)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(words(text))) for doc_id, text in texts.items()
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and row.taken <= max_epochs * row.size
        )


def test_mix_meets_targets_with_evenly_interleaved_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POINTS_PER_CELL", 16)
    texts = make_corpus(
        [
            *(make_random_text(seed, seed) for seed in range(90)),
            make_random_text(0, 3_000),
        ]
    )
    sources = dict(
        zip(texts, cycle(["hot", "hot", "hot", None, "", "small", "unlisted", "zero"]))
    )
    docs = documents(spark, texts, source=sources.get)
    weight_rows = [
        ("hot", 1.0),
        ("hot", 1.0),
        (None, 1.0),
        ("", 0.25),
        ("small", 9.0),
        ("zero", 0.0),
        ("absent", 5.0),
    ]
    mix = mix_sources(
        docs,
        make_df(spark, weight_rows, WEIGHTS_SCHEMA),
        volume=1.1,
        max_epochs=3,
        block_words=20,
    )
    assert_meets_targets(
        mix.words_taken().collect(),
        texts,
        {"hot": 2, None: 1, "": 0.25, "small": 9},
        1.1,
        3,
    )

    pieces = mix.with_texts(docs).orderBy("slot", "slot_offset").collect()
    block_sizes = Counter()
    for piece in pieces:
        assert piece.slot_offset == block_sizes[piece.slot, piece.source]
        assert (
            words(piece.text)
            == words(texts[piece.doc_id])[piece.first_word :][: piece.n_words]
        )
        block_sizes[piece.slot, piece.source] += piece.n_words
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert (
        max(block_sizes.values()) == 20
        and sum(n_words < 20 for n_words in block_sizes.values()) <= 4
    )
    for source in ("hot", None, "", "small"):
        cumulative_blocks = np.cumsum(
            [block_source == source for _, block_source in block_sizes]
        )
        assert (
            np.abs(
                cumulative_blocks
                - np.linspace(0, cumulative_blocks[-1], len(block_sizes) + 1)[1:]
            ).max()
            < 5
        )

    repartitioned_mix = mix_sources(
        docs.repartition(5),
        make_df(spark, weight_rows, WEIGHTS_SCHEMA),
        volume=1.1,
        max_epochs=3,
        block_words=20,
    )
    assert repartitioned_mix.pieces.orderBy("slot", "slot_offset").collect() == [
        piece[:-1] for piece in pieces
    ]


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: " "}], ids=["no documents", "no words"]
)
def test_empty_input_returns_empty_mix(spark, texts):
    mix = mix_sources(
        documents(spark, texts), make_df(spark, [(None, 1.0)], WEIGHTS_SCHEMA)
    )
    assert mix.pieces.collect() == []
    assert [(row.target, row.taken) for row in mix.words_taken().collect()] == [
        (0, 0)
    ] * len(texts)


def test_query_assigns_source_weights_round_robin(spark, data_dir, given_texts):
    rows = mixed_words(spark, data_dir).collect()
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    assert_meets_targets(
        rows, given_texts, dict(zip(sources, cycle([3, 1, 2]))), 1.5, 2
    )
