import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tablewright.llm.katz import KatzModel, compute_good_turing_discounts
from tablewright.llm.queries import language_model_scores
from tests.llm.corpora import collect_by_doc_id, documents, make_corpus, words

END, START = ("end",), ("start",)


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        self.discounts = {}
        for text in texts:
            for history, word in self.steps(text):
                for start in range(order):
                    self.successors[history[start:]][word] += 1
        for length in range(order):
            count_of_counts = Counter(
                n
                for context, counts in self.successors.items()
                if len(context) == length
                for n in counts.values()
            )
            self.discounts[length] = compute_good_turing_discounts(
                [count_of_counts[count] for count in range(1, 7)]
            )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def steps(self, text):
        tokens = [*[START] * (self.order - 1), *words(text), END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def seen(self, history):
        counts = self.successors.get(history, Counter())
        discounted = {
            word: count - self.discounts[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        return {word: count / total for word, count in discounted.items()}

    def backoff(self, history):
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))


def make_markov_text(seed, n_words):
    """Generate text with a long-tailed vocabulary, where each word often depends on the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] * 7 % 31 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_discounts_match_good_turing_formula():
    # Leaving counts above 5 undiscounted gives a 0.1 correction: (c - (c + 1) * n[c + 1] / n[c]) / (1 - 6 * 10 / 600).
    expected = [
        0,
        1 - 400 / 600,
        2 - 270 / 200,
        3 - 180 / 90,
        4 - 125 / 45,
        5 - 60 / 25,
        0,
    ]
    assert compute_good_turing_discounts(
        [600, 200, 90, 45, 25, 10]
    ) * 0.9 == pytest.approx(expected, abs=1e-6)
    assert compute_good_turing_discounts([3, 0, 0, 1, 0, 0]).tolist() == [
        0,
        0.5,
        0,
        0,
        0,
        0,
        0,
    ]


def test_conditional_probabilities_sum_to_one():
    model = ReferenceKatzModel(
        [*(make_markov_text(seed, 60) for seed in range(30)), *["always together"] * 9],
        order=3,
    )
    vocabulary = [*model.successors[()], "never seen"]
    for history in [
        (START, START),
        ("w1", "w7"),
        (START, "always"),
        ("never seen", "w1"),
        ("w1", "never seen"),
    ]:
        assert sum(
            model.probability(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_scores_match_reference(spark, tiny_tasks, tmp_path, order):
    training_texts = make_corpus(
        [
            *(make_markov_text(seed, 60) for seed in range(40)),
            *["always together"] * 20,
            make_markov_text(0, 3_000),
        ]
    )
    texts = training_texts | {
        1: make_markov_text(100, 200),
        2: "always apart",
        3: "new words only",
    }
    KatzModel.fit(documents(spark, training_texts), order).save(str(tmp_path))
    actual = collect_by_doc_id(
        KatzModel.load(spark, str(tmp_path)).score(documents(spark, texts))
    )
    reference = ReferenceKatzModel(training_texts.values(), order)
    expected = {doc_id: reference.score(text) for doc_id, text in texts.items()}
    assert {doc_id: row.score for doc_id, row in actual.items()} == pytest.approx(
        expected, rel=1e-9
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = KatzModel.fit(documents(spark, {}))
    assert model.score(documents(spark, {1: "two words"})).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, {})).collect() == []


def test_query_trains_on_ninety_percent_split(spark, data_dir, given_texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in given_texts
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in given_texts.items() if not is_held_out[doc_id]],
        order=2,
    )
    counts = reference.successors[()]
    actual = collect_by_doc_id(language_model_scores(spark, data_dir))
    total = counts.total()
    for doc_id, text in given_texts.items():
        token_counts = [counts[token] for token in [*words(text), END]]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected = (
            doc_id,
            is_held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            unigram_score,
            reference.score(text),
        )
        assert tuple(actual[doc_id]) == pytest.approx(expected, rel=1e-9)
