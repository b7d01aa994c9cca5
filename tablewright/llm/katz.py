"""Score texts with a Katz backoff language model (Katz, 1987) stored in distributed tables.

    P(w | h) = (c(h w) - discount(c(h w))) / c(h)      if h w was seen
             = backoff(h) * P(w | h without its first word)      otherwise

Discounts are Good-Turing estimates, and ``backoff(h)`` normalises the probabilities given ``h`` to sum to exactly 1.
No n-grams are pruned. The probability mass discounted from unigrams is assigned to the unknown word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.support.arrays import Columns, RaggedArray
from tablewright.llm.support.documents import deduplicate_documents
from tablewright.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    Batches,
    map_payloads,
    decode_text_block,
)
from tablewright.llm.support.sharded import (
    BlockTable,
    ShardLayout,
    LookupRequest,
    ShardedTable,
)
from tablewright.llm.vocabulary import Vocabulary, WordCounts, build_token_blocks
from tablewright.sources.outputs import load_parameters, save_parameters
from tablewright.sources.scratch import Workspace, materialize_table

# Following Katz, counts above five are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Sums over shards use fixed-point integers, so that they do not depend on the order in which payloads arrive.
_UNITS_PER_COUNT = 2**20
_UNITS_PER_PROBABILITY = 2**61
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the amounts to subtract from counts 0 to 6+, given the number of n-grams with each count from 1 to 6.

    On sparse data the estimates may be undefined or out of range. In that case the discount cutoff is lowered, and
    the final fallback discounts only singletons, by 0.5.
    """
    n = np.array([0, *count_of_counts], float)
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if n[counts].all() and (cutoff + 1) * n[cutoff + 1] < n[1]:
            adjusted_counts = (counts + 1) * n[counts + 1] / n[counts]
            estimates = (counts - adjusted_counts) / (
                1 - (cutoff + 1) * n[cutoff + 1] / n[1]
            )
            estimates = np.round(estimates * _UNITS_PER_COUNT) / _UNITS_PER_COUNT
            if ((0 < estimates) & (estimates < counts)).all():
                discounts[counts] = estimates
                return discounts
    discounts[1] = 0.5
    return discounts


def _lookup_discounts(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, len(discounts) - 1)]


def _extract_ngrams(order: int, block: Columns) -> Columns:
    """Return the n-gram ending at each token of a block, left-padding each text with the end-of-text (EOS) token."""
    _, texts = decode_text_block(block)
    positions = texts.places()
    eos_id = texts.values[-1]
    history = [
        np.where(positions >= lag, np.roll(texts.values, lag), eos_id)
        for lag in range(order - 1, 0, -1)
    ]
    return [*history, texts.values]


@dataclass(frozen=True)
class _BackoffParams:
    """Model parameters serialised with each task: the word counts, and the discounts for each order from 1."""

    words: WordCounts
    discounts: Sequence[np.ndarray]

    def probabilities(
        self, word_ids: np.ndarray, lookup_results: Sequence[Columns]
    ) -> np.ndarray:
        """Return each token's probability, given the n-gram and context lookup results for each order from 2."""
        if not lookup_results:
            return self._word_probabilities(word_ids)
        *lower_orders, [counts], [totals, backoffs] = lookup_results
        discounted = counts - _lookup_discounts(
            self.discounts[len(lookup_results) // 2], counts
        )
        backoffs = np.where(totals > 0, backoffs.view(np.float64), 1.0)
        return np.where(
            counts > 0,
            discounted / np.maximum(totals, 1),
            backoffs * self.probabilities(word_ids, lower_orders),
        )

    def _word_probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        discounts = self.discounts[0]
        counts = self.words.of(word_ids)
        reserved = sum(
            discount * self.words.n_words_with_count(count)
            for count, discount in enumerate(discounts)
        )
        discounted = np.where(
            counts > 0, counts - _lookup_discounts(discounts, counts), reserved or 1
        )
        return discounted / (self.words.n_tokens + (not reserved))


def _with_backoff_weights(entries: Columns) -> Columns:
    """Convert each context's aggregated sums into its total count and backoff weight."""
    *context, totals, reserved, lower_order_mass = entries
    # A context with no discounted counts reserves no mass for unseen words, so add a pseudocount of one.
    totals = totals + (reserved == 0)
    leftover_mass = np.where(reserved == 0, 1, reserved / _UNITS_PER_COUNT) / totals
    unseen_mass = (_UNITS_PER_PROBABILITY - lower_order_mass) / _UNITS_PER_PROBABILITY
    return [*context, totals, (leftover_mass / unseen_mass).view(np.int64)]


@dataclass(frozen=True)
class NgramLevel:
    """The tables of one order: n-grams with their counts, and contexts with their totals and backoff weights."""

    ngrams: ShardedTable
    contexts: ShardedTable
    discounts: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary and one ``NgramLevel`` per order from 2. Tables are stored in the session's shared directory."""

    vocabulary: Vocabulary
    levels: Sequence[NgramLevel] = ()

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> Self:
        """Fit a model on all n-grams up to ``order`` in ``docs``. If ``docs`` is empty, every token has probability 1."""
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}")
        with Workspace(docs.sparkSession) as workspace:
            with Workspace(docs.sparkSession) as token_workspace:
                tokens = BlockTable.measured(
                    token_workspace.stage(
                        build_token_blocks(deduplicate_documents(docs))
                    )
                )
                model = cls(Vocabulary.of(tokens))
                corpus = replace(
                    tokens, rows=workspace.stage(model.vocabulary.encode(tokens))
                )
            while model.order < order:
                model = replace(
                    model, levels=[*model.levels, model._next_level(corpus)]
                )
        return model

    def save(self, path: str) -> None:
        """Save the model to a new directory, so that later sessions can load it to score any corpus."""
        self.vocabulary.save(f"{path}/vocabulary")
        for order, level in enumerate(self.levels, start=2):
            level.ngrams.save(f"{path}/ngrams_{order}")
            level.contexts.save(f"{path}/contexts_{order}")
        discounts = [level.discounts.tolist() for level in self.levels]
        save_parameters(
            self.vocabulary.ids.shards.sparkSession, {"discounts": discounts}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, reading its tables in place."""
        levels = []
        for order, discounts in enumerate(
            load_parameters(spark, path)["discounts"], start=2
        ):
            tables = (
                ShardedTable.load(spark, f"{path}/{name}_{order}")
                for name in ("ngrams", "contexts")
            )
            levels.append(NgramLevel(*tables, np.array(discounts)))
        return cls(Vocabulary.load(spark, f"{path}/vocabulary"), levels)

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.levels) + 1

    def score(self, docs: DataFrame, base_smoothing: float = 0.1) -> DataFrame:
        """Compute the log probability of each document's full text.

        Text is split on ASCII whitespace, ASCII-lowercased and terminated with an EOS token; a null or empty text is
        just that token. Documents are deduplicated with ``deduplicate_documents``, and an empty input gives an empty
        result.

        Returns one row per document:
            doc_id, n_tokens, n_known (the number of in-vocabulary tokens),
            base_score: the log10 probability under a unigram baseline with additive smoothing of ``base_smoothing``,
            score: the model's log10 probability, which is always finite.
        """
        word_counts = self.vocabulary.counts

        def aggregate_scores(
            _: int, block: Columns, probabilities: np.ndarray
        ) -> Batches:
            doc_ids, texts = decode_text_block(block)
            counts = word_counts.of(texts.values)
            smoothed = (counts + base_smoothing) / (
                word_counts.n_tokens + base_smoothing * (word_counts.n_words + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": texts.sizes,
                    "n_known": texts.where(counts > 0).sizes,
                    "base_score": RaggedArray(np.log10(smoothed), texts.offsets).sums(),
                    "score": RaggedArray(np.log10(probabilities), texts.offsets).sums(),
                }
            )

        with Workspace(docs.sparkSession) as workspace:
            with Workspace(docs.sparkSession) as token_workspace:
                tokens = BlockTable.measured(
                    token_workspace.stage(
                        build_token_blocks(deduplicate_documents(docs))
                    )
                )
                corpus = replace(
                    tokens, rows=workspace.stage(self.vocabulary.encode(tokens))
                )
            return materialize_table(
                self._evaluate(
                    corpus,
                    partial(_extract_ngrams, self.order),
                    aggregate_scores,
                    _SCORES_SCHEMA,
                )
            )

    def _evaluate(
        self,
        blocks: BlockTable,
        get_ngrams: Callable[[Columns], Columns],
        process_block: Callable[[int, Columns, np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        """Call ``process_block(block_id, block, probabilities)`` with the probability of each n-gram's last word."""
        word_counts = self.vocabulary.counts
        unigram_discounts = compute_good_turing_discounts(
            [*map(word_counts.n_words_with_count, range(1, MAX_DISCOUNTED_COUNT + 2))]
        )
        params = _BackoffParams(
            word_counts,
            [unigram_discounts, *(level.discounts for level in self.levels)],
        )

        def get_lookup_keys(columns: slice, block: Columns) -> Columns:
            return get_ngrams(block)[columns]

        def evaluate_block(
            block_id: int, block: Columns, lookup_results: Sequence[Columns]
        ) -> Batches:
            return process_block(
                block_id,
                block,
                params.probabilities(get_ngrams(block)[-1], lookup_results),
            )

        lookups = []
        for order, level in enumerate(self.levels, start=2):
            lookups.append(
                LookupRequest(
                    level.ngrams, partial(get_lookup_keys, slice(-order, None))
                )
            )
            lookups.append(
                LookupRequest(
                    level.contexts, partial(get_lookup_keys, slice(-order, -1))
                )
            )
        return blocks.with_values(lookups, evaluate_block, schema)

    def _next_level(self, corpus: BlockTable) -> NgramLevel:
        """Count the n-grams of the next order, and derive backoff weights from their probability under this model."""
        order = self.order + 1
        ngram_layout = ShardLayout.sized_for(
            corpus.rows.sparkSession, corpus.size, order, [np.add]
        )
        context_layout = replace(
            ngram_layout, n_key_columns=order - 1, reducers=[np.add] * 3
        )

        def emit_ngram_counts(block: Columns) -> Columns:
            ngrams = _extract_ngrams(order, block)
            return [*ngrams, np.ones_like(ngrams[0])]

        ngram_counts = materialize_table(
            ngram_layout.combine(corpus.contributions(ngram_layout, emit_ngram_counts))
        )
        discounts = compute_good_turing_discounts(
            _compute_count_of_counts(ngram_counts)
        )

        def emit_context_sums(
            shard: int, entries: Columns, lower_order_probabilities: np.ndarray
        ) -> Batches:
            *context, _, counts = entries
            reserved = (_lookup_discounts(discounts, counts) * _UNITS_PER_COUNT).astype(
                np.int64
            )
            lower_order_mass = (
                lower_order_probabilities * _UNITS_PER_PROBABILITY
            ).astype(np.int64)
            return context_layout.contribute(
                shard, [*context, counts, reserved, lower_order_mass]
            )

        partial_sums = self._evaluate(
            BlockTable.measured(ngram_counts),
            lambda entries: entries[1:order],
            emit_context_sums,
            PAYLOAD_SCHEMA,
        )
        contexts = materialize_table(
            context_layout.combine(partial_sums, _with_backoff_weights)
        )
        return NgramLevel(
            ShardedTable(ngram_layout, ngram_counts, 1),
            ShardedTable(context_layout, contexts, 2),
            discounts,
        )


def _compute_count_of_counts(ngram_shards: DataFrame) -> list[int]:
    """Return the number of n-grams with each of the counts that ``compute_good_turing_discounts`` needs."""
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)

    def count_in_shard(_: int, entries: Columns) -> Batches:
        yield pa.record_batch(
            {
                "count": counts,
                "n": [np.count_nonzero(entries[-1] == count) for count in counts],
            }
        )

    totals = dict(
        map_payloads(ngram_shards, count_in_shard, "count bigint, n bigint")
        .groupBy("count")
        .agg(F.sum("n"))
        .collect()
    )
    return [totals.get(count, 0) for count in counts.tolist()]
