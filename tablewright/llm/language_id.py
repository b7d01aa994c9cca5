"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits.

Prediction by partial matching (Cleary and Witten, 1984) predicts a byte from the longest context in which it was
seen, adding an escape cost for every longer context. This module uses escape method C with full exclusion. Counts are
frozen after training, so byte and escape costs are precomputed and a text's score never depends on other texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when, xxhash64

from tablewright.llm.support.arrays import Grouping, RaggedArray, find_sorted
from tablewright.llm.support.documents import deduplicate_documents
from tablewright.llm.support.hashing import (
    read_uint64_windows,
    valid_window_mask,
    encode_utf8,
)
from tablewright.llm.support.parcels import Batches, split_batches_by_size, map_batches
from tablewright.operators.sampling import hash_sample_per_group
from tablewright.sources.outputs import load_parameters, save_parameters

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ORDER = 6

_BITS_PER_BYTE = 8
_TEXTS_PER_CHUNK = 8
_PREDICTIONS_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, bits_per_byte double"
)


def extract_byte_ngrams(texts: RaggedArray, order: int) -> RaggedArray:
    """Pack each byte and the ``order`` bytes before it into one integer, with the earliest byte least significant.

    Each text is left-padded with newlines.
    """
    padded = np.insert(texts.values, np.repeat(texts.offsets[:-1], order), ord("\n"))
    is_valid = valid_window_mask(
        RaggedArray.with_sizes(padded, texts.sizes + order), order + 1
    )
    return RaggedArray(
        _ngram_prefix(read_uint64_windows(padded)[: len(is_valid)], order + 1)[
            is_valid
        ],
        texts.offsets,
    )


def _ngram_prefix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (1 << _BITS_PER_BYTE * n_bytes) - 1


@dataclass(frozen=True)
class ContextTree:
    """The nodes at depth ``order`` of a language's context tree; ``shorter`` links to the next lower order."""

    order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray
    shorter: Self | None

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build the tree from the n-grams produced by ``extract_byte_ngrams`` and their counts."""
        by_ngram = Grouping.by([ngrams])
        [ngrams], counts = by_ngram.one_of_each([ngrams]), by_ngram.reduce(
            np.add, counts
        )
        lower_order_tree = (
            cls.from_counts(ngrams >> _BITS_PER_BYTE, counts, order - 1)
            if order
            else None
        )
        contexts = _ngram_prefix(ngrams, order)
        by_context = Grouping.by([contexts])
        # Method C: the escape count is the number of distinct bytes seen after the context.
        totals = by_context.reduce(np.add, counts) + by_context.sizes
        # Those bytes are excluded after an escape, so the lower-order probabilities are renormalised over the rest.
        excluded_mass = by_context.reduce(
            np.add, np.exp2(-_compute_escape_bits(lower_order_tree, ngrams))
        )
        escape_bits = np.log2(totals / by_context.sizes * (1 - excluded_mass))
        gram_bits = np.log2(totals[by_context.group_numbers()] / counts)
        return cls(
            order,
            ngrams,
            gram_bits,
            *by_context.one_of_each([contexts]),
            escape_bits,
            lower_order_tree,
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.empty(len(ngrams))
        needs_escape = np.ones(len(ngrams), bool)
        ngram_hits, indices = find_sorted(self.grams, ngrams)
        bits[ngram_hits], needs_escape[ngram_hits] = self.gram_bits[indices], False
        backoff_bits = _compute_escape_bits(self.shorter, ngrams[needs_escape])
        context_hits, indices = find_sorted(
            self.contexts, _ngram_prefix(ngrams[needs_escape], self.order)
        )
        backoff_bits[context_hits] += self.escape_bits[indices]
        bits[needs_escape] = backoff_bits
        return bits


def _compute_escape_bits(tree: ContextTree | None, ngrams: np.ndarray) -> np.ndarray:
    """Return code lengths under the lower-order ``tree``, or under a uniform byte distribution if it is None."""
    return (
        tree.code_lengths(ngrams >> _BITS_PER_BYTE)
        if tree
        else np.full(len(ngrams), float(_BITS_PER_BYTE))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A PPM language classifier, stored as the count ``n`` of each ``gram`` of ``order`` + 1 bytes per ``lang``."""

    order: int
    counts: pa.Table

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        documents_per_language: int = 2_000,
        training_bytes: int = 8 * 2**20,
    ) -> Self:
        """Train on a bounded, deterministic sample of the documents that have both ``text`` and ``lang``.

        Each language contributes at most ``documents_per_language`` whole documents and stops once it reaches its
        equal share of ``training_bytes``. This also bounds the model size to one n-gram per training byte and order.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"The order must lie between 0 and {MAX_ORDER}, not {order}"
            )
        labelled = deduplicate_documents(docs, "lang").where(col("lang").isNotNull())
        n_languages = labelled.select("lang").distinct().count()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"Found {n_languages} different values of lang; at most {MAX_LANGUAGES} can be learned"
            )
        sample = hash_sample_per_group(
            labelled.where(col("text") != ""),
            ["lang"],
            "doc_id",
            documents_per_language,
        )
        size = octet_length("text")
        # Sort oversized texts last, as a single one would use up much of its language's byte budget.
        is_oversized = size > training_bytes / max(n_languages, 1) / _TEXTS_PER_CHUNK
        lang_window = Window.partitionBy("lang").orderBy(
            is_oversized, xxhash64("doc_id"), "doc_id"
        )
        sample = sample.withColumn("bytes_before", F.sum(size).over(lang_window) - size)
        sample = sample.where(col("bytes_before") * n_languages < training_bytes)

        def count_ngrams(batches: Batches) -> Batches:
            for batch in split_batches_by_size(batches, "text"):
                for lang in batch["lang"].unique():
                    texts = encode_utf8(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    )
                    ngrams, counts = np.unique(
                        extract_byte_ngrams(texts, order).values, return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

        counts = (
            sample.select(col("lang").cast("string"), "text")
            .transform(map_batches, count_ngrams, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        return cls(order, counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        spark.createDataFrame(self.counts).write.parquet(f"{path}/counts")
        save_parameters(spark, {"order": self.order}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(
            load_parameters(spark, path)["order"],
            spark.read.parquet(f"{path}/counts").toArrow(),
        )

    def context_trees(self) -> dict[str, ContextTree]:
        """Build one context tree per language, with the languages sorted by code point."""
        trees = {}
        for lang in sorted(self.counts["lang"].unique().to_pylist()):
            lang_counts = self.counts.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree.from_counts(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), self.order
            )
        return trees

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language using only its full ``text``.

        Returns one row per document after ``deduplicate_documents`` (no rows for empty input):
            doc_id,
            lang_pred: the language with the shortest code length, ties broken by code point order; 'und' if the text
                is null or has no letters, or if the model has no languages,
            score: that language's posterior probability under a uniform prior; 0 for 'und',
            bits_per_byte: its code length per byte; 8 or more means that no model fits. Null for 'und'.
        """
        trees = self.context_trees()

        def predict_batches(batches: Batches) -> Batches:
            return (
                _predict_batch(trees, batch)
                for batch in split_batches_by_size(batches, "text")
            )

        text_with_letters = when(col("text").rlike(r"\p{L}"), col("text"))
        return map_batches(
            deduplicate_documents(docs).select(
                "doc_id", text_with_letters.alias("text")
            ),
            predict_batches,
            _PREDICTIONS_SCHEMA,
        )


def compute_code_lengths(
    trees: Sequence[ContextTree], texts: RaggedArray
) -> np.ndarray:
    """Return total code lengths in bits, one row per tree and one column per text. All trees must be of equal order."""
    ngrams = pa.array(
        extract_byte_ngrams(texts, trees[0].order).values
    ).dictionary_encode()
    unique_ngrams, indices = ngrams.dictionary.to_numpy(), ngrams.indices.to_numpy()
    # Tree lookups are much faster with sorted keys.
    sort_order = np.argsort(unique_ngrams)
    unique_ngrams, indices = unique_ngrams[sort_order], np.argsort(sort_order)[indices]
    return np.array(
        [
            RaggedArray(tree.code_lengths(unique_ngrams)[indices], texts.offsets).sums()
            for tree in trees
        ]
    )


def _predict_batch(
    trees: Mapping[str, ContextTree], batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = encode_utf8(batch["text"])
    bits = (
        compute_code_lengths(list(trees.values()), texts)
        if trees
        else np.zeros((1, len(texts)))
    )
    min_bits = bits.min(axis=0)
    is_undetermined = (texts.sizes == 0) | (not trees)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([UNDETERMINED, *trees]).take(
                np.where(is_undetermined, 0, bits.argmin(axis=0) + 1)
            ),
            "score": np.where(
                is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(texts.sizes, 1), mask=is_undetermined
            ),
        }
    )
