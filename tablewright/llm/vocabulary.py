"""Build a frequency-ranked vocabulary and encode documents as word ids, without broadcasting the vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.support.arrays import Columns, Grouping
from tablewright.llm.support.hashing import encode_utf8, hash_words
from tablewright.llm.support.parcels import (
    BLOCK_SCHEMA,
    PAYLOAD_SCHEMA,
    Batches,
    split_batches_by_size,
    map_batches,
    map_payloads,
    make_payload_row,
)
from tablewright.llm.support.sharded import (
    BlockTable,
    ShardLayout,
    LookupRequest,
    ShardedTable,
)
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.sources.outputs import load_parameters, save_parameters
from tablewright.sources.scratch import Workspace, materialize_table

UNKNOWN_TOKEN_ID = 0

_END_TOKEN_HASH = 0


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize unique documents into blocks, sized in tokens. Materialize the result before reading it twice.

    A document's tokens are its ASCII-lowercased words followed by an end token. Blocks are dictionary-encoded: the
    last array holds the 64-bit hashes of the distinct tokens, and documents are stored as indices into that array.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            doc_ids = batch["doc_id"].to_numpy()
            words = hash_words(encode_utf8(batch["text"]))
            tokens = np.insert(words.values, words.offsets[1:], _END_TOKEN_HASH)
            offsets = words.offsets + np.arange(len(words.offsets))
            token_groups = Grouping.by([tokens])
            block = [
                doc_ids,
                token_groups.group_numbers(),
                offsets,
                *token_groups.one_of_each([tokens]),
            ]
            yield make_payload_row(doc_ids[0], block, size=len(tokens))

    return map_batches(docs.select("doc_id", "text"), tokenize_batches, BLOCK_SCHEMA)


@dataclass(frozen=True)
class WordCounts:
    """The frequency of each word id in a corpus of ``n_tokens`` tokens.

    Ids are frequency ranks, so the counts are sorted and can be run-length encoded in ``steps``. N tokens give fewer
    than sqrt(2N) distinct counts, which bounds the broadcast to tens of thousands of runs for a billion tokens.
    """

    n_tokens: int
    n_words: int
    steps: Broadcast

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each word id; ``UNKNOWN_TOKEN_ID`` has a count of 0."""
        last_ids, counts = self.steps.value
        return counts[np.searchsorted(last_ids, word_ids)]

    def n_words_with_count(self, count: int) -> int:
        """Return the number of words that occur exactly ``count`` times."""
        last_ids, counts = self.steps.value
        return int(np.diff(last_ids, prepend=0)[counts == count].sum())


def _broadcast_word_counts(
    spark: SparkSession, last_ids: np.ndarray, counts: np.ndarray
) -> WordCounts:
    n_tokens = int(np.diff(last_ids, prepend=0) @ counts)
    return WordCounts(
        n_tokens, int(last_ids[-1]), spark.sparkContext.broadcast((last_ids, counts))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A sharded lookup table from token hash to word id. Ids start at 1, in descending order of frequency."""

    ids: ShardedTable
    counts: WordCounts

    @classmethod
    def of(cls, tokens: BlockTable) -> Self:
        """Build a vocabulary by counting and ranking the tokens in materialized ``build_token_blocks`` output."""
        spark = tokens.rows.sparkSession
        layout = ShardLayout.sized_for(spark, tokens.size // 2, 1, [np.add])

        def count_block_tokens(block: Columns) -> Columns:
            _, token_indices, _, hashes = block
            return [hashes, np.bincount(token_indices)]

        def to_record_batches(_: int, entries: Columns) -> Batches:
            yield pa.record_batch(list(entries), ["word", "count"])

        def shard_word_ids(batches: Batches) -> Batches:
            for batch in batches:
                word_ids = batch["word_id"].to_numpy()
                yield from layout.contribute(
                    word_ids[0], [batch["word"].to_numpy(), word_ids]
                )

        with Workspace(spark) as workspace:
            count_shards = workspace.stage(
                layout.combine(tokens.contributions(layout, count_block_tokens))
            )
            word_counts = map_payloads(
                count_shards, to_record_batches, "word bigint, count bigint"
            )
            by_frequency = RangePartitionedRows.by_sorting(
                word_counts, ["count", "word"], descending=True
            )
            ranked = workspace.stage(by_frequency.with_row_numbers("word_id").result())
            runs = (
                ranked.groupBy("count")
                .agg(F.max("word_id").alias("last_id"))
                .toArrow()
                .sort_by("last_id")
            )
            id_shards = materialize_table(
                layout.combine(map_batches(ranked, shard_word_ids, PAYLOAD_SCHEMA))
            )
        last_ids = np.append(UNKNOWN_TOKEN_ID, runs["last_id"].to_numpy())
        counts = np.append(0, runs["count"].to_numpy())
        return cls(
            ShardedTable(layout, id_shards, n_values=1),
            _broadcast_word_counts(spark, last_ids, counts),
        )

    def save(self, path: str) -> None:
        """Save the vocabulary to a new directory."""
        self.ids.save(f"{path}/ids")
        last_ids, counts = self.counts.steps.value
        save_parameters(
            self.ids.shards.sparkSession,
            {"last_ids": last_ids.tolist(), "counts": counts.tolist()},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved vocabulary."""
        runs = {
            name: np.array(values)
            for name, values in load_parameters(spark, path).items()
        }
        return cls(
            ShardedTable.load(spark, f"{path}/ids"),
            _broadcast_word_counts(spark, **runs),
        )

    def encode(self, tokens: BlockTable) -> DataFrame:
        """Encode materialized ``build_token_blocks`` output as blocks of word ids, preserving the block addresses."""

        def encode_block(
            address: int, block: Columns, lookup_results: Sequence[Columns]
        ) -> Batches:
            doc_ids, token_indices, offsets, _ = block
            [[word_ids]] = lookup_results
            yield make_payload_row(
                address,
                [doc_ids, word_ids[token_indices], offsets],
                size=len(token_indices),
            )

        return tokens.with_values(
            [LookupRequest(self.ids, lambda block: block[-1:])],
            encode_block,
            BLOCK_SCHEMA,
        )
