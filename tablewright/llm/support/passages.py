"""Split a corpus into passages and partition them into small shards that colocate all copies of a byte window.

A window's *minimizer* is the smallest hash among its substrings of two thirds its length (Roberts et al., 2004).
Identical windows have the same minimizer, and adjacent windows usually do. Shorter seeds would often match by chance.

1. A window whose minimizer occurs in only one document has no duplicate in another, and is filtered out.
2. Every other window goes to the shard of the first document containing its minimizer. Consecutive windows are
   shuffled as one passage, so duplicated text stays contiguous and is colocated with its original.
3. An oversized shard is scanned in parts. Windows left unresolved are repartitioned by minimizer and, if still
   unresolved, by the hash of the whole window.

Every step depends only on the window's bytes, so identical windows always end up in the same shard.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    md5,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)

from tablewright.llm.support.arrays import (
    Columns,
    RaggedArray,
    positions_in_runs,
    mark_run_starts,
)
from tablewright.llm.support.hashing import (
    mix64,
    valid_window_mask,
    encode_utf8,
    hash_windows,
)
from tablewright.llm.support.parcels import (
    Batches,
    split_batches_by_size,
    map_batches,
    decode_text_block,
    build_text_blocks,
)
from tablewright.llm.support.sharded import (
    BlockTable,
    ShardLayout,
    LookupRequest,
    ShardedTable,
)
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import Workspace

BYTES_PER_PART = 2**20
WINDOWS_PER_PASSAGE = 2**17

PassageScanner = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_WINDOWS_PER_CHUNK = 2**15
_ROWS_PER_BATCH = 100_000
_SPARE_KEY_BITS = 12
_PASSAGE_SCHEMA = "shard bigint, doc_id bigint, start bigint, content binary"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows within a text, as half-open ranges ``[starts, ends)`` with one key per run."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def _compute_minimizers(
    content: np.ndarray, length: int, seed_length: int
) -> np.ndarray:
    """Return each window's smallest ``seed_length``-byte hash, using a sliding minimum whose span doubles per pass."""
    min_hashes = hash_windows(content, seed_length)
    span = 1
    n_seeds = length - seed_length + 1
    while span < n_seeds:
        step = min(span, n_seeds - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _find_minimizer_runs(
    texts: RaggedArray, length: int, seed_length: int
) -> _WindowRuns:
    is_valid = valid_window_mask(texts, length)
    minimizers = np.empty(len(is_valid), np.int64)
    # Process small chunks so that the data stays in the CPU cache across all passes.
    for start in range(0, len(is_valid), _WINDOWS_PER_CHUNK):
        end = start + _WINDOWS_PER_CHUNK
        minimizers[start:end] = _compute_minimizers(
            texts.values[start : end + length - 1], length, seed_length
        )
    bounds = np.append(
        np.flatnonzero(mark_run_starts(minimizers) | mark_run_starts(is_valid)),
        len(is_valid),
    )
    valid_runs = np.flatnonzero(is_valid[bounds[:-1]])
    return _WindowRuns(
        bounds[valid_runs],
        bounds[valid_runs + 1],
        mix64(minimizers[bounds[valid_runs]]),
    )


def _get_text_indices(texts: RaggedArray, runs: _WindowRuns) -> np.ndarray:
    return RaggedArray(
        runs.starts, np.searchsorted(runs.starts, texts.offsets)
    ).owners()


def _split_long_runs(runs: _WindowRuns) -> _WindowRuns:
    """Split runs into at most ``WINDOWS_PER_PASSAGE`` windows each, so that no passage exceeds the part size."""
    n_splits = (runs.ends - runs.starts - 1) // WINDOWS_PER_PASSAGE + 1
    starts, ends, keys = (np.repeat(values, n_splits) for values in runs)
    starts += positions_in_runs(n_splits) * WINDOWS_PER_PASSAGE
    return _WindowRuns(starts, np.minimum(starts + WINDOWS_PER_PASSAGE, ends), keys)


def _runs_to_passages(
    texts: RaggedArray,
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
    runs: _WindowRuns,
    length: int,
) -> Batches:
    """Convert runs to passage rows. Text ``i`` starts at byte ``doc_offsets[i]`` of its document."""
    runs = _split_long_runs(runs)
    content = texts.values.tobytes()
    text_indices = _get_text_indices(texts, runs)
    for offset in range(0, len(text_indices), _ROWS_PER_BATCH):
        indices, starts, ends, keys = (
            values[offset : offset + _ROWS_PER_BATCH]
            for values in (text_indices, *runs)
        )
        yield pa.record_batch(
            {
                "shard": keys,
                "doc_id": doc_ids[indices],
                "start": starts - texts.offsets[indices] + doc_offsets[indices],
                "content": [
                    content[start : end + length - 1]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
            }
        )


def _with_digest_and_size(passages: DataFrame) -> DataFrame:
    return passages.withColumns(
        {"digest": unhex(md5("content")), "n_bytes": octet_length("content")}
    )


def scan_passages(
    docs: DataFrame, length: int, scanner: PassageScanner, workspace: Workspace
) -> DataFrame:
    """Run ``scanner`` on all ``length``-byte windows that deduplicated documents may share, and union the results.

    The scanner receives passages with the columns ``doc_id``, ``start``, ``content``, ``digest``, ``n_bytes``,
    ``shard``, ``n_parts`` (per shard) and ``part``. The distinct contents of a part total at most about
    ``BYTES_PER_PART`` bytes. It returns its results, and the ``doc_id``, ``start`` and ``content`` of the unresolved
    passages that must still be compared with other parts.
    """
    passages = _shard_by_first_document(docs, length, workspace)
    results = []
    for seed_length in (_seed_length(length), length):
        n_parts = ceil(F.sum("n_bytes") / BYTES_PER_PART).alias("n_parts")
        shard_sizes = (
            passages.select("shard", "digest", "n_bytes")
            .distinct()
            .groupBy("shard")
            .agg(n_parts)
        )
        oversized_shards = workspace.stage(shard_sizes.where(col("n_parts") > 1))
        if oversized_shards.isEmpty():
            break
        with_n_parts = join_lookup(
            passages, oversized_shards, ["shard"], "left"
        ).fillna({"n_parts": 1})
        result, unresolved = scanner(
            with_n_parts.withColumn("part", pmod(xxhash64("digest"), "n_parts"))
        )
        results.append(result)
        resharded = map_batches(
            unresolved,
            partial(_split_passages_by_minimizer, length, seed_length),
            _PASSAGE_SCHEMA,
        )
        passages = workspace.stage(_with_digest_and_size(resharded))
    result, _ = scanner(passages.withColumns({"n_parts": lit(1), "part": lit(0)}))
    return reduce(DataFrame.union, results, result)


def _seed_length(length: int) -> int:
    return 2 * length // 3


def _split_passages_by_minimizer(
    length: int, seed_length: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "content"):
        texts = encode_utf8(batch["content"])
        runs = _find_minimizer_runs(texts, length, seed_length)
        yield from _runs_to_passages(
            texts, batch["doc_id"].to_numpy(), batch["start"].to_numpy(), runs, length
        )


def _shard_by_first_document(
    docs: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    with Workspace(docs.sparkSession) as temp_workspace:
        blocks = BlockTable.measured(temp_workspace.stage(build_text_blocks(docs)))
        n_minimizers = 2 * blocks.size // (length - _seed_length(length) + 2)
        # Minimizers are keyed by truncated hashes. A collision only adds a passage that contains no repeats.
        key_mask = (1 << n_minimizers.bit_length() + _SPARE_KEY_BITS) - 1

        def get_entries(block: Columns) -> Columns:
            doc_ids, texts = decode_text_block(block)
            runs = _find_minimizer_runs(texts, length, _seed_length(length))
            run_doc_ids = doc_ids[_get_text_indices(texts, runs)]
            return [runs.keys & key_mask, run_doc_ids, run_doc_ids]

        def extract_passages(
            _: int, block: Columns, lookup_values: Sequence[Columns]
        ) -> Batches:
            doc_ids, texts = decode_text_block(block)
            [[first_doc_ids, is_shared]] = lookup_values
            runs = _find_minimizer_runs(texts, length, _seed_length(length))._replace(
                keys=first_doc_ids
            )
            runs = _merge_adjacent_runs(
                _WindowRuns(*(column[is_shared > 0] for column in runs))
            )
            return _runs_to_passages(
                texts, doc_ids, np.zeros_like(doc_ids), runs, length
            )

        layout = ShardLayout.sized_for(
            docs.sparkSession, n_minimizers, 1, [np.minimum, np.maximum]
        )
        shared_minimizers = temp_workspace.stage(
            layout.combine(
                blocks.contributions(layout, get_entries), _filter_shared_minimizers
            )
        )
        lookup = LookupRequest(
            ShardedTable(layout, shared_minimizers, n_values=2),
            lambda block: get_entries(block)[:1],
        )
        return workspace.stage(
            _with_digest_and_size(
                blocks.with_values([lookup], extract_passages, _PASSAGE_SCHEMA)
            )
        )


def _filter_shared_minimizers(entries: Columns) -> Columns:
    keys, first_doc_ids, last_doc_ids = entries
    shared_indices = np.flatnonzero(first_doc_ids != last_doc_ids)
    return [
        keys[shared_indices],
        first_doc_ids[shared_indices],
        np.ones_like(shared_indices),
    ]


def _merge_adjacent_runs(runs: _WindowRuns) -> _WindowRuns:
    """Merge contiguous runs that have the same key."""
    is_first = mark_run_starts(runs.keys) | (runs.starts != np.roll(runs.ends, 1))
    return _WindowRuns(
        runs.starts[is_first], runs.ends[np.roll(is_first, -1)], runs.keys[is_first]
    )
