"""Find and remove substrings duplicated across documents, using suffix arrays and LCP interval trees.

``scan_passages`` routes all occurrences of a substring to the same shard. Identical passages are added to the shard's
suffix array at most twice: once for their first document and once for all remaining documents. The results are then
joined back to every document containing the passage. When a shard is split into parts, a window with an earlier copy
in its own part is resolved locally, so even a substring found in a third of all documents is emitted once per part.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct, when

from tablewright.llm.support.arrays import RaggedArray
from tablewright.llm.support.documents import deduplicate_documents
from tablewright.llm.support.hashing import valid_window_mask, encode_utf8
from tablewright.llm.support.parcels import (
    Batches,
    split_batches_by_size,
    map_batches,
    iter_rows,
)
from tablewright.llm.support.passages import scan_passages
from tablewright.llm.support.suffix_array import LcpIntervalTree
from tablewright.operators.joins import join_lookup
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import Workspace, materialize_table

# Small shards are batched into one suffix array; this does not affect the results.
_BYTES_PER_ARRAY = 2**17
_BYTES_PER_TASK = 16 * 2**20
_ROWS_PER_BATCH = 10_000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_DUPLICATE_SPANS_SCHEMA = f"digest binary, first_doc_id bigint, in_first {_SPANS_TYPE}, in_others {_SPANS_TYPE}, open_starts {_SPANS_TYPE}"
_OCCURRENCES_SCHEMA = "digest binary, repeat_id string, length bigint, offset bigint"
_DEDUPLICATED_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
)


class _Passage(NamedTuple):
    """A distinct passage with the minimum and maximum IDs of the documents that contain it."""

    shard: int
    part: int
    n_parts: int
    digest: bytes
    content: bytes
    first_doc_id: int
    last_doc_id: int


class _RepeatScan:
    """An LCP interval tree over the passages, followed by a second copy of each passage found in multiple documents."""

    def __init__(self, passages: Sequence[_Passage], min_bytes: int):
        shared = [
            passage
            for passage in passages
            if passage.last_doc_id != passage.first_doc_id
        ]
        self.passages = passages
        self.min_bytes = min_bytes
        self.texts = RaggedArray.from_buffers(
            [passage.content for passage in (*passages, *shared)], np.uint8
        )
        self.doc_ids = np.array(
            [*(p.first_doc_id for p in passages), *(p.last_doc_id for p in shared)]
        )
        self.tree = LcpIntervalTree.of(self.texts, min_bytes)

    def occurrences(self) -> Batches:
        """Yield the passage offsets of every maximal repeat shared by two or more documents."""
        for rows in batched(self._occurrence_rows(), _ROWS_PER_BATCH):
            columns = [list(values) for values in zip(*rows, strict=True)]
            yield pa.record_batch(columns, ["digest", "repeat_id", "length", "offset"])

    def _occurrence_rows(self) -> Iterator[tuple[bytes, str, int, int]]:
        for length, positions in self.tree.maximal_repeats():
            text_indices = self._places(positions)
            if self.doc_ids[text_indices].min() < self.doc_ids[text_indices].max():
                repeat_id = hashlib.sha256(
                    self.texts.values[positions[0] : positions[0] + length]
                ).hexdigest()
                for idx, offset in zip(
                    text_indices.tolist(),
                    (positions - self.texts.offsets[text_indices]).tolist(),
                ):
                    if idx < len(self.passages):
                        yield self.passages[idx].digest, repeat_id, length, offset

    def copied_spans(self) -> Batches:
        """Yield each passage's spans that duplicate an earlier document, for its first document and for the rest.

        For multi-part shards, ``open_starts`` holds the start offsets of windows with no earlier copy in this scan.
        """
        positions = self.tree.positions
        lengths = self.tree.longest_earlier_repeats(
            self.doc_ids[self._places(positions)]
        )
        starts = positions[lengths > 0]
        ends = (positions + lengths)[lengths > 0]
        spans = _merge_spans(self.texts, self._places(starts), starts, ends)
        is_shared = np.array(
            [passage.last_doc_id != passage.first_doc_id for passage in self.passages]
        )
        in_first = spans[: len(is_shared)]
        open_starts = self._open_starts(starts, ends)[: len(is_shared)]
        batch = pa.record_batch(
            {
                "digest": [passage.digest for passage in self.passages],
                "first_doc_id": self.doc_ids[: len(is_shared)],
                "in_first": in_first,
                "in_others": spans.take(
                    pa.array(len(is_shared) + np.cumsum(is_shared) - 1, mask=~is_shared)
                ),
                "open_starts": open_starts,
            }
        )
        yield batch.filter(
            is_shared
            | (np.add(in_first.value_lengths(), open_starts.value_lengths()) > 0)
        )

    def _open_starts(
        self, duplicate_starts: np.ndarray, duplicate_ends: np.ndarray
    ) -> pa.ListArray:
        is_multipart = np.zeros(len(self.texts), bool)
        is_multipart[: len(self.passages)] = [
            passage.n_parts > 1 for passage in self.passages
        ]
        starts = np.zeros(0, np.int64)
        if is_multipart.any():
            span_ends = np.zeros(len(self.texts.values), np.int64)
            span_ends[duplicate_starts] = duplicate_ends
            starts = np.flatnonzero(valid_window_mask(self.texts, self.min_bytes))
            is_unresolved = (
                np.maximum.accumulate(span_ends)[starts] < starts + self.min_bytes
            )
            starts = starts[
                is_unresolved & np.repeat(is_multipart, self.texts.sizes)[starts]
            ]
        return _merge_spans(self.texts, self._places(starts), starts, starts + 1)

    def _places(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1


def _merge_spans(
    texts: RaggedArray, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent spans and return one list per text, with offsets relative to that text."""
    order = np.argsort(starts)
    text_indices = text_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = (starts > np.roll(max_ends, 1)) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    text_starts = texts.offsets[text_indices[is_first]]
    bounds = [
        starts[is_first] - text_starts,
        max_ends[np.roll(is_first, -1)] - text_starts,
    ]
    offsets = np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _scan_shards(
    report: Callable[[_RepeatScan], Batches], min_bytes: int, batches: Batches
) -> Batches:
    buffered, n_bytes = [], 0
    for _, shard in groupby(
        map(_Passage._make, iter_rows(batches)), attrgetter("shard", "part")
    ):
        for passage in shard:
            buffered.append(passage)
            n_bytes += len(passage.content)
        if n_bytes >= _BYTES_PER_ARRAY:
            yield from report(_RepeatScan(buffered, min_bytes))
            buffered, n_bytes = [], 0
    if buffered:
        yield from report(_RepeatScan(buffered, min_bytes))


def _scan_passages(
    passages: DataFrame,
    min_bytes: int,
    report: Callable[[_RepeatScan], Batches],
    schema: str,
    workspace: Workspace,
) -> DataFrame:
    """Scan the distinct passages in each shard part and join the results back to all copies by digest."""
    n_bytes = passages.agg(F.sum("n_bytes")).first()[0] or 0
    results = workspace.stage(
        passages.groupBy("shard", "part", "n_parts", "digest", "content")
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
        .repartition(
            choose_shuffle_partitions(passages.sparkSession, n_bytes, _BYTES_PER_TASK),
            "shard",
            "part",
        )
        .sortWithinPartitions("shard", "part")
        .transform(map_batches, partial(_scan_shards, report, min_bytes), schema)
    )
    return join_lookup(passages, results, ["digest"])


def _validate_min_bytes(min_bytes: int) -> None:
    if min_bytes < 2:
        raise ValueError(f"A repeat needs at least two bytes, not {min_bytes}")


def maximal_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Find all occurrences of substrings of at least ``min_bytes`` UTF-8 bytes shared by two or more documents.

    Each repeat is maximal: extending it in either direction would lose an occurrence. The exception is a repeat that
    crosses a shard boundary, which is reported as overlapping pieces. Repeats never span documents. Null texts are
    treated as empty, input rows are deduplicated by ``deduplicate_documents``, and empty input gives an empty result.

    Returns ``repeat_id`` (the substring's SHA-256), ``length``, ``doc_id`` and the zero-based ``start`` byte offset.
    """
    _validate_min_bytes(min_bytes)

    def scan(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_single_part = col("n_parts") == 1
        matches = _scan_passages(
            passages.where(is_single_part),
            min_bytes,
            _RepeatScan.occurrences,
            _OCCURRENCES_SCHEMA,
            workspace,
        )
        matches = matches.select(
            "repeat_id",
            "length",
            "doc_id",
            (col("start") + col("offset")).alias("start"),
        )
        return matches, passages.where(~is_single_part).select(
            "doc_id", "start", "content"
        )

    with Workspace(docs.sparkSession) as workspace:
        return materialize_table(
            scan_passages(deduplicate_documents(docs), min_bytes, scan, workspace)
        )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matching uses the original input, so the first document containing a passage keeps it, and repeats within a single
    document are preserved. Texts are never truncated, and null is treated as empty. Input rows are deduplicated by
    ``deduplicate_documents``, and empty input gives an empty result.

    Returns one row per document:
        doc_id, n_bytes (size of the UTF-8 text),
        removed: the merged byte ranges that were removed, in ascending order, from ``start`` to ``end`` (exclusive),
        kept: the remaining bytes. A range may split a character; use ``make_valid_utf8`` to convert them to text.
    """
    _validate_min_bytes(min_bytes)
    start, end = (
        (col("start") + col(f"span.{name}")).alias(name) for name in ("start", "end")
    )

    def scan(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
        matches = _scan_passages(
            passages,
            min_bytes,
            _RepeatScan.copied_spans,
            _DUPLICATE_SPANS_SCHEMA,
            workspace,
        )
        is_first = col("doc_id") == col("first_doc_id")
        duplicates = matches.withColumn(
            "span", explode(when(is_first, col("in_first")).otherwise(col("in_others")))
        )
        unresolved = matches.where(is_first & (col("n_parts") > 1)).withColumn(
            "span", explode("open_starts")
        )
        windows = expr(
            f"substr(content, int(span.start) + 1, int(span.end - span.start) + {min_bytes - 1})"
        )
        return duplicates.select("doc_id", start, end), unresolved.select(
            "doc_id", start, windows.alias("content")
        )

    docs = deduplicate_documents(docs)
    with Workspace(docs.sparkSession) as workspace:
        spans = scan_passages(docs, min_bytes, scan, workspace)
        spans = materialize_table(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    return docs.join(spans, "doc_id", "left").transform(
        map_batches, _remove_spans, _DEDUPLICATED_SCHEMA
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        texts, spans = encode_utf8(batch["text"]), batch["spans"].flatten()
        text_indices = np.repeat(
            np.arange(len(texts)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            spans.field(name).to_numpy() + texts.offsets[text_indices]
            for name in ("start", "end")
        )
        removed = _merge_spans(texts, text_indices, starts, ends)
        contents = texts.to_buffers()
        for idx in np.unique(text_indices).tolist():
            gaps = pairwise([{"end": 0}, *removed[idx].as_py(), {"start": None}])
            contents[idx] = b"".join(
                contents[idx][before["end"] : after["start"]] for before, after in gaps
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": removed,
                "kept": contents,
            }
        )
