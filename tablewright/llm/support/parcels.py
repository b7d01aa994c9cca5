"""Shuffle numeric data in bulk as compressed columnar payloads.

One Spark row per token would take several times the size of the corpus. A *payload* packs many entries into one
row as compressed columns, at a few bytes per entry. A payload table has the columns ``address`` (the shuffle key)
and ``parcel`` (the serialized payload); Spark partitions, sorts and spills it like any other table.
"""

import ctypes
import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.llm.support.arrays import Columns, RaggedArray, mark_run_starts
from tablewright.llm.support.hashing import mix64, encode_utf8

PAYLOAD_SCHEMA = "address bigint, parcel binary"
BLOCK_SCHEMA = f"{PAYLOAD_SCHEMA}, size bigint"

BYTES_PER_BLOCK = 4 * 2**20
ENTRIES_IN_MEMORY = 2**20
MAX_FAN_OUT = 512

Batches = Iterable[pa.RecordBatch]

# Column header: length, first value, byte width of the remaining values, and encoding.
_HEADER_FORMAT = "<qqBB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SIZE_BYTES = 8
_PLAIN, _STEPS, _BYTES = range(3)


def serialize_columns(columns: Columns) -> bytes:
    """Serialize and compress columns of bytes or 64-bit integers. The columns may differ in length."""
    encoded = b"".join(map(_encode_column, columns))
    return len(encoded).to_bytes(_SIZE_BYTES) + pa.compress(
        encoded, "zstd", asbytes=True
    )


def _encode_column(values: np.ndarray) -> bytes:
    """Encode a column: delta-encode ascending integers, drop all-zero high bytes and split into byte planes."""
    if values.dtype == np.uint8:
        return struct.pack(_HEADER_FORMAT, len(values), 0, 1, _BYTES) + values.tobytes()
    values = np.ascontiguousarray(values, "<i8")
    deltas = values[1:] - values[:-1]
    encoding, tail = (
        (_STEPS, deltas) if deltas.min(initial=0) >= 0 else (_PLAIN, values[1:])
    )
    width = (int(tail.view("<u8").max(initial=0)).bit_length() + 7) // 8
    planes = tail.view(np.uint8).reshape(-1, 8).T[:width]
    header = struct.pack(
        _HEADER_FORMAT, len(values), values[0] if len(values) else 0, width, encoding
    )
    return header + np.ascontiguousarray(planes).tobytes()


def deserialize_columns(parcel: bytes) -> list[np.ndarray]:
    """Decompress and decode a payload produced by ``serialize_columns``."""
    encoded = pa.decompress(
        parcel[_SIZE_BYTES:], int.from_bytes(parcel[:_SIZE_BYTES]), "zstd", asbytes=True
    )
    columns, offset = [], 0
    while offset < len(encoded):
        length, first_value, width, encoding = struct.unpack_from(
            _HEADER_FORMAT, encoded, offset
        )
        n_stored = length if encoding == _BYTES else max(length - 1, 0)
        column_bytes = np.frombuffer(
            encoded, np.uint8, n_stored * width, offset + _HEADER_BYTES
        )
        offset += _HEADER_BYTES + len(column_bytes)
        if encoding == _BYTES:
            columns.append(column_bytes)
            continue
        values = np.zeros(length, "<i8")
        values[:1] = first_value
        for byte_index, plane in enumerate(column_bytes.reshape(width, n_stored)):
            values.view(np.uint8)[8 + byte_index :: 8] = plane
        columns.append(values.cumsum() if encoding == _STEPS else values)
    return columns


def make_payload_row(
    address: int, columns: Columns, **extra_columns: int
) -> pa.RecordBatch:
    """Build one row of a payload table, with optional extra bigint columns."""
    extra_arrays = {
        name: pa.array([value], pa.int64()) for name, value in extra_columns.items()
    }
    return pa.record_batch(
        {
            "address": pa.array([address], pa.int64()),
            "parcel": [serialize_columns(columns)],
        }
        | extra_arrays
    )


def concat_payloads(payloads: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate deserialized payloads column by column."""
    return [np.concatenate(parts) for parts in zip(*payloads, strict=True)]


def iter_chunks(payloads: Iterable[Columns]) -> Iterator[list[np.ndarray]]:
    """Concatenate a stream of payloads into chunks of about ``ENTRIES_IN_MEMORY`` entries."""
    buffer, n_buffered = [], 0
    for columns in payloads:
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered >= ENTRIES_IN_MEMORY:
            chunk = concat_payloads(buffer)
            buffer = []
            n_buffered = 0
            yield chunk
    if buffer:
        yield concat_payloads(buffer)


def map_batches(
    df: DataFrame, run: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``run`` with ``mapInArrow`` and release unused memory at the end of each task.

    Python workers are reused across tasks and would otherwise hold their peak memory while the executor moves on.
    """

    def run_and_release(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return df.mapInArrow(run_and_release, schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples. Intended for cases where per-row overhead is negligible."""
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns), strict=True)


def map_payloads(
    payloads: DataFrame, func: Callable[[int, Columns], Batches], schema: str
) -> DataFrame:
    """Call ``func(address, columns)`` on every payload, without a shuffle."""

    def process_partition(batches: Batches) -> Batches:
        for address, payload in iter_rows(batches):
            yield from func(address, deserialize_columns(payload))

    return map_batches(payloads.select("address", "parcel"), process_partition, schema)


def cogroup_by_address(
    tables: Iterable[DataFrame],
    func: Callable[[int, Iterator[tuple[int, Columns]]], Batches],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Call ``func(address, stream)`` once per address; the stream yields (table index, columns) in table order."""

    def process_partition(batches: Batches) -> Batches:
        for address, rows in groupby(iter_rows(batches), itemgetter(0)):
            yield from func(
                address,
                (
                    (table_no, deserialize_columns(payload))
                    for _, table_no, payload in rows
                ),
            )

    tagged_tables = (
        table.select("address", lit(i).alias("table_no"), "parcel")
        for i, table in enumerate(tables)
    )
    shuffled = reduce(DataFrame.union, tagged_tables).repartition(
        n_partitions, "address"
    )
    return shuffled.sortWithinPartitions("address", "table_no").transform(
        map_batches, process_partition, schema
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes entries to about ``n_addresses`` destination addresses.

    With a very high fan-out, each payload from a sender would hold a single entry. Above ``MAX_FAN_OUT`` addresses,
    entries go through additional shuffle stages, each of which merges payloads and partitions them more finely.
    """

    n_addresses: int

    def send(self, sender_id: int, addresses: np.ndarray, columns: Columns) -> Batches:
        """Serialize entries for their ``addresses``. Runs in a task; the output must then go through ``deliver``."""
        return self._deal(0, sender_id, [addresses, *columns])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Run any intermediate shuffles and return the payloads keyed by their final addresses."""
        for hop in range(1, len(self._spans()) + 1):
            payloads = cogroup_by_address(
                [payloads],
                partial(self._forward, hop),
                PAYLOAD_SCHEMA,
                max(1, self.n_addresses // 4),
            )
        return payloads

    def _spans(self) -> list[int]:
        """Return the number of addresses grouped into one bucket at each hop except the last."""
        spans = [MAX_FAN_OUT]
        while spans[0] < self.n_addresses:
            spans.insert(0, spans[0] * MAX_FAN_OUT)
        return spans[1:]

    def _forward(
        self, hop: int, address: int, stream: Iterator[tuple[int, Columns]]
    ) -> Batches:
        for chunk in iter_chunks(columns for _, columns in stream):
            yield from self._deal(hop, address, chunk)

    def _deal(self, hop: int, sender_id: int, columns: Columns) -> Batches:
        spans = self._spans()
        if hop < len(spans):
            salt = sender_id if hop else mix64(np.array([sender_id]))[0]
            targets = (
                mix64(columns[0]) % self.n_addresses // spans[hop] * spans[hop]
                + salt % spans[hop]
            )
        else:
            targets, *columns = columns
        if len(targets):
            order = stable_argsort(targets)
            targets, columns = targets[order], [values[order] for values in columns]
            starts = np.flatnonzero(mark_run_starts(targets))
            bounds = pairwise([*starts.tolist(), len(targets)])
            payloads = [
                serialize_columns([values[start:end] for values in columns])
                for start, end in bounds
            ]
            yield pa.record_batch({"address": targets[starts], "parcel": payloads})


def stable_argsort(addresses: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting to 16 bits when possible so that NumPy sorts in linear time."""
    downcast = addresses.astype(np.uint16)
    return np.argsort(
        downcast if np.array_equal(downcast, addresses) else addresses, kind="stable"
    )


def split_batches_by_size(
    batches: Batches, *text_columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``BYTES_PER_BLOCK`` bytes of text."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in text_columns
        )
        starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // BYTES_PER_BLOCK))
        for start, end in pairwise([*starts.tolist(), len(sizes)]):
            yield batch[start:end]


def build_text_blocks(docs: DataFrame) -> DataFrame:
    """Serialize deduplicated documents into blocks, each keyed by its first ``doc_id`` and with its size in bytes.

    Block assignment is nondeterministic, so materialize the result before reading it more than once.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            doc_ids = batch["doc_id"].to_numpy()
            texts = encode_utf8(batch["text"])
            yield make_payload_row(
                doc_ids[0],
                [doc_ids, texts.values, texts.offsets],
                size=len(texts.values),
            )

    return map_batches(docs.select("doc_id", "text"), process_partition, BLOCK_SCHEMA)


def decode_text_block(block: Columns) -> tuple[np.ndarray, RaggedArray]:
    """Return the ``doc_id`` and the content of each document in a block."""
    doc_ids, values, offsets = block[:3]
    return doc_ids, RaggedArray(values, offsets)
