"""Aggregation and lookups for token, shingle or n-gram statistics tables that are too large to broadcast.

The corpus is materialized in *blocks* of a few megabytes. Each block emits a key only once, however often it occurs,
both when aggregating into a table and when querying one. This avoids skew: a hot key found in a third of all
documents costs one entry per block, and keys are distributed evenly across the table's shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.llm.support.arrays import Columns, Grouping, find_sorted
from tablewright.llm.support.hashing import hash_rows
from tablewright.llm.support.parcels import (
    BLOCK_SCHEMA,
    PAYLOAD_SCHEMA,
    Batches,
    ShuffleRouter,
    iter_chunks,
    concat_payloads,
    map_payloads,
    make_payload_row,
    cogroup_by_address,
    stable_argsort,
)
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.outputs import load_parameters, save_parameters

KEYS_PER_SHARD = 2**20
SHARDS_PER_PARTITION = 2


@dataclass(frozen=True)
class ShardLayout:
    """The layout of a sharded table: ``n_key_columns`` key columns, followed by one value column per reducer."""

    n_key_columns: int
    reducers: Sequence[np.ufunc]
    n_shards: int
    n_partitions: int

    @classmethod
    def sized_for(
        cls,
        spark: SparkSession,
        n_keys: int,
        n_key_columns: int,
        reducers: Sequence[np.ufunc],
    ) -> Self:
        """Create a layout for ``n_keys`` distinct keys, with enough shards that each fits in a task."""
        n_partitions = choose_shuffle_partitions(spark, n_keys)
        n_shards = max(SHARDS_PER_PARTITION * n_partitions, n_keys // KEYS_PER_SHARD)
        return cls(n_key_columns, reducers, n_shards, n_partitions)

    def shards(self, keys: Columns) -> np.ndarray:
        """Return the shard of each key."""
        return hash_rows(keys) % self.n_shards

    def contribute(self, sender_id: int, entries: Columns) -> Batches:
        """Pre-aggregate entries by key (map-side combine) and serialize them for their shards. Runs in a task."""
        entries = self._combined(entries)
        return ShuffleRouter(self.n_shards).send(
            sender_id, self.shards(entries[: self.n_key_columns]), entries
        )

    def combine(
        self,
        partial_aggregates: DataFrame,
        finalize: Callable[[Columns], Columns] = list,
    ) -> DataFrame:
        """Merge partial aggregates into one payload per shard; ``finalize`` may filter entries or derive values."""

        def combine_shard(shard: int, stream: Iterator[tuple[int, Columns]]) -> Batches:
            entries = None
            for chunk in iter_chunks(columns for _, columns in stream):
                entries = self._combined(
                    concat_payloads([entries, chunk]) if entries else chunk
                )
            entries = finalize(entries)
            yield make_payload_row(shard, entries, size=len(entries[0]))

        return cogroup_by_address(
            [ShuffleRouter(self.n_shards).deliver(partial_aggregates)],
            combine_shard,
            BLOCK_SCHEMA,
            self.n_partitions,
        )

    def _combined(self, entries: Columns) -> list[np.ndarray]:
        keys = entries[: self.n_key_columns]
        values = entries[self.n_key_columns :]
        groups = Grouping.by(keys)
        return [*groups.one_of_each(keys), *map(groups.reduce, self.reducers, values)]


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table with one payload per shard, holding the key columns and then ``n_values`` value columns."""

    layout: ShardLayout
    shards: DataFrame
    n_values: int

    def save(self, path: str) -> None:
        """Write the shards and their metadata to a new directory."""
        self.shards.write.parquet(f"{path}/shards", compression="none")
        metadata = {
            "n_key_columns": self.layout.n_key_columns,
            "n_shards": self.layout.n_shards,
        }
        save_parameters(
            self.shards.sparkSession, metadata | {"n_values": self.n_values}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved table for lookups."""
        metadata = load_parameters(spark, path)
        n_values = metadata.pop("n_values")
        n_partitions = max(1, metadata["n_shards"] // SHARDS_PER_PARTITION)
        shards = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/shards")
        return cls(
            ShardLayout(**metadata, reducers=(), n_partitions=n_partitions),
            shards,
            n_values,
        )


class LookupRequest(NamedTuple):
    """A table to query and a function that extracts the lookup keys from a block."""

    table: ShardedTable
    keys_of: Callable[[Columns], Columns]


@dataclass(frozen=True)
class BlockTable:
    """Materialized blocks with unique addresses, along with their count and total size."""

    rows: DataFrame
    n_blocks: int
    size: int

    @classmethod
    def measured(cls, rows: DataFrame) -> Self:
        """Wrap materialized blocks, computing their count and total size without reading the payloads."""
        n_blocks, size = rows.agg(count("*"), F.sum("size")).first()
        return cls(rows, n_blocks, size or 0)

    def contributions(
        self, layout: ShardLayout, get_entries: Callable[[Columns], Columns]
    ) -> DataFrame:
        """Return the partial aggregates of every block, as input for ``ShardLayout.combine``."""
        return map_payloads(
            self.rows,
            lambda address, block: layout.contribute(address, get_entries(block)),
            PAYLOAD_SCHEMA,
        )

    def with_values(
        self,
        lookups: Sequence[LookupRequest],
        func: Callable[[int, Columns, list[Columns]], Batches],
        schema: str,
    ) -> DataFrame:
        """Call ``func(address, block, values)`` on every block, passing the value columns of each lookup.

        The values are aligned with the block's lookup keys and default to zero for keys missing from the table.
        """
        if not lookups:
            return map_payloads(
                self.rows, lambda address, block: func(address, block, []), schema
            )
        readers = [
            partial(_values, table.layout, table.n_values, keys_of)
            for table, keys_of in lookups
        ]

        def process_block(
            address: int, stream: Iterator[tuple[int, Columns]]
        ) -> Batches:
            _, block = next(stream)
            responses = [[] for _ in readers]
            for table_no, columns in stream:
                responses[table_no - 1].append(columns)
            return func(
                address,
                block,
                [
                    read(block, payloads)
                    for read, payloads in zip(readers, responses, strict=True)
                ],
            )

        n_partitions = max(
            1,
            min(
                self.n_blocks,
                choose_shuffle_partitions(self.rows.sparkSession, self.size),
            ),
        )
        return cogroup_by_address(
            [self.rows, *map(self._answers, lookups)],
            process_block,
            schema,
            n_partitions,
        )

    def _answers(self, lookup: LookupRequest) -> DataFrame:
        layout = lookup.table.layout
        response_router = ShuffleRouter(self.n_blocks)
        requests = ShuffleRouter(layout.n_shards).deliver(
            map_payloads(
                self.rows,
                partial(_send_requests, layout, lookup.keys_of),
                PAYLOAD_SCHEMA,
            )
        )
        serve = partial(_serve_requests, layout.n_key_columns, response_router)
        return response_router.deliver(
            cogroup_by_address(
                [lookup.table.shards, requests],
                serve,
                PAYLOAD_SCHEMA,
                layout.n_partitions,
            )
        )


def _plan_requests(
    layout: ShardLayout, keys: Columns
) -> tuple[Grouping, Columns, np.ndarray, np.ndarray]:
    """Deduplicate a block's keys and assign each a shard and a request ID. IDs are consecutive within a shard."""
    groups = Grouping.by(keys)
    distinct_keys = groups.one_of_each(keys)
    shards = layout.shards(distinct_keys)
    request_ids = np.empty_like(shards)
    request_ids[stable_argsort(shards)] = np.arange(len(shards))
    return groups, distinct_keys, shards, request_ids


def _send_requests(
    layout: ShardLayout,
    keys_of: Callable[[Columns], Columns],
    address: int,
    block: Columns,
) -> Batches:
    _, distinct_keys, shards, request_ids = _plan_requests(layout, keys_of(block))
    return ShuffleRouter(layout.n_shards).send(
        address, shards, [np.full_like(shards, address), request_ids, *distinct_keys]
    )


def _serve_requests(
    n_key_columns: int,
    way_back: ShuffleRouter,
    shard: int,
    stream: Iterator[tuple[int, Columns]],
) -> Batches:
    table_no, entries = next(stream)
    if table_no != 0:
        return
    hashes = hash_rows(entries[:n_key_columns])
    order = np.argsort(hashes)
    hashes = hashes[order]
    for block_addresses, request_ids, *keys in iter_chunks(
        columns for _, columns in stream
    ):
        probe_hashes = hash_rows(keys)
        # Probe in ascending order to keep the table in the CPU cache.
        probe_order = np.argsort(probe_hashes)
        found, positions = find_sorted(hashes, probe_hashes[probe_order])
        row_indices = np.full(len(probe_hashes), -1)
        row_indices[probe_order[found]] = order[positions]
        matched = np.flatnonzero(row_indices >= 0)
        values = [column[row_indices[matched]] for column in entries[n_key_columns:]]
        yield from way_back.send(
            shard, block_addresses[matched], [request_ids[matched], *values]
        )


def _values(
    layout: ShardLayout,
    n_values: int,
    keys_of: Callable[[Columns], Columns],
    block: Columns,
    answers: Sequence[Columns],
) -> list[np.ndarray]:
    groups, _, _, request_ids = _plan_requests(layout, keys_of(block))
    values_by_request = np.zeros((n_values, len(request_ids)), np.int64)
    for matched_ids, *values in answers:
        values_by_request[:, matched_ids] = values
    request_id_per_key = request_ids[groups.group_numbers()]
    return [values[request_id_per_key] for values in values_by_request]
