"""Pack rows into dense NumPy blocks and aggregate over them. Blocks are the unit of work for every iterative fit."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from itertools import chain, starmap
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewright.operators.partitioning import cached

Block = tuple[np.ndarray, ...]
Summary = TypeVar("Summary")

# Tree aggregation: executors merge this many partial results at a time until the rest is small enough to collect.
FAN_IN = 64
MAX_COLLECT_BYTES = 128 * 2**20
COLLECTED_PARTS = 1_024
ROWS_PER_CHUNK = 1_024
_INVALID_ROWS_MESSAGE = "Models need vectors of the same length and no missing values; impute or drop such rows first"
_PICKLED_SCHEMA = StructType([StructField("packed", BinaryType())])


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array; equal-length lists become the rows of a matrix."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        raise ValueError(_INVALID_ROWS_MESSAGE)
    if not (pa.types.is_list(values.type) or pa.types.is_large_list(values.type)):
        return values.to_numpy(zero_copy_only=False)
    lengths = values.value_lengths().unique().to_pylist()
    elements = to_numpy(values.flatten())
    if len(lengths) > 1 or not np.isfinite(elements).all():
        raise ValueError(_INVALID_ROWS_MESSAGE)
    return elements.reshape(len(values), lengths[0] if lengths else 0)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def iter_chunk_slices(n_rows: int, at_least: int = 1) -> Iterator[slice]:
    """Yield row slices that split a block into chunks whose wide intermediate results fit in the CPU cache."""
    chunk_size = max(at_least, ROWS_PER_CHUNK)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vectors: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each batch of an array column as a matrix; it must return one scalar or vector per row."""

    def apply(batch: pa.Array) -> pa.Array:
        result = func(to_numpy(batch))
        return (
            pa.array(result)
            if result.ndim == 1
            else to_list_array(result.ravel(), np.full(len(result), result.shape[1]))
        )

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)(vectors)


def _serialize_batches(values: Iterable) -> Iterator[pa.RecordBatch]:
    for value in values:
        yield pa.record_batch(
            {"packed": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]}
        )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for payload in batch["packed"]:
            yield pickle.loads(payload.as_buffer())


def _combined(
    combine: Callable[[Summary, Summary], Summary], summaries: Iterator[Summary]
) -> list[Summary]:
    """Reduce the summaries to a single-item list, or return an empty list for an empty partition."""
    first = next(summaries, None)
    return [] if first is None else [reduce(combine, summaries, first)]


class RowBlocks:
    """A view of a DataFrame as blocks of rows, each stored as one array per column.

    Cached blocks are transferred between the JVM and Python as single binary values, so a pass has almost no
    per-row serialization overhead.
    """

    def __init__(
        self,
        df: DataFrame,
        read_blocks: Callable[[Iterable[pa.RecordBatch]], Iterator[Block]],
    ):
        self._df, self._read = df, read_blocks

    @classmethod
    def of(cls, df: DataFrame) -> "RowBlocks":
        """Create blocks from the columns of ``df`` in schema order; array columns become matrices."""
        renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
        return cls(
            renamed_df,
            lambda batches: (tuple(map(to_numpy, batch.columns)) for batch in batches),
        )

    @classmethod
    def of_partitions(cls, df: DataFrame, n_tasks: int) -> "RowBlocks":
        """Like ``of``, but create one block per partition and coalesce to at most ``n_tasks`` tasks."""
        batch_blocks = cls.of(df)
        read_blocks = batch_blocks._read

        def concat_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = tuple(map(np.concatenate, zip(*read_blocks(batches))))
            return _serialize_batches([block] if block else [])

        return cls(
            batch_blocks._df.mapInArrow(concat_batches, _PICKLED_SCHEMA).coalesce(
                n_tasks
            ),
            _unpack,
        )

    def map(self, transform: Callable[..., Block]) -> "RowBlocks":
        """Apply ``transform`` to the arrays of each block."""
        read_blocks = self._read
        return RowBlocks(
            self._df, lambda batches: starmap(transform, read_blocks(batches))
        )

    def to_frame(
        self, to_batches: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Convert the blocks to a DataFrame by applying ``to_batches`` to each one."""
        read_blocks = self._read
        return self._df.mapInArrow(
            lambda batches: chain.from_iterable(
                starmap(to_batches, read_blocks(batches))
            ),
            schema,
        )

    @contextmanager
    def cached(self) -> Iterator["RowBlocks"]:
        """Cache the blocks on the executors for the duration of a ``with`` statement."""
        read_blocks = self._read
        with cached(
            self._df.mapInArrow(
                lambda batches: _serialize_batches(read_blocks(batches)),
                _PICKLED_SCHEMA,
            )
        ) as cached_df:
            yield RowBlocks(cached_df, _unpack)

    @cached_property
    def n_partitions(self) -> int:
        """The number of partitions, and therefore of tasks per pass."""
        return self._df.rdd.getNumPartitions()

    def merged(self, factor: int) -> "RowBlocks":
        """Coalesce so that each task reads ``factor`` partitions."""
        return RowBlocks(
            self._df.coalesce(math.ceil(max(1, self.n_partitions) / factor)), self._read
        )

    def sum(
        self, statistic: Callable[..., np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``statistic`` over all blocks; it must return an array of the given ``shape`` for each block."""
        total = self.reduce(statistic, np.add, 8 * math.prod(shape))
        return (
            np.zeros(shape) if total is None else total.astype(np.float64, copy=False)
        )

    def reduce(
        self,
        statistic: Callable[..., Summary],
        combine: Callable[[Summary, Summary], Summary],
        n_bytes: int,
    ) -> Summary | None:
        """Tree-reduce per-block summaries of about ``n_bytes`` each. Return None if there are no blocks."""
        read_blocks = self._read
        n_partitions = self.n_partitions
        combine_all = partial(_combined, combine)
        partials_df = self._df.mapInArrow(
            lambda batches: _serialize_batches(
                combine_all(starmap(statistic, read_blocks(batches)))
            ),
            _PICKLED_SCHEMA,
        )
        max_collect_partitions = max(
            1, min(COLLECTED_PARTS, MAX_COLLECT_BYTES // max(1, n_bytes))
        )
        while n_partitions > max_collect_partitions:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            shuffled_df = partials_df.withColumn(
                "part", spark_partition_id()
            ).repartition(n_partitions, "part")
            partials_df = shuffled_df.mapInArrow(
                lambda batches: _serialize_batches(combine_all(_unpack(batches))),
                _PICKLED_SCHEMA,
            )
        return next(
            iter(combine_all(_unpack(partials_df.toArrow().to_batches()))), None
        )
