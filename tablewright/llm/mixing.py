"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

The mix is a sequence of *slots*, each holding one fixed-size block of words. Each source owns an arc of a circle in
proportion to its share. Slot ``i`` maps to the point ``i / golden ratio`` on that circle and takes the next block of
the source that owns it. These points are evenly spread, so any contiguous range of slots is close to the target mix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.support.documents import deduplicate_documents
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import Workspace, materialize_table

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
POINTS_PER_CELL = 1_024

# In Java regular expressions, \s matches only ASCII whitespace.
_WORD_PATTERN = r"\S+"
_WORD_AND_SPACE_PATTERN = r"\S+\s*"


def _source_sort_key() -> Column:
    """Return a non-null join and sort key for ``source`` that orders by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_running_totals(
    df: DataFrame, order: Sequence[str], *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    return (
        RangePartitionedRows.by_sorting(df, order, by)
        .with_running_totals(columns)
        .result()
    )


@dataclass(frozen=True)
class MixPlan:
    """The plan for a weighted mix of sources.

    ``documents`` has one row per document: doc_id, source, size (word count), and its source's source_size and target.
    ``pieces`` has one row per document span in a slot: slot, slot_offset, source, doc_id, epoch, first_word
    and n_words. All positions are zero-based, and only the last block of a source may be partial.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each document, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").withColumn(
            "taken", zeroifnull("taken")
        )

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """Return ``pieces`` with each span's ``text``, extracted from the ``docs`` used to build the plan."""
        piece_columns = [
            name for name in self.pieces.columns if name not in ("doc_id", "source")
        ]
        pieces_per_document = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*piece_columns)).alias("pieces")
        )
        words = regexp_extract_all("text", lit(_WORD_AND_SPACE_PATTERN), 0)
        piece_words = F.slice(
            "words", col("first_word").cast("int") + 1, col("n_words").cast("int")
        )
        return (
            deduplicate_documents(docs, "source")
            .join(pieces_per_document, "doc_id")
            .withColumn("words", words)
            .select("doc_id", "source", "words", inline("pieces"))
            .select(*self.pieces.columns, array_join(piece_words, "").alias("text"))
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = (
        deduplicate_documents(docs, "source")
        .select("source", _source_sort_key())
        .distinct()
    )
    ranked_sources = (
        RangePartitionedRows.by_sorting(sources, ["source_key"])
        .with_row_numbers("place")
        .result()
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2_048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, allocated across sources by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to the others by
    weight. Each contributes its target, rounded to whole words, from documents that are reshuffled every epoch.
    Shuffling uses hashes of ``seed``, so the plan is deterministic.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source. Weights of a repeated source are summed,
    and a source without a positive weight contributes nothing. Words are delimited by ASCII whitespace; a null or
    empty text has none, and a very long one spans several slots. Rows are deduplicated with ``deduplicate_documents``,
    and empty input gives an empty mix.
    """
    if min(volume, max_epochs, block_words) <= 0:
        raise ValueError("The volume, the epochs and the block size must be positive")
    size = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.stage(
            deduplicate_documents(docs, "source").select(
                "doc_id", "source", _source_sort_key(), size
            )
        )
        sources = workspace.stage(
            _compute_source_targets(doc_sizes, weights, volume, max_epochs, workspace)
        )
        documents = materialize_table(join_lookup(doc_sizes, sources, ["source_key"]))
        blocks = _split_into_blocks(documents, block_words, seed)
        pieces = _schedule_blocks(sources, block_words, workspace).join(
            blocks, ["source_key", "block"]
        )
        return MixPlan(
            documents.select("doc_id", "source", "size", "source_size", "target"),
            materialize_table(
                pieces.select(
                    "slot",
                    "slot_offset",
                    "source",
                    "doc_id",
                    "epoch",
                    "first_word",
                    "n_words",
                )
            ),
        )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and ``quota`` (the target as an integer)."""
    weight = col("weight").cast("double")
    weights = (
        weights.where((weight > 0) & ~isnan(weight))
        .groupBy(_source_sort_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = workspace.stage(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("ceiling", col("source_size") * float(max_epochs))
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Water-filling: as words per unit weight increase, sources reach their caps in full_at order. Assuming all earlier
    # sources are capped gives a lower bound on that rate, and the bound is exact for the first uncapped source.
    weighted_sources = sources.where(weight.isNotNull()).withColumn(
        "full_at", col("ceiling") / weight
    )
    totals = _with_running_totals(
        weighted_sources, ["full_at", "source_key"], "ceiling", "weight"
    )
    remaining_words = budget - (col("ceiling_running") - col("ceiling"))
    remaining_weight = col("weight_total") - col("weight_running") + weight
    words_per_weight = (
        totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least("ceiling", zeroifnull(weight) * words_per_weight)
    quota = least(F.round(target).cast("bigint"), floor("ceiling"))
    return sources.select(
        "source_key", "source_size", target.alias("target"), quota.alias("quota")
    )


def golden_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / golden ratio`` that is coprime with ``n_slots``, so it visits each point once."""
    stride = round(n_slots / GOLDEN_RATIO)
    while math.gcd(stride, n_slots) > 1:
        stride += 1
    return stride


def _schedule_blocks(
    sources: DataFrame, block_words: int, workspace: Workspace
) -> DataFrame:
    """Assign every ``slot`` to a source, with ``block`` as its zero-based index within that source.

    The circle has one point per slot and each arc one point per block, so a source gets exactly one slot per block.
    """
    n_blocks = _integer_divide(col("quota") + block_words - 1, block_words).alias(
        "n_blocks"
    )
    active_sources = sources.where(col("quota") > 0).select("source_key", n_blocks)
    first_point = col("n_blocks_running") - col("n_blocks")
    last_point = col("n_blocks_running") - 1
    cells = sequence(
        _integer_divide(first_point, POINTS_PER_CELL),
        _integer_divide(last_point, POINTS_PER_CELL),
    )
    arcs = workspace.stage(
        _with_running_totals(active_sources, ["source_key"], "n_blocks").select(
            "source_key",
            first_point.alias("first_point"),
            last_point.alias("last_point"),
            explode(cells).alias("cell"),
        )
    )
    spark = sources.sparkSession
    n_slots = arcs.agg(F.max("last_point") + 1).first()[0] or 0
    point = (
        col("id").cast("decimal(19)") * golden_stride(n_slots) % max(n_slots, 1)
    ).cast("bigint")
    slots = (
        spark.range(n_slots, numPartitions=choose_shuffle_partitions(spark, n_slots))
        .select(
            col("id").alias("slot"),
            point.alias("point"),
            _integer_divide(point, POINTS_PER_CELL).alias("cell"),
        )
        .join(arcs, "cell")
        .where(col("point").between(col("first_point"), col("last_point")))
        .select("source_key", "slot")
    )
    ranked_slots = (
        RangePartitionedRows.by_sorting(slots, ["slot"], ["source_key"])
        .with_row_numbers("rank")
        .result()
    )
    return ranked_slots.select("source_key", "slot", (col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled documents across epochs and split them into blocks, up to its quota."""
    size, quota = col("size"), col("quota")
    epochs = sequence(lit(0), ceil(quota / col("source_size")).cast("int") - 1)
    doc_epochs = (
        documents.where((size > 0) & (quota > 0))
        .select(
            "source_key",
            "source",
            "doc_id",
            size,
            quota,
            explode(epochs).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    start = col("size_running") - size
    end = least("size_running", quota)
    overlapping_blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + block_words)
    return (
        _with_running_totals(
            doc_epochs, ["epoch", "draw", "doc_id"], "size", by=["source_key"]
        )
        .where(start < quota)
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {
                "slot_offset": piece_start - block_start,
                "first_word": piece_start - start,
                "n_words": piece_end - piece_start,
            }
        )
    )
