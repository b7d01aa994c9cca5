"""Group sets that share an anchor into task-sized *tiles* and find the matching pairs within each tile.

The sets that share an anchor form a *bucket*. Large buckets are split into partitions, and a tile covers one or two
of them. The ``visits`` table is the tile plan: for each class of identical sets and each anchor, it holds the assigned
partition (``part``) and the range of partitions to compare against (``first_partner`` to ``last_partner``). A pair
that occurs in several buckets is compared only in the one with the smallest anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.support.arrays import Grouping, RaggedArray
from tablewright.llm.support.documents import join_on_doc_id
from tablewright.llm.support.hashing import encode_utf8
from tablewright.llm.support.parcels import (
    Batches,
    split_batches_by_size,
    map_batches,
    iter_rows,
)
from tablewright.llm.support.prefixes import SetBuilder
from tablewright.operators.joins import join_lookup
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.scratch import Workspace

# A set's weight is its token count plus a fixed overhead, which bounds both the tokens and the sets per partition.
WEIGHT_PER_PART = 2**19
WEIGHT_PER_SET = 256

_ROWS_PER_BATCH = 10_000
_LINK_SCHEMA = "class_id bigint, local_root bigint, n_links bigint"

# Maps (sets, symmetric candidate-pair mask, threshold) to a matrix that marks each match in at least one direction.
Matcher = Callable[[RaggedArray, np.ndarray, Fraction], np.ndarray]


def _hash_partition_id(n_parts: str) -> Column:
    return pmod(xxhash64("class_id"), n_parts)


def _with_partner_range(
    members: DataFrame, part: Column, first_partner: Column, last_partner: Column
) -> DataFrame:
    return members.withColumns(
        {"part": part, "first_partner": first_partner, "last_partner": last_partner}
    )


def build_anchor_buckets(classes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per class and shared anchor, with the bucket's partition count in ``n_parts``."""
    weight = col("set_size") + WEIGHT_PER_SET
    members = classes.select(
        "class_id",
        "n_copies",
        weight.alias("weight"),
        explode("anchors").alias("anchor"),
    )
    n_parts = least(ceil(F.sum("weight") / WEIGHT_PER_PART), count("*"))
    sizes = members.groupBy("anchor").agg(
        count("*").alias("n_members"), n_parts.alias("n_parts")
    )
    return join_lookup(
        members,
        workspace.stage(sizes.where(col("n_members") > 1).drop("n_members")),
        ["anchor"],
    )


def plan_all_tiles(members: DataFrame) -> DataFrame:
    """Plan a tile for every pair of partitions in a bucket, so that all matches are found."""
    return _with_partner_range(
        members, _hash_partition_id("n_parts"), lit(0), col("n_parts") - 1
    )


def plan_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each partition with itself and its two neighbours. This is linear and usually connects near-duplicates."""
    part = _hash_partition_id("n_parts")
    return _with_partner_range(
        members, part, greatest(part - 1, lit(0)), least(part + 1, col("n_parts") - 1)
    )


def plan_residual_tiles(
    members: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Plan tiles that compare the sets outside a bucket's largest component (by weight) with all sets in the bucket.

    Run after ``plan_adjacent_tiles``. Pairs within that component are already connected, so these are the only
    comparisons needed to complete the connected components.
    """
    large_buckets = members.where(col("n_parts") > 2).join(roots, "class_id", "left")
    large_buckets = workspace.stage(
        large_buckets.withColumn("root", coalesce("root", "class_id"))
    )
    n_residual_parts = ceil(
        (F.sum("weight") - F.max("weight")) / WEIGHT_PER_PART
    ).alias("n_stray_parts")
    disconnected_buckets = (
        large_buckets.groupBy("anchor", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("anchor")
        .agg(max_by("root", "weight").alias("main_root"), n_residual_parts)
        .where(col("n_stray_parts") > 0)
    )
    is_residual = col("root") != col("main_root")
    n_residual_parts = col("n_stray_parts")
    return _with_partner_range(
        join_lookup(large_buckets, workspace.stage(disconnected_buckets), ["anchor"]),
        part=when(is_residual, _hash_partition_id("n_stray_parts")).otherwise(
            n_residual_parts + _hash_partition_id("n_parts")
        ),
        first_partner=lit(0),
        last_partner=n_residual_parts
        - 1
        + when(is_residual, col("n_parts")).otherwise(0),
    )


class _TileMember(NamedTuple):
    """A class of identical sets assigned to a tile."""

    anchor: int
    low_part: int
    high_part: int
    part: int
    class_id: int
    n_copies: int
    earlier_anchors: list[int]
    tokens: bytes


def link_in_tiles(
    docs: DataFrame,
    sets_of: SetBuilder,
    matcher: Matcher,
    threshold: Fraction,
    workspace: Workspace,
    visits: DataFrame,
) -> DataFrame:
    """Shuffle each class's token set to its tiles, find the matches in each tile and stage the result.

    Instead of pairs, a tile emits one row per matched ``class_id``, with the root of its component within the tile
    (``local_root``) and the number of documents it matches (``n_links``).
    """
    n_tiles = col("last_partner") - col("first_partner") + 1
    assignments = workspace.stage(
        visits.groupBy(col("class_id").alias("doc_id"), "n_copies").agg(
            collect_list(
                struct("anchor", "part", "first_partner", "last_partner")
            ).alias("visits"),
            F.sum(col("weight") * n_tiles).alias("traffic"),
        )
    )
    shuffle_size = assignments.agg(F.sum("traffic")).first()[0]
    if not shuffle_size:
        return create_small_dataframe(docs.sparkSession, [], _LINK_SCHEMA)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            tokens = pa.array(
                sets_of(encode_utf8(batch["text"])).to_buffers(), pa.binary()
            )
            yield batch.drop_columns(["text"]).append_column("tokens", tokens)

    def link_tiles(batches: Batches) -> Batches:
        tiles = groupby(
            map(_TileMember._make, iter_rows(batches)), attrgetter(*tile_key)
        )
        links = (
            link
            for _, tile in tiles
            for link in _link_tile(matcher, threshold, list(tile))
        )
        for rows in batched(links, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(rows).T), ["class_id", "local_root", "n_links"]
            )

    tile_key = _TileMember._fields[:3]
    assigned_docs = join_on_doc_id(docs, assignments.drop("traffic"))
    return workspace.stage(
        map_batches(
            assigned_docs,
            tokenize_batches,
            f"{assigned_docs.drop('text').schema.toDDL()}, tokens binary",
        )
        .select("*", inline("visits"))
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumns(
            {
                "class_id": col("doc_id"),
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
                "earlier_anchors": F.filter(
                    "visits.anchor", lambda other_anchor: other_anchor < col("anchor")
                ),
            }
        )
        .select(*_TileMember._fields)
        .repartition(
            choose_shuffle_partitions(docs.sparkSession, shuffle_size), *tile_key
        )
        .sortWithinPartitions(*tile_key, "class_id")
        .transform(map_batches, link_tiles, _LINK_SCHEMA)
    )


def _link_tile(
    matcher: Matcher, threshold: Fraction, members: Sequence[_TileMember]
) -> Iterator[tuple[int, int, int]]:
    """Yield (class id, smallest id in its component, matched document count) for each matched member of a tile."""
    candidate_mask = _owned_pairs_mask(members)
    if not candidate_mask.any():
        return
    adjacency = matcher(
        RaggedArray.from_buffers([member.tokens for member in members], np.int64),
        candidate_mask,
        threshold,
    )
    adjacency |= adjacency.T
    n_copies = np.array([member.n_copies for member in members])
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            for node in frontier:
                yield members[node].class_id, members[root].class_id, n_copies[
                    adjacency[node]
                ].sum()
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def _owned_pairs_mask(members: Sequence[_TileMember]) -> np.ndarray:
    """Return a mask of the pairs that belong neither to another tile of this bucket nor to an earlier bucket."""
    parts = np.array([member.part for member in members])
    is_diagonal = members[0].low_part == members[0].high_part
    mask = ~np.eye(len(members), dtype=bool) if is_diagonal else parts[:, None] != parts
    memberships = [
        (anchor, index)
        for index, member in enumerate(members)
        for anchor in member.earlier_anchors
    ]
    if memberships:
        anchors, indices = np.array(memberships).T
        by_anchor = Grouping.by([anchors])
        for bucket_indices in np.split(indices[by_anchor.order], by_anchor.starts[1:]):
            if len(bucket_indices) > 1:
                mask[np.ix_(bucket_indices, bucket_indices)] = False
    return mask
