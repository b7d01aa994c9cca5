"""An exact k-nearest-neighbour join that uses spatial partitioning to compare only potential neighbours.

A k-d tree partitions the space into cells, and the join runs as three equi-joins on the cell. The first joins
each query to its home cell to find a radius that contains k neighbours. The second joins it to every other cell
whose candidates may lie within that radius. The third searches the home cell and merges in the matches from the
other cells. No remaining cell can contain a closer point, so the result is exact.

If the vectors are spread evenly over many dimensions, nearly every cell is searched, as with any exact method; use
``approximate_neighbours`` in that case. Both inputs come from ``to_labelled_points``: (features, label, fold, id).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tablewright.learning.blocks import RowBlocks, map_vectors, to_list_array, to_numpy
from tablewright.learning.cells import SAMPLES_PER_CELL, KDTree
from tablewright.learning.distances import METRICS
from tablewright.learning.tiles import Tile
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.operators.sampling import hash_sample
from tablewright.session import run_concurrently
from tablewright.sources.scratch import checkpoint, stage_to_parquet

# Rows per cell is roughly this value times the number of cells, so cell size and cell count grow together.
ROWS_PER_CELL_AND_CELL = 128
MAX_DEPTH = 16
MAX_SAMPLE = 500_000
# A task holds one block of a cell's candidates and one shard of its queries, regardless of data skew.
ROWS_PER_BLOCK = 524_288
QUERIES_PER_SHARD = 32_768
VISITS_PER_TASK = 65_536
_VISITS_PER_QUERY = 4
_FALLBACK_ROWS_PER_FOLD = 256

_QUERY_COLUMNS = ["metric", "id", "label", "fold"]
_CELL_KEYS = ["metric", "cell"]
_BLOCK_KEYS = [*_CELL_KEYS, "block"]
_SHARD_KEYS = [*_BLOCK_KEYS, "shard"]
_NEIGHBOUR_COLUMNS = ["distance", "neighbour_id", "neighbour_label"]
_QUERY_SCHEMA = "metric string, id bigint, label int, fold int"
_NEIGHBOURS_TYPE = (
    "array<struct<distance: double, neighbour_id: bigint, neighbour_label: int>>"
)


def sample_candidates(candidates: DataFrame, size: int, n_rows: int) -> np.ndarray:
    """Sample up to ``size`` feature vectors, in a deterministic order that depends only on their ids."""
    return to_numpy(
        hash_sample(candidates, "id", size, n_rows)
        .select("features")
        .toArrow()["features"]
    )


def _top_k_per_group(
    candidates: DataFrame, group: Sequence[Column | str], order: Column | str, k: int
) -> DataFrame:
    """Keep the first k rows per group. Spark also applies this limit before the shuffle."""
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy(*group).orderBy(order))
    )
    return ranked.where(col("place") <= k).drop("place")


def drop_excess_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the first k duplicates of each vector per fold, since the rest can never be selected."""
    return _top_k_per_group(
        candidates, [xxhash64("features"), "features", "fold"], "id", k
    )


def _search_tile(
    k: int, metric: str, queries: pa.Table, candidates: pa.Table
) -> tuple[np.ndarray, pa.StructArray]:
    """Find each query's k nearest candidates within its radius; return sorted query indices and their neighbours."""
    candidates = candidates.sort_by("id")
    query_idx = np.zeros(0, np.intp)
    candidate_idx = np.zeros(0, np.intp)
    distances = np.zeros(0)
    if queries.num_rows and candidates.num_rows:
        tile = Tile(METRICS[metric], queries, candidates)
        radius = to_numpy(queries["radius"])
        query_idx, candidate_idx, distances = tile.closest(
            k, tile.radius(k) if np.isinf(radius).all() else radius
        )
    fields = (
        distances,
        to_numpy(candidates["id"])[candidate_idx],
        to_numpy(candidates["label"])[candidate_idx],
    )
    return query_idx, pa.StructArray.from_arrays(fields, _NEIGHBOUR_COLUMNS)


def _search_away(
    k: int, key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    query_idx, neighbours = _search_tile(k, key[0].as_py(), queries, candidates)
    counts = np.bincount(query_idx, minlength=queries.num_rows)
    matches = queries.select([*_QUERY_COLUMNS, "home"]).append_column(
        "neighbours", to_list_array(neighbours, counts)
    )
    return matches.filter(counts > 0)


def _search_and_merge(
    k: int, key: tuple[pa.Scalar, ...], arrivals: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Run the queries in ``arrivals`` and merge in its other rows, which hold their matches from other blocks."""
    indexed = arrivals.select(_QUERY_COLUMNS).append_column(
        "row", [np.arange(arrivals.num_rows)]
    )
    queries = indexed.group_by(_QUERY_COLUMNS, use_threads=False).aggregate(
        [("row", "list")]
    )
    row_to_query = np.empty(arrivals.num_rows, np.int32)
    row_lists = queries["row_list"].combine_chunks()
    row_to_query[to_numpy(row_lists.flatten())] = to_numpy(
        row_lists.value_parent_indices()
    )

    remote_matches = arrivals["neighbours"].combine_chunks()
    query_rows = np.flatnonzero(to_numpy(remote_matches.is_null()))
    local_idx, neighbours = _search_tile(
        k, key[0].as_py(), arrivals.take(query_rows), candidates
    )
    query_idx = row_to_query[
        np.concatenate(
            [query_rows[local_idx], to_numpy(remote_matches.value_parent_indices())]
        )
    ]
    neighbours = pa.concat_arrays(
        [neighbours, remote_matches.flatten().cast(neighbours.type)]
    )
    sort_keys = pa.record_batch(
        [query_idx, *neighbours.flatten()], ["finder", *_NEIGHBOUR_COLUMNS]
    )
    order = to_numpy(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    query_idx = query_idx[order]
    top_k = neighbours.take(
        np.delete(order, k + np.flatnonzero(query_idx[k:] == query_idx[:-k]))
    )
    counts = np.minimum(k, np.bincount(query_idx, minlength=queries.num_rows))
    return queries.select(_QUERY_COLUMNS).append_column(
        "neighbours", to_list_array(top_k, counts)
    )


def _rows_per_shard(n_candidates: Column) -> Column:
    """Scale the shard size with the block size, so that replicating blocks per shard does not exceed the input size."""
    return greatest(
        lit(QUERIES_PER_SHARD),
        least(_VISITS_PER_QUERY * n_candidates, lit(ROWS_PER_BLOCK)),
    )


@dataclass(frozen=True)
class _Shards:
    """Shard ``counts`` for each probed block, and the block's ``candidates`` replicated to each shard.

    Multiple ``meet`` calls in one query plan reuse a single shuffle of the candidates.
    """

    counts: DataFrame
    candidates: DataFrame
    n_tasks: int

    def meet(
        self, probes: DataFrame, shard_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup by shard and apply ``shard_fn(key, probes, candidates)``. Each block's probes are sharded by id."""
        salted = probes.join(self.counts, _BLOCK_KEYS).withColumn(
            "shard", pmod(xxhash64("id"), "n_shards")
        )
        probe_groups, candidate_groups = (
            df.repartition(self.n_tasks, *_SHARD_KEYS).groupBy(*_SHARD_KEYS)
            for df in (salted, self.candidates)
        )
        return probe_groups.cogroup(candidate_groups).applyInArrow(
            lambda key, left, right: shard_fn(key, left, right), schema
        )


@dataclass(frozen=True)
class CandidateIndex:
    """Candidates partitioned by metric and cell, and split into ``blocks`` of bounded size."""

    blocks: DataFrame
    sizes: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, candidates: DataFrame, n_rows: int) -> Self:
        """Build the index from about ``n_rows`` materialised candidates with ``metric`` and ``cell`` columns."""
        # Small enough to broadcast: there is one row per metric and cell, and the number of cells is bounded.
        cell_counts = checkpoint(
            candidates.groupBy(*_CELL_KEYS).agg(count("*").alias("n_candidates"))
        )
        sizes = broadcast(
            cell_counts.withColumn(
                "n_blocks", ceil(col("n_candidates") / ROWS_PER_BLOCK)
            )
        )
        blocks = candidates.join(sizes, _CELL_KEYS).select(
            *candidates.columns, pmod(xxhash64("id"), "n_blocks").alias("block")
        )
        return cls(
            blocks,
            sizes,
            choose_shuffle_partitions(
                candidates.sparkSession, _VISITS_PER_QUERY * n_rows, VISITS_PER_TASK
            ),
        )

    def shards(self, probes: DataFrame, load: Column) -> _Shards:
        """Allocate enough shards to each probed block for its ``load``, an aggregate expression over its probes."""
        loads = (
            probes.groupBy(*_BLOCK_KEYS)
            .agg(load.alias("load"))
            .join(self.sizes, _CELL_KEYS, "left")
        )
        n_shards = ceil(col("load") / _rows_per_shard(zeroifnull("n_candidates")))
        counts = broadcast(
            checkpoint(loads.select(*_BLOCK_KEYS, n_shards.alias("n_shards")))
        )
        shard = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
        return _Shards(
            counts,
            self.blocks.join(counts, _BLOCK_KEYS).select(*self.blocks.columns, shard),
            self.n_tasks,
        )

    def search(self, visitors: DataFrame, k: int) -> DataFrame:
        """Return each query's k nearest ``neighbours`` within its ``radius``, searching its ``cell`` and ``cells``.

        Most neighbours are in the query's home ``cell``. Results are merged there, so only remote matches are shuffled.
        """
        home_probes = _assign_first_block(
            visitors.select(*_QUERY_COLUMNS, "features", "radius", "cell")
        )
        remote_probes = (
            visitors.withColumnRenamed("cell", "home")
            .select(
                *_QUERY_COLUMNS,
                "features",
                "radius",
                "home",
                explode("cells").alias("cell"),
            )
            .join(self.sizes, _CELL_KEYS)
            .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
            .where("cell != home OR block > 0")
            .drop("n_candidates", "n_blocks")
        )
        # Size shards for the larger of two stages: incoming remote probes, then home queries and their remote matches.
        home_keys = home_probes.select(*_BLOCK_KEYS).union(
            _assign_first_block(remote_probes.select("metric", "home"))
        )
        all_keys = home_keys.withColumn("is_own", lit(True)).union(
            remote_probes.select(*_BLOCK_KEYS, lit(False))
        )
        shards = self.shards(
            all_keys, greatest(count_if("is_own"), count_if(~col("is_own")))
        )

        neighbours_field = f"neighbours {_NEIGHBOURS_TYPE}"
        remote_matches = shards.meet(
            remote_probes,
            partial(_search_away, k),
            f"{_QUERY_SCHEMA}, home int, {neighbours_field}",
        )
        rekeyed_matches = _assign_first_block(
            remote_matches.withColumnRenamed("home", "cell")
        )
        merge_input = home_probes.unionByName(rekeyed_matches, allowMissingColumns=True)
        return shards.meet(
            merge_input,
            partial(_search_and_merge, k),
            f"{_QUERY_SCHEMA}, {neighbours_field}",
        )


def _assign_first_block(visitors: DataFrame) -> DataFrame:
    return visitors.withColumn("block", lit(0).cast("bigint"))


def _fit_kd_trees(
    candidates: DataFrame, n_rows: int, metrics: Sequence[str]
) -> Broadcast:
    """Fit one ``KDTree`` per metric, with at most 2 ** MAX_DEPTH nodes, and broadcast their fields."""
    depth = min(MAX_DEPTH, int(math.log2(max(4, n_rows / ROWS_PER_CELL_AND_CELL))) // 2)
    sample_size = min(MAX_SAMPLE, SAMPLES_PER_CELL << depth)
    sample = (
        sample_candidates(candidates, sample_size, n_rows)
        if n_rows
        else np.zeros((0, 1))
    )
    trees = {
        name: vars(KDTree.fit(METRICS[name].embed(sample), depth)) for name in metrics
    }
    return candidates.sparkSession.sparkContext.broadcast(trees)


def _compute_bounding_boxes(
    candidates: DataFrame, cells: Broadcast, n_rows: int
) -> Broadcast:
    """Compute and broadcast the bounding boxes (``KDTree.corners``) of all candidates for each metric."""

    def compute_boxes(vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: KDTree(**fields).corners(METRICS[name].embed(vectors))
            for name, fields in cells.value.items()
        }

    def merge_boxes(
        left: dict[str, np.ndarray], right: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        return {name: np.minimum(left[name], right[name]) for name in left}

    n_features = candidates.select(F.size("features")).first()[0] if n_rows else 0
    n_bytes = sum(16 * n_features << fields["depth"] for fields in cells.value.values())
    boxes = RowBlocks.of(candidates.select("features")).reduce(
        compute_boxes, merge_boxes, n_bytes
    )
    return candidates.sparkSession.sparkContext.broadcast(boxes)


def _assign_cells(
    points: DataFrame, cells: Broadcast, metrics: Sequence[str]
) -> DataFrame:
    """Return one row per point and metric, with the ``cell`` that contains the point."""

    def find_home_cells(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                KDTree(**cells.value[name]).home(METRICS[name].embed(vectors))
                for name in metrics
            ]
        )

    new_columns = {
        "homes": map_vectors(find_home_cells, "features", "array<int>"),
        "label": col("label").cast("int"),
    }
    by_metric = explode(map_from_arrays(lit(list(metrics)), "homes")).alias(*_CELL_KEYS)
    return stage_to_parquet(points.withColumns(new_columns)).select(
        *points.columns, by_metric
    )


def _plan_search(
    visitors: DataFrame,
    residents: CandidateIndex,
    reserve: pa.Table,
    cells: Broadcast,
    boxes: Broadcast,
    k: int,
) -> DataFrame:
    """Compute, per query, a ``radius`` that contains k candidates and the ``cells`` whose bounding boxes intersect it.

    The radius comes from the query's home cell. If that has too few candidates, it falls back to ``reserve``, a sample
    with k candidates from every fold. It is therefore infinite only if the query has fewer than k candidates in total.
    """

    def plan_shard(
        key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        metric_name = key[0].as_py()
        metric = METRICS[metric_name]
        radius = np.full(queries.num_rows, np.inf)
        query_idx = cell_ids = np.zeros(0, np.int32)
        for pool in (candidates, reserve):
            if pool.num_rows >= k and (is_unbounded := np.isinf(radius)).any():
                radius[is_unbounded] = Tile(
                    metric,
                    queries.filter(is_unbounded),
                    pool,
                    in_patches=pool is candidates,
                ).radius(k)
        if queries.num_rows and boxes.value:
            points = metric.embed(to_numpy(queries["features"]))
            limits = metric.separation(radius)
            query_idx, cell_ids = KDTree(**cells.value[metric_name]).occupied_within(
                points, limits, metric.power, boxes.value[metric_name]
            )
        planned = queries.select([*_QUERY_COLUMNS, "features", "cell"]).append_column(
            "radius", [radius]
        )
        return planned.append_column(
            "cells",
            to_list_array(cell_ids, np.bincount(query_idx, minlength=queries.num_rows)),
        )

    home_probes = _assign_first_block(visitors)
    schema = f"{_QUERY_SCHEMA}, features array<double>, cell int, radius double, cells array<int>"
    return residents.shards(home_probes, count("*")).meet(
        home_probes, plan_shard, schema
    )


def _find_zero_vector_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Select neighbours by lowest id, since all candidates have the same cosine distance to a zero vector."""
    lowest_id_rows = _top_k_per_group(
        candidates.select("id", "label", "fold"), ["fold"], "id", k
    ).collect()
    neighbour_exprs = [
        f"IF(fold != {row.fold}, struct(1D, {row.id}L, {row.label}), NULL)"
        for row in lowest_id_rows
    ]
    neighbours = array_compact(
        expr(f"array({', '.join(neighbour_exprs)})").cast(_NEIGHBOURS_TYPE)
    )
    top_k = F.slice(sort_array(flatten(collect_list(neighbours))), 1, k)
    return queries.groupBy(*_QUERY_COLUMNS).agg(top_k.alias("neighbours"))


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, metrics: Sequence[str]
) -> DataFrame:
    """Return (metric, id, label, fold, neighbours) with each query's k nearest candidates outside its own fold.

    Neighbours are ordered by distance, then id.
    """
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(
            f"Unknown metrics {sorted(unknown)}; choose from {tuple(METRICS)}"
        )
    n_candidates = candidates.count()
    trees = _fit_kd_trees(candidates, n_candidates, metrics)
    steps = {
        "residents": partial(
            _assign_cells, drop_excess_duplicates(candidates, k), trees, metrics
        ),
        "visitors": partial(_assign_cells, queries, trees, metrics),
        "boxes": partial(_compute_bounding_boxes, candidates, trees, n_candidates),
        "reserve": _top_k_per_group(
            candidates, ["fold"], xxhash64("id"), max(k, _FALLBACK_ROWS_PER_FOLD)
        ).toArrow,
    }
    assigned_candidates, assigned_queries, boxes, fallback_sample = run_concurrently(
        queries.sparkSession, steps
    ).values()
    index = CandidateIndex.of(assigned_candidates, len(metrics) * n_candidates)

    is_cosine_zero_vector = (
        (col("metric") == "cosine")
        & (array_min("features") == 0)
        & (array_max("features") == 0)
    )
    planned = stage_to_parquet(
        _plan_search(
            assigned_queries.where(~is_cosine_zero_vector),
            index,
            fallback_sample,
            trees,
            boxes,
            k,
        )
    )
    matches = index.search(planned, k)
    if (
        "cosine" in metrics
        and not assigned_queries.where(is_cosine_zero_vector).isEmpty()
    ):
        return matches.union(
            _find_zero_vector_neighbours(
                assigned_queries.where(is_cosine_zero_vector), candidates, k
            )
        )
    return matches
