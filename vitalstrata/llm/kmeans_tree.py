"""Approximate nearest neighbour search using a hierarchical k-means tree and best-bin-first traversal.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. A query descends to the nearest
leaf, pushes unexplored branches onto a priority queue, and resumes from the nearest one (Muja and Lowe, "Fast
approximate nearest neighbors with automatic algorithm configuration", 2009). The number of leaves to visit is
calibrated by increasing it until a sample of queries reaches the target recall.
"""

import heapq
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from vitalstrata.llm.building_blocks import hash_sample, staged
from vitalstrata.llm.shards import search_shards
from vitalstrata.llm.texts import sizes_to_offsets, iter_runs
from vitalstrata.operators.frames import create_local_df, top_n_per_key

log = logging.getLogger(__name__)

_LLOYD_ITERATIONS = 10
_QUERY_BLOCK_SIZE = 512
_VECTOR_BLOCK_SIZE = 1024
_MIN_SHARD_SIZE = 1024
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, leaf bigint, score double"


@dataclass(frozen=True)
class Tree:
    """Array-backed k-means tree. Node 0 is the root; node n's children are `range(children[n, 0], children[n, 1])`.

    `leaves[n]` is the leaf ID, or -1 for an internal node. IDs are assigned depth first to preserve spatial locality.
    """

    centres: np.ndarray
    children: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Split nodes with k-means until each has at most `leaf_size` points or only identical points."""
        rng = np.random.default_rng(0)
        centres, children, leaves = [np.zeros(points.shape[1])], {}, {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            child_centres, labels = _kmeans(
                node_points,
                min(branching, math.ceil(len(node_points) / leaf_size)),
                rng,
            )
            if len(child_centres) < 2:
                leaves[node] = len(leaves)
                continue
            children[node] = (len(centres), len(centres) + len(child_centres))
            stack += [
                (len(centres) + child, node_points[labels == child])
                for child in range(len(child_centres))
            ]
            centres += list(child_centres)
        nodes = range(len(centres))
        child_ranges = [children.get(node, (0, 0)) for node in nodes]
        leaf_ids = [leaves.get(node, -1) for node in nodes]
        return cls(np.array(centres), np.array(child_ranges), np.array(leaf_ids))

    def file(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedy descent and return the leaf IDs."""
        leaf_ids = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            start, stop = self.children[node]
            if start == stop:
                leaf_ids[rows] = self.leaves[node]
            else:
                labels = _nearest_centre(points[rows], self.centres[start:stop])
                stack += [
                    (start + child, rows[labels == child])
                    for child in np.unique(labels)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order for `query`."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.leaves[node] < 0:
                start, stop = self.children[node]
                distances = (
                    np.square(self.centres[start:stop] - query).sum(axis=1).tolist()
                )
                (_, node), *unexplored = sorted(
                    zip(distances, range(start, stop), strict=True)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield int(self.leaves[node])


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the recall it achieved on the sample queries."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class Index:
    """Vector index holding the tree, the staged `vectors` (vec_id, embedding, leaf) and the vector count per leaf.

    Vector and query rows are dropped if vec_id or embedding is null, or if the embedding is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated on vec_id, keeping the
    minimum embedding. Other columns are ignored. An empty index or query set returns no results.
    """

    tree: Tree
    vectors: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        branching: int = 16,
        leaf_size: int = 32,
        sample_values: int = 2_000_000,
    ) -> Self:
        """Index `df` (vec_id, embedding). The tree is fitted on a sample of `sample_values // dimensions` vectors."""
        length_counts_df = (
            _filter_valid_vectors(df)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts_df.orderBy(desc("count"), "length").first()
        dimensions = most_common["length"] if most_common else 1
        vectors_df = _prepare_vectors(df, dimensions)
        sample = hash_sample(
            vectors_df, "vec_id", sample_values // dimensions
        ).toArrow()
        tree = Tree.fit(_to_embedding_matrix(sample, dimensions), branching, leaf_size)

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.file(_to_embedding_matrix(batch, dimensions)))
                )

        indexed_df = staged(
            vectors_df.mapInArrow(
                assign_leaves, vectors_df.withColumn("leaf", lit(0).cast("long")).schema
            ),
            "vectors",
        )
        leaf_sizes = np.zeros(tree.leaves.max() + 1, np.int64)
        for leaf, size in indexed_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(tree, indexed_df, leaf_sizes)

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float,
        sample_size: int = 200,
    ) -> Calibration:
        """Increase leaf visits until mean recall on a query sample, minus one standard error, reaches `target_recall`.

        Ground-truth neighbours for the sample come from a single brute-force scan of all vectors.
        """
        dimensions = self.tree.centres.shape[1]
        sample = hash_sample(
            _prepare_vectors(queries_df, dimensions), "vec_id", sample_size
        ).toArrow()
        ids = sample["vec_id"].to_numpy()
        points = _to_embedding_matrix(sample, dimensions)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKNeighbours(ids, points, k)
            for batch in batches:
                top_k.offer(np.arange(len(ids)), *_to_numpy_columns(batch, dimensions))
            yield top_k.found()

        ground_truth_df = (
            _rank_top_k(self.vectors.mapInArrow(scan_partition, _NEIGHBOURS_SCHEMA), k)
            .groupBy("query_id")
            .agg(collect_list("leaf"))
        )
        required_visits = []
        for query_id, leaves in ground_truth_df.collect():
            visit_order = list(self.tree.best_bins_first(points[ids == query_id][0]))
            required_visits.append(np.argsort(visit_order)[leaves] + 1)
        leaf_visits = 1
        while True:
            recalls = np.array(
                [(leaf_ranks <= leaf_visits).mean() for leaf_ranks in required_visits]
                or [1.0]
            )
            if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= min(
                target_recall, 1.0
            ):
                return Calibration(leaf_visits, float(recalls.mean()))
            leaf_visits = math.ceil(leaf_visits * 1.1)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        leaf_visits: int,
        shard_values: int = 4_000_000,
    ) -> DataFrame:
        """Return each query's approximate top `k` as query_id, rank (1-based), vec_id and score (Euclidean distance).

        A query never matches its own vec_id, and continues past `leaf_visits` until the visited leaves hold more than
        `k` vectors. Ties are broken by ascending vec_id. Each task holds about `shard_values` embedding values: leaves
        are laid out contiguously and divided into equal-sized shards, so oversized leaves are split. A query is
        routed once to each shard it needs.
        """
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        dimensions = self.tree.centres.shape[1]
        spark = self.vectors.sparkSession
        offsets = sizes_to_offsets(leaf_sizes)
        parallel_shard_size = max(
            int(offsets[-1]) // (2 * spark.sparkContext.defaultParallelism) + 1,
            _MIN_SHARD_SIZE,
        )
        shard_size = max(1, min(shard_values // dimensions, parallel_shard_size))

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaf_size_list = leaf_sizes.tolist()
            shards_by_leaf = [
                range(start // shard_size, (stop - 1) // shard_size + 1)
                for start, stop in pairwise(offsets)
            ]
            for block in _iter_query_blocks(batches):
                routes: dict[tuple[int, int], list[int]] = {}
                for row, query in enumerate(_to_embedding_matrix(block, dimensions)):
                    num_candidates = 0
                    for num_visited, leaf in enumerate(tree.best_bins_first(query), 1):
                        num_candidates += leaf_size_list[leaf]
                        for shard in shards_by_leaf[leaf]:
                            routes.setdefault((row, shard), []).append(leaf)
                        if num_visited >= leaf_visits and num_candidates > k:
                            break
                rows, shards = np.array(list(routes), np.int64).reshape(-1, 2).T
                routed_batch = block.take(rows).append_column("shard", pa.array(shards))
                yield routed_batch.append_column(
                    "leaves", pa.array(list(routes.values()), pa.list_(pa.int32()))
                )

        def search_shard(
            shard_vectors: pa.Table, query_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            ids, leaves, points = _to_numpy_columns(
                shard_vectors.sort_by("leaf"), dimensions
            )
            for block in _iter_query_blocks(query_batches):
                top_k = _TopKNeighbours(
                    block["vec_id"].to_numpy(),
                    _to_embedding_matrix(block, dimensions),
                    k,
                )
                probe_leaves = block["leaves"].flatten().to_numpy()
                order = np.argsort(probe_leaves, kind="stable")
                query_indices = np.repeat(
                    np.arange(len(block)), block["leaves"].value_lengths()
                )[order]
                for start, stop in iter_runs(probe_leaves[order]):
                    leaf_slice = slice(
                        *np.searchsorted(
                            leaves, probe_leaves[order[start]] + np.arange(2)
                        )
                    )
                    top_k.offer(
                        query_indices[start:stop],
                        ids[leaf_slice],
                        leaves[leaf_slice],
                        points[leaf_slice],
                    )
                yield top_k.found()

        leaf_extents = (
            (leaf, offsets[leaf], size) for leaf, size in enumerate(leaf_sizes)
        )
        layout_df = create_local_df(
            spark, leaf_extents, "leaf bigint, start bigint, size bigint"
        )
        shard = floor((col("start") + pmod(xxhash64("vec_id"), "size")) / shard_size)
        sharded_df = (
            self.vectors.join(broadcast(layout_df), "leaf")
            .withColumn("shard", shard)
            .drop("start", "size")
        )
        valid_queries_df = _prepare_vectors(queries_df, dimensions, spread=True)
        routed_schema = valid_queries_df.selectExpr(
            "*", "0L AS shard", "CAST(NULL AS array<int>) AS leaves"
        ).schema
        num_shards = int(offsets[-1]) // shard_size + 1
        candidates_df = search_shards(
            sharded_df,
            valid_queries_df.mapInArrow(route_queries, routed_schema),
            search_shard,
            _NEIGHBOURS_SCHEMA,
            num_shards,
        )
        return _rank_top_k(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
) -> DataFrame:
    """Index `vectors_df`, calibrate to `target_recall`, and run all queries. See `Index` and `Index.search`."""
    index = Index.build(vectors_df)
    calibration = index.calibrate(queries_df, k, target_recall)
    log.info("%s, of %d leaves", calibration, len(index.leaf_sizes))
    return index.search(queries_df, k, calibration.leaf_visits)


class _TopKNeighbours:
    """Accumulator for the `k` nearest vectors seen so far for each query in a block."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int) -> None:
        self._ids, self._points, self._k = ids, points, k
        self._norms = np.square(points).sum(axis=1)
        self._best = np.zeros(
            (len(ids), k), [("score", "f8"), ("vec_id", "i8"), ("leaf", "i8")]
        )
        self._best["score"] = np.inf

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        leaves: np.ndarray,
        points: np.ndarray,
    ) -> None:
        """Update the top k of the queries at `query_indices` with the given vectors."""
        for start in range(0, len(ids), _VECTOR_BLOCK_SIZE):
            block = slice(start, start + _VECTOR_BLOCK_SIZE)
            query_rows, block_rows = self._contenders(
                query_indices, ids[block], points[block]
            )
            for chunk in np.array_split(
                np.arange(len(query_rows)),
                len(query_rows) // (8 * _VECTOR_BLOCK_SIZE) + 1,
            ):
                vector_rows = start + block_rows[chunk]
                scores = np.sqrt(
                    np.square(
                        self._points[query_rows[chunk]] - points[vector_rows]
                    ).sum(axis=1)
                )
                self._merge(
                    query_rows[chunk],
                    np.rec.fromarrays(
                        [scores, ids[vector_rows], leaves[vector_rows]],
                        self._best.dtype,
                    ),
                )

    def found(self) -> pa.RecordBatch:
        """Return the current top k as one row per (query, neighbour) pair."""
        query_rows, ranks = np.nonzero(np.isfinite(self._best["score"]))
        columns = {
            name: self._best[name][query_rows, ranks]
            for name in ("vec_id", "leaf", "score")
        }
        return pa.record_batch({"query_id": self._ids[query_rows]} | columns)

    def _contenders(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, vector) index pairs, prefiltered by a matrix product with a rounding error tolerance."""
        norms = self._norms[query_indices, None] + np.square(points).sum(axis=1)
        sq_distances = norms - 2 * self._points[query_indices] @ points.T
        tolerance = 1e-11 * norms
        sq_distances[self._ids[query_indices, None] == ids] = np.inf
        upper_bounds = np.hstack(
            [sq_distances + tolerance, np.square(self._best["score"][query_indices])]
        )
        threshold = np.partition(upper_bounds, self._k - 1, axis=1)[
            :, self._k - 1, None
        ]
        query_rows, vector_rows = np.nonzero(
            (sq_distances - tolerance <= threshold) & np.isfinite(sq_distances)
        )
        return query_indices[query_rows], vector_rows

    def _merge(self, query_rows: np.ndarray, candidates: np.ndarray) -> None:
        updated_rows = np.unique(query_rows)
        entry_rows = np.concatenate([np.repeat(updated_rows, self._k), query_rows])
        entries = np.concatenate([self._best[updated_rows].ravel(), candidates])
        order = np.lexsort((entries["vec_id"], entries["score"], entry_rows))
        self._best[updated_rows] = entries[
            order[
                np.searchsorted(entry_rows[order], updated_rows)[:, None]
                + np.arange(self._k)
            ]
        ]


def _kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of up to `k` non-empty clusters and each point's label. Uses k-means++ initialisation."""
    if k < 2:
        return points[:0], np.zeros(0, np.int64)
    seeds, distances = [], np.ones(len(points))
    while len(seeds) < k and distances.sum() > 0:
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
        seed_distances = np.square(points - seeds[-1]).sum(axis=1)
        distances = (
            np.minimum(distances, seed_distances) if len(seeds) > 1 else seed_distances
        )
    centres = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        non_empty_clusters, labels = np.unique(
            _nearest_centre(points, centres), return_inverse=True
        )
        membership = labels == np.arange(len(non_empty_clusters))[:, None]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres, labels


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _prepare_vectors(df: DataFrame, dimensions: int, spread: bool = False) -> DataFrame:
    """Return one valid row per vec_id. `spread` repartitions so Spark won't coalesce small but compute-heavy partitions."""
    valid_df = _filter_valid_vectors(df).filter(F.size("embedding") == dimensions)
    if spread:
        valid_df = valid_df.repartition(
            2 * df.sparkSession.sparkContext.defaultParallelism, "vec_id"
        )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(
    batch: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch["embedding"]), np.float64).reshape(
        -1, dimensions
    )


def _to_numpy_columns(
    batch: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        batch["vec_id"].to_numpy(),
        batch["leaf"].to_numpy(),
        _to_embedding_matrix(batch, dimensions),
    )


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _QUERY_BLOCK_SIZE)
        for batch in batches
        for start in range(0, len(batch), _QUERY_BLOCK_SIZE)
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(candidates_df, ["query_id"], "score, vec_id", k, "rank")
