"""Near-duplicate removal with SimHash, using vantage-point (VP) trees for an exact Hamming radius search.

A VP-tree partitions the distinct fingerprints into shards by Hamming distance from its vantage points. By the
triangle inequality, a fingerprint can only have a neighbour across a boundary that it is close to, so it is routed
only to the shards that its search radius overlaps. Within each shard, a local tree splits further into small leaves.

Two trees are built, each measuring distance on one half of the bits. Fingerprints within three bits of each other
are within one bit in at least one half, and that smaller radius overlaps far fewer boundaries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from vitalstrata.llm.building_blocks import broadcast_if_small
from vitalstrata.llm.shards import search_shards
from vitalstrata.llm.texts import WordBatch, limit_batch_bytes, sizes_to_offsets
from vitalstrata.operators.components import find_component_roots
from vitalstrata.session import materialize

SEED = 42
SHARD_SIZE = 500_000
MAX_TREE_SAMPLE = 4_000_000
_SAMPLE_PER_SHARD = 128
_MIN_SHARD_SIZE = 4_096
_LEAF_SIZE = 96
_BATCHES_PER_TRAVERSAL = 25
_LOW_32_BITS_MASK = np.uint64(0xFFFF_FFFF)
_VANTAGE_TRIALS = 4
_NUM_SALTS = 64
_MAX_BUFFERED_EDGES = 1_000_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id and the 64-bit SimHash `fingerprint` of each row's full text, as a signed long.

    ASCII letters are lowercased, and each shingle's words are joined with spaces and hashed with XXH64. A bit is set
    if it is set in more than half of the hashes, including repeats. A text shorter than `shingle_words` is a single
    shingle; null or blank text has fingerprint 0. Every input row produces one output row, regardless of its doc_id.
    Other columns are ignored.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            fingerprints = _compute_simhash(WordBatch.of(batch["text"]), shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance `max_distance` exactly once.

    Each fingerprint is identified by its minimum doc_id, and pairs are returned as doc_id and other_id, smaller first.
    Rows with a null doc_id or fingerprint are ignored. Each task holds about `shard_size` fingerprints, and the trees
    are fitted on a sample of at most MAX_TREE_SAMPLE fingerprints.
    """
    edges = _find_similarity_edges(
        _group_by_fingerprint(fingerprints), max_distance, shard_size, lambda x: x
    )
    return edges.select(
        least("node", "other").alias("doc_id"),
        greatest("node", "other").alias("other_id"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id, the minimum doc_id in each connected component of near-duplicates.

    Exact duplicates share a fingerprint and are searched only once. Null and blank texts are duplicates of each
    other. A repeated doc_id is counted once, using its minimum fingerprint, and rows with a null doc_id are ignored.
    Other columns are ignored; empty input produces empty output.
    """
    return _build_duplicate_groups(docs, shingle_words, max_distance, shard_size).drop(
        "rows"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum doc_id in each group from `near_duplicate_groups`, preserving all columns.

    A repeated doc_id is deduplicated to one row. Rows with a null doc_id are all kept.
    """
    duplicates = _build_duplicate_groups(
        docs, shingle_words, max_distance, SHARD_SIZE
    ).filter("doc_id != component_id OR rows > 1")
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS stays")
    )
    unique_docs = docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = docs.join(repeated_ids, "doc_id", "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = repeated_rows.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return the duplicate groups with a `rows` count per doc_id. The join on fingerprint is salted to avoid skew."""
    by_id = compute_fingerprints(
        docs.filter(isnotnull("doc_id")), shingle_words
    ).groupBy("doc_id")
    fingerprints = materialize(
        by_id.agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("rows"))
    )
    groups = _group_by_fingerprint(fingerprints)
    roots = find_component_roots(
        _find_similarity_edges(groups, radius, shard_size, _reduce_to_spanning_edges),
        [],
    )
    salts = F.filter(
        lit(list(range(_NUM_SALTS))), lambda salt: getbit("salts", salt) == 1
    )
    # Most fingerprints belong to a single document, so compute its salt directly instead of scanning the bitmask.
    salts = when(bit_count("salts") == 1, array(_salt("node"))).otherwise(salts)
    components = groups.join(roots, "node", "left").select(
        "fingerprint",
        explode(salts).alias("salt"),
        coalesce("root", "node").alias("component_id"),
    )
    members = fingerprints.withColumn("salt", _salt("doc_id")).join(
        components, ["fingerprint", "salt"]
    )
    return members.select("doc_id", "fingerprint", "component_id", "rows")


def _salt(id_col: str) -> Column:
    return pmod(F.hash(id_col), lit(_NUM_SALTS))


def _compute_simhash(words: WordBatch, shingle_words: int) -> np.ndarray:
    num_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx = np.repeat(np.arange(len(num_shingles)), num_shingles)
    first_word = (
        np.arange(len(text_idx))
        + (words.bounds - sizes_to_offsets(num_shingles))[text_idx]
    )
    starts = words.starts[first_word]
    stops = (
        words.starts[np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:stop], SEED)
        for start, stop in zip(starts.data, stops.data, strict=True)
    )
    # Deriving bit counts from a histogram of byte values is much cheaper than counting bit by bit.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(num_shingles)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in np.fromiter(hashes, "<u8", len(text_idx))
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > num_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance over the bits in `mask`, together with the search radius for that distance."""

    mask: np.uint64
    radius: int

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & self.mask)


@dataclass(frozen=True)
class _Leaf:
    number: int
    members: np.ndarray


@dataclass(frozen=True)
class _Split:
    """Internal node: fingerprints within `boundary` of the vantage point go to `inner`, the rest to `outer`."""

    metric: _HammingMetric
    vantage: np.uint64
    boundary: int
    inner: "_Split | _Leaf"
    outer: "_Split | _Leaf"


def _build_tree_metrics(radius: int) -> list[tuple[_HammingMetric, _HammingMetric]]:
    """Return each tree's 32-bit metric, paired with a 64-bit fallback for points that are equal in that half."""
    low = _HammingMetric(_LOW_32_BITS_MASK, radius // 2)
    high = _HammingMetric(~_LOW_32_BITS_MASK, radius - radius // 2 - 1)
    return [
        (half, _HammingMetric(~np.uint64(0), radius))
        for half in (low, high)
        if half.radius >= 0
    ]


def _build_vp_tree(
    points: np.ndarray,
    metrics: Sequence[_HammingMetric],
    leaf_size: int,
    keep_members: bool = True,
) -> _Split | _Leaf:
    """Build a VP-tree over distinct points, trying a few vantage points per node and taking the most balanced split."""
    leaf_ids = count()

    def build_subtree(members: np.ndarray) -> _Split | _Leaf:
        if len(members) <= leaf_size:
            return _Leaf(next(leaf_ids), members if keep_members else members[:0])
        node_points = points[members]
        metric = next(
            metric
            for metric in metrics
            if metric.between(node_points, node_points[0]).any()
        )
        candidates = node_points[:: max(1, len(node_points) // _VANTAGE_TRIALS)]
        distances = metric.between(candidates[:, None], node_points)
        inner_counts = np.array(
            [np.bincount(row, minlength=65).cumsum() for row in distances]
        )
        best, boundary = np.unravel_index(
            np.abs(2 * inner_counts - len(node_points)).argmin(), inner_counts.shape
        )
        is_inner = distances[best] <= boundary
        return _Split(
            metric,
            candidates[best],
            int(boundary),
            build_subtree(members[is_inner]),
            build_subtree(members[~is_inner]),
        )

    return build_subtree(np.arange(len(points)))


def _find_candidate_leaves(
    tree: _Split | _Leaf, queries: np.ndarray, overlap: bool = True
) -> Iterator[tuple[_Leaf, np.ndarray]]:
    """Yield each leaf that may contain a neighbour of some queries, with the indices of those queries.

    If `overlap` is False, each query reaches only its home leaf, the one it would be stored in.
    """
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        if isinstance(node, _Leaf):
            yield node, query_indices
            continue
        distances = node.metric.between(queries[query_indices], node.vantage)
        radius = node.metric.radius * overlap
        children = (
            (node.inner, query_indices[distances <= node.boundary + radius]),
            (node.outer, query_indices[distances > node.boundary - radius]),
        )
        stack += [child for child in children if len(child[1])]


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint, with its minimum doc_id as `node` and a bitmask of its documents' `salts`."""
    salts = bit_or(call_function("shiftleft", lit(1).cast("long"), _salt("doc_id")))
    grouped = fingerprints.dropna(subset=["doc_id", "fingerprint"]).groupBy(
        "fingerprint"
    )
    return materialize(
        grouped.agg(F.min("doc_id").cast("long").alias("node"), salts.alias("salts"))
    )


def _fit_shard_trees(
    groups: DataFrame, radius: int, shard_size: int
) -> tuple[list[_Split | _Leaf], int]:
    """Fit the partitioning trees on a sample and return them with the approximate number of shards per tree.

    The shard count is chosen to keep every core busy.
    """
    total = groups.count()
    num_cores = groups.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total / shard_size), min(2 * num_cores, total // _MIN_SHARD_SIZE), 1
    )
    fraction = (
        min(_SAMPLE_PER_SHARD * num_shards, MAX_TREE_SAMPLE) / total
        if num_shards > 1
        else 0
    )
    sample = groups.filter(
        pmod(xxhash64("fingerprint"), lit(1 << 40)) < fraction * (1 << 40)
    ).select("fingerprint")
    points = np.sort(_get_unsigned_fingerprints(sample.toArrow()))
    leaf_size = max(1, math.ceil(1.3 * len(points) / num_shards))
    return [
        _build_vp_tree(points, metrics, leaf_size, keep_members=False)
        for metrics in _build_tree_metrics(radius)
    ], num_shards


def _find_similarity_edges(
    groups: DataFrame,
    radius: int,
    shard_size: int,
    reduce_edges: Callable[[EdgeBatches], EdgeBatches],
) -> DataFrame:
    """Return (node, other) edges between all fingerprint groups within `radius` of each other.

    `reduce_edges` is applied to the edges of each query batch before the task emits them.
    """
    (trees, num_shards), metrics = _fit_shard_trees(
        groups, radius, shard_size
    ), _build_tree_metrics(radius)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_idx, tree in enumerate(trees):
                row_indices, leaf_ids, is_home = _route_to_leaves(
                    tree, _get_unsigned_fingerprints(batch)
                )
                routed = batch.take(row_indices).append_column(
                    "shard", pa.array(2 * leaf_ids + tree_idx)
                )
                yield routed.append_column("at_home", pa.array(is_home))

    def search_shard(
        index_rows: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        points = _get_unsigned_fingerprints(index_rows)
        nodes = index_rows["node"].to_numpy()
        tree_idx = index_rows["shard"][0].as_py() % 2
        local_tree = _build_vp_tree(points, metrics[tree_idx], _LEAF_SIZE)
        low_metric = metrics[0][0]

        def find_neighbours(query_rows: pa.Table) -> EdgeBatches:
            queries = _get_unsigned_fingerprints(query_rows)
            query_nodes = query_rows["node"].to_numpy()
            is_remote = ~query_rows["at_home"].to_numpy()
            for leaf, query_indices in _find_candidate_leaves(local_tree, queries):
                matches = np.flatnonzero(
                    np.bitwise_count(
                        points[leaf.members, None] ^ queries[query_indices]
                    )
                    <= radius
                )
                point_idx = leaf.members[matches // len(query_indices)]
                query_idx = query_indices[matches % len(query_indices)]
                # Deduplicate: the second tree skips pairs the first can find, and same-shard pairs match twice.
                belongs_to_tree = (
                    low_metric.between(points[point_idx], queries[query_idx])
                    > low_metric.radius
                ) == tree_idx
                should_emit = belongs_to_tree & (
                    is_remote[query_idx] | (points[point_idx] < queries[query_idx])
                )
                yield query_nodes[query_idx[should_emit]], nodes[point_idx[should_emit]]

        for batches in batched(query_batches, _BATCHES_PER_TRAVERSAL):
            edges = [
                np.stack(endpoints)
                for endpoints in reduce_edges(
                    find_neighbours(pa.Table.from_batches(batches))
                )
            ]
            yield pa.record_batch(list(np.hstack(edges)), names=["node", "other"])

    routed = groups.drop("salts").mapInArrow(
        route_batches, "fingerprint bigint, node bigint, shard bigint, at_home boolean"
    )
    return search_shards(
        routed.filter("at_home"),
        routed,
        search_shard,
        "node bigint, other bigint",
        len(trees) * num_shards,
    )


def _route_to_leaves(
    tree: _Split | _Leaf, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of point index, target leaf ID and whether the target is the point's home leaf.

    Points are routed in only one direction between any two leaves, so each pair is found once. The direction depends
    on the parity of the leaf IDs, which balances the load.
    """
    home_ids = np.zeros(len(points), np.int64)
    for leaf, indices in _find_candidate_leaves(tree, points, overlap=False):
        home_ids[indices] = leaf.number
    candidates = [
        (indices, np.full(len(indices), leaf.number))
        for leaf, indices in _find_candidate_leaves(tree, points)
    ]
    row_indices, leaf_ids = (
        np.concatenate(parts) for parts in zip(*candidates, strict=True)
    )
    is_home = home_ids[row_indices] == leaf_ids
    is_routed = is_home | (
        (home_ids[row_indices] < leaf_ids)
        == ((home_ids[row_indices] + leaf_ids) % 2 == 0)
    )
    return row_indices[is_routed], leaf_ids[is_routed], is_home[is_routed]


def _reduce_to_spanning_edges(edge_batches: EdgeBatches) -> EdgeBatches:
    """Reduce edges to a spanning forest, incrementally so that dense components do not exhaust memory."""
    buffer, num_pending = [], 0
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        num_pending += len(endpoints[0])
        if num_pending > _MAX_BUFFERED_EDGES:
            buffer = [_to_star_edges(np.hstack(buffer))]
            num_pending = 0
    yield tuple(_to_star_edges(np.hstack(buffer)))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array into edges from each node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return np.stack((nodes[is_child], nodes[root][is_child]))


def _get_unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
