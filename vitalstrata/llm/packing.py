"""Sequence packing with best-fit decreasing, reporting a lower bound and optimality gap for the result.

Document chunks (pieces) are hash-partitioned into partitions of bounded size. Each partition is packed independently,
and its sequence count is compared with a lower bound from dual feasible functions (Fekete and Schepers, "New classes
of fast lower bounds for bin packing problems", 2001). A partition that meets its bound is optimal and left unchanged.
Partitions with a gap are paired, and the pieces of their least-filled sequences are pooled and repacked.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from vitalstrata.llm.building_blocks import staged
from vitalstrata.llm.texts import limit_batch_bytes, split_at_offsets, sizes_to_offsets
from vitalstrata.llm.tokenizing import Encoder, Vocabulary
from vitalstrata.session import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_LAYOUT_SCHEMA = "item bigint, length bigint, partition bigint, sequence_id bigint, offset bigint, bound bigint, gap bigint"

# Fractions of a partition pair's underfilled sequences, least filled first, that each exchange tries to repack.
_POOL_FRACTIONS = (1.0, 0.5, 0.1, 0.01)
_STAIRCASE_STEPS = range(1, 11)
_THRESHOLDS = 128


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces of `capacity` tokens; the first may be shorter.

    Returns doc_id, piece (zero-based), start, length, and ids as little-endian unsigned 32-bit integers. A null or
    empty text yields one piece containing only the end id. Rows are processed independently, so duplicate rows yield
    duplicate pieces and a null doc_id stays null. Invalid UTF-8 bytes are treated as replacement characters. Other
    columns are ignored; empty input returns an empty DataFrame.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.version, vocabulary.definition)
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in limit_batch_bytes(batches):
            encoder = encoder or Encoder(Vocabulary(*broadcast_vocab.value))
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_index = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_index = (
                np.arange(len(row_index)) - sizes_to_offsets(piece_counts)[row_index]
            )
            stop = (
                token_counts[row_index]
                - (piece_counts[row_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            data = (
                np.insert(ids, offsets[1:], end_id)
                .astype("<u4", copy=False)
                .view(np.uint8)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": split_at_offsets(
                        data, 4 * sizes_to_offsets(stop - start)
                    ).cast(pa.binary()),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    ).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 16_384,
    max_exchanges: int = 3,
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of `capacity` tokens, heuristically minimizing the sequence count.

    Adds sequence_id, offset (contiguous from 0), partition, bound (a lower bound on the partition's sequence count)
    and gap (the number of sequences above that bound). Existing columns with those names are replaced. Every row is
    packed, including duplicates; empty input returns an empty DataFrame. Raises ValueError unless all lengths are
    between 1 and `capacity`. Packing uses only the lengths: the other columns are staged once and shuffled once.
    """
    indexed_df = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("item")
    )
    indexed_df = staged(indexed_df, "pieces")
    items_df = indexed_df.select("item", col("row.length").cast("long").alias("length"))
    total_count, valid_count = items_df.select(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )
    partition_bits = math.ceil(math.log2(max(total_count / partition_pieces, 1)))

    def pack_partition(partition: pd.DataFrame) -> pd.DataFrame:
        return _with_optimality_gap(_best_fit_decreasing(partition, capacity), capacity)

    def repack_pair(pair: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pair.drop(columns="pair"), capacity)

    partitioned_df = items_df.withColumn(
        "partition", pmod(xxhash64("item"), lit(1 << partition_bits))
    )
    layout_df = materialize(
        partitioned_df.groupBy("partition").applyInPandas(
            pack_partition, _LAYOUT_SCHEMA
        )
    )
    for bit in range(min(partition_bits, max_exchanges)):
        with_gaps_df = layout_df.where("gap > 0")
        if with_gaps_df.isEmpty():
            break
        # Hypercube exchange: pair partitions whose ids differ in one bit, using a different bit each round.
        pairs = with_gaps_df.withColumn(
            "pair", col("partition").bitwiseOR(1 << bit)
        ).groupBy("pair")
        layout_df = materialize(
            layout_df.where("gap = 0").unionByName(
                pairs.applyInPandas(repack_pair, _LAYOUT_SCHEMA)
            )
        )
    added_columns = ("sequence_id", "offset", "partition", "bound", "gap")
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in added_columns
    ]
    # Use a shuffle hash join with the narrow layout as the build side, to avoid sorting the wide rows.
    return indexed_df.join(layout_df.hint("shuffle_hash"), "item").select(
        *passthrough_columns, *added_columns
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_chunk` output into one row per sequence, with ids, length, doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .withColumns(
            {
                "ids": concatenated_ids,
                "doc_ids": col("parts.doc_id"),
                "offsets": col("parts.offset"),
            }
        )
        .drop("parts")
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack `lengths`.

    A dual feasible function maps lengths so that any set that fits in a sequence still fits, so the mapped total
    gives a bound. This evaluates threshold functions, which drop short pieces and round long ones up to a full
    sequence, both alone and composed with staircase functions. The bounds are computed in integer arithmetic.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.unique(
        np.linspace(0, capacity // 2, _THRESHOLDS + 1).astype(np.int64)
    )[:, None]
    mapped = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    best_bound = -(-(mapped @ counts).max() // capacity)
    for steps in _STAIRCASE_STEPS:
        step, remainder = np.divmod(mapped * (steps + 1), capacity)
        scaled = np.where(remainder == 0, mapped * steps, step * capacity)
        best_bound = max(best_bound, -(-(scaled @ counts).max() // (steps * capacity)))
    return int(best_bound)


def _best_fit_decreasing(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign items, longest first, to the sequence with the tightest fit. A sequence takes its first item's id."""
    items = items.sort_values(["length", "item"], ascending=[False, True])
    residuals: list[int] = []
    sequences_by_residual = defaultdict(list)
    sequence_ids, offsets = [], []
    for item, length in zip(
        items["item"].tolist(), items["length"].tolist(), strict=True
    ):
        index = bisect_left(residuals, length)
        residual, sequence_id = capacity, item
        if index < len(residuals):
            residual = residuals[index]
            sequence_id = sequences_by_residual[residual].pop()
            if not sequences_by_residual[residual]:
                del residuals[index]
        if not sequences_by_residual[residual - length]:
            insort(residuals, residual - length)
        sequences_by_residual[residual - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - residual)
    return items.assign(sequence_id=sequence_ids, offset=offsets)


def _with_optimality_gap(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bound = lower_bound(partition["length"].to_numpy(), capacity)
    return partition.assign(bound=bound, gap=partition["sequence_id"].nunique() - bound)


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' least-filled sequences if that reduces their count, and reassign them round-robin."""
    partition_ids = np.unique(pair["partition"])
    sequence_lengths = (
        pair.groupby("sequence_id")["length"].sum().sort_values(kind="stable")
    )
    underfilled_ids = sequence_lengths.index[sequence_lengths < capacity]
    best_layout, max_saved = pair, 0
    for fraction in _POOL_FRACTIONS if len(partition_ids) > 1 else ():
        pooled_ids = underfilled_ids[: max(2, round(fraction * len(underfilled_ids)))]
        is_pooled = pair["sequence_id"].isin(pooled_ids)
        repacked = _best_fit_decreasing(pair[is_pooled], capacity)
        sequence_index, repacked_ids = pd.factorize(repacked["sequence_id"])
        if len(pooled_ids) - len(repacked_ids) > max_saved:
            max_saved = len(pooled_ids) - len(repacked_ids)
            best_layout = pd.concat(
                [
                    pair[~is_pooled],
                    repacked.assign(partition=partition_ids[sequence_index % 2]),
                ]
            )
    if not max_saved:
        return pair
    return pd.concat(
        _with_optimality_gap(partition, capacity)
        for _, partition in best_layout.groupby("partition")
    )
