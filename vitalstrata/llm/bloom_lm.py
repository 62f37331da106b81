"""An n-gram language model in a log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language
models: tera-scale LMs on the cheap", 2007).

A count c is quantised to the level 1 + floor(log2 c), and the n-gram is inserted once for every level up to that.
A lookup probes successive levels until one is absent. False positives are rare and can only overestimate a count.

The probability of a token given a context h is (c(h, token) + a * p) / (c(h) + a), where p is its probability given
the next shorter context. The prior strength a grows as a power of c(h), like the number of distinct continuations.

The filter is sharded. A model within the size limit is memory-mapped on every executor; a larger one stays
distributed, and lookup keys are shuffled to its shards. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from vitalstrata.llm.shards import (
    SharedBytes,
    mounted_folder,
    store_file,
    get_memory_view,
    search_shards,
)
from vitalstrata.llm.texts import (
    WordBatch,
    limit_batch_bytes,
    sizes_to_offsets,
    iter_runs,
    mix64,
)
from vitalstrata.session import materialize

MAX_BROADCAST_BYTES = 512 << 20
# Without a mounted folder, the model is broadcast through the driver, so it must be small.
MAX_COLLECTED_BYTES = 32 << 20
_BOUNDARY = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_PROBE = 4
_MAX_LEVEL = 62
_KEYS_PER_FLUSH = 1_500_000
_PACKED_KEY_BYTES = 3
_FAN_OUT = 4_096
_PARTIAL_COUNTS = "shard bigint, words binary, grams binary"
_ARRAYS = ("cells", "words", "counts")
_SHARDS = "shard bigint, cells binary, words binary, counts binary, tokens bigint"
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Estimated count for each level: the geometric mean of the bounds of its count range.
_LEVEL_COUNTS = np.sqrt(
    2.0 ** np.arange(-1, _MAX_LEVEL) * (2.0 ** np.arange(_MAX_LEVEL + 1) - 1)
)

# Maps an array of sorted keys to one value per key.
Lookup = Callable[[np.ndarray], np.ndarray]
# Sorted, distinct keys and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. A context seen c times gives the shorter context `strength * c ** growth` pseudo-counts."""

    strength: float = 20.0
    growth: float = 0.7


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata needed by every task: the layout, the training token count and the vocabulary size."""

    order: int
    shards: int
    key_bits: int
    tokens: int = 0
    vocabulary: int = 0

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard ID. Keys are range-partitioned, so sorted keys are grouped by shard."""
        return ((keys >> 32) * self.shards >> 32).view(np.int64)


@dataclass(frozen=True)
class BloomModel:
    """A trained model. `shards` has one row per filter shard, including the exact counts of that shard's unigrams."""

    summary: ModelSummary
    shards: DataFrame
    size_bytes: int


def train(
    docs: DataFrame, order: int = 3, bits_per_entry: int = 8, shard_bytes: int = 4 << 20
) -> BloomModel:
    """Train a model on all n-grams up to `order`, with no count cutoff. The filter is sized to fit its entries.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are identified by a
    64-bit hash. Duplicate rows are counted, and null text is treated as empty. There is one shard, built by one task,
    per `shard_bytes` of text. Other columns are ignored. Empty input produces an empty model.
    """
    text_bytes = (
        docs.select(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    # Higher-order n-grams get just enough key bits to keep collisions far rarer than the filter's false positives.
    layout = ModelSummary(
        order,
        math.ceil(text_bytes / shard_bytes),
        min(64, (order * text_bytes).bit_length() + 10),
    )
    # With very many shards, each task would emit only a few keys per shard, so shuffle by coarser key ranges first.
    coarse_layout = replace(layout, shards=min(layout.shards, _FAN_OUT))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_batches = (
            _NGrams(batch["text"], layout) for batch in limit_batch_bytes(batches)
        )
        for chunk in _batch_by_key_count(
            ngram_batches, lambda grams: order * len(grams.places)
        ):
            words = np.concatenate([grams.keys[0] for grams in chunk])
            ngram_keys = np.concatenate(
                [words[:0], *(keys for grams in chunk for keys in grams.longer_keys())]
            )
            yield _partition_by_shard(
                np.unique(words, return_counts=True),
                np.unique(ngram_keys, return_counts=True),
                coarse_layout,
            )

    def reshard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches,
            _batch_by_key_count(
                batches, lambda batch: batch.nbytes // _PACKED_KEY_BYTES
            ),
        ):
            yield _partition_by_shard(
                _merge_counts(chunk["words"]), _merge_counts(chunk["grams"]), layout
            )

    def build_shard(partials: pa.Table) -> pa.Table:
        (words, word_counts), (grams, gram_counts) = _merge_counts(
            partials["words"]
        ), _merge_counts(partials["grams"])
        cells = _build_bloom_filter(
            np.concatenate((words, grams)),
            np.concatenate((word_counts, gram_counts)),
            bits_per_entry,
        )
        blobs = {
            "cells": cells.tobytes(),
            "words": words.tobytes(),
            "counts": word_counts.tobytes(),
        }
        return pa.Table.from_pylist(
            [
                {
                    "shard": partials["shard"][0].as_py(),
                    **blobs,
                    "tokens": int(word_counts.sum()),
                }
            ]
        )

    counts_df = docs.select("text").mapInArrow(count_ngrams, _PARTIAL_COUNTS)
    if coarse_layout != layout:
        counts_df = (
            counts_df.hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(reshard_counts, _PARTIAL_COUNTS)
        )
    shards_df = materialize(
        counts_df.groupBy("shard").applyInArrow(build_shard, _SHARDS)
    )
    totals = shards_df.select(
        F.sum("tokens"), F.sum(length("words")), F.sum(length("cells"))
    ).first()
    num_tokens, word_bytes, cell_bytes = (total or 0 for total in totals)
    summary = replace(layout, tokens=num_tokens, vocabulary=word_bytes // 8)
    return BloomModel(summary, shards_df, cell_bytes + 2 * word_bytes)


def score(
    docs: DataFrame,
    model: BloomModel,
    smoothing: Smoothing | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score each document, returning doc_id, n_tokens, n_known, base_score and score.

    score is the log10 probability of the whole text under the model, and base_score is the same under exact unigram
    counts with add-0.5 smoothing. n_known counts the tokens seen in training. Each input row produces one output row,
    regardless of doc_id. Null or blank text consists of the end token only. Other columns are ignored.

    A model of up to `max_broadcast_bytes` is written to the shared folder by the executors and is not cleaned up.
    """
    summary, smoothing = model.summary, smoothing or Smoothing()
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    folder = mounted_folder(docs.sparkSession, "language-model")
    if model.size_bytes > max_broadcast_bytes or (
        not folder and model.size_bytes > MAX_COLLECTED_BYTES
    ):
        return _score_distributed(texts_df, model, smoothing)

    def store_shard(
        store: Callable[[bytes], str | SharedBytes], row: Row
    ) -> tuple[int, tuple]:
        spans = pairwise(accumulate((len(row[name]) for name in _ARRAYS), initial=0))
        handle = store(b"".join(row[name] for name in _ARRAYS))
        return row["shard"], (
            handle,
            dict(zip(_ARRAYS, starmap(slice, spans), strict=True)),
        )

    if folder:
        shard_refs = model.shards.rdd.map(
            partial(store_shard, partial(store_file, folder))
        ).collectAsMap()
    else:
        broadcast = partial(SharedBytes, docs.sparkSession.sparkContext)
        shard_refs = dict(
            store_shard(broadcast, row) for row in model.shards.toLocalIterator()
        )

    def load_shard(
        handle: str | SharedBytes, spans: dict[str, slice]
    ) -> dict[str, memoryview]:
        buffer = get_memory_view(handle)
        return {name: buffer[span] for name, span in spans.items()}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_shards = _Shards(
            {shard: load_shard(*ref) for shard, ref in shard_refs.items()}, summary
        )
        for batch in limit_batch_bytes(batches):
            yield _score_batch(
                batch,
                summary,
                smoothing,
                local_shards.levels,
                local_shards.exact_counts,
            )

    return texts_df.mapInArrow(score_batches, _SCORES)


class _NGrams:
    """Each token's position in its text (`places`) and the keys of the n-grams of every order that end at it.

    The end token doubles as the start token. `usable[n]` masks out n-grams that extend back past the start token.
    """

    def __init__(self, texts: pa.Array, layout: ModelSummary) -> None:
        words = WordBatch.of(texts)
        tokens = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY)
        self.offsets = sizes_to_offsets(words.counts + 1)
        self.places = np.arange(len(tokens)) - np.repeat(
            self.offsets[:-1], words.counts + 1
        )
        self.keys = [tokens]
        unused_bits = 64 - layout.key_bits
        for _ in range(1, layout.order):
            self.keys.append(
                mix64(mix64(np.roll(self.keys[-1], 1)) + tokens)
                >> unused_bits
                << unused_bits
            )
        self.usable = [
            self.places >= context_len - 1 for context_len in range(layout.order)
        ]

    def longer_keys(self) -> list[np.ndarray]:
        """Return the keys of all n-grams of two or more tokens."""
        return [
            keys[mask]
            for keys, mask in zip(self.keys[1:], self.usable[1:], strict=True)
        ]


class _Shards:
    """In-memory model shards. Missing shards are treated as empty. Lookups are fastest with keys grouped by shard."""

    def __init__(
        self, rows: Mapping[int, Mapping[str, bytes]], summary: ModelSummary
    ) -> None:
        self._rows, self._summary = rows, summary

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's quantised count: the number of consecutive levels present in the filter."""
        levels = np.zeros(len(keys), np.int64)
        shard_ids = self._summary.shard_of(keys)
        active = np.flatnonzero(np.isin(shard_ids, list(self._rows)))
        for level in range(1, _MAX_LEVEL + 1):
            hashes, masks = _compute_probes(keys[active], level)
            probed_cells = np.zeros_like(masks)
            for start, stop in iter_runs(shard_ids[active]):
                cells = self._array(shard_ids[active[start]], "cells")
                probed_cells[start:stop] = cells[
                    _cell_index(hashes[start:stop], len(cells))
                ]
            active = active[probed_cells & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact training count of each unigram key."""
        counts = np.zeros(len(keys), np.int64)
        shard_ids = self._summary.shard_of(keys)
        for start, stop in iter_runs(shard_ids):
            if shard_ids[start] in self._rows and len(
                words := self._array(shard_ids[start], "words")
            ):
                idx = np.searchsorted(words, keys[start:stop]) % len(words)
                counts[start:stop] = self._array(shard_ids[start], "counts")[idx] * (
                    words[idx] == keys[start:stop]
                )
        return counts

    def _array(self, shard: int, name: str) -> np.ndarray:
        return np.frombuffer(self._rows[shard][name], np.uint64)


def _score_batch(
    batch: pa.RecordBatch,
    summary: ModelSummary,
    smoothing: Smoothing,
    get_levels: Lookup,
    get_counts: Lookup,
) -> pa.RecordBatch:
    grams = _NGrams(batch["text"], summary)
    words, inverse = np.unique(grams.keys[0], return_inverse=True)
    exact_counts = get_counts(words)[inverse]
    levels = get_levels(words)[inverse]
    total = summary.tokens + 0.5 * (summary.vocabulary + 1)
    probability = (np.minimum(_LEVEL_COUNTS[levels], summary.tokens) + 0.5) / total
    for keys, mask in zip(grams.keys[1:], grams.usable[1:], strict=True):
        context_levels = np.roll(levels, 1) * mask
        # An n-gram is never more frequent than its prefix or suffix. This bound avoids most probes and false positives.
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels)
        unique_keys, inverse = np.unique(keys[candidates], return_inverse=True)
        levels[candidates] = np.minimum(
            levels[candidates], get_levels(unique_keys)[inverse]
        )
        prior = (smoothing.strength * np.maximum(_LEVEL_COUNTS, 1) ** smoothing.growth)[
            context_levels
        ]
        probability = (_LEVEL_COUNTS[levels] + prior * probability) / (
            _LEVEL_COUNTS[context_levels] + prior
        )
    base_scores = np.log10((exact_counts + 0.5) / total)
    per_token = {
        "n_known": np.sign(exact_counts),
        "base_score": base_scores,
        "score": np.log10(probability),
    }
    per_doc = {
        name: np.add.reduceat(values, grams.offsets[:-1])
        for name, values in per_token.items()
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": np.diff(grams.offsets)} | per_doc
    )


def _score_distributed(
    texts_df: DataFrame, model: BloomModel, smoothing: Smoothing
) -> DataFrame:
    """Score blocks of texts by shuffling each block's distinct keys to their shards and joining the results back."""
    summary = model.summary

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            yield pa.record_batch(
                {
                    "docs": pa.ListArray.from_arrays(
                        [0, len(batch)], batch.to_struct_array()
                    )
                }
            )

    def build_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = _NGrams(row["docs"].values.field("text"), summary)
            keys, _ = np.unique(
                np.concatenate([grams.keys[0], *grams.longer_keys()]),
                return_counts=True,
            )
            shard_ids, block_id = summary.shard_of(keys), row["block"].as_py()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": int(shard_ids[a]),
                        "block": block_id,
                        "keys": _serialize_counts(keys[a:b]),
                    }
                    for a, b in iter_runs(shard_ids)
                ]
            )

    def lookup_keys(
        shard_table: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        local_shards = _Shards(
            {row["shard"]: row for row in shard_table.to_pylist()}, summary
        )
        for batch in query_batches:
            query_keys = [
                _deserialize_counts(blob, 1)[0] for blob in batch["keys"].to_pylist()
            ]
            keys = np.concatenate(query_keys)
            key_stats = np.stack(
                [
                    keys,
                    local_shards.levels(keys).view(np.uint64),
                    local_shards.exact_counts(keys).view(np.uint64),
                ]
            )
            results = [
                _serialize_counts(*key_stats[:, a:b])
                for a, b in pairwise(sizes_to_offsets(list(map(len, query_keys))))
            ]
            yield pa.record_batch({"block": batch["block"], "answer": results})

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            results = [
                _deserialize_counts(blob, 3) for blob in row["answers"].as_py() or []
            ]
            key_stats = np.hstack(
                sorted(results, key=lambda part: part[0, 0])
                or [np.zeros((3, 1), np.uint64)]
            )
            batch = pa.RecordBatch.from_struct_array(row["docs"].values)
            yield _score_batch(
                batch,
                summary,
                smoothing,
                _make_lookup(key_stats[0], key_stats[1]),
                _make_lookup(key_stats[0], key_stats[2]),
            )

    blocks_df = texts_df.mapInArrow(
        to_blocks, "docs array<struct<doc_id: bigint, text: string>>"
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    queries_df = blocks_df.mapInArrow(
        build_queries, "shard bigint, block bigint, keys binary"
    )
    results_df = search_shards(
        model.shards,
        queries_df,
        lookup_keys,
        "block bigint, answer binary",
        summary.shards,
    )
    block_results_df = results_df.groupBy("block").agg(
        collect_list("answer").alias("answers")
    )
    return blocks_df.join(block_results_df.hint("merge"), "block", "left").mapInArrow(
        score_blocks, _SCORES
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _make_lookup(sorted_keys: np.ndarray, values: np.ndarray) -> Lookup:
    def lookup(keys: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(sorted_keys, keys) % len(sorted_keys)
        return values[idx].view(np.int64) * (sorted_keys[idx] == keys)

    return lookup


def _compute_probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell hash and bit mask at `level`. The bits share one 64-bit cell, so a probe is one read."""
    hashes = mix64(keys + mix64(np.array([level], np.uint64)))
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return hashes >> 32, masks


def _cell_index(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes * cells >> 32).view(np.int64)


def _build_bloom_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    _, levels = np.frexp(counts)
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes, masks = _compute_probes(keys, level)
        np.bitwise_or.at(cells, _cell_index(hashes, len(cells)), masks)
    return cells


def _batch_by_key_count[T](
    items: Iterable[T], count_keys: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into lists of about _KEYS_PER_FLUSH keys."""
    buffer, num_keys = [], 0
    for item in items:
        buffer.append(item)
        num_keys += count_keys(item)
        if num_keys >= _KEYS_PER_FLUSH:
            yield buffer
            buffer, num_keys = [], 0
    if buffer:
        yield buffer


def _partition_by_shard(
    words: KeyCounts, grams: KeyCounts, layout: ModelSummary
) -> pa.RecordBatch:
    """Return one row per shard with its serialized unigram and higher-order n-gram counts."""
    rows: dict[int, dict] = {}
    for column, (keys, counts) in (("words", words), ("grams", grams)):
        shard_ids = layout.shard_of(keys)
        for start, stop in iter_runs(shard_ids):
            shard = int(shard_ids[start])
            rows.setdefault(shard, {"shard": shard})[column] = _serialize_counts(
                keys[start:stop], counts[start:stop]
            )
    schema = pa.schema(
        {"shard": pa.int64(), "words": pa.binary(), "grams": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(list(rows.values()), schema)


def _merge_counts(blobs: pa.ChunkedArray) -> KeyCounts:
    """Merge serialized partial counts into sorted, distinct keys and their total counts."""
    partials = [_deserialize_counts(blob, 2) for blob in blobs.drop_null().to_pylist()]
    keys, counts = np.hstack(partials or [np.zeros((2, 0), np.uint64)])
    del partials
    sort_idx = np.argsort(keys)
    keys, counts = keys[sort_idx], counts[sort_idx]
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _serialize_counts(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress sorted keys and their values. Keys are delta-encoded; the deltas are small, so byte shuffling helps."""
    columns = np.stack(
        [
            np.diff(keys, prepend=np.uint64(0)),
            *(value.astype(np.uint64) for value in values),
        ]
    )
    return zstandard.compress(
        columns.view(np.uint8)
        .reshape(len(columns), -1, 8)
        .transpose(0, 2, 1)
        .tobytes(),
        1,
    )


def _deserialize_counts(blob: bytes, num_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        num_columns, 8, -1
    )
    columns = (
        byte_planes.transpose(0, 2, 1).copy().view(np.uint64).reshape(num_columns, -1)
    )
    columns[0] = np.cumsum(columns[0])
    return columns
