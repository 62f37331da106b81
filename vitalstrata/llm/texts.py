"""Vectorized text utilities for use within a task: size-limited batches, UTF-8 buffers and word splitting."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20
SPACE = ord(" ")

# Translation tables for `bytes.translate`. Both map ASCII whitespace to spaces; LOWER_CASE also lowercases A-Z.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = KEEP_CASE.lower()


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most BATCH_BYTES of `text`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_runs(sizes_to_offsets(sizes)[:-1] // BATCH_BYTES):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets of each text. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `data` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words and stored in flat arrays.

    `data` holds every word followed by one space. Word i starts at byte offset `starts[i]`, and text j contains the
    words from `bounds[j]` up to, but excluding, `bounds[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = LOWER_CASE) -> Self:
        """Split texts into words at every byte that `translation` maps to a space."""
        data, offsets = to_utf8_buffer(texts)
        data = np.frombuffer(
            np.insert(data, offsets[1:], SPACE).tobytes().translate(translation),
            np.uint8,
        )
        is_word_byte = data != SPACE
        is_word_end = np.concatenate(([False], is_word_byte[:-1] & ~is_word_byte[1:]))
        bounds = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        data = data[is_word_byte | is_word_end]
        return cls(
            data, np.concatenate(([0], np.flatnonzero(data == SPACE) + 1)), bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least `length` bytes (1 to 8) and those prefixes packed as integers."""
        word_indices = np.flatnonzero(np.diff(self.starts) > length)
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(self.data, (0, 8)), 8)
        return word_indices, windows[self.starts[word_indices]].view(
            "<u8"
        ).ravel() << 8 * (8 - length)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word in the batch is hashed only once."""
        encoded = split_at_offsets(self.data, self.starts).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]
