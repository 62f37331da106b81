"""Encode texts as token IDs using a `tokenizers` JSON file."""

import hashlib
import os
from array import array
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from vitalstrata.llm.texts import (
    SPACE,
    split_at_offsets,
    sizes_to_offsets,
    to_utf8_buffer,
)

MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 128
_ID_LISTS = pa.large_list(pa.uint32())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with the job, so executors do not need the file.

    `version` combines the file name with a content hash, so changing the file produces a new version.
    """

    version: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )


class Encoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer never merges a word with the whitespace after it. Texts are split into chunks at
    those boundaries and only uncached chunks are tokenized, which is many times faster. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _can_split_at_whitespace(self._tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets of each text. Nulls are treated as empty strings."""
        if self._token_bytes is None:
            return self._tokenize(texts.fill_null(""))
        data, offsets = to_utf8_buffer(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = split_at_offsets(data, split_points).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LISTS
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        if (
            len(self._chunks) > MAX_CACHED_CHUNKS
            or self._chunks.nbytes > 32 * MAX_CACHED_CHUNKS
        ):
            self._forget()
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_chunks(cache_misses)])
        return self._ids.take(cache_indices)

    def _tokenize_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks that meet at a safe split point in one call, then separate them using token byte lengths."""
        data, offsets = to_utf8_buffer(chunks)
        is_batch_start = ~_find_safe_split_points(data)[offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        ids, _ = self._tokenize(
            split_at_offsets(data, offsets[is_batch_start]).cast(pa.large_string())
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)


def _can_split_at_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that tokens are unmodified byte ranges of the text and never span a word and the whitespace after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by ID. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in `data` where a space or line feed is guaranteed to follow non-whitespace."""
    candidates = (
        np.flatnonzero(
            ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (data[:-1] > SPACE)
        )
        + 1
    )
    after_multibyte = candidates[data[candidates - 1] >= 0x80]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[candidates] = True
    is_safe[after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]] = (
        False
    )
    return is_safe
