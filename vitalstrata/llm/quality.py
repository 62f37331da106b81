"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature, and ordered thresholds map the resulting score to grades:
P(grade > k) = sigmoid(score - threshold k). The features are the terms in a text and their stems, word shape
bigrams, and term repetition patterns. Stem features let the model generalize from a word in the training data to
its unseen inflections and compounds.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod

from vitalstrata.llm import ordinal
from vitalstrata.llm.building_blocks import hash_sample
from vitalstrata.llm.texts import (
    KEEP_CASE,
    LOWER_CASE,
    WordBatch,
    limit_batch_bytes,
    mix64,
)
from vitalstrata.session import materialize

FEATURE_BITS = 22
STEM_BYTES = (5, 7)
_BLOCK_ROWS = 500
_SCORE_COLUMNS = ("expected_grade", "tail_probability")

# Shape and repetition features are few and dense, so scale them up to regularize them less than individual terms.
_FREQUENCY_SCALE = 16.0
_TERM_TRANSLATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)
_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CHAR_CLASS_TRANSLATION = bytes.maketrans(
    _LETTERS + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, thresholds between adjacent grades, and the features with nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    penalty: float = 1.0,
    min_grade: float = -math.inf,
) -> OrdinalModel:
    """Fit a model on the `docs` that have a `grade` in `ratings`, by maximum likelihood with an L1 `penalty`.

    Pass `min_grade` if documents will be filtered on it, so that errors across that boundary get a higher weight.

    At most `max_rows` rated documents are used, sampled by the hash of their doc_id. Null ids and grades are ignored.
    Duplicate ratings resolve to the lowest grade, and duplicate doc_ids to the minimum text. Null text is treated as
    empty. Other columns are ignored. If no document is rated, the model has no grades.
    """
    graded_df = ratings.select("doc_id", col("grade").cast("double")).dropna()
    graded_df = (
        graded_df.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_df = materialize(hash_sample(graded_df, "doc_id", max_rows))
    texts_df = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sample_df), "doc_id"
    )
    texts_df = texts_df.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))

    def featurize_block(block: pa.Table) -> pa.Table:
        records = [
            {
                "first_id": batch["doc_id"][0].as_py(),
                "grades": batch["grade"].to_pylist(),
                "entries": _serialize_features(batch),
            }
            for batch in limit_batch_bytes(
                block.sort_by("doc_id").combine_chunks().to_batches()
            )
        ]
        return pa.Table.from_pylist(records)

    # Collect the sample block by block. Blocks are independent of the input partitioning, so the fit is too.
    num_blocks = sample_df.count() // _BLOCK_ROWS + 1
    partitioned_df = texts_df.withColumn(
        "block", pmod(F.hash("doc_id"), lit(num_blocks))
    ).repartitionById(num_blocks, "block")
    features_df = partitioned_df.groupBy("block").applyInArrow(
        featurize_block, "first_id bigint, grades array<double>, entries binary"
    )
    serialized_blocks = sorted(
        materialize(features_df).toLocalIterator(prefetchPartitions=True)
    )

    def iter_blocks() -> Iterator[ordinal.SparseBlock]:
        row_offset = 0
        for block in serialized_blocks:
            yield _deserialize_features(block["entries"], row_offset)
            row_offset += len(block["grades"])

    grades, levels = np.unique(
        [grade for block in serialized_blocks for grade in block["grades"]],
        return_inverse=True,
    )
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    min_level = int(np.searchsorted(grades, min_grade))
    return OrdinalModel(
        grades, *ordinal.fit(iter_blocks, levels, 1 << FEATURE_BITS, penalty, min_level)
    )


def with_quality(docs: DataFrame, model: OrdinalModel, min_grade: float) -> DataFrame:
    """Add expected_grade and tail_probability, the probability that the full text's grade is at least `min_grade`.

    Rows are scored independently. Input columns are preserved, except that those two are replaced if present. Null
    text is scored as empty text, using only the thresholds. A model without grades produces nulls.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for batch in limit_batch_bytes(batches):
            results = [pa.nulls(len(batch), pa.float64())] * 2
            if len(model.grades):
                rows, features, values = _extract_features(batch["text"])
                scores = np.bincount(rows, weights[features] * values, len(batch))
                probabilities = np.diff(
                    ordinal.sigmoid(model.thresholds - scores[:, None]),
                    prepend=0,
                    append=1,
                )
                results = [
                    pa.array(probabilities @ model.grades),
                    pa.array(probabilities @ (model.grades >= min_grade)),
                ]
            yield pa.record_batch(
                [*batch.columns, *results], names=[*batch.column_names, *_SCORE_COLUMNS]
            )

    input_df = docs.drop(*_SCORE_COLUMNS)
    # Rename columns temporarily, because `mapInArrow` cannot pass through a column with a dot in its name.
    renamed_df = input_df.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(input_df.columns)
        )
    )
    schema = renamed_df.withColumns(
        dict.fromkeys(_SCORE_COLUMNS, lit(None).cast("double"))
    ).schema
    return renamed_df.mapInArrow(score_batches, schema).toDF(
        *input_df.columns, *_SCORE_COLUMNS
    )


def select_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter `with_quality` output to tail_probability >= `min_probability`. A model without grades keeps all rows."""
    return with_quality(docs, model, min_grade).filter(
        coalesce("tail_probability", lit(1.0)) >= min_probability
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format, sorted by row: row indices, feature indices and values.

    Term and stem features are binary. Shape and repetition features are the scaled square root of their relative
    frequency in the text.
    """
    terms = WordBatch.of(texts, _TERM_TRANSLATION)
    words = WordBatch.of(texts, KEEP_CASE)
    hashes = terms.hashes()
    term_rows = terms.owners()
    word_rows = words.owners()
    repeats = (hashes == _lag_within_row(hashes, term_rows, 1)) + 2 * (
        hashes == _lag_within_row(hashes, term_rows, 2)
    )
    char_classes = np.frombuffer(_CHAR_CLASS_TRANSLATION, np.uint8).astype(np.uint64)
    starts = words.starts[:-1]
    ends = words.starts[1:] - 2
    first, second, last = (
        char_classes[words.data[positions]] for positions in (starts, starts + 1, ends)
    )
    shapes = first << 16 | second << 8 | last

    def count_features(
        rows: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = mix64(keys.astype(np.uint64)) >> (64 - FEATURE_BITS)
        return np.unique(
            rows << FEATURE_BITS | buckets.view(np.int64), return_counts=True
        )

    def compute_frequencies(
        rows: np.ndarray, keys: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_indices, counts = count_features(rows, keys)
        return flat_indices, _FREQUENCY_SCALE * np.sqrt(
            counts / totals[flat_indices >> FEATURE_BITS]
        )

    stem_indices = (
        count_features(term_rows[selection], keys)[0]
        for selection, keys in map(terms.stems, STEM_BYTES)
    )
    binary_indices = np.concatenate(
        (count_features(term_rows, hashes)[0], *stem_indices)
    )
    feature_groups = (
        (binary_indices, np.ones(len(binary_indices))),
        compute_frequencies(term_rows, repeats, terms.counts),
        compute_frequencies(
            word_rows,
            _lag_within_row(shapes, word_rows, 1) << 24 | shapes,
            words.counts,
        ),
    )
    flat_indices, values = (
        np.concatenate(parts) for parts in zip(*feature_groups, strict=True)
    )
    order = np.argsort(flat_indices, kind="stable")
    return (
        flat_indices[order] >> FEATURE_BITS,
        flat_indices[order] & ((1 << FEATURE_BITS) - 1),
        values[order],
    )


def _serialize_features(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch's features to compressed columnar bytes. The sample stays in this form throughout training."""
    rows, features, values = _extract_features(batch["text"])
    columns = (
        rows.astype(np.int32),
        features.astype(np.int32),
        values.astype(np.float32),
    )
    return zstandard.compress(b"".join(column.tobytes() for column in columns))


def _deserialize_features(blob: bytes, row_offset: int) -> ordinal.SparseBlock:
    rows, features, values = np.frombuffer(
        zstandard.decompress(blob), np.int32
    ).reshape(3, -1)
    return rows + row_offset, features, values.view(np.float32)


def _lag_within_row(values: np.ndarray, rows: np.ndarray, steps: int) -> np.ndarray:
    """Lag `values` by `steps` positions within each row, filling with 0."""
    shifted = np.zeros_like(values)
    shifted[steps:] = np.where(rows[steps:] == rows[:-steps], values[:-steps], 0)
    return shifted
