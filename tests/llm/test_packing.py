"""Tests for chunking and sequence packing: round trips, lower bounds and cross-partition exchanges."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from vitalstrata.llm import packing, queries
from vitalstrata.operators.frames import create_local_df


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_sequences(remaining: tuple[int, ...], free_space: int) -> int:
        candidate_counts = (
            (length > free_space)
            + min_sequences(
                remaining[:n] + remaining[n + 1 :],
                (capacity if length > free_space else free_space) - length,
            )
            for n, length in enumerate(remaining)
        )
        return min(candidate_counts, default=0)

    return min_sequences(tuple(sorted(lengths)), 0)


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (sorted_pdf["offset"] + sorted_pdf["length"] == end_offsets).all()
    assert end_offsets.max() <= capacity


def test_packed_sequences_round_trip_every_document(spark, chance, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " the" * 31,
        " the" * 32,
        " the" * 63,
        generate_text(chance, 20_000),
    ]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(documents(spark, texts)),
        vocabulary,
        capacity=32,
        end_id=7,
    )
    packed_df = packing.pack(chunks_df, capacity=32)
    sequences = collect_sorted_rows(
        packing.assemble_sequences(packed_df), "sequence_id", "ids"
    )
    tokens = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequences
    }
    reconstructed = defaultdict(list)
    for (
        doc_id,
        chunk_index,
        start,
        length,
        sequence_id,
        offset,
        *_,
    ) in collect_sorted_rows(packed_df.drop("ids")):
        assert start == len(reconstructed[doc_id])
        assert length == 32 or chunk_index == 0
        reconstructed[doc_id] += tokens[sequence_id][offset : offset + length]
    assert list(reconstructed.values()) == [[*ids_of(text), 7] for text in texts]
    assert_contiguous(packed_df.toPandas(), 32)


def test_lower_bound_never_exceeds_optimum_and_improves_on_naive_bound(chance):
    tighter_count = 0
    for _ in range(300):
        capacity = chance.randint(1, 40)
        lengths = [chance.randint(1, capacity) for _ in range(chance.randint(1, 8))]
        bound = packing.lower_bound(np.array(lengths), capacity)
        naive_bound = -(-sum(lengths) // capacity)
        assert naive_bound <= bound <= optimal_sequence_count(lengths, capacity)
        tighter_count += bound > naive_bound
    assert tighter_count > 30
    assert packing.lower_bound(np.full(10, 700), 2048) == 5


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark, chance):
    lengths_df = create_local_df(
        spark, [(chance.randint(15, 60),) for _ in range(1200)], "length int"
    )
    baseline_pdf, exchanged_pdf = (
        packing.pack(lengths_df, 100, partition_pieces=150, max_exchanges=n).toPandas()
        for n in (0, 3)
    )
    assert (
        exchanged_pdf["sequence_id"].nunique() < baseline_pdf["sequence_id"].nunique()
    )
    assert sorted(exchanged_pdf["length"]) == sorted(baseline_pdf["length"])
    assert_contiguous(exchanged_pdf, 100)
    for (_, bound, gap), partition in exchanged_pdf.groupby(
        ["partition", "bound", "gap"]
    ):
        assert bound == packing.lower_bound(partition["length"].to_numpy(), 100)
        assert partition["sequence_id"].nunique() == bound + gap


def test_pack_keeps_duplicate_rows_and_preserves_extra_columns(spark, vocabulary):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, ["one"] * 40, ids=[1, None] * 20), vocabulary
    )
    packed_df = packing.pack(
        with_conflicting_columns(chunks_df).selectExpr("*", "'stale' AS Offset"),
        8,
        partition_pieces=64,
    )
    assert packed_df.columns == [
        *chunks_df.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
        "partition",
        "bound",
        "gap",
    ]
    assert collect_sorted_rows(packed_df.groupBy("offset", "gap").count()) == [
        (offset, 0, 10) for offset in (0, 2, 4, 6)
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_raises_on_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(create_local_df(spark, [(8,), (length,)], "length int"), 8)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        collect_sorted_rows(
            packing.assemble_sequences(
                packing.pack(
                    packing.tokenize_and_chunk(documents(spark, []), vocabulary)
                )
            )
        )
        == []
    )


def test_packing_manifest_is_exact_and_near_optimal_on_sample_data(
    spark, sample_folder, ids_of
):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
        )
    )
    tokens = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts.items()
    }
    packed_pdf = queries.packed_pieces(spark, sample_folder).toPandas()
    assert packed_pdf.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for chunk in packed_pdf.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.doc_id][chunk.start : chunk.start + chunk.length].tobytes()
        )
    assert_contiguous(packed_pdf, 2048)
    assert (
        packed_pdf["sequence_id"].nunique() <= 1.01 * packed_pdf["length"].sum() / 2048
    )
