"""Tests for word splitting, tokenization, prefix sums and shard search, using simple reference implementations."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, get_executed_plan, split_words
from vitalstrata.llm import texts, tokenizing
from vitalstrata.llm.building_blocks import (
    broadcast_if_small,
    exclusive_prefix_sums,
    with_exclusive_prefix_sum,
)
from vitalstrata.llm.shards import search_shards
from vitalstrata.llm.tokenizing import Encoder, Vocabulary
from vitalstrata.operators.frames import create_local_df

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aZé字😀1.'",
    "  ",
    "'s",
    "à",
    "<|endoftext|>",
    "the",
]
TEXT_LISTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def encode_texts(encoder: Encoder, input_texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array(["sliced off", *input_texts], pa.string())[1:]
    )
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_LISTS)
def test_word_splitting_matches_regex_reference(input_texts):
    batch = texts.WordBatch.of(pa.array(["sliced off", *input_texts], pa.string())[1:])
    words = [
        batch.data[start : stop - 1].tobytes().decode()
        for start, stop in pairwise(batch.starts)
    ]
    assert [words[start:stop] for start, stop in pairwise(batch.bounds)] == [
        split_words(text) for text in input_texts
    ]
    assert (
        len(set(zip(words, batch.hashes(), strict=True)))
        == len(set(words))
        == len(set(batch.hashes()))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(TEXT_LISTS)
def test_chunked_tokenization_matches_whole_text_tokenization(
    encoder, ids_of, input_texts
):
    assert encode_texts(encoder, input_texts) == [ids_of(text) for text in input_texts]


def test_chunk_cache_eviction_does_not_change_token_ids(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_CHUNKS", 3)
    small_cache_encoder = Encoder(vocabulary)
    for text in EDGE_CASE_TEXTS * 2:
        assert encode_texts(small_cache_encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    other_vocabulary = Vocabulary.load("word_bpe_49k.json")
    expected = Tokenizer.from_str(other_vocabulary.definition).encode_batch(
        [t or "" for t in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    assert encode_texts(Encoder(other_vocabulary), EDGE_CASE_TEXTS) == [
        encoding.ids for encoding in expected
    ]


def test_splits_batches_by_byte_size(monkeypatch):
    monkeypatch.setattr(texts, "BATCH_BYTES", 4)
    batch = pa.record_batch({"text": ["abc", None, "defghijklm", "n", "", "o"]})
    sub_batches = [
        sub_batch["text"].to_pylist()
        for sub_batch in texts.limit_batch_bytes([batch[:0], batch])
    ]
    assert sub_batches == [["abc", None, "defghijklm"], ["n", "", "o"]]


def test_array_prefix_sums_carry_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 4, 5, 13)]
    df = create_local_df(
        spark, [(numbers,) for numbers in arrays], "numbers array<int>"
    )
    expected = [([0, *accumulate(numbers)][:-1],) for numbers in arrays]
    assert (
        collect_sorted_rows(df.select(exclusive_prefix_sums(col("numbers"), block=4)))
        == expected
    )


def test_prefix_sum_carries_across_range_partitions(spark):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = with_exclusive_prefix_sum(
        no_coalesce_spark.range(500).repartition(3), [desc("id")], col("id"), "before"
    )
    assert collect_sorted_rows(result_df) == [
        (n, sum(range(n + 1, 500))) for n in range(500)
    ]


def test_only_small_tables_get_broadcast_hint(spark):
    no_auto_broadcast_spark = spark.newSession()
    no_auto_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = [
        get_executed_plan(
            no_auto_broadcast_spark.range(9).join(
                broadcast_if_small(no_auto_broadcast_spark.range(n), 5), "id"
            )
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_probe_rows_are_searched_against_all_index_rows_in_their_shard(spark):
    def count_shard_rows(index_rows, probe_batches):
        probe_count = sum(map(len, probe_batches))
        yield pa.record_batch(
            {
                "shard": index_rows["shard"][:1].to_pylist(),
                "held": [len(index_rows)],
                "met": [probe_count],
            }
        )

    index_df = spark.range(25_000).selectExpr("least(id, 3) AS shard")
    probe_df = spark.range(25_000).selectExpr("IF(id < 5, id + 1, 2) AS shard")
    result_df = search_shards(
        index_df, probe_df, count_shard_rows, "shard bigint, held bigint, met bigint", 2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 1, 24_996),
        (3, 24_997, 1),
    ]
