"""Tests for the Bloom filter language model, using a reference model with exact counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from vitalstrata.llm import bloom_lm, queries

END = " "


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END, *split_words(text), END]
    return [
        [tuple(tokens[n - k : n + 1]) for k in range(min(order, n + 1))]
        for n in range(1, len(tokens))
    ]


def exact_scores(train_texts: list, eval_texts: list, order: int = 3) -> list[tuple]:
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    num_tokens = sum(unigram_counts)
    smoothing = bloom_lm.Smoothing()
    smoothed_total = num_tokens + 0.5 * (len(unigram_counts) + 1)

    def quantise_count(ngram: tuple) -> float:
        level = counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def estimate_probability(ngrams: list[tuple]) -> float:
        probability = (
            min(quantise_count(ngrams[0]), num_tokens) + 0.5
        ) / smoothed_total
        for ngram in ngrams[1:]:
            prior = (
                smoothing.strength
                * max(quantise_count(ngram[:-1]), 1) ** smoothing.growth
            )
            probability = (quantise_count(ngram) + prior * probability) / (
                quantise_count(ngram[:-1]) + prior
            )
        return probability

    return [
        (
            len(token_ngrams),
            sum(counts[ngrams[0]] > 0 for ngrams in token_ngrams),
            sum(
                math.log10((counts[ngrams[0]] + 0.5) / smoothed_total)
                for ngrams in token_ngrams
            ),
            sum(math.log10(estimate_probability(ngrams)) for ngrams in token_ngrams),
        )
        for token_ngrams in (extract_ngrams(text, order) for text in eval_texts)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_oversized_filter_matches_exact_quantised_scores(spark, chance, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(chance, 80, 200)] * 9,
        *(generate_text(chance, 60, 200) for _ in range(60)),
    ]
    eval_texts = [*train_texts[:15], "never seen", generate_text(chance, 300, 400)]
    corpus = with_conflicting_columns(documents(spark, train_texts))
    model = bloom_lm.train(corpus, order, bits_per_entry=4096, shard_bytes=9000)
    actual = collect_sorted_rows(
        bloom_lm.score(with_conflicting_columns(documents(spark, eval_texts)), model)
    )
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.array(exact_scores(train_texts, eval_texts, order))
    )


def test_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 2**64, 100_000, np.uint64))
    counts = rng.zipf(2, 100_000) - 1
    cells = bloom_lm._build_bloom_filter(
        keys[counts > 0], counts[counts > 0], bits_per_entry=8
    )
    levels = bloom_lm._Shards(
        {0: {"cells": cells.tobytes()}}, bloom_lm.ModelSummary(1, 1, 64)
    ).levels(keys)
    errors = levels - [int(count).bit_length() for count in counts]
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.04


def test_sharded_lookup_matches_broadcast_scores(spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(chance, 450_000),
        "twice over",
        "twice over",
    ]
    docs = documents(spark, texts, ids=[*range(10), None, None])
    for train_filter, shard_bytes in (("doc_id > 4", 300_000), ("doc_id = 8", 5000)):
        model = bloom_lm.train(docs.where(train_filter), shard_bytes=shard_bytes)
        assert collect_sorted_rows(
            bloom_lm.score(docs, model, max_broadcast_bytes=0)
        ) == collect_sorted_rows(bloom_lm.score(docs, model))


@pytest.mark.parametrize("mounted", [True, False])
def test_large_model_is_not_collected_to_driver(spark, chance, monkeypatch, mounted):
    docs = documents(spark, [generate_text(chance, 100) for _ in range(20)])
    model = bloom_lm.train(docs, shard_bytes=3000)
    with monkeypatch.context() as patch:
        patch.setattr(bloom_lm, "mounted_folder", lambda *_: None)
        broadcast_scores = collect_sorted_rows(bloom_lm.score(docs, model))
    if not mounted:
        monkeypatch.setattr(bloom_lm, "mounted_folder", lambda *_: None)
    monkeypatch.setattr(bloom_lm, "MAX_COLLECTED_BYTES", model.size_bytes - 1)
    for method in ("toLocalIterator", "collect"):
        monkeypatch.setattr(
            model.shards, method, lambda: pytest.fail("The shards were collected")
        )
    assert collect_sorted_rows(bloom_lm.score(docs, model)) == broadcast_scores


def test_multi_level_count_aggregation_produces_same_model(spark, chance, monkeypatch):
    docs = documents(spark, [generate_text(chance, 100) for _ in range(100)])
    baseline_model = bloom_lm.train(docs, shard_bytes=2000)
    monkeypatch.setattr(bloom_lm, "_FAN_OUT", 3)
    monkeypatch.setattr(bloom_lm, "_KEYS_PER_FLUSH", 1)
    assert baseline_model.summary.shards > 9
    assert collect_sorted_rows(
        bloom_lm.train(docs.repartition(7), shard_bytes=2000).shards
    ) == collect_sorted_rows(baseline_model.shards)


def test_score_depends_on_word_order_and_filter_grows_with_corpus(spark, chance):
    sentences = [generate_text(chance, 12) for _ in range(400)]
    small_model, large_model = (
        bloom_lm.train(documents(spark, texts * 3))
        for texts in (sentences[:50], sentences)
    )
    eval_docs = documents(spark, [sentences[0], " ".join(sentences[0].split()[::-1])])
    original_row, reversed_row = collect_sorted_rows(
        bloom_lm.score(eval_docs, large_model)
    )
    assert original_row[3] == pytest.approx(reversed_row[3])
    assert original_row[4] > reversed_row[4] + 5
    assert large_model.size_bytes > 3 * small_model.size_bytes


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 20])
def test_handles_empty_training_and_scoring_inputs(spark, max_broadcast_bytes):
    model = bloom_lm.train(documents(spark, []))
    docs = documents(spark, ["a b"])
    assert collect_sorted_rows(
        bloom_lm.score(docs, model, max_broadcast_bytes=max_broadcast_bytes)
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert (
        collect_sorted_rows(
            bloom_lm.score(
                docs.limit(0), model, max_broadcast_bytes=max_broadcast_bytes
            )
        )
        == []
    )


def test_query_computes_exact_unigram_baseline_and_beats_it_on_held_out_documents(
    spark, sample_folder
):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
        )
    )
    held_out = np.array([zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts])
    train_texts = [
        text
        for text, is_held_out in zip(texts.values(), held_out, strict=True)
        if not is_held_out
    ]
    expected = np.array(exact_scores(train_texts, list(texts.values()), 1))
    actual = (
        queries.document_likelihoods(spark, sample_folder)
        .toPandas()
        .sort_values("doc_id")
    )
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected[:, :3]
    )
    assert actual["held_out"].tolist() == held_out.tolist()
    assert set(actual["train_tokens"]) == {expected[~held_out, 0].sum()}
    assert (actual["score"] > actual["base_score"])[held_out].mean() > 0.9
