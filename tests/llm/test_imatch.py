"""Tests for I-Match lexicons and signatures, using Python sets of terms as the reference."""

import math
from collections import Counter
from itertools import accumulate, combinations
from operator import eq

import pytest
import regex
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from vitalstrata.llm import imatch


def hash_terms(text: str | None) -> set[int]:
    terms = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    hashes = (xxhash.xxh64_intdigest(term.encode(), 42) for term in terms)
    return {unsigned_hash - (unsigned_hash >> 63 << 64) for unsigned_hash in hashes}


def get_term_subsets(terms: set[int], shares: tuple[float, ...]) -> list[set[int]]:
    """Return the terms in each hash ring range. A term's position is Spark's xxhash64 of the term and the seed 0."""
    term_hashes = {
        term: xxhash.xxh64_intdigest(term.to_bytes(8, "little", signed=True), 42)
        for term in terms
    }
    ring_positions = {
        term: xxhash.xxh64_intdigest(bytes(4), seed) / 2**64 + 0.5
        for term, seed in term_hashes.items()
    }
    starts = accumulate(shares, initial=0)
    return [
        {t for t in terms if (ring_positions[t] - start) % 1 < share}
        for start, share in zip(starts, shares, strict=False)
    ]


def test_lexicon_contains_exactly_the_terms_within_idf_range(spark, chance):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(chance, 300) for _ in range(100))]
    doc_frequencies = Counter(term for text in texts for term in hash_terms(text))
    expected = [
        (term,)
        for term, count in doc_frequencies.items()
        if 1.0 <= math.log(len(texts) / count) <= 4.2
    ]
    assert collect_sorted_rows(
        imatch.build_lexicon(documents(spark, texts), 1.0, 4.2)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("broadcast", "shares"),
    [(True, imatch.SUBSET_SHARES), (False, (0.67, 0.67, 1.0, 0.9, 0.0))],
)
def test_signatures_match_iff_term_subsets_are_equal(
    spark, chance, monkeypatch, broadcast, shares
):
    if not broadcast:
        monkeypatch.setattr(imatch, "broadcast_if_small", lambda df: df.hint("merge"))
    texts = [generate_text(chance, length) for length in [*range(5, 300, 10), 100_000]]
    texts += [f"{text} {generate_text(chance, 5)}" for text in texts] + [
        ", ".join(reversed(texts[9].upper().split()))
    ]
    lexicon = imatch.build_lexicon(documents(spark, texts))
    signatures_df = imatch.with_signatures(documents(spark, texts), lexicon, shares)
    signatures = dict(collect_sorted_rows(signatures_df, "doc_id", "signatures"))
    lexicon_terms = {term for (term,) in collect_sorted_rows(lexicon)}
    doc_subsets = [
        [terms, *get_term_subsets(terms, shares)]
        for terms in (hash_terms(text) & lexicon_terms for text in texts)
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert list(map(eq, signatures[a], signatures[b])) == list(
            map(eq, doc_subsets[a], doc_subsets[b])
        )
    assert [
        [value is None for value in signatures[doc_id]] for doc_id in signatures
    ] == [[not subset for subset in subsets] for subsets in doc_subsets]
    assert signatures[9] == signatures[len(texts) - 1]
    assert_no_python_udfs(signatures_df)


def test_texts_with_a_quarter_of_terms_replaced_stay_similar_at_any_vocabulary_size(
    spark,
):
    vocab_sizes = (40, 400, 4_000, 40_000)
    term_ranges = [
        (size, range(shift, size + shift))
        for size in vocab_sizes
        for shift in (0, size // 4)
    ]
    docs = documents(
        spark,
        [
            " ".join(f"w{size}x{n}" for n in term_range)
            for size, term_range in term_ranges
        ],
    )
    signatures_df = imatch.with_signatures(docs, imatch.build_lexicon(docs))
    pairs_df = signatures_df.withColumn(
        "next", lead("signatures").over(Window.orderBy("doc_id"))
    )
    similarity_flags = collect_sorted_rows(
        pairs_df.select(
            "doc_id", imatch.signature_similarity(col("signatures"), col("next")) > 0
        )
    )
    assert [is_similar for _, is_similar in similarity_flags[:-1]] == [
        n % 2 == 0 for n in range(len(term_ranges) - 1)
    ]


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [None, "", "!", "a", "a", "b"], ids=[1, 2, 3, None, None, None]
        )
    )
    signatures_df = imatch.with_signatures(
        docs.selectExpr("*", "0 AS Signatures"), imatch.build_lexicon(docs.limit(0))
    )
    assert signatures_df.columns == [*docs.drop("text").columns, "signatures"]
    fingerprints = [
        text
        for _, text in collect_sorted_rows(
            signatures_df.select("doc_id", imatch.format_signatures(col("signatures")))
        )
    ]
    assert (len(fingerprints), len(set(fingerprints)), fingerprints[0]) == (
        5,
        4,
        fingerprints[1],
    )


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    pair_df = spark.sql(
        "SELECT array(1L, 2, NULL, NULL, -1) AS one, array(9L, 2, 3, NULL, -1) AS other"
    )
    result_df = pair_df.select(
        imatch.signature_similarity(col("one"), col("other")),
        imatch.format_signatures(F.slice("one", 2, 4)),
    )
    assert collect_sorted_rows(result_df) == [
        (0.5, "0000000000000002:::ffffffffffffffff")
    ]


def test_input_partitioned_by_doc_id_is_not_reshuffled(spark):
    docs = documents(spark, ["a b", "c"]).select("doc_id", "text").repartition("doc_id")
    signatures_df = imatch.with_signatures(docs, imatch.build_lexicon(docs))
    assert (
        get_executed_plan(signatures_df).count("Exchange hashpartitioning"),
        len(collect_sorted_rows(signatures_df)),
    ) == (1, 2)


def test_empty_input_returns_no_signatures(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted_rows(imatch.with_signatures(docs, imatch.build_lexicon(docs)))
        == []
    )
