"""Tests for SimHash fingerprints and near-duplicate groups, using brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.brute_force import connected_components
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from vitalstrata.llm import queries, simhash
from vitalstrata.operators.frames import create_local_df


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(spark, chance, size):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(chance, 400_000)]
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(documents(spark, texts)), size
    )
    assert collect_sorted_rows(fingerprints_df) == [
        (n, signed(reference_simhash(text, size))) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("shard_size", "radius"), [(100_000, 3), (60, 3), (200, 6), (200, 1), (200, 0)]
)
def test_similar_pairs_match_brute_force(spark, chance, shard_size, radius):
    fingerprints = [chance.getrandbits(64) for _ in range(500)]
    for _ in range(900):
        base_fingerprint = (
            fingerprints[0] if chance.random() < 0.4 else chance.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(0, 4)))
        )
    fingerprints += [
        fingerprints[1] ^ chance.getrandbits(12) << shift
        for shift in (0, 40)
        for _ in range(250)
    ]
    representative_ids = sorted(
        {bits: n for n, bits in reversed(list(enumerate(fingerprints)))}.values()
    )
    expected = [
        (a, b)
        for a, b in combinations(representative_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    rows = [*enumerate(map(signed, fingerprints)), (None, 1), (9999, None)]
    fingerprints_df = create_local_df(spark, rows, "doc_id bigint, fingerprint bigint")
    assert (
        collect_sorted_rows(
            simhash.find_similar_pairs(fingerprints_df, radius, shard_size)
        )
        == expected
    )


def test_vp_trees_prune_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    trees = [
        simhash._build_vp_tree(points, metrics, 48)
        for metrics in simhash._build_tree_metrics(3)
    ]
    leaf_visits = (
        visit
        for tree in trees
        for visit in simhash._find_candidate_leaves(tree, points[:500])
    )
    assert sum(
        len(leaf.members) * len(leaf_queries) for leaf, leaf_queries in leaf_visits
    ) < 0.03 * 500 * len(points)


def test_near_duplicates_are_grouped_transitively_across_shards(spark, chance):
    texts = []
    for _ in range(8):
        words = generate_text(chance, 300).split()
        for _ in range(40):
            words[chance.randrange(len(words))] = generate_text(chance, 1)
            texts.append(" ".join(words))
    chance.shuffle(texts)
    texts += [texts[5]] * 200
    fingerprints = [reference_simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = sorted(
        (n, min(group))
        for group in connected_components(range(len(texts)), edges)
        for n in group
    )
    groups_df = simhash.near_duplicate_groups(documents(spark, texts), shard_size=20)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == expected
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 3
        for n, component_id in expected
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = [
        "b c d e",
        "B  c\nd E",
        None,
        "",
        "lone text here",
        "lone text here",
        "b c d e",
        "b c d e",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[2, 1, 4, 3, 5, 5, None, 2])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "B  c\nd E"),
        (3, ""),
        (5, "lone text here"),
        (None, "b c d e"),
    ]


def test_deduplication_handles_empty_input(spark):
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_near_duplicate_query_matches_brute_force_on_sample_data(spark, sample_folder):
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {n: reference_simhash(text) for n, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", min(group))
        for group in connected_components(fingerprints, edges)
        for n in group
    )
    assert edges
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_folder))
        == expected
    )
