"""Tests for k-means tree nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from vitalstrata.llm import queries
from vitalstrata.llm.kmeans_tree import Index, Tree, nearest_neighbours
from vitalstrata.operators.frames import create_local_df


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def exact_neighbours(points: np.ndarray, step: int, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(points), step):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]
        neighbours += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)
        ]
    return neighbours


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(2000, 6))
    tree = Tree.fit(points, branching=4, leaf_size=20)
    for point, assigned_leaf in zip(points[:50], tree.file(points), strict=False):
        visit_order = list(tree.best_bins_first(point))
        assert (visit_order[0], sorted(visit_order)) == (
            assigned_leaf,
            list(range(tree.leaves.max() + 1)),
        )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    points = 1e6 + np.random.default_rng(1).integers(-3, 4, (1500, 5)).astype(float)
    points[::3] = points[0]
    vectors_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = Index.build(vectors_df, branching=4, sample_values=2500)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 25 = 0"),
        10,
        len(index.leaf_sizes),
        shard_values=1000,
    )
    assert index.leaf_sizes.sum() == len(points)
    assert collect_sorted_rows(neighbours_df) == exact_neighbours(points, 25)


def test_calibration_increases_leaf_visits_to_reach_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(4000, 12))
        + 2 * rng.normal(size=(20, 12))[rng.integers(0, 20, 4000)]
    )
    vectors_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = Index.build(vectors_df)
    low_recall, high_recall = (
        index.calibrate(vectors_df.filter("vec_id % 10 = 1"), 10, recall)
        for recall in (0.5, 0.95)
    )
    assert low_recall.leaf_visits < high_recall.leaf_visits < len(index.leaf_sizes) / 5
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0"), 10, high_recall.leaf_visits)
    )
    assert compute_recall(actual, exact_neighbours(points, 10)) >= 0.93


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(1, [0.0, 1.0]), (1, [9.0, 9.0]), (3, [3.0, 5.0]), (2, [3.0, 5.0])]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    vectors_df = make_embeddings_df(spark, rows + rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("NOT vec_id <=> 2")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, 5.0),
    ]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_neighbours_without_queries_or_candidates(spark, indexed, asking):
    vectors_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert (
        collect_sorted_rows(
            nearest_neighbours(vectors_df.limit(indexed), vectors_df.limit(asking))
        )
        == []
    )


def test_nearest_embeddings_query_meets_recall_target_on_sample_data(
    spark, large_sample_folder
):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{large_sample_folder}/embeddings.parquet"),
        "vec_id",
        "embedding",
    )
    points = np.array([vector for _, vector in rows])
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, large_sample_folder))
    exact = exact_neighbours(points, 100)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    distances = [np.linalg.norm(points[row[0]] - points[row[2]]) for row in actual]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)
    assert compute_recall(actual, exact) >= 0.9
