"""Tests for the ordinal quality classifier on held-out ratings. The low-quality and toxic texts are synthetic."""

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from vitalstrata.llm import quality, queries, recipes
from vitalstrata.operators.frames import create_local_df


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, grade int")


@pytest.mark.parametrize("boundary", [{}, {"min_grade": 4}], ids=["plain", "composite"])
def test_fit_recovers_known_thresholds_and_weights(spark, boundary):
    rng = np.random.default_rng(4)
    has_good, has_poor = rng.random((2, 6000)) < 0.5
    latent = 2.0 * has_good - 1.0 * has_poor
    grades = np.array([1, 2, 4, 5])[
        np.searchsorted([-1.0, 0.5, 2.5], latent + rng.logistic(size=6000))
    ]
    docs = documents(
        spark, np.where(has_good, "good ", "some ") + np.where(has_poor, "poor", "text")
    )
    model = quality.fit(
        docs,
        make_ratings_df(spark, enumerate(grades.tolist())),
        penalty=0.1,
        **boundary,
    )
    scored_df = quality.with_quality(docs, model, min_grade=4)
    scores = np.array(
        collect_sorted_rows(scored_df, "doc_id", "expected_grade", "tail_probability")
    )
    tail_probabilities = 1 / (1 + np.exp(np.array([-1.0, 0.5, 2.5]) - latent[:, None]))
    assert np.diff(model.thresholds) == pytest.approx([1.5, 2.0], abs=0.15)
    assert scores[:, 1] == pytest.approx(1 + tail_probabilities @ [1, 2, 1], abs=0.1)
    assert scores[:, 2] == pytest.approx(tail_probabilities[:, 1], abs=0.03)


def test_fit_on_capped_sample_generalizes_and_is_independent_of_partitioning(
    spark, chance
):
    transforms = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text} Nitwit, {text}",
        lambda text: text,
    ]
    docs = documents(
        spark,
        [
            transforms[n % 3](generate_text(chance, chance.randint(20, 300)))
            for n in range(600)
        ],
    )
    ratings_df = make_ratings_df(spark, [(n, n % 3) for n in range(450)])
    model, repartitioned_model = (
        quality.fit(df, ratings_df, max_rows=300) for df in (docs, docs.repartition(5))
    )
    selected_df = quality.select_by_quality(
        docs.where("doc_id >= 450"), model, min_grade=2
    )
    assert collect_sorted_rows(selected_df, "doc_id") == [
        (n,) for n in range(452, 600, 3)
    ]
    assert np.array_equal(model.weights, repartitioned_model.weights)


def test_model_generalizes_to_unseen_inflections(spark, chance):
    suffixes = chance.choices(["", "s", "ted", "tery"], k=200) + chance.choices(
        ["tish", "like"], k=60
    )
    last_words = [
        generate_text(chance, 1) if n % 2 else f"nitwit{suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    docs = documents(
        spark, [f"{generate_text(chance, 60)} {word}" for word in last_words]
    )
    model = quality.fit(docs, make_ratings_df(spark, [(n, n % 2) for n in range(200)]))
    selected_df = quality.select_by_quality(
        docs.where("doc_id >= 200"), model, min_grade=1
    )
    assert collect_sorted_rows(selected_df, "doc_id") == [
        (n,) for n in range(201, 260, 2)
    ]


def test_scores_all_edge_case_rows_and_preserves_columns(spark, chance):
    texts = [*EDGE_CASE_TEXTS, generate_text(chance, 500_000), "twice", "twice"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[*range(10), None, None])
    )
    ratings_df = make_ratings_df(
        spark, [(0, 0), (3, 1), (3, 0), (4, None), (9, 1), (None, 7), (99, 7)]
    )
    model = quality.fit(docs.union(docs), ratings_df)
    scored_df = quality.with_quality(
        docs.selectExpr("*", "'stale' AS Expected_Grade"), model, min_grade=1
    )
    assert model.grades.tolist() == [0, 1]
    assert scored_df.columns == [*docs.columns, "expected_grade", "tail_probability"]
    assert collect_sorted_rows(
        scored_df.where("tail_probability BETWEEN 0 AND 1"), "text"
    ) == collect_sorted_rows(docs, "text")


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, None)), ([(0, 3)], (3.0, 1.0))]
)
def test_keeps_all_documents_with_fewer_than_two_grades(spark, rated, expected):
    docs = documents(spark, ["a", None])
    model = quality.fit(docs, make_ratings_df(spark, rated))
    assert (
        collect_sorted_rows(
            quality.select_by_quality(docs, model, 3),
            "expected_grade",
            "tail_probability",
        )
        == [expected] * 2
    )


def test_toxic_label_maps_to_lowest_grade_and_clean_grade_requires_both_labels(spark):
    label_pairs = [
        (1, 1),
        (0, 1),
        (None, 1),
        (0, 0),
        (0, None),
        (1, 0),
        (1, None),
        (None, 0),
    ]
    labels_df = create_local_df(
        spark,
        [(n, *pair) for n, pair in enumerate(label_pairs)],
        "doc_id int, quality int, toxic int",
    )
    assert [
        grade for _, grade in collect_sorted_rows(recipes.labels_to_ratings(labels_df))
    ] == [0, 0, 0, 1, 1, 2, None, None]


def test_empty_input_produces_no_scores(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted_rows(
            quality.with_quality(
                docs, quality.fit(docs, make_ratings_df(spark, [(1, 1)])), 1
            )
        )
        == []
    )


def test_classifies_held_out_sample_documents_accurately(spark, large_sample_folder):
    docs = recipes.read_table(spark, large_sample_folder, "documents")
    ratings_df = recipes.labels_to_ratings(
        recipes.read_table(spark, large_sample_folder, "labels")
    )
    model = quality.fit(
        docs, ratings_df.where("doc_id % 4 != 0"), min_grade=recipes.CLEAN
    )
    scored_pdf = quality.with_quality(
        docs.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), model, recipes.CLEAN
    ).toPandas()
    toxic_pass_rate, junk_pass_rate, clean_pass_rate = (
        (scored_pdf["tail_probability"] >= 0.5).groupby(scored_pdf["grade"]).mean()
    )
    assert (junk_pass_rate < 0.03, toxic_pass_rate < 0.1, clean_pass_rate > 0.98) == (
        True,
        True,
        True,
    )


def test_document_quality_query_scores_every_sample_document(spark, sample_folder):
    scored_pdf = queries.document_quality(spark, sample_folder).toPandas()
    assert (
        scored_pdf["doc_id"].nunique()
        == len(scored_pdf)
        == spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    )
    assert 0.6 < scored_pdf["keep"].mean() < 0.9
