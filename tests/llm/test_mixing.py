"""Tests for per-source size targets and the weighted sampling that meets them."""

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
    split_words,
)
from vitalstrata.llm import mixing, queries, recipes
from vitalstrata.operators.frames import create_local_df


def build_mix_plan(
    spark,
    rows,
    weights: dict,
    scale: float,
    max_epochs: int = 2,
    seed: int = 0,
    num_partitions: int = 1,
):
    metrics_df = create_local_df(
        spark, rows, "doc_id bigint, source string, size bigint, quality double"
    )
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    return mixing.plan_mix(
        metrics_df.repartition(num_partitions), weights_df, scale, max_epochs, seed
    )


def test_measure_counts_words_and_gives_repetitive_texts_low_quality(spark):
    metrics_df = mixing.measure(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "w " * 300_000]))
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "size")[:-1] == [
        (n, len(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(metrics_df.where("quality < 0.1"), "size") == [
        (50,),
        (300_000,),
    ]


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "B", "\uffff", "a", "b"]
    weights_df = mixing.assign_cyclic_weights(
        documents(spark, ["x"] * 7, sources=sources), (5, 2, 1)
    )
    assert dict(collect_sorted_rows(weights_df)) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "a", 10, 1.0),
        (2, "b", 190, 1.0),
        (3, "c", 400, 1.0),
        (4, None, 200, 1.0),
        (5, "d", None, None),
    ]
    plan = build_mix_plan(
        spark, rows, {"a": 5, "b": 2, "c": 1, None: 0.5, "d": 3, "absent": 9}, scale=1.5
    )
    expected_targets = {"a": 20, "b": 380, "c": 1600 / 3, None: 800 / 3, "d": 0}
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(
        expected_targets
    )


def test_oversized_mix_fills_every_weighted_source_to_its_cap(spark):
    rows = [
        (1, "a", 10, 1.0),
        (2, "b", 7, 1.0),
        (3, "unweighted", 5, 1.0),
        (4, "c", 5, 1.0),
    ]
    plan = build_mix_plan(spark, rows, {"a": 1, "b": 3, "c": float("nan")}, scale=9)
    assert collect_sorted_rows(plan, "doc_id", "target", "taken") == [
        (1, 20, 20),
        (2, 14, 14),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_sampling_takes_full_epochs_first_and_is_independent_of_partitioning(
    spark, chance
):
    rows = [
        (
            n,
            chance.choice(["hot", "hot", "cold"]),
            chance.randint(0, 60),
            chance.random(),
        )
        for n in range(900)
    ]
    run_configs = ((0, 1), (0, 7), (1, 1))
    plans = [
        build_mix_plan(spark, rows, {"hot": 1, "cold": 2}, 1.0, 3, seed, num_partitions)
        for seed, num_partitions in run_configs
    ]
    assert (
        collect_sorted_rows(plans[0])
        == collect_sorted_rows(plans[1])
        != collect_sorted_rows(plans[2])
    )
    for (size, target), source_rows in (
        plans[0].toPandas().groupby(["source_size", "target"])
    ):
        assert set(source_rows["copies"]) == {target // size, target // size + 1}
        assert abs(source_rows["taken"].sum() - target) <= 30


def test_selection_rates_match_weighted_sampling_without_replacement(spark):
    qualities = [1.0, 4.0, 0.0, None, float("nan")]
    rows = [(n, "a", 1, qualities[n % 5]) for n in range(20_000)]
    plan = build_mix_plan(spark, rows, {"a": 1}, scale=0.15).toPandas()
    low_weight_rate, high_weight_rate, *excluded_rates = plan.groupby(
        plan["doc_id"] % 5
    )["copies"].mean()
    assert np.log(1 - high_weight_rate) / np.log(1 - low_weight_rate) == pytest.approx(
        4, rel=0.12
    )
    assert (plan["taken"].sum(), excluded_rates) == (3000, [0, 0, 0])


def test_apply_mix_replicates_rows_and_preserves_columns(spark):
    texts = ["a b", "a b", "c", "d"]
    ids = [1, 1, None, 2]
    sources = ["x", "x", "x", "y"]
    docs = with_conflicting_columns(documents(spark, texts, ids, sources))
    weights_df = create_local_df(spark, [("x", 1.0)], "source string, weight double")
    plan = mixing.plan_mix(mixing.measure(docs), weights_df, scale=2, max_epochs=2)
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,)] * 4 + [(None,)] * 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert collect_sorted_rows(
        recipes.mix_plan(documents(spark, texts)), "target", "taken"
    ) == [(0, 0)] * len(texts)


def test_source_mix_query_meets_targets_on_sample_data(spark, sample_folder):
    mix_df = queries.source_mix(spark, sample_folder)
    mix_pdf = mix_df.toPandas()
    aggregations = {"size": "sum", "largest": "max", "target": "max", "taken": "sum"}
    by_source = (
        mix_pdf.assign(largest=mix_pdf["size"]).groupby("source").agg(aggregations)
    )
    target_per_weight = (by_source["target"] / np.resize([5, 2, 1], len(by_source)))[
        by_source["target"] < 2 * by_source["size"]
    ]
    assert_no_python_udfs(mix_df)
    assert by_source["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert target_per_weight.max() == pytest.approx(target_per_weight.min())
    assert (
        (by_source["taken"] - by_source["target"]).abs() <= by_source["largest"] / 2
    ).all()
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
