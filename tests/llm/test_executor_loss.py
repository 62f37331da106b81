"""Tests that results depending on earlier Spark jobs survive the loss of all executor state."""

import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, generate_text
from tests.test_executor_loss import simulate_executor_loss
from vitalstrata.llm import bloom_lm, imatch, packing, recipes, simhash

JOBS = {
    "groups": simhash.near_duplicate_groups,
    "mix": recipes.mix_plan,
    "packing": lambda docs: packing.pack(
        recipes.build_token_pieces(docs), partition_pieces=10
    ),
    "signatures": lambda docs: imatch.with_signatures(docs, imatch.build_lexicon(docs)),
    "scores": lambda docs: bloom_lm.score(
        docs, bloom_lm.train(docs), max_broadcast_bytes=0
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_after_executor_loss(spark, chance, name):
    result_df = JOBS[name](
        documents(spark, [generate_text(chance, 200) for _ in range(15)] * 2)
    )
    rows_before_loss = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == rows_before_loss != []
