"""Tests that incremental token totals match a full recount, including after replayed or interrupted batches."""

from collections import defaultdict

import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from vitalstrata.lake.folders import Folder
from vitalstrata.llm.token_counts import (
    WORD_TOKENIZER_VERSION,
    TokenRollup,
    count_tokens,
    count_words,
)
from vitalstrata.operators.frames import create_local_df


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    schema = "doc_id int, tokenizer string, source string, lang string, tokens int"
    return lambda *rows: with_conflicting_columns(create_local_df(spark, rows, schema))


@pytest.fixture
def ids(spark):
    return lambda *doc_ids: create_local_df(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id int"
    )


def test_counts_cover_full_text_and_record_tokenizer_version(spark, vocabulary, ids_of):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    expected = [
        (n, vocabulary.version, len(ids_of(text)))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [
        (n, WORD_TOKENIZER_VERSION, len(split_words(text)))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    counts_df = count_tokens(docs, vocabulary).unionByName(count_words(docs))
    assert collect_sorted_rows(counts_df, "doc_id", "tokenizer", "tokens") == sorted(
        expected
    )
    assert collect_sorted_rows(count_tokens(docs.limit(0), vocabulary)) == []
    # The text is deliberately invalid UTF-8.
    malformed_df = docs.limit(1).selectExpr(
        "doc_id", "source", "lang", "string(X'61FF') AS text"
    )
    assert collect_sorted_rows(count_tokens(malformed_df, vocabulary), "tokens") == [
        (len(ids_of("a\ufffd")),)
    ]


def test_totals_match_full_recount_after_each_random_batch(rollup, counts, ids, chance):
    state = {}
    for batch in range(4):
        deleted_ids = chance.choices(range(45), k=6)
        keys = {
            (chance.randrange(40), chance.choice(["v1", "v2", None])) for _ in range(50)
        }
        groups = [("a", "en"), ("a", "en"), ("a", "fr"), (None, "en")]
        upserts = {
            key: (*chance.choice(groups), chance.randint(0, 3))
            for key in sorted(keys, key=str)
        }
        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        } | upserts
        assert rollup.commit(
            f"day/{batch}",
            counts(*((*key, *value) for key, value in upserts.items())),
            ids(*deleted_ids),
        )
        if batch == 2:
            rollup.compact()
            assert rollup.ledger().count() == len(state)
        expected = defaultdict(list)
        for (_, tokenizer), (source, lang, tokens) in state.items():
            expected[source, lang, tokenizer].append(tokens)
        assert set(collect_sorted_rows(rollup.totals())) == {
            (*group, len(sizes), sum(sizes)) for group, sizes in expected.items()
        }
    assert not rollup.commit("day/0", counts((1, "v1", "late", "en", 1)))


def test_commit_is_idempotent_even_after_later_batches(
    spark, tmp_path, rollup, counts, ids
):
    rollup.commit("insert", counts((1, "v", "web", "en", 10), (2, "v", "web", "en", 5)))
    rollup.commit("change", counts((1, "v", "web", "fr", 7)), ids(2))
    assert not TokenRollup(spark, str(tmp_path)).commit(
        "insert", counts((1, "v", "web", "en", 10))
    )
    assert collect_sorted_rows(rollup.totals()) == [("web", "fr", "v", 1, 7)]
    expected_deltas = [(1, -1, -10), (1, 1, 7), (1, 1, 10), (2, -1, -5), (2, 1, 5)]
    assert (
        collect_sorted_rows(rollup.ledger(), "doc_id", "documents", "tokens")
        == expected_deltas
    )


def test_batch_that_fails_before_commit_is_counted_once_on_retry(
    rollup, counts, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(Folder, "publish_text", simulate_crash)
        rollup.commit("only", counts((1, "v", "web", "en", 10)))
    assert collect_sorted_rows(rollup.totals()) == []
    assert rollup.commit("only", counts((1, "v", "web", "en", 10)))
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v", 1, 10)]


def test_commit_handles_empty_batches_duplicate_keys_and_nulls(rollup, counts, ids):
    assert rollup.commit("nothing")
    duplicate_rows = [(1, "v", "web", "en", tokens) for tokens in (3, 9, 9)]
    rollup.commit(
        "odd",
        counts(
            *duplicate_rows, (2, "v", "web", "en", None), (None, "v", "web", "en", 50)
        ),
        ids(1, 8, None),
    )
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v", 2, 9)]
