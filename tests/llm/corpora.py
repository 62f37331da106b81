"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstrata.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\vWORDS",
    "  ÉCOLE école\u00a0liée \x1c 字 😀 x\x00y\f",
    "it's  we'll \n\n 12,5% <|endoftext|> end \u2003 \n",
    "ab " * 50,
    "x" * 30_000,
]

# Column names that the operators use internally, plus one that is not a valid unquoted identifier.
CONFLICTING_COLUMNS = (
    "row item key size count words term terms shard fingerprint component_id copies grade score pieces features scan "
    "block node leaf rank part stretch slot x _range a.b"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random words of up to three syllables, with a Zipf-like frequency distribution."""
    syllables = "ka lo mi nu re sa ti vo be du fe gi ho ju pe".split()
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    word_syllables = (
        [
            syllables[rank // 15**position % 15]
            for position in range(3)
            if rank >= 15**position
        ]
        for rank in ranks
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace, independently of the library under test."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids=None, sources=None
) -> DataFrame:
    texts = list(texts)
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
