"""Predefined corpus queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text), each as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, size

from vitalstrata.llm import (
    bloom_lm,
    chat,
    kmeans_tree,
    packing,
    quality,
    recipes,
    secret_scan,
    simhash,
)
from vitalstrata.llm.recipes import read_table


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose vec_id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return kmeans_tree.nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and a `keep` flag."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored_df = quality.with_quality(
        docs, recipes.train_quality_model(docs, sf_dir), recipes.CLEAN
    )
    return scored_df.drop("text").withColumn(
        "keep", coalesce(col("tail_probability") >= 0.5, lit(True))
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each conversation from every speaker's perspective, with loss masks. Speakers are identified by role."""
    return chat.rotate_perspectives(
        read_table(spark, sf_dir, "conversations"), speaker="role"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, the secrets' positions, and the masked text."""
    docs = read_table(spark, sf_dir, "documents")
    scanned_df = secret_scan.with_findings(docs, recipes.train_secret_model(docs))
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("findings").alias("n_secrets"),
        "findings",
        "masked_text",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan_df = recipes.mix_plan(read_table(spark, sf_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its connected component (Hamming distance <= 3)."""
    groups_df = simhash.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing manifest: each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = recipes.build_token_pieces(read_table(spark, sf_dir, "documents"))
    return packing.pack(pieces.drop("ids"), recipes.SEQUENCE_TOKENS)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model (80% training split) and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1, lit(False)
    )
    model = bloom_lm.train(docs.filter(~held_out))
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return bloom_lm.score(docs, model).select(*columns)
