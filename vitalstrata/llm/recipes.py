"""Settings and models shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from vitalstrata.llm import mixing, packing, quality, secret_scan
from vitalstrata.llm.secret_examples import generate_synthetic_findings
from vitalstrata.llm.tokenizing import Vocabulary
from vitalstrata.operators.frames import scanned_bytes
from vitalstrata.session import LOAD_CONF, set_conf_defaults

TOXIC, JUNK, CLEAN = 0, 1, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

_REPARTITION_SIZE_RANGE = range(1 << 20, 128 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single mid-sized file across all cores so it does not run as one task."""
    set_conf_defaults(spark, LOAD_CONF)
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    should_repartition = (
        scanned_bytes(df) in _REPARTITION_SIZE_RANGE and len(df.inputFiles()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else df
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map two binary labels to a grade per row: TOXIC (regardless of quality), JUNK, CLEAN, or null if unknown."""
    is_toxic = col("toxic") == 1
    is_high_quality = col("quality") == 1
    grade = (
        when(is_toxic, TOXIC)
        .when(~is_high_quality, JUNK)
        .when(is_high_quality & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(docs: DataFrame, folder: str) -> quality.OrdinalModel:
    """Train the quality classifier on `docs`, using the `labels` table in `folder`."""
    return quality.fit(
        docs,
        labels_to_ratings(read_table(docs.sparkSession, folder, "labels")),
        min_grade=CLEAN,
    )


def train_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train the random forest on synthetic findings, using a dictionary built from the corpus."""
    dictionary = secret_scan.build_corpus_dictionary(docs)
    return secret_scan.train(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a training mix of MIX_SCALE times the corpus size, assigning SOURCE_WEIGHTS to sources round-robin."""
    measured_df = mixing.measure(docs)
    return mixing.plan_mix(
        measured_df,
        mixing.assign_cyclic_weights(measured_df, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_EPOCHS,
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most SEQUENCE_TOKENS tokens, each with an `ids_crc32` checksum."""
    pieces = packing.tokenize_and_chunk(
        docs, Vocabulary.load(TOKENIZER_FILE), SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
