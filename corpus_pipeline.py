"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is written
to Parquet and read back, so that no stage depends on the executors of an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from vitalstrata.llm import mixing, packing, quality, recipes, secret_scan, simhash
from vitalstrata.llm.building_blocks import staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents more likely to be junk or toxic than clean. If no document is labeled, keep them all."""
    model = recipes.train_quality_model(docs, sf_dir)
    return quality.select_by_quality(
        docs.select(*DOCUMENT_COLUMNS), model, recipes.CLEAN
    ).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest doc_id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute n_chars for modified texts. No rows are dropped, and null texts stay null."""
    scanned_df = secret_scan.with_findings(docs, recipes.train_secret_model(docs))
    n_chars = when(size("findings") > 0, length("masked_text")).otherwise(
        col("n_chars")
    )
    return scanned_df.withColumns(
        {"text": col("masked_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source, including null, reaches its target size."""
    return mixing.apply_mix(docs.select(*DOCUMENT_COLUMNS), recipes.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and position. Every copy of an upsampled document is packed."""
    return packing.pack(recipes.build_token_pieces(docs), recipes.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to the session's shared directory."""
    docs = recipes.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
