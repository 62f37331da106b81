"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A ledger stores one signed row for each addition or retraction of a document's count. Each batch retracts the
existing ledger entries for its documents, adds their new counts, and applies the summed deltas to the totals.
The full corpus is never recounted.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    size,
    struct,
)

from vitalstrata.lake.folders import Folder
from vitalstrata.llm.building_blocks import broadcast_if_small, words
from vitalstrata.llm.texts import limit_batch_bytes
from vitalstrata.llm.tokenizing import Encoder, Vocabulary
from vitalstrata.operators.frames import first_per_key, create_local_df
from vitalstrata.session import materialize

GROUP_COLUMNS = ("source", "lang", "tokenizer")
WORD_TOKENIZER_VERSION = "words@1"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, source, lang, tokens and tokenizer (the vocabulary version) for every row, including duplicates.

    Null text has 0 tokens, and invalid UTF-8 bytes are counted as replacement characters.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.version, vocabulary.definition)
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in limit_batch_bytes(batches):
            encoder = encoder or Encoder(Vocabulary(*vocab_broadcast.value))
            _, offsets = encoder.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(np.diff(offsets))
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        "source",
        "lang",
        make_valid_utf8("text").alias("text"),
    )
    counts = texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, source string, lang string, tokens bigint"
    )
    return counts.withColumn("tokenizer", lit(vocabulary.version))


def count_words(docs: DataFrame) -> DataFrame:
    """Return the same columns as `count_tokens`, counting words delimited by ASCII whitespace as tokens."""
    tokens = size(words("text")).cast("long")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        tokens.alias("tokens"),
        lit(WORD_TOKENIZER_VERSION).alias("tokenizer"),
    )


class TokenRollup:
    """A token ledger and its totals, stored under one path. Supports concurrent readers but only a single writer.

    Each batch writes its deltas and the new totals to new folders, then publishes one small commit file.
    A batch that fails before committing is invisible to readers and can be retried safely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._commits = Folder(spark, f"{self._path}/commits")

    def totals(self) -> DataFrame:
        """Return source, lang, tokenizer, documents and tokens as of the latest commit, omitting empty groups."""
        return self._read(_TOTALS_SCHEMA, "totals", self._ledger_folders()[-1:])

    def ledger(self) -> DataFrame:
        """Return the committed deltas: doc_id, the group columns, and signed changes in documents and tokens."""
        return self._read(_DELTAS_SCHEMA, "deltas", self._ledger_folders())

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if `batch_id` was already committed.

        The doc_ids in `deleted` are removed first, for all tokenizers; unknown IDs are ignored. Rows in `counts` are
        then upserted by (doc_id, tokenizer), replacing any previous count, source and language. For duplicate keys,
        the row with the most tokens is kept. Rows with a null doc_id are ignored, a null count is treated as 0, and
        null is a valid group value. Other columns are ignored. An empty batch is still recorded.
        """
        suffix = f"{hashlib.sha256(batch_id.encode()).hexdigest()}.json"
        if any(name.endswith(suffix) for name in self._commit_names()):
            return False
        folder = self._write_deltas(self._deltas(counts, deleted))
        deltas = self._read(_DELTAS_SCHEMA, "deltas", [folder]).drop("doc_id")
        self._publish(
            suffix,
            [*self._ledger_folders(), folder],
            _sum_deltas(self.totals().unionByName(deltas), *GROUP_COLUMNS),
        )
        return True

    def compact(self) -> None:
        """Compact the ledger to its net deltas so that later batches read less. Committed batch IDs are retained."""
        self._publish(
            "compaction.json",
            [self._write_deltas(_sum_deltas(self.ledger(), "doc_id", *GROUP_COLUMNS))],
            self.totals(),
        )

    def _deltas(self, counts: DataFrame | None, deleted: DataFrame | None) -> DataFrame:
        upserts = deletes = create_local_df(self._spark, [], _DELTAS_SCHEMA)
        if counts is not None:
            tokens = coalesce("tokens", lit(0)).alias("tokens")
            rows = counts.select(
                "doc_id", *GROUP_COLUMNS, lit(1).alias("documents"), tokens
            ).to(upserts.schema)
            deduplicated = first_per_key(
                rows.dropna(subset="doc_id"),
                ["doc_id", "tokenizer"],
                "tokens DESC, source, lang",
            )
            upserts = materialize(deduplicated)
        deletes = (deletes if deleted is None else deleted).select(
            col("doc_id").cast("long"), lit(True).alias("gone")
        )
        changed_docs = (
            upserts.select("doc_id", struct("tokenizer").alias("recount"))
            .unionByName(deletes, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(F.max("gone").alias("gone"), collect_set("recount").alias("recounts"))
        )
        # For a small batch, filter the ledger with a broadcast semi-join so that only changed documents are shuffled.
        changed_ids = broadcast_if_small(materialize(changed_docs.select("doc_id")))
        existing = (
            self.ledger()
            .join(changed_ids, "doc_id", "left_semi")
            .join(changed_docs, "doc_id")
        )
        superseded = existing.filter(
            col("gone") | array_contains("recounts", struct("tokenizer"))
        )
        retractions = superseded.selectExpr(
            "doc_id", *GROUP_COLUMNS, "-documents AS documents", "-tokens AS tokens"
        )
        return _sum_deltas(upserts.unionByName(retractions), "doc_id", *GROUP_COLUMNS)

    def _write_deltas(self, deltas: DataFrame) -> str:
        folder = uuid.uuid4().hex
        deltas.write.parquet(f"{self._path}/deltas/{folder}")
        return folder

    def _publish(self, suffix: str, folders: list[str], totals: DataFrame) -> None:
        totals.write.parquet(f"{self._path}/totals/{folders[-1]}")
        self._commits.publish_text(
            f"{len(self._commit_names()):010d}-{suffix}", json.dumps(folders)
        )

    def _commit_names(self) -> list[str]:
        return [name for name in self._commits.names() if name.endswith(".json")]

    def _ledger_folders(self) -> list[str]:
        names = self._commit_names()
        return json.loads(self._commits.read_text(names[-1])) if names else []

    def _read(self, schema: str, dataset: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{dataset}/{folder}" for folder in folders)
        )


def _sum_deltas(deltas: DataFrame, *key_cols: str) -> DataFrame:
    """Sum signed deltas by key, dropping keys that net to zero."""
    sums = deltas.groupBy(*key_cols).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter("documents != 0 OR tokens != 0")
