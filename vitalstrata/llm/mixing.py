"""Mix sources to target weights by weighted sampling without replacement, using only Spark SQL functions.

Each source first contributes as many full epochs as fit in its target. The remainder is sampled as in Efraimidis and
Spirakis, "Weighted random sampling with a reservoir" (2006): each document gets an exponential key divided by its
quality weight, and documents are selected in key order until their cumulative size reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vitalstrata.llm.building_blocks import (
    broadcast_if_small,
    with_exclusive_prefix_sum,
    words,
)
from vitalstrata.session import materialize

MAX_BROADCAST_SOURCES = 100_000
_MIN_QUALITY = 1e-12


def measure(docs: DataFrame) -> DataFrame:
    """Return doc_id, source, size (word count, 0 for null text) and a fallback `quality` weight for unscored corpora.

    The weight is lexical diversity, from 0 to 1, on a log scale that is largely independent of text length.
    The result is materialized because mixing reads it several times.
    """
    tokenized_df = docs.select("doc_id", "source", words("text").alias("words"))
    diversity = log(F.size(array_distinct("words")) + 2) / log(F.size("words") + 2)
    size = F.size("words").cast("long")
    return materialize(
        tokenized_df.select(
            "doc_id", "source", size.alias("size"), (diversity**4).alias("quality")
        )
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning `pattern` round-robin to sources in code point order, nulls last."""
    ranked_df = with_exclusive_prefix_sum(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = lit([float(weight) for weight in pattern])[
        (col("rank") % len(pattern)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    doc_stats_df: DataFrame,
    weights_df: DataFrame,
    scale: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Compute a copy count for each row of `doc_stats_df` (doc_id, source, size, quality) from `weights_df` (source, weight).

    A budget of `scale` times the total size is allocated to sources by weight. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the other sources by weight. Returns doc_id, source,
    size, source_size, target, copies and taken. Documents are never split, so a source can miss its target by at
    most half a document.

    Sampling is deterministic for a given seed and input. Null is treated as a regular source, and sources without a
    positive weight contribute nothing. A null size is treated as 0. Rows with null, NaN or non-positive quality are
    sampled last. Duplicate rows are planned individually. Other columns are ignored. Empty input produces empty output.
    """
    normalized_df = doc_stats_df.select(
        "doc_id",
        "source",
        greatest("size", lit(0)).cast("long").alias("size"),
        "quality",
    )
    targets_df = _compute_source_targets(normalized_df, weights_df, scale, max_epochs)
    source_order = asc_nulls_last("source")
    budgets_df = materialize(
        with_exclusive_prefix_sum(
            targets_df, [source_order], col("source_size"), "source_start"
        )
    )
    budgets_df = broadcast_if_small(
        budgets_df.withColumnRenamed("source", "budget_source"), MAX_BROADCAST_SOURCES
    )

    # Use one global prefix sum across all sources, so a large source is range-partitioned like the rest.
    keyed_df = normalized_df.withColumn("key", _exponential_key(seed)).drop("quality")
    cumulative_df = with_exclusive_prefix_sum(
        keyed_df, [source_order, "key", "doc_id", "size"], col("size"), "before"
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - full_epochs * col("source_size")
    has_extra_copy = (
        col("before") - col("source_start") + col("size") / 2 < remaining_budget
    )
    return (
        cumulative_df.join(budgets_df, col("source").eqNullSafe(col("budget_source")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (full_epochs + has_extra_copy.cast("int")).alias("copies"),
        )
        .withColumn("taken", col("copies") * col("size"))
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by the copy count for its doc_id in `plan_df`, preserving all columns.

    Rows with the same doc_id, including null, each get the rounded mean of their copy counts.
    """
    plan_by_id = plan_df.groupBy(_join_key("doc_id").alias("planned_id"))
    copies_df = materialize(
        plan_by_id.agg(F.round(avg("copies")).cast("int").alias("copies")).filter(
            "copies > 0"
        )
    )
    keyed_df = docs.select(
        struct("*").alias("row"), _join_key("doc_id").alias("planned_id")
    )
    joined_df = keyed_df.join(broadcast_if_small(copies_df), "planned_id")
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _join_key(id_col: str) -> Column:
    """Return a non-null long join key, for which Spark builds a much smaller hash table than for a null-safe join."""
    return coalesce(col(id_col).cast("long"), lit(-(2**63)))


def _exponential_key(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return -log(uniform) / greatest(
        nanvl(col("quality").cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )


def _compute_source_targets(
    doc_stats_df: DataFrame, weights_df: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Return source, source_size and target. Each iteration caps sources over their limit and redistributes the excess."""
    valid_weights_df = weights_df.select("source", col("weight").cast("double")).dropna(
        subset="weight"
    )
    sources_df = materialize(
        doc_stats_df.select("source", "size")
        .unionByName(valid_weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    max_target = col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight > max_target
        remaining_budget = F.sum("source_size") * scale - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        new_size_per_weight = sources_df.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_size_per_weight is None or new_size_per_weight <= size_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(col("weight") * size_per_weight, max_target).alias("target"),
            )
        size_per_weight = new_size_per_weight
