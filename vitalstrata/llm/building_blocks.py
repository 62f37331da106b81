"""DataFrame and column helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    flatten,
    from_json,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from vitalstrata.session import materialize, new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 1_000_000


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dicts. The equivalent expression tree would be slow to plan."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(array_col: Column) -> Column:
    """Sum an array of integers. An empty array sums to 0."""
    return aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + x)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def search_step(position: Column, exponent: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), exponent)
        return when(
            try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(position)

    exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, lit(0), search_step)


def exclusive_prefix_sums(array_col: Column, block: int = 128) -> Column:
    """Return the sum of the preceding elements at each position. Summing in blocks limits the cost on long arrays."""

    def scan_block(values: Column, offset: Column) -> Column:
        preceding = F.slice(values, 1, offset)
        block_values = F.slice(values, offset + 1, block)
        parts = struct(array_sum(preceding).alias("base"), block_values.alias("own"))
        return let(
            parts,
            lambda p: transform(
                p["own"], lambda _, i: p["base"] + array_sum(F.slice(p["own"], 1, i))
            ),
        )

    def scan_array(values: Column) -> Column:
        offsets = sequence(lit(0), size(values), lit(block))
        return flatten(transform(offsets, lambda offset: scan_block(values, offset)))

    return let(array_col, scan_array)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add a column `name` with the sum of `value` over all preceding rows, ordered by `order_by`.

    Rows are range-partitioned and summed in parallel. Only the per-partition totals go through a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_range",
            F.sum("_total").over(preceding_window.orderBy("_range")).alias("_carried"),
        )
    )
    local_sum = F.sum(value).over(
        preceding_window.partitionBy("_range").orderBy(*order_by)
    )
    prefix_sum = coalesce("_carried", lit(0)) + coalesce(local_sum, lit(0))
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(name, prefix_sum)
        .drop("_range", "_carried")
    )


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of their unique `key`. Most rows are filtered out before the sort."""
    key_hash = pmod(xxhash64(key, lit("sample")), lit(1 << 40))
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * (1 << 40))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Expects materialized, fixed-width rows."""
    return broadcast(df) if df.count() <= max_rows else df


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in the shared folder, so later jobs read only the columns they need."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
