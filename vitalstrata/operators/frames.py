"""Helpers for creating, combining, repartitioning and deduplicating DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

MAX_SETTINGS = 1_000
# Over half a million narrow rows, which take on the order of 100 MB of memory once hashed and sorted.
STORED_BYTES_PER_TASK = 4 << 20
# The number of full-width table rows that take about the same memory.
ROWS_PER_TASK = 200_000
# Above this, use the session's partition count. Spark's estimate for inputs of unknown size far exceeds this limit.
MAX_TASKS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Spark job or Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_settings(rows: DataFrame) -> list[Row]:
    """Collect a config table, sorted by its first column. Raises ValueError if it exceeds `MAX_SETTINGS` rows."""
    settings = rows.take(MAX_SETTINGS + 1)
    if len(settings) > MAX_SETTINGS:
        raise ValueError(
            f"Expected at most {MAX_SETTINGS} rows of {', '.join(rows.columns)}"
        )
    return sorted(settings, key=lambda row: row[0])


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of all inputs to `rows` from plan statistics, without running a job."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use half of them.

    Payloads compress well, so a few megabytes on disk can take seconds to parse. A large input already has
    enough splits and is returned unchanged, so its payloads are never shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """How many tasks it takes to give each STORED_BYTES_PER_TASK of `rows`; None if the cores do, or it is unknown.

    Spark sizes tasks by compressed bytes, of which narrow rows have too few to tell the memory that they need.
    """
    num_partitions = math.ceil(scanned_bytes(rows) / STORED_BYTES_PER_TASK)
    return (
        num_partitions
        if rows.sparkSession.sparkContext.defaultParallelism
        < num_partitions
        <= MAX_TASKS
        else None
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], count: int | None = None
) -> DataFrame:
    """Repartition by `key` to a fixed target size, so that more data yields more partitions rather than larger ones.

    Grouping or ranking by that key then needs no further shuffle. Pass the row `count` if known; otherwise the
    stored size is used. Inputs that need at most one partition per core are returned unchanged.
    """
    num_partitions = (
        (estimate_partition_count(rows) or 0)
        if count is None
        else math.ceil(count / ROWS_PER_TASK)
    )
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str,
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key, sorted by the SQL `order_by` and numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so even a key with a billion rows
    shuffles only `count` rows from each map task.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_sql} AS {rank_col}").where(
        f"{rank_col} <= {count}"
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Values from different rows are never mixed."""
    return top_n_per_key(rows, key, order_by, 1, "_place").drop("_place")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(f"{name} <=> _key_{name}" for name in keys.columns)
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), expr(join_condition), how
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys`, using null-safe equality on all columns of `keys`."""
    return _join_on_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using null-safe equality on all columns of `keys`."""
    return _join_on_keys(rows, keys, "left_anti")


def get_time_bounds(rows: DataFrame, column: str) -> tuple[str, str]:
    """Return the min and max of a date or timestamp column as SQL constants that allow predicate pushdown."""
    is_date = rows.schema[column].dataType == DateType()
    encode, decode = (
        ("unix_date", "date_from_unix_date")
        if is_date
        else ("unix_micros", "timestamp_micros")
    )
    bounds = rows.selectExpr(
        f"{encode}(min({column}))", f"{encode}(max({column}))"
    ).first()
    min_sql, max_sql = (
        f"{decode}({'NULL' if bound is None else bound})" for bound in bounds
    )
    return min_sql, max_sql
