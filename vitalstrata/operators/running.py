"""Running aggregates and as-of joins that avoid sorting all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY
from vitalstrata.operators.frames import union_all
from vitalstrata.session import materialize

# SQL that merges the aggregate of all preceding blocks with the running aggregate within the current block.
_COMBINE = {
    "sum": "coalesce(carried + within, carried, within)",
    "min": "least(carried, within)",
    "max": "greatest(carried, within)",
}


def running(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    block_expr: str,
    agg_func: str,
    value_expr: str,
) -> DataFrame:
    """Return one row per key and position with `running`, the inclusive cumulative sum, min or max of `value_expr`.

    `block_expr` must be non-decreasing in the position. Rows are first aggregated per position, then each block is
    scanned independently, so only a key's block totals are processed in a single task.
    Keys and positions must not be null.
    """
    position_totals = materialize(
        df.groupBy(*key, position_col)
        .agg(*named_exprs(total=f"{agg_func}({value_expr})"))
        .selectExpr("*", f"{block_expr} AS block")
    )
    partition_by = f"PARTITION BY {', '.join(key)}"
    preceding_window = f"{partition_by} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_totals = (
        position_totals.groupBy(*key, "block")
        .agg(*named_exprs(total=f"{agg_func}(total)"))
        .selectExpr(
            *key, "block", f"{agg_func}(total) OVER ({preceding_window}) AS carried"
        )
    )
    return (
        position_totals.selectExpr(
            "*",
            f"{agg_func}(total) OVER ({partition_by}, block ORDER BY {position_col}) AS within",
        )
        .join(preceding_totals, [*key, "block"])
        .selectExpr(*key, position_col, f"{_COMBINE[agg_func]} AS running")
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the latest non-null `value_col` from `history` at or before each row's time. Ties go to the largest value.

    `time_col` holds epoch seconds in both DataFrames. Unmatched rows get a null.
    Each row joins to at most one history entry. `df` is read twice.
    """
    timeline = union_all(
        [df.select(*key, time_col).dropna(), history.select(*key, time_col, value_col)]
    )
    entry_sql = f"IF({value_col} IS NULL, NULL, struct({time_col}, {value_col}))"
    latest = running(
        timeline, key, time_col, f"floor({time_col} / {DAY})", "max", entry_sql
    )
    return df.join(
        latest.selectExpr(*key, time_col, f"running.{value_col}"),
        [*key, time_col],
        "left",
    )
