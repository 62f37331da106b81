"""Group overlapping or nearby intervals into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def label_runs(
    df: DataFrame, key: Sequence[str], start_col: str, end_col: str, max_gap: int | str
) -> DataFrame:
    """Add `reach`, the maximum end of the key's preceding rows, and `run_start`, the start of the row's run.

    A row begins a new run if it starts more than `max_gap` after its `reach`. Grouping the result by the key
    and `run_start` needs no further shuffle.

    All rows of a key are sorted in one task, so the row count per key must be bounded. Otherwise, add a time
    block to the key to find runs within each block, then merge those runs in a second pass.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {start_col}"
    prev_max_end_sql = f"max({end_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    run_start_sql = (
        f"max(IF({start_col} <= reach + {max_gap}, NULL, {start_col})) OVER ({window})"
    )
    return df.selectExpr("*", f"{prev_max_end_sql} AS reach").selectExpr(
        "*", f"{run_start_sql} AS run_start"
    )
