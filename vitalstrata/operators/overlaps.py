"""Group intervals with at least 50% reciprocal overlap, exactly and without a pairwise join.

Each interval is represented by its `length` and `centre`, the sum of its endpoints. Two intervals are linked if and
only if their centres differ by at most the shorter length, and the longer is at most twice the shorter.

An interval belongs to level k if 2^k <= length < 2^(k+1), and each level is bucketed by centre into cells of width
2^k. All intervals in a cell are then linked, and any other link leads to one of five nearby cells on the same or
the next level. A running minimum over a cell's members determines whether it contains a match. Each interval
therefore needs at most five range queries regardless of density, and only cells become graph nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalstrata.functions.times import MICROS_PER_SECOND, MINUTE
from vitalstrata.operators.components import find_component_roots
from vitalstrata.operators.frames import union_all
from vitalstrata.operators.running import running

# The index entries an interval adds to its own cell: one position and value per test.
_INDEX_ENTRIES_SQL = """stack(3,
    'later', centre, centre - length,
    'longer, up to', centre, length,
    'longer, from', -centre, length
) AS (test, position, value)"""

# Range queries against other cells. Each matches if an entry at or before `position` has a value of at most `bound`.
_RANGE_QUERIES_SQL = """stack(5,
    'later', level, cell + 1, centre + length, centre,
    'later', level, cell + 2, centre + length, centre,
    'longer, from', level + 1, first_above, length - centre, 2 * length,
    'longer, up to', level + 1, first_above + 1, centre + length, 2 * length,
    'longer, up to', level + 1, first_above + 2, centre + length, 2 * length
) AS (test, level, cell, position, bound)"""

# An odd multiple of 2^level, which makes the ID unique across cells and levels.
_NODE_ID_SQL = "shiftleft(2 * cell + 1, level)"


def label_overlap_groups(
    intervals: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add `overlap_group`, an ID shared by transitively linked intervals within each key.

    `start_col` and `end_col` are timestamp columns, with start before end. `intervals` is read several times.
    """
    start_micros = f"unix_micros({start_col})"
    end_micros = f"unix_micros({end_col})"
    bucketed = (
        intervals.selectExpr(
            "*",
            f"{start_micros} + {end_micros} AS centre",
            f"{end_micros} - {start_micros} AS length",
        )
        .selectExpr("*", "length(bin(length)) - 1 AS level")
        .selectExpr(
            "*",
            "shiftright(centre, level) AS cell",
            "shiftright(centre - length, level + 1) AS first_above",
        )
        .selectExpr("*", f"{_NODE_ID_SQL} AS node")
    )
    index_key = [*key, "level", "cell", "test"]
    index_entries = bucketed.selectExpr(*key, "level", "cell", _INDEX_ENTRIES_SQL)
    queries = bucketed.selectExpr(*key, "node", _RANGE_QUERIES_SQL)
    block_sql = f"floor(position / {MINUTE * MICROS_PER_SECOND})"
    running_min = running(
        union_all([index_entries, queries]),
        index_key,
        "position",
        block_sql,
        "min",
        "value",
    )
    edges = (
        queries.join(running_min, [*index_key, "position"])
        .filter("running <= bound")
        .selectExpr(*key, "node", f"{_NODE_ID_SQL} AS other")
    )
    labelled = bucketed.join(find_component_roots(edges, key), [*key, "node"], "left")
    return labelled.selectExpr(
        *intervals.columns, "coalesce(root, node) AS overlap_group"
    )
