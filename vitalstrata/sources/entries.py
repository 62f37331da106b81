"""Entries: the common output schema of all source parsers.

A parser returns one row per payload item (a day, group, element or data point), and at least one row for
every landing (one raw response or export). In addition to the typed values, each row has:

- `landing_id`, `landed_at`, `position`: lineage. Positions are 1-based within a landing and table.
- `table_name`: the target bronze table; null on a placeholder row that only represents its landing.
- `accepted`: whether the row is valid for that table.
- `reason`, `error_code`, `rejected_text`: set if the landing or the item should be quarantined.

This lets a single parse feed the bronze tables, the quarantine table and the load reports.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vitalstrata.lake import TableSpec
from vitalstrata.operators.frames import first_per_key

# Increment when parsing behavior changes, so that the next refresh reprocesses all landings.
PARSER_VERSION = 1

LINEAGE_COLUMNS = ("landed_at", "landing_id", "position")
REJECTION_COLUMNS = ("reason", "error_code", "rejected_text")

# Sort orders for selecting the latest version of a row, independent of processing order.
LATEST_LANDING_ORDER = "landed_at DESC, landing_id DESC"
LAST_POSITION_ORDER = "position DESC"
LATEST_FIRST_ORDER = f"{LATEST_LANDING_ORDER}, {LAST_POSITION_ORDER}"

# Quarantine reason codes.
EMPTY = "empty"
UNREADABLE = "unreadable"
PROVIDER_ERROR = "provider_error"
MISSING_KEY = "missing_key"


@dataclass(frozen=True)
class BronzeTable(TableSpec):
    """Spec for a table of parsed rows: the key columns, starting with the subject or location, then `values`."""

    layer: str = field(default="bronze", init=False)
    values: tuple[str, ...] = ()
    lineage: tuple[str, ...] = field(default=LINEAGE_COLUMNS, kw_only=True)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values


def versions(entries_df: DataFrame, table: BronzeTable) -> DataFrame:
    """Return all accepted versions of the table's rows, with lineage columns."""
    return entries_df.filter(f"table_name = '{table.name}' AND accepted").select(
        *table.columns, *LINEAGE_COLUMNS
    )


def get_latest_rows(entries_df: DataFrame, table: BronzeTable) -> DataFrame:
    """Return the latest accepted row per key, matching what a load into an empty lake would write."""
    return first_per_key(
        versions(entries_df, table), table.key, LATEST_FIRST_ORDER
    ).select(*table.columns)


def unreadable_reason(payload: str) -> str:
    """Return SQL for the rejection reason of a payload that failed to parse."""
    return rf"IF(rlike({payload}, r'(?U)\S'), '{UNREADABLE}', '{EMPTY}')"


def explode_items(
    landings_df: DataFrame, items_expr: str, *extra_columns: str
) -> DataFrame:
    """Explode each landing into one row per `item` and `position`. Without items, emit one row with both null."""
    passthrough_columns = (
        "landing_id",
        "landed_at",
        *REJECTION_COLUMNS,
        *extra_columns,
    )
    exploded_df = landings_df.selectExpr(
        *passthrough_columns, f"posexplode_outer({items_expr}) AS (index, item)"
    )
    return exploded_df.selectExpr(*passthrough_columns, "index + 1 AS position", "item")


def select_wide(
    items_df: DataFrame,
    passthrough_columns: Sequence[str],
    column_exprs: Mapping[str, str],
) -> DataFrame:
    """Select the lineage and passthrough columns, followed by many or large computed columns.

    Whole-stage code generation would put all the expressions in one method, too large for the JVM to JIT-compile,
    and run several times slower. Spark splits a projection that contains a lambda into small methods instead, so
    `position` is passed through an identity lambda.
    """
    lineage_exprs = (
        "landed_at",
        "landing_id",
        "transform(array(position), same -> same)[0] AS position",
    )
    return items_df.selectExpr(
        *lineage_exprs,
        *passthrough_columns,
        *(f"{sql} AS {column}" for column, sql in column_exprs.items()),
    )


def rejection_exprs(keyless: str) -> list[str]:
    """Return SQL for the rejection columns of exploded items.

    A rejected landing is reported on its first row only. Otherwise, items that match the `keyless` predicate
    are rejected for a missing key.
    """
    is_landing_rejected = "reason IS NOT NULL AND coalesce(position, 1) = 1"
    is_item_rejected = f"position IS NOT NULL AND ({keyless})"
    return [
        f"CASE WHEN {is_landing_rejected} THEN reason WHEN {is_item_rejected} THEN '{MISSING_KEY}' END AS reason",
        f"CASE WHEN {is_landing_rejected} THEN error_code END AS error_code",
        f"CASE WHEN {is_landing_rejected} THEN rejected_text WHEN {is_item_rejected} THEN to_json(item) END AS rejected_text",
    ]
