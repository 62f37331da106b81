"""Reports on load counts, table statuses and changes between table versions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY, HOUR, utc_date
from vitalstrata.lake import Lake, Table, TableSpec
from vitalstrata.lake.table import Version
from vitalstrata.operators.frames import create_local_df, union_all
from vitalstrata.plans import bronze
from vitalstrata.session import run_concurrently
from vitalstrata.sources.entries import BronzeTable, versions

REFRESH_HOUR_UTC = 6
TOLERANCE = 1e-9


def get_load_counts(lake: Lake, source: bronze.Source) -> DataFrame:
    """Return items_read, items_rejected and row_count per table for each subject or location loaded so far."""
    owner_column = source.owner
    receipts_df = lake.read(source.receipts)
    table_names_sql = ", ".join(f"'{table.name}'" for table in source.tables)
    dfs = [
        receipts_df.selectExpr(
            owner_column, f"explode(array({table_names_sql})) AS table_name"
        ),
        receipts_df.filter("table_name IS NOT NULL").select(
            owner_column, "table_name", "items_read", "items_rejected"
        ),
        *(
            lake.read(t).selectExpr(
                owner_column, f"'{t.name}' AS table_name", "1 AS stored"
            )
            for t in source.tables
        ),
    ]
    return (
        union_all(dfs)
        .groupBy(owner_column, "table_name")
        .agg(
            *named_exprs(
                items_read="coalesce(sum(items_read), 0)",
                items_rejected="coalesce(sum(items_rejected), 0)",
                row_count="count(stored)",
            )
        )
    )


def summarise_daily_runs(
    entries_by_table: dict[BronzeTable, DataFrame], hour_utc: int = REFRESH_HOUR_UTC
) -> DataFrame:
    """Count the inserts and updates of each daily refresh, assuming it loads everything landed since the previous run.

    The loads are not replayed: a key counts as inserted in the first run containing it and as replaced in later ones.
    """
    run_date_offset = (
        f"INTERVAL {DAY - hour_utc * HOUR} SECONDS - INTERVAL 1 MICROSECOND"
    )
    received_df = union_all(
        versions(df, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"concat_ws('/', {', '.join(table.key)}) AS row_key",
            f"{utc_date(f'landed_at + {run_date_offset}')} AS run_date",
            "landing_id",
            "position",
        )
        for table, df in entries_by_table.items()
    )
    return (
        received_df.groupBy("table_name", "row_key", "run_date")
        .agg(*named_exprs(rows="count(DISTINCT landing_id, position)"))
        .selectExpr(
            "*",
            "run_date = min(run_date) OVER (PARTITION BY row_key, table_name) AS is_new",
        )
        .groupBy("table_name", "run_date")
        .agg(
            *named_exprs(
                rows_received="sum(rows)",
                keys_inserted="count_if(is_new)",
                keys_replaced="count_if(!is_new)",
            )
        )
        .selectExpr(
            "*",
            "sum(keys_inserted) OVER (PARTITION BY table_name ORDER BY run_date) AS rows_stored",
        )
    )


def get_table_statuses(lake: Lake, statuses: Mapping[TableSpec, str]) -> DataFrame:
    """Return layer, table_name, status and row_count after a strict refresh. Tables never built report 0 rows."""
    status_rows = [(spec.layer, spec.name, status) for spec, status in statuses.items()]
    counts_df = lake.row_counts(
        [spec for spec, version in lake.versions(list(statuses)).items() if version]
    )
    status_df = create_local_df(
        lake.spark, status_rows, "layer string, table_name string, status string"
    )
    return status_df.join(counts_df, ["layer", "table_name"], "left").fillna(
        0, "row_count"
    )


def diff_tables(lake: Lake, before: Mapping[TableSpec, Version | None]) -> DataFrame:
    """Return each table's previous and current row counts, and the number of keys added, removed or changed since `before`.

    Lineage columns are ignored, and doubles within TOLERANCE are treated as equal. Only directories that differ
    between the two versions are compared, using each table's native column types.
    """
    counts = run_concurrently(
        lake.spark,
        [
            partial(_count_changes, lake.table(spec), old_version)
            for spec, old_version in before.items()
        ],
    )
    rows = [
        (spec.layer, spec.name, *table_counts)
        for spec, table_counts in zip(before, counts, strict=True)
    ]
    counts_ddl = ", ".join(
        f"rows_{name} bigint"
        for name in ("before", "after", "added", "removed", "changed")
    )
    return create_local_df(
        lake.spark, rows, f"layer string, table_name string, {counts_ddl}"
    )


def _count_changes(table: Table, before: Version | None) -> tuple[int, ...]:
    """Return the (before, after, added, removed, changed) row counts. Assumes the table's keys are unique."""
    spec = table.spec
    current_version = table.version()
    value_fields = [
        field
        for field in current_version.schema
        if field.name not in (*spec.key, *spec.lineage)
    ]
    # Wrap the join key in a struct, because struct equality is null-safe for its fields.
    old_df, new_df = (
        df.selectExpr(
            f"struct({', '.join(spec.key)}) AS _key",
            *(f"`{field.name}`" for field in value_fields),
        )
        .selectExpr("xxhash64(_key) AS _hash", "*")
        .alias(side)
        for side, df in zip(
            ("old", "new"), table.differing(before, current_version), strict=True
        )
    )
    # Join on the hash first so that the join's sort rarely needs to compare full keys.
    joined_df = old_df.join(
        new_df, expr("old._hash = new._hash AND old._key = new._key"), "full"
    )
    unchanged_condition = " AND ".join(map(_is_unchanged, value_fields)) or "true"
    added, removed, changed = joined_df.selectExpr(
        "count_if(old._hash IS NULL)",
        "count_if(new._hash IS NULL)",
        f"count_if(old._hash = new._hash AND ({unchanged_condition}) IS NOT TRUE)",
    ).first()
    row_count = table.read(current_version).count()
    return row_count - added + removed, row_count, added, removed, changed


def _is_unchanged(field: StructField) -> str:
    old_column = f"old.`{field.name}`"
    new_column = f"new.`{field.name}`"
    within_tolerance = (
        f"abs({old_column} - {new_column}) <= {TOLERANCE}"
        if field.dataType.typeName() == "double"
        else "false"
    )
    return f"({old_column} <=> {new_column} OR {within_tolerance})"
