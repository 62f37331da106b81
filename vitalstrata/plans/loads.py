"""Specialized loads: file ingestion, registry-driven metrics, per-row merge outcomes, and schema evolution."""

from dataclasses import replace

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import create_local_df, scanned_bytes, union_all
from vitalstrata.plans import bronze
from vitalstrata.session import cached, materialize
from vitalstrata.sources import apple, records, registry, withings
from vitalstrata.sources.file_listing import with_checksum

SYNCED_RECORDS = TableSpec(
    "bronze",
    "synced_records",
    ("subject_id", "record_id"),
    "start_date",
    id_fixes_time=True,
    lineage=("landed_at", "delivery_id"),
)

EXPORT_BYTES_PER_TASK = 64 << 20


def load_exports(
    lake: Lake,
    files_df: DataFrame,
    landings_df: DataFrame | None = None,
    run: bronze.RunContext = bronze.UNNAMED_RUN,
) -> None:
    """Load a stored listing of export files, plus any exports landed as rows in `landings_df`, in one merge.

    Every file is checksummed, so a replaced file is detected regardless of its size and modification time. Days
    whose exports are all unchanged since the last load are not reparsed.
    """
    landing_dfs = [] if landings_df is None else [landings_df]
    listing_df, _ = _repartition_files_by_size(files_df)
    digests = bronze.compute_landing_digests(
        bronze.APPLE, with_checksum(listing_df), *landing_dfs
    )
    pending_filter = bronze.build_pending_filter(lake, bronze.APPLE, digests)
    pending_df, total_bytes = _repartition_files_by_size(
        files_df.filter(pending_filter)
    )
    entries_df = union_all(
        [
            apple.parse_export_files(pending_df),
            *(apple.entries(df.filter(pending_filter)) for df in landing_dfs),
        ]
    )
    total_bytes += sum(map(scanned_bytes, landing_dfs))
    bronze.load(
        lake,
        bronze.APPLE,
        entries_df,
        run=replace(run, digests=digests),
        input_bytes=total_bytes,
    )


def _repartition_files_by_size(files_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the files whose path identifies a subject, repartitioned for the input size, and the size of all files."""
    (total_bytes,) = files_df.selectExpr("coalesce(sum(size_bytes), 0)").first()
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // EXPORT_BYTES_PER_TASK,
    )
    return files_df.dropna().repartition(num_partitions, "uri"), total_bytes


def load_export_folder(lake: Lake, folder: str) -> DataFrame:
    """Load the export.xml files under `folder` and return the load status and element counts for each.

    The entire file is rejected if it is not a complete export or its path does not identify a subject.
    """
    files_df = materialize(apple.export_files(lake.spark, folder))
    load_exports(lake, files_df)
    count_tables = {
        "records": apple.RECORDS,
        "workouts": apple.WORKOUTS,
        "summaries": apple.ACTIVITY,
    }
    counts_df = (
        lake.read(bronze.APPLE.receipts)
        .filter("reason IS NULL")
        .groupBy("subject_id", "landed_at", *named_exprs(export_id="landing_id"))
        .agg(
            *named_exprs(
                **{
                    name: f"sum(IF(table_name = '{t.name}', items_read, 0))"
                    for name, t in count_tables.items()
                }
            )
        )
    )
    return files_df.join(
        counts_df, ["subject_id", "landed_at", "export_id"], "left"
    ).selectExpr(
        "export_id",
        "subject_id",
        "size_bytes",
        "IF(records IS NULL, 'rejected', 'loaded') AS status",
        *count_tables,
    )


def merge_registered_metrics(
    lake: Lake, pages_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Merge the data points of every metric in the registry and return a daily summary of all stored points."""
    bronze.merge(lake, registry.entries(pages_df, declarations_df), [registry.POINTS])
    return registry.summarize_daily(lake.read(registry.POINTS))


def merge_synced_records(lake: Lake, deliveries_df: DataFrame) -> DataFrame:
    """Upsert pushed records by content hash and return every stored row with its merge `outcome`.

    The outcome is inserted, kept (no later delivery), updated (a later delivery changed the unit or creation date)
    or unchanged. Outcomes are computed lazily by comparing the table versions before and after the merge.
    """
    table = lake.table(SYNCED_RECORDS)
    before_df = table.version() and table.read_with_latest_lineage()
    table.upsert(records.with_record_id(deliveries_df), records.LATEST_DELIVERY_ORDER)
    after_df = table.read_with_latest_lineage()
    before_df = after_df.limit(0) if before_df is None else before_df
    outcome_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN old.delivery_id = delivery_id THEN 'kept'
        WHEN old.unit_name <=> unit_name AND old.creation_date <=> creation_date THEN 'unchanged'
        ELSE 'updated'
    END"""
    old_df = before_df.selectExpr(
        *SYNCED_RECORDS.key, "struct(delivery_id, unit_name, creation_date) AS old"
    )
    return after_df.join(old_df, list(SYNCED_RECORDS.key), "left").selectExpr(
        "* EXCEPT (old)", f"{outcome_expr} AS outcome"
    )


def merge_all_measure_types(lake: Lake, responses_df: DataFrame) -> None:
    """Merge body measures, adding a column for every measure type in the batch, including unknown types."""
    with cached(withings.groups(responses_df).filter("accepted")) as groups_df:
        codes = withings.collect_measure_codes(groups_df)
        bronze.merge(
            lake,
            withings.pivot_measures(groups_df, codes),
            [withings.build_table_spec(codes)],
        )


def profile_measure_columns(lake: Lake) -> DataFrame:
    """Return, for each stored measure column, the table version that added it, its non-null count and its mean."""
    table = lake.table(withings.MEASURE_GROUPS)
    added_columns = {}
    for version_number in range(1, table.version().number + 1):
        for name in table.version(version_number).schema.names:
            if (code := withings.type_code(name)) is not None:
                added_columns.setdefault(name, (name, code, version_number))
    columns_df = create_local_df(
        lake.spark,
        added_columns.values(),
        "column_name string, type_code bigint, first_batch int",
    )
    map_args = ", ".join(f"'{name}', `{name}`" for name in added_columns)
    stats_df = (
        table.read()
        .selectExpr(
            f"explode(CAST(map({map_args}) AS map<string, double>)) AS (column_name, value)"
        )
        .groupBy("column_name")
        .agg(*named_exprs(filled_rows="count(value)", mean_value="avg(value)"))
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(0, "filled_rows")
