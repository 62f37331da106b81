"""Queries that load landed payloads into bronze tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.functions import named_exprs
from vitalstrata.lake import Lake
from vitalstrata.operators.frames import create_local_df, union_all
from vitalstrata.plans import bronze, loads, reports, silver
from vitalstrata.sources import apple, google, registry
from vitalstrata.sources import google_metrics as wearable
from vitalstrata.sources.entries import BronzeTable
from vitalstrata.sources.inputs import Inputs

log = logging.getLogger(__name__)


def _load_into_new_lake(
    spark: SparkSession, folder: str, source: bronze.Source
) -> Lake:
    lake = Lake.scratch(spark)
    bronze.load(lake, source, source.entries(Inputs(spark, folder).read(source.name)))
    return lake


def _load_single_table(
    spark: SparkSession, folder: str, source: bronze.Source
) -> DataFrame:
    (table,) = source.tables
    bronze_df = bronze.read_without_lineage(
        _load_into_new_lake(spark, folder, source), table
    )
    log.info("%s holds %d rows", table.full_name, bronze_df.count())
    return bronze_df


def _load_apple_table(
    spark: SparkSession, folder: str, table: BronzeTable
) -> DataFrame:
    lake = Lake.scratch(spark)
    bronze.merge(
        lake,
        apple.entries(Inputs(spark, folder).read(apple.INPUT_TABLE), [table]),
        [table],
    )
    return bronze.read_without_lineage(lake, table)


def _load_google_tables(
    spark: SparkSession, folder: str, *metrics: wearable.Metric
) -> DataFrame:
    """Load and union the metrics' bronze tables. Only date-keyed metrics can have null keys and need a quarantine."""
    lake = Lake.scratch(spark)
    tables = [metric.table for metric in metrics]
    entries_df = google.entries(Inputs(spark, folder).read(google.INPUT), metrics)
    if any(metric.keyed_by_date for metric in metrics):
        bronze.load(lake, bronze.GOOGLE, entries_df, tables)
    else:
        bronze.merge(lake, entries_df, tables)
    bronze_df = silver.union_metrics(metrics, [lake.read(table) for table in tables])
    return bronze_df if len(metrics) > 1 else bronze_df.drop("data_type")


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load weather responses into bronze, keeping the latest record per location and day."""
    return _load_single_table(spark, folder, bronze.WEATHER)


def withings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load successful Withings responses into bronze as one wide row per measure group."""
    return _load_single_table(spark, folder, bronze.WITHINGS)


def apple_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Apple Health exports into three bronze tables; return read, rejected and stored counts per subject."""
    counts_df = reports.get_load_counts(
        _load_into_new_lake(spark, folder, bronze.APPLE), bronze.APPLE
    )
    return counts_df.withColumnsRenamed(
        {"items_read": "elements_read", "items_rejected": "rows_rejected"}
    )


def apple_records_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all Apple Health records, deduplicated by content hash."""
    return _load_apple_table(spark, folder, apple.RECORDS)


def apple_workouts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Apple Health workouts, reading totals from their attributes and falling back to their statistics."""
    return _load_apple_table(spark, folder, apple.WORKOUTS)


def google_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Google Health pages into thirteen bronze tables; return read, rejected and stored counts per table."""
    counts_df = reports.get_load_counts(
        _load_into_new_lake(spark, folder, bronze.GOOGLE), bronze.GOOGLE
    )
    table_names_df = create_local_df(
        spark, [(table.name,) for table in bronze.GOOGLE.tables], "table_name string"
    )
    agg_exprs = named_exprs(
        points_read="coalesce(sum(items_read), 0)",
        rows_rejected="coalesce(sum(items_rejected), 0)",
        row_count="coalesce(sum(row_count), 0)",
        subject_count="count_if(row_count > 0)",
    )
    return union_all([counts_df, table_names_df]).groupBy("table_name").agg(*agg_exprs)


def google_steps_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load step intervals, keyed by the provider's data point name, or by a content hash if it is missing."""
    return _load_google_tables(spark, folder, wearable.STEPS)


def google_intervals_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, active-zone, sedentary and activity-level intervals, from their four bronze tables."""
    metrics = (
        wearable.DISTANCE,
        wearable.ZONE_MINUTES,
        wearable.SEDENTARY,
        wearable.ACTIVITY_LEVEL,
    )
    return _load_google_tables(spark, folder, *metrics)


def google_body_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load weight and body-fat samples and union their two bronze tables."""
    return _load_google_tables(spark, folder, wearable.WEIGHT, wearable.BODY_FAT)


def google_daily_metrics_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily resting heart rate, oxygen saturation and HRV and union their three bronze tables."""
    return _load_google_tables(
        spark,
        folder,
        wearable.RESTING_HEART_RATE,
        wearable.OXYGEN,
        wearable.HEART_RATE_VARIABILITY,
    )


def google_heart_rate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the provider's daily heart-rate rollups."""
    return _load_google_tables(spark, folder, wearable.HEART_RATE)


def google_sleep_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load sleep sessions with their summaries."""
    return _load_google_tables(spark, folder, wearable.SLEEP)


def google_exercise_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load exercise sessions with their summary metrics."""
    return _load_google_tables(spark, folder, wearable.EXERCISE)


def google_registry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every registered metric into bronze and aggregate each by subject and day."""
    inputs = Inputs(spark, folder)
    return loads.merge_registered_metrics(
        Lake.scratch(spark), inputs.read(google.INPUT), inputs.read(registry.INPUT)
    )
