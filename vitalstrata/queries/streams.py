"""Queries that run a streaming job over all available input and return its output table.

Pass the `lake` from an earlier call to resume from its checkpoint and read only newly landed files.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.lake import Lake
from vitalstrata.operators.frames import union_all
from vitalstrata.plans import silver
from vitalstrata.sources import apple, weather
from vitalstrata.sources.inputs import Inputs
from vitalstrata.streaming import landings, readings
from vitalstrata.streaming.job import StreamJob


def _run_stream_job(
    spark: SparkSession, folder: str, lake: Lake | None, job: StreamJob
) -> Lake:
    lake = lake or Lake.scratch(spark)
    job.catch_up(lake, Inputs(spark, folder))
    return lake


def _run_and_read_output(
    spark: SparkSession, folder: str, lake: Lake | None, job: StreamJob
) -> DataFrame:
    return _run_stream_job(spark, folder, lake, job).read(job.derived[-1].table)


def stream_apple_reingest(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Merge Apple Health exports as they arrive and return the source export ID of every stored row."""
    lake = _run_stream_job(spark, folder, lake, landings.APPLE_EXPORTS)
    return union_all(
        lake.table(table)
        .read_with_latest_lineage()
        .selectExpr(
            "subject_id",
            f"'{table.name}' AS table_name",
            f"string({table.key[-1]}) AS row_key",
            "landing_id AS export_id",
        )
        for table in apple.TABLES
    )


def stream_weather_reingest(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Update silver weather as corrections to past days arrive and return each row with its source response ID."""
    lake = _run_stream_job(spark, folder, lake, landings.WEATHER)
    key = list(weather.DAILY.key)
    value_cols = ("temp_max", "temp_min", "temp_range", "precipitation", "pressure_msl")
    lineage_df = (
        lake.table(weather.DAILY)
        .read_with_latest_lineage()
        .selectExpr(*key, "landing_id AS response_id")
    )
    return (
        lake.read(silver.WEATHER_DAILY)
        .join(lineage_df, key)
        .select(*key, "response_id", *value_cols)
    )


def stream_withings_latest(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain each subject's latest value of every body measure as responses and revisions arrive."""
    return _run_and_read_output(spark, folder, lake, landings.BODY_MEASURES)


def stream_google_daily_steps(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate daily steps and distance, recomputing only the days affected by each micro-batch of pages."""
    return _run_and_read_output(spark, folder, lake, landings.STEPS_AND_DISTANCE)


def stream_gold_exercise_minutes(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain exercise totals per type as sessions arrive, are shortened or change type."""
    return _run_and_read_output(spark, folder, lake, landings.EXERCISE_MINUTES)


def stream_records_first_arrivals(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Count new, duplicate and late synced records per landing date and record type."""
    return _run_and_read_output(spark, folder, lake, readings.RECORD_ARRIVALS)


def stream_heart_rate_hourly(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate heart rate by hour from a stream that includes late and duplicate samples."""
    return _run_and_read_output(spark, folder, lake, readings.HEART_RATE_HOURLY)


def stream_heart_rate_wear_sessions(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize heart-rate samples into device wear sessions. A late sample can merge two sessions."""
    return _run_and_read_output(spark, folder, lake, readings.WEAR)


def stream_heart_rate_high_episodes(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Emit an alert for each episode of sustained high heart rate. A late sample can retract an alert."""
    return _run_and_read_output(spark, folder, lake, readings.HIGH_RATE)


def stream_steps_with_heart_rate(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Join hourly steps to the heart rate for the same hour, regardless of which stream arrives first."""
    return _run_and_read_output(spark, folder, lake, readings.STEPS_WITH_HEART_RATE)
