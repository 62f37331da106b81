"""Queries that build the silver and gold tables from landed payloads via the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.analytics import exercise, weight
from vitalstrata.lake import Lake
from vitalstrata.plans import bronze, gold, pivot, silver, unstored
from vitalstrata.plans.model import Model, run_checks
from vitalstrata.sources import apple, google, records, weather, withings
from vitalstrata.sources.google_metrics import EXERCISE, WEIGHT, Metric
from vitalstrata.sources.inputs import Inputs

MONTHLY_SUMMARY = """
WITH months AS (
    SELECT subject_id,
           trunc(date, 'month') AS month_start,
           count(*) AS day_count,
           try_sum(steps) AS total_steps,
           max_by(date, struct(steps, -unix_date(date))) FILTER (WHERE steps IS NOT NULL) AS best_date,
           avg(sleep_hours) AS avg_sleep_hours
    FROM silver.google_health_daily
    WHERE date IS NOT NULL
    GROUP BY ALL
),
oxygen AS (
    SELECT subject_id, trunc(date, 'month') AS month_start, min(lower_pct) AS lowest_spo2_pct
    FROM bronze.google_health_oxygen_saturation_daily
    GROUP BY ALL
)
SELECT * FROM months LEFT JOIN oxygen USING (subject_id, month_start)
"""


def _build_lake(entries_df: DataFrame, *models: Model) -> Lake:
    """Create a scratch lake, upsert the first model's bronze inputs, then build each model in order."""
    lake = Lake.scratch(entries_df.sparkSession)
    bronze.merge(lake, entries_df, models[0].inputs)
    for model in models:
        model.rebuild(lake)
    return lake


def _build_and_check(entries_df: DataFrame, *models: Model) -> DataFrame:
    """Build the models, log any failed data quality checks, and return the last model's output."""
    lake = _build_lake(entries_df, *models)
    run_checks(lake, models)
    return models[-1].presented(lake)


def _build_apple_model(spark: SparkSession, folder: str, model: Model) -> DataFrame:
    return _build_and_check(
        apple.entries(Inputs(spark, folder).read(apple.INPUT_TABLE), model.inputs),
        model,
    )


def _read_google_entries(
    spark: SparkSession, folder: str, metrics: Sequence[Metric]
) -> DataFrame:
    return google.entries(Inputs(spark, folder).read(google.INPUT), metrics)


def silver_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned daily weather with the temperature range, oldest first."""
    return _build_and_check(
        weather.entries(Inputs(spark, folder).read(weather.INPUT)), silver.WEATHER_DAILY
    )


def silver_withings_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine body measures for each Withings reading, newest first."""
    return _build_and_check(
        withings.entries(Inputs(spark, folder).read(withings.INPUT)),
        silver.WITHINGS_MEASURES,
    )


def silver_apple_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return Apple Health workouts with parsed timestamps and durations, newest first."""
    return _build_apple_model(spark, folder, silver.APPLE_WORKOUTS)


def silver_apple_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily activity ring values and goals, oldest first."""
    return _build_apple_model(spark, folder, silver.APPLE_ACTIVITY)


def silver_apple_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily steps, distance, heart rate and sleep from Apple Health exports, oldest first."""
    return _build_apple_model(spark, folder, silver.APPLE_DAILY)


def silver_google_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily activity, heart, sleep and body metrics from twelve Google Health tables, oldest first."""
    return _build_and_check(
        _read_google_entries(spark, folder, silver.GOOGLE_DAILY_METRICS),
        silver.GOOGLE_DAILY,
    )


def silver_google_exercise(spark: SparkSession, folder: str) -> DataFrame:
    """Return exercise sessions with duration in minutes and distance in kilometres, newest first."""
    return _build_and_check(
        _read_google_entries(spark, folder, [EXERCISE]), silver.GOOGLE_EXERCISE
    )


def gold_exercise_minutes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total minutes per subject and exercise type, in descending order."""
    return _build_and_check(
        _read_google_entries(spark, folder, [EXERCISE]),
        silver.GOOGLE_EXERCISE,
        gold.EXERCISE_MINUTES,
    )


def gold_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Join Google, Apple, Withings and home-location weather data into one row per subject and day."""
    inputs = Inputs(spark, folder)
    lake = Lake.scratch(spark)
    overview_df = gold.daily_overview(
        unstored.google_days(inputs),
        unstored.apple_days(inputs),
        unstored.scale_groups(inputs),
        unstored.weather_days(inputs),
        inputs.read("subjects"),
    )
    stored_df = lake.store(gold.DAILY_OVERVIEW, overview_df)
    run_checks(lake, [gold.DAILY_OVERVIEW])
    return stored_df


def gold_weight_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined weight history, dropping duplicate readings synced from Withings to Google Health."""
    inputs = Inputs(spark, folder)
    history_df = weight.deduplicated_history(
        unstored.scale_groups(inputs), unstored.read_google_points(inputs, WEIGHT)
    )
    return Lake.scratch(spark).store(gold.WEIGHT_HISTORY, history_df)


def gold_exercise_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exercise across all subjects by type and month, with subtotals and a grand total."""
    totals_df = exercise.totals(
        unstored.read_google_points(Inputs(spark, folder), EXERCISE)
    )
    return Lake.scratch(spark).store(gold.EXERCISE_TOTALS, totals_df)


def records_configured_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot Apple Health records into a wide table and read back the daily values of each configured metric."""
    inputs = Inputs(spark, folder)
    return pivot.store_declared_metrics(
        Lake.scratch(spark), inputs.read(records.INPUT), inputs.read(pivot.INPUT)
    )


def lake_sql_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise steps, sleep and SpO2 by month, as an example of ad hoc SQL across silver and bronze tables."""
    lake = _build_lake(
        _read_google_entries(spark, folder, silver.GOOGLE_DAILY_METRICS),
        silver.GOOGLE_DAILY,
    )
    return lake.sql(MONTHLY_SUMMARY)
