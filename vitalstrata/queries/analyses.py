"""Analytical queries on weather, exercise, weight, sleep, heart rate and phone health records."""

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.analytics import (
    daily,
    exercise,
    heart_rate,
    records,
    rollups,
    sleep,
    weather,
    weight,
)
from vitalstrata.lake import Lake
from vitalstrata.plans import silver, unstored
from vitalstrata.sources import apple
from vitalstrata.sources import heart_rate as sample_source
from vitalstrata.sources import records as record_source
from vitalstrata.sources import weather as weather_source
from vitalstrata.sources.entries import versions
from vitalstrata.sources.google_metrics import (
    DISTANCE,
    EXERCISE,
    RESTING_HEART_RATE,
    SLEEP,
    STEPS,
)
from vitalstrata.sources.inputs import Inputs

AGE_REFERENCE_YEAR = 2025


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read(sample_source.INPUT)


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read(record_source.INPUT)


def weather_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each daily weather record across downloads, with its validity period."""
    entries_df = weather_source.entries(
        Inputs(spark, folder).read(weather_source.INPUT)
    )
    return weather.revision_history(versions(entries_df, weather_source.DAILY))


def weather_monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's temperature with the same month in earlier years, and report its precipitation."""
    return weather.monthly_anomalies(unstored.weather_days(Inputs(spark, folder)))


def steps_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise daily steps by temperature and precipitation at the subject's home location."""
    inputs = Inputs(spark, folder)
    daily_steps_df = unstored.google_days(inputs, STEPS)
    return daily.steps_by_weather(
        daily_steps_df, inputs.read("subjects"), unstored.weather_days(inputs)
    )


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between each subject's Google and Apple data on their shared daily metrics."""
    inputs = Inputs(spark, folder)
    google_daily_df = unstored.google_days(
        inputs, STEPS, DISTANCE, RESTING_HEART_RATE, SLEEP
    )
    return daily.source_agreement(google_daily_df, unstored.apple_days(inputs))


def activity_ring_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive days on which a subject reached each activity goal."""
    return daily.ring_streaks(
        unstored.read_apple_rows(Inputs(spark, folder), apple.ACTIVITY)
    )


def resting_heart_rate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's resting heart rate with the subject's median over the previous four weeks."""
    return daily.resting_baseline(
        unstored.read_google_points(Inputs(spark, folder), RESTING_HEART_RATE)
    )


def google_sleep_stages_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate time in each sleep stage by local date."""
    return sleep.stages_by_day(
        unstored.read_google_points(Inputs(spark, folder), sleep.STAGED_SLEEP)
    )


def exercise_personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's three longest distances per exercise type, ranked across all subjects."""
    return exercise.personal_bests(
        silver.google_exercise(
            unstored.read_google_points(Inputs(spark, folder), EXERCISE)
        )
    )


def exercise_heart_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the raw heart-rate samples during and just after each exercise session."""
    sessions_df = unstored.read_google_points(Inputs(spark, folder), EXERCISE)
    return exercise.heart_rate_profile(sessions_df, _read_samples(spark, folder))


def exercise_weight_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each exercise session to the latest weight as of its start, and compute energy per kilogram."""
    inputs = Inputs(spark, folder)
    return exercise.weight_as_of(
        unstored.read_google_points(inputs, EXERCISE), unstored.scale_groups(inputs)
    )


def workout_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate recordings of the same workout across devices and both providers."""
    inputs = Inputs(spark, folder)
    workouts_df = silver.apple_workouts(
        unstored.read_apple_rows(inputs, apple.WORKOUTS)
    )
    return exercise.duplicate_groups(
        workouts_df,
        silver.google_exercise(unstored.read_google_points(inputs, EXERCISE)),
    )


def weight_smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weight measurement with a smoothed trend that is robust to outliers, such as a guest using the scale."""
    return weight.smoothed_trend(unstored.scale_groups(Inputs(spark, folder)))


def weight_robust_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each subject's long-term weight change with an outlier-robust linear fit."""
    return weight.fit_robust_slope(unstored.scale_groups(Inputs(spark, folder)))


def heart_rate_zone_minutes(
    spark: SparkSession, folder: str, year: int = AGE_REFERENCE_YEAR
) -> DataFrame:
    """Compute daily time in each heart-rate zone, adjusted for the subject's age in `year`."""
    return heart_rate.zone_minutes(
        _read_samples(spark, folder), Inputs(spark, folder).read("subjects"), year
    )


def heart_rate_regular_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample heart rate to five-minute intervals, filling short gaps."""
    return heart_rate.resample_to_grid(_read_samples(spark, folder))


def heart_rate_daily_rhythm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 24-hour circadian curve to each subject's heart rate."""
    return heart_rate.fit_circadian_rhythm(_read_samples(spark, folder))


def approx_heart_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each subject's monthly heart-rate percentiles from stored daily histograms."""
    histograms_df = rollups.daily_histograms(_read_samples(spark, folder))
    return rollups.monthly_percentiles(
        Lake.scratch(spark).store(rollups.DAILY_HISTOGRAMS, histograms_df)
    )


def records_type_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each record type and unit to identify candidates for daily columns."""
    return records.summarize_record_types(_read_deliveries(spark, folder))


def records_sleep_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping sleep records from multiple devices into episodes."""
    return records.sleep_episodes(_read_deliveries(spark, folder))


def records_steps_across_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily steps, deduplicated across devices such as a phone and a watch carried together."""
    return records.steps_across_devices(_read_deliveries(spark, folder))


def records_blood_pressure_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily blood pressure from separately delivered systolic and diastolic records."""
    return records.blood_pressure_daily(_read_deliveries(spark, folder))


def approx_active_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct subjects and records per type over each trailing week from stored daily sketches."""
    sketches_df = records.daily_sketches(_read_deliveries(spark, folder))
    return records.trailing_week_counts(
        Lake.scratch(spark).store(records.DAILY_SKETCHES, sketches_df)
    )
