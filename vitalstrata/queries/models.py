"""Queries that train and score each model on the input folder. Models are saved in the checkpoint directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.models import (
    exercise,
    sleep_detection,
    step_rhythms,
    steps_forecast,
    unusual_days,
)
from vitalstrata.plans import unstored
from vitalstrata.session import new_scratch_path
from vitalstrata.sources import heart_rate
from vitalstrata.sources.google_metrics import EXERCISE, SLEEP, STEPS
from vitalstrata.sources.inputs import Inputs

TEST_SPLIT_START = datetime(2025, 4, 1, tzinfo=UTC)


def exercise_calorie_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the calories burned in each exercise session from its other metrics."""
    sessions_df = unstored.read_google_points(Inputs(spark, folder), EXERCISE)
    return exercise.train_calorie_model(
        sessions_df, TEST_SPLIT_START, new_scratch_path(spark, "calorie-model")
    )


def exercise_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of each exercise session from its metrics."""
    sessions_df = unstored.read_google_points(Inputs(spark, folder), EXERCISE)
    return exercise.train_type_classifier(
        sessions_df, TEST_SPLIT_START, new_scratch_path(spark, "type-model")
    )


def daily_steps_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily step counts one day ahead."""
    inputs = Inputs(spark, folder)
    return steps_forecast.forecast_steps(
        unstored.google_days(inputs, STEPS),
        inputs.read("subjects"),
        unstored.weather_days(inputs),
        TEST_SPLIT_START.date(),
        new_scratch_path(spark, "steps-model"),
    )


def step_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group subjects into four clusters by their time-of-day step distribution."""
    steps_df = unstored.read_google_points(Inputs(spark, folder), STEPS)
    return step_rhythms.cluster_subjects(
        steps_df, new_scratch_path(spark, "step-rhythms")
    )


def unusual_health_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each subject's days by a combined anomaly score over heart, oxygen, sleep and step metrics."""
    points_df = unstored.read_google_points(
        Inputs(spark, folder), *unusual_days.METRICS
    )
    return unusual_days.rank_days(unusual_days.compute_daily_metrics(points_df))


def sleep_from_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return nightly sleep from recorded sessions, falling back to a heart-rate estimate where none exists."""
    inputs = Inputs(spark, folder)
    return sleep_detection.estimate_nightly_sleep(
        heart_rate.samples(inputs.read(heart_rate.INPUT)),
        unstored.read_google_points(inputs, SLEEP),
        TEST_SPLIT_START.date(),
        new_scratch_path(spark, "sleep-model"),
    )
