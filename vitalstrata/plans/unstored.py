"""Bronze and silver DataFrames computed directly from the landings, for queries that do not need a lake.

These use the same parsers and models as a refresh, composed into a single lazy query plan.
"""

from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.plans import gold, silver
from vitalstrata.plans.model import Model
from vitalstrata.session import materialize, run_concurrently
from vitalstrata.sources import apple, google, weather, withings
from vitalstrata.sources.entries import BronzeTable, get_latest_rows
from vitalstrata.sources.google_metrics import EXERCISE, Metric
from vitalstrata.sources.inputs import Inputs


def weather_days(inputs: Inputs) -> DataFrame:
    """Compute the bronze weather_daily table."""
    return get_latest_rows(weather.entries(inputs.read(weather.INPUT)), weather.DAILY)


def scale_groups(inputs: Inputs) -> DataFrame:
    """Compute the bronze withings_measures table."""
    return get_latest_rows(
        withings.entries(inputs.read(withings.INPUT)), withings.MEASURE_GROUPS
    )


def read_apple_rows(inputs: Inputs, table: BronzeTable) -> DataFrame:
    """Compute one of the three Apple Health bronze tables."""
    return get_latest_rows(
        apple.entries(inputs.read(apple.INPUT_TABLE), [table]), table
    )


def apple_days(inputs: Inputs) -> DataFrame:
    """Compute the silver health_daily table."""
    return silver.apple_daily(read_apple_rows(inputs, apple.RECORDS))


def read_google_points(inputs: Inputs, *metrics: Metric) -> DataFrame:
    """Compute the union of the metrics' bronze tables, with each row tagged by `data_type`."""
    return google.get_latest_points(inputs.read(google.INPUT), *metrics)


def google_days(inputs: Inputs, *metrics: Metric) -> DataFrame:
    """Compute the silver google_health_daily table, limited to the dates and columns of `metrics` if given."""
    metrics = metrics or silver.GOOGLE_DAILY_METRICS
    return silver.aggregate_google_daily(read_google_points(inputs, *metrics), metrics)


def models(inputs: Inputs) -> dict[Model, DataFrame]:
    """Compute all seven silver tables and the gold table. Shared inputs are materialized so they are parsed only once."""
    shared_dfs = [
        apple.entries(inputs.read(apple.INPUT_TABLE)).filter("accepted"),
        silver.google_exercise(read_google_points(inputs, EXERCISE)),
    ]
    apple_entries_df, sessions_df = run_concurrently(
        inputs.spark, [partial(materialize, df) for df in shared_dfs]
    )
    apple_models = (silver.APPLE_DAILY, silver.APPLE_WORKOUTS, silver.APPLE_ACTIVITY)
    return {
        silver.WEATHER_DAILY: silver.weather_daily(weather_days(inputs)),
        silver.WITHINGS_MEASURES: silver.body_measures(scale_groups(inputs)),
        **{
            model: model.build(get_latest_rows(apple_entries_df, *model.inputs))
            for model in apple_models
        },
        silver.GOOGLE_DAILY: google_days(inputs),
        silver.GOOGLE_EXERCISE: sessions_df,
        gold.EXERCISE_MINUTES: gold.exercise_minutes_by_type(sessions_df),
    }
