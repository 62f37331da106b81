"""Silver layer: cleaned tables and daily aggregates for each wearable source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.numbers import round_to_tenth
from vitalstrata.functions.times import (
    local_date,
    minutes_between,
    parse_offset_timestamp,
)
from vitalstrata.operators.frames import repartition_by_key, union_all
from vitalstrata.plans.model import Model
from vitalstrata.plans.pivot import DailyMetric, pivot_by_day
from vitalstrata.sources import apple, weather, withings
from vitalstrata.sources import google_metrics as wearable
from vitalstrata.sources.google import metric_filter
from vitalstrata.sources.google_metrics import Metric, TimeShape

BODY_MEASURES = (
    "poids_kg",
    "masse_maigre_kg",
    "masse_grasse_kg",
    "masse_musculaire_kg",
    "hydratation_kg",
    "masse_osseuse_kg",
    "taux_graisse_pct",
    "pouls",
    "spo2_pct",
)

APPLE_DAILY_METRICS = (
    DailyMetric("steps", apple.STEPS, "sum"),
    DailyMetric("distance_km", apple.DISTANCE, "sum"),
    DailyMetric("avg_heart_rate", apple.HEART_RATE, "mean"),
    DailyMetric("min_heart_rate", apple.HEART_RATE, "min"),
    DailyMetric("max_heart_rate", apple.HEART_RATE, "max"),
    DailyMetric("resting_heart_rate", apple.RESTING_HEART_RATE, "mean"),
    DailyMetric(
        "sleep_hours", apple.SLEEP, "sum", quantity="hours", value_contains=apple.ASLEEP
    ),
)

_DURATION_MINUTES = minutes_between("start_time", "end_time")

# Daily column -> (metric, aggregate SQL template). "{}" is the placeholder for the metric's filter condition.
_GOOGLE_DAILY_COLUMNS = {
    "steps": (wearable.STEPS, "try_sum(count) FILTER (WHERE {})"),
    "distance_km": (wearable.DISTANCE, "sum(value) FILTER (WHERE {}) / 1000000"),
    "active_zone_minutes": (wearable.ZONE_MINUTES, "sum(value) FILTER (WHERE {})"),
    "sedentary_periods_count": (wearable.SEDENTARY, "sum(1) FILTER (WHERE {})"),
    "sedentary_minutes": (
        wearable.SEDENTARY,
        f"sum({_DURATION_MINUTES}) FILTER (WHERE {{}})",
    ),
    **{
        f"{level.lower()}_minutes": (
            wearable.ACTIVITY_LEVEL,
            f"sum({_DURATION_MINUTES}) FILTER (WHERE {{}} AND category = '{level}')",
        )
        for level in ("LIGHTLY_ACTIVE", "MODERATELY_ACTIVE", "VERY_ACTIVE")
    },
    "avg_heart_rate": (wearable.HEART_RATE, "max(avg_bpm) FILTER (WHERE {})"),
    "min_heart_rate": (wearable.HEART_RATE, "max(min_bpm) FILTER (WHERE {})"),
    "max_heart_rate": (wearable.HEART_RATE, "max(max_bpm) FILTER (WHERE {})"),
    "resting_heart_rate": (
        wearable.RESTING_HEART_RATE,
        "max(resting_bpm) FILTER (WHERE {})",
    ),
    "avg_hrv_ms": (
        wearable.HEART_RATE_VARIABILITY,
        "max(avg_hrv_ms) FILTER (WHERE {})",
    ),
    "spo2_avg_pct": (wearable.OXYGEN, "max(avg_pct) FILTER (WHERE {})"),
    "sleep_hours": (
        wearable.SLEEP,
        "sum(double(minutes_asleep)) FILTER (WHERE {}) / 60",
    ),
    "weight_kg": (wearable.WEIGHT, "avg(weight_kg) FILTER (WHERE {})"),
    "body_fat_pct": (wearable.BODY_FAT, "avg(value) FILTER (WHERE {})"),
}
GOOGLE_DAILY_METRICS = tuple(
    dict.fromkeys(metric for metric, _ in _GOOGLE_DAILY_COLUMNS.values())
)

_LOCAL_DATE_BY_SHAPE = {
    TimeShape.INTERVAL: local_date("start_time", "start_utc_offset_s"),
    TimeShape.INSTANT: local_date("sample_time", "sample_utc_offset_s"),
    TimeShape.DAILY: "date",
    TimeShape.ROLLUP: "date",
}


def weather_daily(days: DataFrame) -> DataFrame:
    """Select the daily weather columns and add the temperature range."""
    return days.selectExpr(
        *("location_id", "date", "temp_max", "temp_min"),
        f"{round_to_tenth('temp_max - temp_min')} AS temp_range",
        *("precipitation", "pressure_msl", "latitude", "longitude"),
    )


def body_measures(groups: DataFrame) -> DataFrame:
    """Select the nine body measures of each measure group. Columns missing from the bronze schema are added as nulls."""
    measure_exprs = [
        name if name in groups.columns else f"double(NULL) AS {name}"
        for name in BODY_MEASURES
    ]
    return groups.selectExpr("subject_id", "grpid", "date", *measure_exprs)


def apple_daily(records: DataFrame) -> DataFrame:
    """Aggregate steps, distance, heart rate and sleep by each record's local date, without deduplicating across devices."""
    return pivot_by_day(
        records.withColumnRenamed("type", "record_type"), APPLE_DAILY_METRICS
    ).drop("readings")


def apple_workouts(workouts: DataFrame) -> DataFrame:
    """Parse workout start and end timestamps and derive the duration from them."""
    parsed_df = workouts.select(
        "*",
        *named_exprs(
            start_ts=parse_offset_timestamp("start_date"),
            end_ts=parse_offset_timestamp("end_date"),
        ),
    )
    return parsed_df.selectExpr(
        *(
            "subject_id",
            "workout_id",
            "workout_type",
            "source_name",
            "start_ts",
            "end_ts",
        ),
        f"{minutes_between('start_ts', 'end_ts')} AS duration_minutes",
        *("total_distance_km", "total_energy_kcal"),
    )


def apple_activity(summaries: DataFrame) -> DataFrame:
    """Select the three activity ring values and their goals."""
    return summaries.select(*apple.ACTIVITY.columns)


def aggregate_google_daily(
    points_df: DataFrame,
    metrics: Sequence[Metric] = GOOGLE_DAILY_METRICS,
    **custom_aggregates: str,
) -> DataFrame:
    """Aggregate `metrics` by subject and local date. `points_df` must have a `data_type` column.

    A date is included if any metric has a data point on it, and an interval is attributed entirely to its start date.
    A single aggregation avoids a full outer join of twelve daily tables. `custom_aggregates` are
    added to the standard columns, overriding any with the same name.
    """
    return points_df.groupBy(
        "subject_id", *named_exprs(date=_metric_date_sql(metrics))
    ).agg(*named_exprs(**_build_daily_aggregates(metrics) | custom_aggregates))


def stored_google_daily(*tables: DataFrame) -> DataFrame:
    """Like `aggregate_google_daily`, but over the twelve bronze tables, with the partition count scaled to their size."""
    points_df = union_metrics(GOOGLE_DAILY_METRICS, tables)
    dated_df = points_df.selectExpr(
        "* EXCEPT (date)", f"{_metric_date_sql(GOOGLE_DAILY_METRICS)} AS date"
    )
    return (
        repartition_by_key(dated_df, _SUBJECT_DAY_KEY)
        .groupBy(*_SUBJECT_DAY_KEY)
        .agg(*named_exprs(**_build_daily_aggregates(GOOGLE_DAILY_METRICS)))
    )


def _metric_date_sql(metrics: Sequence[Metric]) -> str:
    return f"coalesce({', '.join(dict.fromkeys(_LOCAL_DATE_BY_SHAPE[metric.shape] for metric in metrics))})"


def _build_daily_aggregates(metrics: Sequence[Metric]) -> dict[str, str]:
    return {
        name: template.format(metric_filter(metric))
        for name, (metric, template) in _GOOGLE_DAILY_COLUMNS.items()
        if metric in metrics
    }


def union_metrics(metrics: Sequence[Metric], tables: Sequence[DataFrame]) -> DataFrame:
    """Union the metrics' bronze tables, tagging each row with its `data_type`."""
    return union_all(
        df.selectExpr(
            "subject_id",
            f"'{metric.data_type}' AS data_type",
            *metric.table.columns[1:],
        )
        for metric, df in zip(metrics, tables, strict=True)
    )


def google_exercise(sessions: DataFrame) -> DataFrame:
    """Convert exercise sessions to minutes and kilometres. The duration is active time, not elapsed time."""
    return sessions.selectExpr(
        *("subject_id", "data_point_id", "platform", "exercise_type", "display_name"),
        "start_time AS start_ts",
        "end_time AS end_ts",
        "active_duration_s / 60 AS duration_minutes",
        "calories_kcal",
        "distance_m / 1000 AS distance_km",
        *("steps", "avg_heart_rate", "active_zone_minutes"),
    )


_SUBJECT_DAY_KEY = ("subject_id", "date")

WEATHER_DAILY = Model(
    "silver",
    "weather_daily",
    weather.DAILY.key,
    "date",
    inputs=(weather.DAILY,),
    build=weather_daily,
    sort_column="date",
)
WITHINGS_MEASURES = Model(
    "silver",
    "withings_measures",
    withings.MEASURE_GROUPS.key,
    "date",
    inputs=(withings.MEASURE_GROUPS,),
    build=body_measures,
    sort_column="date",
    descending=True,
    also_required=("date",),
)
APPLE_DAILY = Model(
    "silver",
    "health_daily",
    _SUBJECT_DAY_KEY,
    "date",
    inputs=(apple.RECORDS,),
    build=apple_daily,
    sort_column="date",
)
APPLE_WORKOUTS = Model(
    "silver",
    "health_workouts",
    apple.WORKOUTS.key,
    "start_ts",
    inputs=(apple.WORKOUTS,),
    build=apple_workouts,
    sort_column="start_ts",
    descending=True,
)
APPLE_ACTIVITY = Model(
    "silver",
    "health_activity_summary",
    _SUBJECT_DAY_KEY,
    "date",
    inputs=(apple.ACTIVITY,),
    build=apple_activity,
    sort_column="date",
)
GOOGLE_DAILY = Model(
    "silver",
    "google_health_daily",
    _SUBJECT_DAY_KEY,
    "date",
    inputs=tuple(metric.table for metric in GOOGLE_DAILY_METRICS),
    build=stored_google_daily,
    sort_column="date",
)
GOOGLE_EXERCISE = Model(
    "silver",
    "google_health_exercise",
    wearable.EXERCISE.table.key,
    inputs=(wearable.EXERCISE.table,),
    build=google_exercise,
    sort_column="start_ts",
    descending=True,
)
