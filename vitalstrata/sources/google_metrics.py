"""Google Health metric definitions, from which schemas, parsing, IDs and bronze tables are derived.

To load another data type, add a `Metric` to `METRICS`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from vitalstrata.functions.numbers import duration_seconds, number, whole_number
from vitalstrata.functions.times import civil_date, local_date, utc_instant
from vitalstrata.sources.entries import BronzeTable
from vitalstrata.sources.json_payloads import text


@dataclass(frozen=True)
class FieldType:
    """A JSON field's DDL type in the read schema, and the function that builds SQL for its typed value."""

    declared: str
    read: Callable[[str], str]


TEXT = FieldType("variant", text)
NUMBER = FieldType("string", number)
THOUSANDTHS = FieldType("string", lambda expr: f"({number(expr)} / 1000)")
INTEGER = FieldType("string", whole_number)
SECONDS = FieldType("string", duration_seconds)
TIME = FieldType("string", utc_instant)
DATE = FieldType("struct<year string, month string, day string>", civil_date)


@dataclass(frozen=True)
class Field:
    """A bronze column and the dotted path of its source JSON field."""

    column: str
    path: str
    kind: FieldType = NUMBER


class TimeShape(Enum):
    """How a data point represents time. Daily points and rollups are keyed by date, the others by ID."""

    INTERVAL = auto()
    INSTANT = auto()
    DAILY = auto()
    ROLLUP = auto()


class IdHashMode(Enum):
    """What is hashed into an unnamed data point's ID in addition to its timestamps.

    A revision to any other field keeps the same ID, so it overwrites the earlier version.
    """

    NOTHING_ELSE = auto()
    CATEGORY = auto()
    FIRST_FIELD_AS_WRITTEN = auto()
    FIRST_FIELD_AS_NUMBER = auto()


_TIME_FIELDS = {
    TimeShape.INTERVAL: (
        Field("start_time", "interval.startTime", TIME),
        Field("start_utc_offset_s", "interval.startUtcOffset", SECONDS),
        Field("end_time", "interval.endTime", TIME),
    ),
    TimeShape.INSTANT: (
        Field("sample_time", "sampleTime.physicalTime", TIME),
        Field("sample_utc_offset_s", "sampleTime.utcOffset", SECONDS),
    ),
    TimeShape.DAILY: (Field("date", "date", DATE),),
    TimeShape.ROLLUP: (),
}


@dataclass(frozen=True)
class Metric:
    """Definition of one data type. Paths in `fields` are relative to the `member` object of each data point.

    Its table is organized by local date. Set `stored_by_subject` if readers need each subject's full history.
    """

    data_type: str
    table_suffix: str
    shape: TimeShape
    member: str
    fields: tuple[Field, ...] = ()
    hashed: IdHashMode = IdHashMode.NOTHING_ELSE
    stored_by_subject: bool = False

    @property
    def keyed_by_date(self) -> bool:
        return self.shape in (TimeShape.DAILY, TimeShape.ROLLUP)

    @property
    def list_name(self) -> str:
        """The name of the JSON array that holds a page's data points."""
        return "rollupDataPoints" if self.shape is TimeShape.ROLLUP else "dataPoints"

    @property
    def point_fields(self) -> tuple[Field, ...]:
        """All fields, including the key and time fields, with paths relative to the data point."""
        nested_fields = [
            Field(field.column, f"{self.member}.{field.path}", field.kind)
            for field in (*_TIME_FIELDS[self.shape], *self.fields)
        ]
        if self.shape is TimeShape.ROLLUP:
            return (Field("date", "civilStartTime.date", DATE), *nested_fields)
        if self.shape is TimeShape.DAILY:
            return tuple(nested_fields)
        return (
            Field("data_point_id", "name", TEXT),
            Field("platform", "dataSource.platform", TEXT),
            *nested_fields,
        )

    @property
    def table(self) -> BronzeTable:
        key_column, *value_columns = (field.column for field in self.point_fields)
        time_column = next(
            field.column for field in self.point_fields if field.kind in (TIME, DATE)
        )
        day_expr = (
            None
            if self.keyed_by_date
            else local_date(time_column, _TIME_FIELDS[self.shape][1].column)
        )
        layout_options = (
            {}
            if self.stored_by_subject
            else {"time_column": time_column, "day": day_expr}
        )
        return BronzeTable(
            f"google_health_{self.table_suffix}",
            ("subject_id", key_column),
            values=tuple(value_columns),
            **layout_options,
        )


# The provider's data types and their JSON field mappings.
STEPS = Metric(
    "steps",
    "steps",
    TimeShape.INTERVAL,
    "steps",
    (Field("count", "count", INTEGER),),
    IdHashMode.FIRST_FIELD_AS_WRITTEN,
)
DISTANCE = Metric(
    "distance",
    "distance",
    TimeShape.INTERVAL,
    "distance",
    (Field("value", "millimeters"),),
    IdHashMode.CATEGORY,
)
ZONE_MINUTES = Metric(
    "active-zone-minutes",
    "active_zone_minutes",
    TimeShape.INTERVAL,
    "activeZoneMinutes",
    (Field("value", "activeZoneMinutes"), Field("category", "heartRateZone", TEXT)),
    IdHashMode.CATEGORY,
)
SEDENTARY = Metric(
    "sedentary-period",
    "sedentary_periods",
    TimeShape.INTERVAL,
    "sedentaryPeriod",
    hashed=IdHashMode.CATEGORY,
)
ACTIVITY_LEVEL = Metric(
    "activity-level",
    "activity_level",
    TimeShape.INTERVAL,
    "activityLevel",
    (Field("category", "activityLevelType", TEXT),),
    IdHashMode.CATEGORY,
)
WEIGHT = Metric(
    "weight",
    "weight",
    TimeShape.INSTANT,
    "weight",
    (Field("weight_kg", "weightGrams", THOUSANDTHS),),
    IdHashMode.FIRST_FIELD_AS_NUMBER,
)
BODY_FAT = Metric(
    "body-fat",
    "body_fat",
    TimeShape.INSTANT,
    "bodyFat",
    (Field("value", "percentage"),),
    IdHashMode.FIRST_FIELD_AS_NUMBER,
)
RESTING_HEART_RATE = Metric(
    "daily-resting-heart-rate",
    "resting_heart_rate_daily",
    TimeShape.DAILY,
    "dailyRestingHeartRate",
    (Field("resting_bpm", "beatsPerMinute"),),
)
OXYGEN = Metric(
    "daily-oxygen-saturation",
    "oxygen_saturation_daily",
    TimeShape.DAILY,
    "dailyOxygenSaturation",
    (
        Field("avg_pct", "averagePercentage"),
        Field("lower_pct", "lowerBoundPercentage"),
        Field("upper_pct", "upperBoundPercentage"),
        Field("stddev_pct", "standardDeviationPercentage"),
    ),
)
HEART_RATE_VARIABILITY = Metric(
    "daily-heart-rate-variability",
    "hrv_daily",
    TimeShape.DAILY,
    "dailyHeartRateVariability",
    (
        Field("avg_hrv_ms", "averageHeartRateVariabilityMilliseconds"),
        Field("non_rem_bpm", "nonRemHeartRateBeatsPerMinute"),
        Field("entropy", "entropy"),
        Field(
            "deep_sleep_rmssd_ms",
            "deepSleepRootMeanSquareOfSuccessiveDifferencesMilliseconds",
        ),
    ),
)
HEART_RATE = Metric(
    "heart-rate",
    "heart_rate_daily",
    TimeShape.ROLLUP,
    "heartRate",
    (
        Field("avg_bpm", "beatsPerMinuteAvg"),
        Field("min_bpm", "beatsPerMinuteMin", INTEGER),
        Field("max_bpm", "beatsPerMinuteMax", INTEGER),
    ),
)
SLEEP = Metric(
    "sleep",
    "sleep",
    TimeShape.INTERVAL,
    "sleep",
    (
        Field("sleep_type", "type", TEXT),
        Field("minutes_asleep", "summary.minutesAsleep", INTEGER),
        Field("minutes_awake", "summary.minutesAwake", INTEGER),
    ),
)
EXERCISE = Metric(
    "exercise",
    "exercise",
    TimeShape.INTERVAL,
    "exercise",
    (
        Field("exercise_type", "exerciseType", TEXT),
        Field("display_name", "displayName", TEXT),
        Field("active_duration_s", "activeDuration", SECONDS),
        Field("calories_kcal", "metricsSummary.caloriesKcal"),
        Field("distance_m", "metricsSummary.distanceMillimeters", THOUSANDTHS),
        Field("steps", "metricsSummary.steps", INTEGER),
        Field("avg_heart_rate", "metricsSummary.averageHeartRateBeatsPerMinute"),
        Field("active_zone_minutes", "metricsSummary.activeZoneMinutes", INTEGER),
    ),
    stored_by_subject=True,
)

METRICS = (
    STEPS,
    DISTANCE,
    ZONE_MINUTES,
    SEDENTARY,
    ACTIVITY_LEVEL,
    WEIGHT,
    BODY_FAT,
    RESTING_HEART_RATE,
    OXYGEN,
    HEART_RATE_VARIABILITY,
    HEART_RATE,
    SLEEP,
    EXERCISE,
)
