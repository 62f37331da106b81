"""Parse Apple Health XML exports into records, workouts and daily activity summaries."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.functions.ids import content_hash
from vitalstrata.functions.numbers import number
from vitalstrata.functions.times import parse_iso_date, utc_instant
from vitalstrata.lake.folders import Folder
from vitalstrata.sources.entries import (
    EMPTY,
    LINEAGE_COLUMNS,
    MISSING_KEY,
    UNREADABLE,
    BronzeTable,
    select_wide,
    unreadable_reason,
)
from vitalstrata.sources.file_listing import find_files, partition_value_expr
from vitalstrata.sources.xml_scan import ElementSearch, scan_files, scan_texts

INPUT_TABLE = "apple_exports"
EXPORT_FILE = "export.xml"

# HealthKit identifiers of the record types that the library interprets.
STEPS = "HKQuantityTypeIdentifierStepCount"
DISTANCE = "HKQuantityTypeIdentifierDistanceWalkingRunning"
ENERGY = "HKQuantityTypeIdentifierActiveEnergyBurned"
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
RESTING_HEART_RATE = "HKQuantityTypeIdentifierRestingHeartRate"
SYSTOLIC = "HKQuantityTypeIdentifierBloodPressureSystolic"
DIASTOLIC = "HKQuantityTypeIdentifierBloodPressureDiastolic"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
# Substring shared by all sleep record values that mean asleep, as opposed to in bed or awake.
ASLEEP = "Asleep"

# Bronze column -> XML attribute, for the three activity rings and their goals.
_ACTIVITY_RING_ATTRIBUTES = {
    "active_energy_kcal": "activeEnergyBurned",
    "active_energy_goal_kcal": "activeEnergyBurnedGoal",
    "exercise_minutes": "appleExerciseTime",
    "exercise_goal_minutes": "appleExerciseTimeGoal",
    "stand_hours": "appleStandHours",
    "stand_goal_hours": "appleStandHoursGoal",
}

# Timestamps stay strings in bronze: IDs hash the raw text, and its first ten characters are the local date.
RECORDS = BronzeTable(
    "health_records",
    ("subject_id", "record_id"),
    "start_date",
    (
        "type",
        "source_name",
        "unit",
        "value",
        "value_text",
        "creation_date",
        "start_date",
        "end_date",
    ),
    id_fixes_time=True,
)
WORKOUTS = BronzeTable(
    "health_workouts",
    ("subject_id", "workout_id"),
    "start_date",
    (
        "workout_type",
        "source_name",
        "start_date",
        "end_date",
        "total_distance_km",
        "total_energy_kcal",
    ),
    id_fixes_time=True,
)
ACTIVITY = BronzeTable(
    "health_activity_summary",
    ("subject_id", "date"),
    "date",
    tuple(_ACTIVITY_RING_ATTRIBUTES),
)
TABLES = (RECORDS, WORKOUTS, ACTIVITY)


@dataclass(frozen=True)
class _ElementSpec:
    """Mapping from an XML element to a row. `columns` holds SQL expressions over its `attributes` and `children`."""

    tag: str
    attributes: tuple[str, ...]
    columns: dict[str, str]


def _workout_total(attribute: str, statistic_type: str) -> str:
    """Return SQL for the attribute, falling back to the first matching statistic's `sum` if it is null or zero."""
    statistic_sum = (
        f"get(children, int(array_position(children.type, '{statistic_type}')) - 1).sum"
    )
    return f"IF({number(attribute)} != 0, {number(attribute)}, {number(statistic_sum)})"


_COMMON_ATTRIBUTES = {
    "source_name": "sourceName",
    "start_date": "startDate",
    "end_date": "endDate",
}
_ELEMENT_SPECS = {
    RECORDS: _ElementSpec(
        "Record",
        ("type", "unit", "value", "creationDate", *_COMMON_ATTRIBUTES.values()),
        {
            "record_id": content_hash("type", *_COMMON_ATTRIBUTES.values(), "value"),
            "type": "type",
            "unit": "unit",
            "value": number("value"),
            "value_text": "value",
            "creation_date": "creationDate",
            **_COMMON_ATTRIBUTES,
        },
    ),
    WORKOUTS: _ElementSpec(
        "Workout",
        (
            "workoutActivityType",
            "totalDistance",
            "totalEnergyBurned",
            *_COMMON_ATTRIBUTES.values(),
        ),
        {
            "workout_id": content_hash(
                "workoutActivityType", *_COMMON_ATTRIBUTES.values()
            ),
            "workout_type": "workoutActivityType",
            "total_distance_km": _workout_total("totalDistance", DISTANCE),
            "total_energy_kcal": _workout_total("totalEnergyBurned", ENERGY),
            **_COMMON_ATTRIBUTES,
        },
    ),
    ACTIVITY: _ElementSpec(
        "ActivitySummary",
        ("dateComponents", *_ACTIVITY_RING_ATTRIBUTES.values()),
        {
            "date": parse_iso_date("dateComponents"),
            **{
                column: number(name)
                for column, name in _ACTIVITY_RING_ATTRIBUTES.items()
            },
        },
    ),
}


def _build_element_search(tables: Sequence[BronzeTable]) -> ElementSearch:
    tags = frozenset(_ELEMENT_SPECS[table].tag for table in tables)
    attributes = tuple(
        sorted({name for table in tables for name in _ELEMENT_SPECS[table].attributes})
    )
    return ElementSearch(
        "HealthData", tags, attributes, "WorkoutStatistics", ("type", "sum")
    )


def _elements_to_entries(
    elements_df: DataFrame,
    tables: Sequence[BronzeTable],
    reason_expr: str,
    source_column: str,
) -> DataFrame:
    """Convert scanned XML elements to entries.

    An unparseable document is rejected with `reason_expr` as its reason and `source_column` as its rejected text.
    """
    when_clauses = defaultdict(list)
    for table in tables:
        spec = _ELEMENT_SPECS[table]
        for column, sql in {"table_name": f"'{table.name}'", **spec.columns}.items():
            when_clauses[column].append(f"WHEN '{spec.tag}' THEN {sql}")
    is_missing_key = (
        f"(table_name = '{ACTIVITY.name}' AND date IS NULL)"
        if ACTIVITY in tables
        else "false"
    )
    typed_exprs = {
        column: f"CASE tag {' '.join(clauses)} END"
        for column, clauses in when_clauses.items()
    }
    flattened_df = elements_df.selectExpr(
        "*",
        "export_id AS landing_id",
        f"{reason_expr} AS fault",
        "element.*",
        "element.attributes.*",
    )
    return select_wide(
        flattened_df,
        ("subject_id", "readable", "fault", "attributes", source_column),
        typed_exprs,
    ).selectExpr(
        *("subject_id", *LINEAGE_COLUMNS, *typed_exprs),
        f"table_name IS NOT NULL AND NOT {is_missing_key} AS accepted",
        f"CASE WHEN NOT readable THEN fault WHEN {is_missing_key} THEN '{MISSING_KEY}' END AS reason",
        "bigint(NULL) AS error_code",
        f"CASE WHEN NOT readable THEN {source_column} WHEN {is_missing_key} THEN to_json(attributes) END AS rejected_text",
    )


def entries(exports: DataFrame, tables: Sequence[BronzeTable] = TABLES) -> DataFrame:
    """Return one entry per element, at any depth, that maps to one of `tables`. Truncated exports yield no elements."""
    elements_df = scan_texts(exports, "payload", _build_element_search(tables))
    return _elements_to_entries(
        elements_df, tables, unreadable_reason("payload"), "payload"
    )


def verdicts(exports: DataFrame) -> DataFrame:
    """Validate the exports and return one row per export with its rejection columns."""
    return entries(exports, [WORKOUTS]).filter("table_name IS NULL")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the uri, size_bytes, subject_id, export_id and landed_at of each export.xml under `folder`.

    The last three come from partition directory names, as in
    `subject_id=7/export_id=12/landed_at=2025-03-01T06%3A00%3A00Z/export.xml`. `landed_at` defaults to the
    file's modification time. File contents are not read.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(
            f"The folder of phone exports, {folder}, does not exist. Unzip each export so that it lies at "
            f"{folder}/subject_id=<n>/export_id=<n>/{EXPORT_FILE}."
        )
    return add_export_metadata(find_files(spark, folder, EXPORT_FILE))


def add_export_metadata(files_df: DataFrame) -> DataFrame:
    """Derive the `export_files` columns from a file listing."""
    return files_df.selectExpr(
        "uri",
        "size_bytes",
        f"try_cast({partition_value_expr('subject_id')} AS bigint) AS subject_id",
        f"try_cast({partition_value_expr('export_id')} AS bigint) AS export_id",
        f"coalesce({utc_instant(partition_value_expr('landed_at'))}, modified_at) AS landed_at",
    )


def parse_export_files(files_df: DataFrame) -> DataFrame:
    """Parse the files listed by `export_files` into entries. Quarantined files are identified by URI."""
    elements_df = scan_files(files_df, "uri", _build_element_search(TABLES))
    return _elements_to_entries(
        elements_df, TABLES, f"IF(size_bytes = 0, '{EMPTY}', '{UNREADABLE}')", "uri"
    )
