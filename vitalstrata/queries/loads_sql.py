"""Reference SQL for the bronze loads. A constant named after a query defines its expected result."""

from vitalstrata.queries.shared_sql import (
    xml_attribute,
    civil_date,
    content_hash,
    date,
    json_items,
    json_time,
    latest_by_key,
    local,
    member,
    number,
    seconds,
    string,
    whole,
    xml_elements,
)

LINEAGE_COLUMNS = "landed_at, landing_id, position"


def _weather_series(name: str) -> str:
    return json_items("weather_responses", "response_id", f"daily.{name}")


_WEATHER_ENTRIES = f"""
SELECT days.location_id, {date("(days.item ->> '$')")} AS date,
       {number("(highs.item ->> '$')")} AS temp_max,
       {number("(lows.item ->> '$')")} AS temp_min,
       {number("(rain.item ->> '$')")} AS precipitation,
       {number("(pressure.item ->> '$')")} AS pressure_msl,
       days.latitude, days.longitude, days.landed_at, landing_id, position
FROM {_weather_series("time")} days
LEFT JOIN {_weather_series("temperature_2m_max")} highs USING (landing_id, position)
LEFT JOIN {_weather_series("temperature_2m_min")} lows USING (landing_id, position)
LEFT JOIN {_weather_series("precipitation_sum")} rain USING (landing_id, position)
LEFT JOIN {_weather_series("pressure_msl_mean")} pressure USING (landing_id, position)
"""
WEATHER_VERSIONS = f"SELECT * FROM ({_WEATHER_ENTRIES}) WHERE date IS NOT NULL"
WEATHER_LOAD = latest_by_key(WEATHER_VERSIONS, "location_id, date")

# Maps Withings measure type codes to column names.
MEASURES = {
    1: "poids_kg",
    5: "masse_maigre_kg",
    6: "taux_graisse_pct",
    8: "masse_grasse_kg",
    9: "tension_diastolique",
    10: "tension_systolique",
    11: "pouls",
    12: "temperature",
    54: "spo2_pct",
    76: "masse_musculaire_kg",
    77: "hydratation_kg",
    88: "masse_osseuse_kg",
}
_MEASURE_COLUMNS = ", ".join(
    f"list_filter(measures, lambda m: m.code = {code})[-1].value AS {name}"
    for code, name in MEASURES.items()
)

SCALE_GROUPS = f"""
SELECT subject_id, {LINEAGE_COLUMNS}, try_cast({member("item", "grpid")} AS BIGINT) AS grpid,
       {whole(member("item", "date"))} AS unix_date,
       list_transform(json_extract(item, '$.measures[*]'), lambda m: struct_pack(
           code := {whole(member("m", "type"))},
           value := {number(member("m", "value"))} * pow(10, {whole(member("m", "unit"))})
       )) AS measures
FROM {json_items("withings_responses", "response_id", "body.measuregrps", "(payload ->> 'status') = '0'")}
WHERE coalesce({member("item", "category")}, '1') = '1'
"""
SCALE_VERSIONS = f"SELECT * FROM ({SCALE_GROUPS}) WHERE grpid IS NOT NULL"
WITHINGS_LOAD = f"""
SELECT subject_id, grpid, make_timestamp(nullif(unix_date, 0) * 1000000)::DATE AS date, unix_date,
       {_MEASURE_COLUMNS}
FROM ({latest_by_key(SCALE_VERSIONS, "subject_id, grpid")})
"""

_COMMON_APPLE_COLUMNS = f"""
{xml_attribute("sourceName")} AS source_name, {xml_attribute("startDate")} AS start_date, {xml_attribute("endDate")} AS end_date
"""

RECORD_VERSIONS = f"""
SELECT subject_id, {LINEAGE_COLUMNS}, {_COMMON_APPLE_COLUMNS}, {xml_attribute("type")} AS type, {xml_attribute("unit")} AS unit,
       {xml_attribute("value")} AS value_text, {xml_attribute("creationDate")} AS creation_date,
       {number("value_text")} AS value,
       {content_hash("type", "source_name", "start_date", "end_date", "value_text")} AS record_id
FROM {xml_elements("Record")}
"""


def _workout_total(name: str, quantity_type: str) -> str:
    pattern = (
        f'<WorkoutStatistics [^>]*type="HKQuantityTypeIdentifier{quantity_type}"[^>]*>'
    )
    statistic_sum = xml_attribute("sum", f"regexp_extract(element, '{pattern}')")
    return (
        f"coalesce(nullif({number(xml_attribute(name))}, 0), {number(statistic_sum)})"
    )


WORKOUT_VERSIONS = f"""
SELECT subject_id, {LINEAGE_COLUMNS}, {_COMMON_APPLE_COLUMNS}, {xml_attribute("workoutActivityType")} AS workout_type,
       {_workout_total("totalDistance", "DistanceWalkingRunning")} AS total_distance_km,
       {_workout_total("totalEnergyBurned", "ActiveEnergyBurned")} AS total_energy_kcal,
       {content_hash("workout_type", "source_name", "start_date", "end_date")} AS workout_id
FROM {xml_elements("Workout")}
"""

ACTIVITY_VERSIONS = f"""
SELECT subject_id, {LINEAGE_COLUMNS}, {date(xml_attribute("dateComponents"))} AS date,
       {number(xml_attribute("activeEnergyBurned"))} AS active_energy_kcal,
       {number(xml_attribute("activeEnergyBurnedGoal"))} AS active_energy_goal_kcal,
       {number(xml_attribute("appleExerciseTime"))} AS exercise_minutes,
       {number(xml_attribute("appleExerciseTimeGoal"))} AS exercise_goal_minutes,
       {number(xml_attribute("appleStandHours"))} AS stand_hours,
       {number(xml_attribute("appleStandHoursGoal"))} AS stand_goal_hours
FROM {xml_elements("ActivitySummary")}
"""

APPLE_RECORDS_LOAD = latest_by_key(RECORD_VERSIONS, "subject_id, record_id")
APPLE_WORKOUTS_LOAD = latest_by_key(WORKOUT_VERSIONS, "subject_id, workout_id")

EXPORT_KEYS = f"""
SELECT subject_id, 'health_records' AS table_name, record_id AS row_key, {LINEAGE_COLUMNS} FROM ({RECORD_VERSIONS})
UNION ALL SELECT subject_id, 'health_workouts', workout_id, {LINEAGE_COLUMNS} FROM ({WORKOUT_VERSIONS})
UNION ALL SELECT subject_id, 'health_activity_summary', date::VARCHAR, {LINEAGE_COLUMNS} FROM ({ACTIVITY_VERSIONS})
"""
APPLE_EXPORT_LOAD = f"""
SELECT subject_id, table_name, count(position) AS elements_read,
       count(position) - count(row_key) AS rows_rejected, count(DISTINCT row_key) AS row_count
FROM (
    SELECT DISTINCT subject_id,
           unnest(['health_records', 'health_workouts', 'health_activity_summary']) AS table_name
    FROM apple_exports
) LEFT JOIN ({EXPORT_KEYS}) USING (subject_id, table_name)
GROUP BY ALL
"""


def _points(
    data_type: str, name: str, columns: str, array_field: str = "dataPoints"
) -> str:
    """Select all versions of a data type's points. `columns` can reference `item` (the point) and `body` (its metric object)."""
    items_sql = json_items(
        "google_pages", "page_id", array_field, f"data_type = '{data_type}'"
    )
    return f"""
    SELECT subject_id, data_type, {LINEAGE_COLUMNS}, {columns} FROM (SELECT *, item -> '$.{name}' AS body FROM {items_sql})"""


def _select_keyed_points(
    data_type: str, name: str, hash_exprs: list[str], *columns: str
) -> str:
    point_id = f"coalesce(nullif({string('item', 'name')}, ''), {content_hash(repr(name), *hash_exprs)})"
    common_columns = f"{point_id} AS data_point_id, {string('item', 'dataSource.platform')} AS platform"
    return _points(data_type, name, ", ".join([common_columns, *columns]))


def _body_field(path: str) -> str:
    return member("body", path)


def _select_intervals(
    data_type: str, name: str, hash_exprs: list[str], *columns: str
) -> str:
    start = _body_field("interval.startTime")
    end = _body_field("interval.endTime")
    time_columns = f"""{json_time(start)} AS start_time, {json_time(end)} AS end_time,
        {seconds(_body_field("interval.startUtcOffset"))} AS start_utc_offset_s"""
    return _select_keyed_points(
        data_type, name, [start, end, *hash_exprs], time_columns, *columns
    )


def _select_instants(
    data_type: str, name: str, value_path: str, value_suffix: str
) -> str:
    time = _body_field("sampleTime.physicalTime")
    value = number(_body_field(value_path))
    time_columns = f"{json_time(time)} AS sample_time, {seconds(_body_field('sampleTime.utcOffset'))} AS sample_utc_offset_s"
    return _select_keyed_points(
        data_type,
        name,
        [time, f"{value}::VARCHAR"],
        time_columns,
        f"{value} {value_suffix}",
    )


def _select_daily_points(data_type: str, name: str, **column_paths: str) -> str:
    value_columns = ", ".join(
        f"{number(_body_field(path))} AS {column}"
        for column, path in column_paths.items()
    )
    date_expr = civil_date("(body -> '$.date')")
    return _points(data_type, name, f"{date_expr} AS date, {value_columns}")


def _union_by_name(*queries: str) -> str:
    return " UNION ALL BY NAME ".join(queries)


_ZONE = string("body", "heartRateZone")
_LEVEL = string("body", "activityLevelType")

STEP_VERSIONS = _select_intervals(
    "steps", "steps", [_body_field("count")], f"{whole(_body_field('count'))} AS count"
)
_INTERVAL_VERSIONS = _union_by_name(
    _select_intervals(
        "distance",
        "distance",
        ["NULL"],
        f"{number(_body_field('millimeters'))} AS value",
    ),
    _select_intervals(
        "active-zone-minutes",
        "activeZoneMinutes",
        [_ZONE],
        f"{number(_body_field('activeZoneMinutes'))} AS value, {_ZONE} AS category",
    ),
    _select_intervals("sedentary-period", "sedentaryPeriod", ["NULL"]),
    _select_intervals(
        "activity-level", "activityLevel", [_LEVEL], f"{_LEVEL} AS category"
    ),
)
_BODY_VERSIONS = _union_by_name(
    _select_instants("weight", "weight", "weightGrams", "/ 1000 AS weight_kg"),
    _select_instants("body-fat", "bodyFat", "percentage", "AS value"),
)
_DAILY_VERSIONS = _union_by_name(
    _select_daily_points(
        "daily-resting-heart-rate",
        "dailyRestingHeartRate",
        resting_bpm="beatsPerMinute",
    ),
    _select_daily_points(
        "daily-oxygen-saturation",
        "dailyOxygenSaturation",
        avg_pct="averagePercentage",
        lower_pct="lowerBoundPercentage",
        upper_pct="upperBoundPercentage",
        stddev_pct="standardDeviationPercentage",
    ),
    _select_daily_points(
        "daily-heart-rate-variability",
        "dailyHeartRateVariability",
        avg_hrv_ms="averageHeartRateVariabilityMilliseconds",
        non_rem_bpm="nonRemHeartRateBeatsPerMinute",
        entropy="entropy",
        deep_sleep_rmssd_ms="deepSleepRootMeanSquareOfSuccessiveDifferencesMilliseconds",
    ),
)
_ROLLUP_VERSIONS = _points(
    "heart-rate",
    "heartRate",
    f"""{civil_date("(item -> '$.civilStartTime.date')")} AS date,
        {number(_body_field("beatsPerMinuteAvg"))} AS avg_bpm,
        {whole(_body_field("beatsPerMinuteMin"))} AS min_bpm,
        {whole(_body_field("beatsPerMinuteMax"))} AS max_bpm""",
    "rollupDataPoints",
)
_SLEEP_VERSIONS = _select_intervals(
    "sleep",
    "sleep",
    [],
    f"{string('body', 'type')} AS sleep_type",
    f"{whole(_body_field('summary.minutesAsleep'))} AS minutes_asleep",
    f"{whole(_body_field('summary.minutesAwake'))} AS minutes_awake",
)
_EXERCISE_VERSIONS = _select_intervals(
    "exercise",
    "exercise",
    [],
    f"{string('body', 'exerciseType')} AS exercise_type",
    f"{string('body', 'displayName')} AS display_name",
    f"{seconds(_body_field('activeDuration'))} AS active_duration_s",
    f"{number(_body_field('metricsSummary.caloriesKcal'))} AS calories_kcal",
    f"{number(_body_field('metricsSummary.distanceMillimeters'))} / 1000 AS distance_m",
    f"{whole(_body_field('metricsSummary.steps'))} AS steps",
    f"{number(_body_field('metricsSummary.averageHeartRateBeatsPerMinute'))} AS avg_heart_rate",
    f"{whole(_body_field('metricsSummary.activeZoneMinutes'))} AS active_zone_minutes",
)


def _latest_by_id(versions_sql: str) -> str:
    return latest_by_key(versions_sql, "subject_id, data_type, data_point_id")


def _latest_by_date(versions_sql: str) -> str:
    return latest_by_key(
        f"SELECT * FROM ({versions_sql}) WHERE date IS NOT NULL",
        "subject_id, data_type, date",
    )


def _drop_data_type(query: str) -> str:
    return f"SELECT * EXCLUDE (data_type) FROM ({query})"


GOOGLE_STEPS_LOAD = _drop_data_type(_latest_by_id(STEP_VERSIONS))
GOOGLE_INTERVALS_LOAD = _latest_by_id(_INTERVAL_VERSIONS)
GOOGLE_BODY_LOAD = _latest_by_id(_BODY_VERSIONS)
GOOGLE_DAILY_METRICS_LOAD = _latest_by_date(_DAILY_VERSIONS)
GOOGLE_HEART_RATE_LOAD = _drop_data_type(_latest_by_date(_ROLLUP_VERSIONS))
GOOGLE_SLEEP_LOAD = _drop_data_type(_latest_by_id(_SLEEP_VERSIONS))
GOOGLE_EXERCISE_LOAD = _drop_data_type(_latest_by_id(_EXERCISE_VERSIONS))
SLEEP_WITH_STAGES = _latest_by_id(
    _select_intervals(
        "sleep", "sleep", [], "json_extract(body, '$.stages[*]') AS stages"
    )
)

_WEARABLE_TABLE_MAPPING = """(VALUES
    ('steps', 'steps'), ('distance', 'distance'), ('active-zone-minutes', 'active_zone_minutes'),
    ('sedentary-period', 'sedentary_periods'), ('activity-level', 'activity_level'), ('weight', 'weight'),
    ('body-fat', 'body_fat'), ('daily-resting-heart-rate', 'resting_heart_rate_daily'),
    ('daily-oxygen-saturation', 'oxygen_saturation_daily'), ('daily-heart-rate-variability', 'hrv_daily'),
    ('heart-rate', 'heart_rate_daily'), ('sleep', 'sleep'), ('exercise', 'exercise')
) tables(data_type, suffix)"""

_POINTS_WITH_IDS = _union_by_name(
    STEP_VERSIONS,
    _INTERVAL_VERSIONS,
    _BODY_VERSIONS,
    _SLEEP_VERSIONS,
    _EXERCISE_VERSIONS,
)
GOOGLE_LOAD = f"""
WITH points AS (
    SELECT subject_id, data_type, coalesce(data_point_id, date::VARCHAR) AS row_key
    FROM ({_union_by_name(_POINTS_WITH_IDS, _DAILY_VERSIONS, _ROLLUP_VERSIONS)})
)
SELECT 'google_health_' || suffix AS table_name, count(subject_id) AS points_read,
       count(subject_id) - count(row_key) AS rows_rejected,
       count(DISTINCT (subject_id, row_key)) FILTER (row_key IS NOT NULL) AS row_count,
       count(DISTINCT subject_id) FILTER (row_key IS NOT NULL) AS subject_count
FROM {_WEARABLE_TABLE_MAPPING} LEFT JOIN points USING (data_type)
GROUP BY ALL
"""

KEYLESS_ITEMS = f"""
SELECT 'weather_responses' AS source_table, 'weather_daily' AS table_name, {LINEAGE_COLUMNS}
FROM ({_WEATHER_ENTRIES}) WHERE date IS NULL
UNION ALL SELECT 'withings_responses', 'withings_measures', {LINEAGE_COLUMNS} FROM ({SCALE_GROUPS}) WHERE grpid IS NULL
UNION ALL SELECT 'apple_exports', 'health_activity_summary', {LINEAGE_COLUMNS} FROM ({ACTIVITY_VERSIONS}) WHERE date IS NULL
UNION ALL SELECT 'google_pages', 'google_health_' || suffix, {LINEAGE_COLUMNS}
FROM ({_union_by_name(_DAILY_VERSIONS, _ROLLUP_VERSIONS)}) JOIN {_WEARABLE_TABLE_MAPPING} USING (data_type) WHERE date IS NULL
"""

_REGISTERED_VERSIONS = f"""
SELECT subject_id, metric, {LINEAGE_COLUMNS},
       {number("json_extract_string(body, '$.' || value_path)")} * factor AS value,
       CASE shape
           WHEN 'interval' THEN
               {local(json_time(_body_field("interval.startTime")), seconds(_body_field("interval.startUtcOffset")))}
           WHEN 'instant' THEN
               {local(json_time(_body_field("sampleTime.physicalTime")), seconds(_body_field("sampleTime.utcOffset")))}
           WHEN 'daily' THEN {civil_date("(body -> '$.date')")}
       END::DATE AS date,
       CASE
           WHEN shape = 'daily' THEN [date::VARCHAR]
           WHEN {string("item", "name")} != '' THEN [{string("item", "name")}]
           WHEN shape = 'instant' THEN [{_body_field("sampleTime.physicalTime")}, value::VARCHAR]
           ELSE [{_body_field("interval.startTime")}, {_body_field("interval.endTime")},
                 json_extract_string(body, '$.' || category_field)]
       END AS identity
FROM (
    SELECT *, json_extract(item, '$.' || value_key) AS body
    FROM {json_items("google_pages", "page_id", "dataPoints")} JOIN metric_registry USING (data_type)
)
"""
GOOGLE_REGISTRY_INGEST = f"""
SELECT subject_id, metric, date, count(*) AS points, sum(value) AS total, avg(value) AS mean
FROM ({latest_by_key(_REGISTERED_VERSIONS, "subject_id, metric, identity")}) WHERE date IS NOT NULL GROUP BY ALL
"""
