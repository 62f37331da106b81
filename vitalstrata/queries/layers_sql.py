"""Reference SQL for the silver and gold tables. A constant named after a query defines its expected result."""

from vitalstrata.queries import loads_sql as bronze
from vitalstrata.queries.shared_sql import (
    RECORDS,
    date,
    latest_by_key,
    local,
    phone_time,
)

SILVER_WEATHER_DAILY = f"""
SELECT *, round((temp_max - temp_min) * 10) / 10 AS temp_range FROM ({bronze.WEATHER_LOAD})
"""

SILVER_WITHINGS_MEASURES = f"""
SELECT * EXCLUDE (unix_date, tension_diastolique, tension_systolique, temperature) FROM ({bronze.WITHINGS_LOAD})
"""

SILVER_APPLE_WORKOUTS = f"""
SELECT * EXCLUDE (start_date, end_date), {phone_time("start_date")} AS start_ts, {phone_time("end_date")} AS end_ts,
       date_diff('minute', start_ts, end_ts) AS duration_minutes
FROM ({bronze.APPLE_WORKOUTS_LOAD})
"""

SILVER_APPLE_ACTIVITY = latest_by_key(
    f"SELECT * FROM ({bronze.ACTIVITY_VERSIONS}) WHERE date IS NOT NULL",
    "subject_id, date",
)

SILVER_APPLE_DAILY = f"""
SELECT subject_id, {date("left(start_date, 10)")} AS date,
       sum(value) FILTER (kind = 'StepCount') AS steps,
       sum(value) FILTER (kind = 'DistanceWalkingRunning') AS distance_km,
       avg(value) FILTER (kind = 'HeartRate') AS avg_heart_rate,
       min(value) FILTER (kind = 'HeartRate') AS min_heart_rate,
       max(value) FILTER (kind = 'HeartRate') AS max_heart_rate,
       avg(value) FILTER (kind = 'RestingHeartRate') AS resting_heart_rate,
       sum(minutes) FILTER (asleep) / 60 AS sleep_hours
FROM (
    SELECT *, regexp_extract(type, '^HKQuantityTypeIdentifier(.*)$', 1) AS kind,
           type = 'HKCategoryTypeIdentifierSleepAnalysis' AND contains(value_text, 'Asleep') AS asleep,
           date_diff('minute', {phone_time("start_date")}, {phone_time("end_date")}) AS minutes
    FROM ({bronze.APPLE_RECORDS_LOAD})
)
WHERE asleep OR kind IN ('StepCount', 'DistanceWalkingRunning', 'HeartRate', 'RestingHeartRate')
GROUP BY ALL
"""

WEARABLE_POINTS = f"""
SELECT * REPLACE (
           coalesce(date, {local("start_time", "start_utc_offset_s")}::DATE,
                    {local("sample_time", "sample_utc_offset_s")}::DATE) AS date
       ),
       date_diff('minute', start_time, end_time) AS minutes,
       CASE WHEN data_type = 'activity-level' THEN category END AS level
FROM (
    SELECT *, 'steps' AS data_type FROM ({bronze.GOOGLE_STEPS_LOAD})
    UNION ALL BY NAME {bronze.GOOGLE_INTERVALS_LOAD}
    UNION ALL BY NAME {bronze.GOOGLE_BODY_LOAD}
    UNION ALL BY NAME {bronze.GOOGLE_DAILY_METRICS_LOAD}
    UNION ALL BY NAME {bronze.GOOGLE_HEART_RATE_LOAD}
    UNION ALL BY NAME {bronze.GOOGLE_SLEEP_LOAD}
)
"""

SILVER_GOOGLE_DAILY = f"""
SELECT subject_id, date, sum(count)::BIGINT AS steps,
       sum(value) FILTER (data_type = 'distance') / 1e6 AS distance_km,
       sum(value) FILTER (data_type = 'active-zone-minutes') AS active_zone_minutes,
       nullif(count(*) FILTER (data_type = 'sedentary-period'), 0) AS sedentary_periods_count,
       sum(minutes) FILTER (data_type = 'sedentary-period')::BIGINT AS sedentary_minutes,
       sum(minutes) FILTER (level = 'LIGHTLY_ACTIVE')::BIGINT AS lightly_active_minutes,
       sum(minutes) FILTER (level = 'MODERATELY_ACTIVE')::BIGINT AS moderately_active_minutes,
       sum(minutes) FILTER (level = 'VERY_ACTIVE')::BIGINT AS very_active_minutes,
       any_value(avg_bpm) AS avg_heart_rate, any_value(min_bpm) AS min_heart_rate,
       any_value(max_bpm) AS max_heart_rate, any_value(resting_bpm) AS resting_heart_rate,
       any_value(avg_hrv_ms) AS avg_hrv_ms, any_value(avg_pct) AS spo2_avg_pct,
       sum(minutes_asleep) / 60 AS sleep_hours, avg(weight_kg) AS weight_kg,
       avg(value) FILTER (data_type = 'body-fat') AS body_fat_pct
FROM ({WEARABLE_POINTS}) GROUP BY ALL
"""

SILVER_GOOGLE_EXERCISE = f"""
SELECT * EXCLUDE (start_time, end_time, start_utc_offset_s, active_duration_s, distance_m),
       start_time AS start_ts, end_time AS end_ts, active_duration_s / 60 AS duration_minutes,
       distance_m / 1000 AS distance_km
FROM ({bronze.GOOGLE_EXERCISE_LOAD})
"""

GOLD_EXERCISE_MINUTES_BY_TYPE = f"""
SELECT subject_id, exercise_type, sum(duration_minutes) AS total_minutes FROM ({SILVER_GOOGLE_EXERCISE}) GROUP BY ALL
"""

GOLD_DAILY_OVERVIEW = f"""
SELECT subject_id, date, g.steps AS google_steps, a.steps AS apple_steps,
       g.sleep_hours AS google_sleep_hours, a.sleep_hours AS apple_sleep_hours,
       g.resting_heart_rate AS google_resting_heart_rate, a.resting_heart_rate AS apple_resting_heart_rate,
       scale_weight_kg, location_id, temp_max, precipitation
FROM ({SILVER_GOOGLE_DAILY}) g
FULL JOIN ({SILVER_APPLE_DAILY}) a USING (subject_id, date)
FULL JOIN (
    SELECT subject_id, date, avg(poids_kg) AS scale_weight_kg
    FROM ({bronze.WITHINGS_LOAD}) WHERE poids_kg IS NOT NULL GROUP BY ALL
) USING (subject_id, date)
LEFT JOIN subjects USING (subject_id)
LEFT JOIN ({bronze.WEATHER_LOAD}) USING (location_id, date)
WHERE date IS NOT NULL
"""

GOLD_WEIGHT_DEDUPLICATED = f"""
WITH readings AS (
    SELECT subject_id, 'withings' AS source, grpid::VARCHAR AS reading_id,
           make_timestamp(unix_date * 1000000) AS measured_at, poids_kg AS weight_kg
    FROM ({bronze.WITHINGS_LOAD}) WHERE date IS NOT NULL AND poids_kg IS NOT NULL
    UNION ALL
    SELECT subject_id, 'google', data_point_id, sample_time, weight_kg
    FROM ({bronze.GOOGLE_BODY_LOAD}) WHERE sample_time IS NOT NULL AND weight_kg IS NOT NULL
)
SELECT r.*, count(other.source) AS copies
FROM readings r LEFT JOIN readings other
  ON other.subject_id = r.subject_id AND other.source != r.source
 AND abs(epoch_us(other.measured_at) - epoch_us(r.measured_at)) <= 60e6
 AND abs(round(other.weight_kg * 1000) - round(r.weight_kg * 1000)) <= 50
GROUP BY ALL HAVING r.source = 'withings' OR copies = 0
"""

GOLD_EXERCISE_TOTALS = f"""
SELECT ['type_month', 'type', 'month', 'all'][grouping(exercise_type, month_start) + 1] AS grain,
       exercise_type, month_start, count(*) AS sessions, count(DISTINCT subject_id) AS subject_count,
       sum(active_duration_s / 60) AS total_minutes, median(active_duration_s / 60) AS median_minutes
FROM (
    SELECT *, date_trunc('month', {local("start_time", "start_utc_offset_s")})::DATE AS month_start
    FROM ({bronze.GOOGLE_EXERCISE_LOAD})
)
GROUP BY CUBE (exercise_type, month_start) HAVING sessions > 0
"""

RECORDS_CONFIGURED_PIVOT = f"""
SELECT subject_id, date, metric, count(*) AS readings,
       CASE reducer WHEN 'sum' THEN sum(amount) WHEN 'mean' THEN avg(amount)
                    WHEN 'min' THEN min(amount) ELSE max(amount) END AS value
FROM (
    SELECT *, CASE quantity WHEN 'number' THEN value
                            WHEN 'hours' THEN date_diff('minute', start_time, end_time) / 60 END AS amount
    FROM ({RECORDS}) JOIN pivot_metrics USING (record_type)
    WHERE value_contains IS NULL OR contains(value_text, value_contains)
)
WHERE date IS NOT NULL AND amount IS NOT NULL AND reducer IN ('sum', 'mean', 'min', 'max')
GROUP BY subject_id, date, metric, reducer
"""

LAKE_SQL_MONTHLY_SUMMARY = f"""
SELECT subject_id, date_trunc('month', date)::DATE AS month_start, count(*) AS day_count,
       sum(steps)::BIGINT AS total_steps,
       first(date ORDER BY steps DESC, date) FILTER (steps IS NOT NULL) AS best_date,
       avg(sleep_hours) AS avg_sleep_hours, min(lower_pct) AS lowest_spo2_pct
FROM ({SILVER_GOOGLE_DAILY})
LEFT JOIN (
    SELECT subject_id, date, lower_pct FROM ({bronze.GOOGLE_DAILY_METRICS_LOAD}) WHERE lower_pct IS NOT NULL
) USING (subject_id, date)
WHERE date IS NOT NULL GROUP BY ALL
"""
