"""Reference SQL for the final state of each stream's output table, computed in batch over the full input."""

from vitalstrata.queries import layers_sql as layers
from vitalstrata.queries import loads_sql as bronze
from vitalstrata.queries.analyses_sql import STEP_RECORDS
from vitalstrata.queries.shared_sql import (
    RECORD_KEY,
    SAMPLES,
    newest,
    phone_time,
    to_utc,
)

STREAM_APPLE_REINGEST = f"""
SELECT subject_id, table_name, row_key, landing_id AS export_id
FROM ({newest(bronze.EXPORT_KEYS, "subject_id, table_name, row_key")}) WHERE row_key IS NOT NULL
"""

STREAM_WEATHER_REINGEST = f"""
SELECT location_id, date, landing_id AS response_id, temp_max, temp_min,
       round((temp_max - temp_min) * 10) / 10 AS temp_range, precipitation, pressure_msl
FROM ({newest(bronze.WEATHER_VERSIONS, "location_id, date")})
"""

STREAM_WITHINGS_LATEST = f"""
SELECT subject_id, measure, grpid, make_timestamp(unix_date * 1000000) AS measured_at, value
FROM (UNPIVOT ({bronze.WITHINGS_LOAD}) ON {", ".join(bronze.MEASURES.values())} INTO NAME measure VALUE value)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, measure ORDER BY unix_date DESC, grpid DESC) = 1
"""

STREAM_GOOGLE_DAILY_STEPS = f"""
SELECT subject_id, date, count(*) AS points, sum(count)::BIGINT AS steps, sum(value) / 1e6 AS distance_km
FROM ({layers.WEARABLE_POINTS}) WHERE data_type IN ('steps', 'distance') AND date IS NOT NULL GROUP BY ALL
"""

STREAM_GOLD_EXERCISE_MINUTES = f"""
SELECT subject_id, exercise_type, count(*) AS sessions, sum(duration_minutes) AS total_minutes
FROM ({layers.SILVER_GOOGLE_EXERCISE}) GROUP BY ALL
"""

STREAM_RECORDS_FIRST_ARRIVALS = f"""
SELECT landed::DATE AS landed_date, record_type, count(*) FILTER (n = 1) AS new_records,
       count(*) FILTER (n > 1) AS repeats,
       count(*) FILTER (n = 1 AND landed > {phone_time("end_date")} + INTERVAL 24 HOUR) AS late_records
FROM (
    SELECT *, {to_utc("landed_at")} AS landed,
           row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY landed_at, delivery_id) AS n
    FROM (SELECT DISTINCT * FROM synced_records)
)
GROUP BY ALL
"""

STREAM_HEART_RATE_HOURLY = f"""
SELECT subject_id, date_trunc('hour', sample_time) AS hour_start, count(*) AS samples, avg(bpm) AS avg_bpm,
       min(bpm) AS min_bpm, max(bpm) AS max_bpm
FROM ({SAMPLES}) GROUP BY ALL
"""

STREAM_HEART_RATE_WEAR_SESSIONS = f"""
WITH paced AS (
    SELECT *, sample_time - lag(sample_time) OVER (PARTITION BY subject_id ORDER BY sample_time) AS gap FROM ({SAMPLES})
)
SELECT subject_id, min(sample_time) AS session_start, max(sample_time) AS session_end, count(*) AS samples,
       avg(bpm) AS avg_bpm
FROM (
    SELECT *, sum(CASE WHEN gap > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY sample_time) AS n
    FROM paced
)
GROUP BY subject_id, n
"""

STREAM_HEART_RATE_HIGH_EPISODES = f"""
WITH instants AS (
    SELECT subject_id, sample_time, max(bpm) AS bpm,
           sample_time - lag(sample_time) OVER (PARTITION BY subject_id ORDER BY sample_time) AS gap
    FROM ({SAMPLES}) GROUP BY subject_id, sample_time
)
SELECT subject_id, min(sample_time) AS episode_start, max(sample_time) AS episode_end, count(*) AS instants,
       max(bpm) AS peak_bpm
FROM (
    SELECT *, sum(CASE WHEN bpm < 120 OR gap > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY sample_time) AS n
    FROM instants
)
WHERE bpm >= 120 GROUP BY subject_id, n HAVING episode_end - episode_start >= INTERVAL 10 MINUTE
"""

STREAM_STEPS_WITH_HEART_RATE = f"""
SELECT subject_id, hour_start, steps, coalesce(samples, 0) AS samples, avg_bpm
FROM (
    SELECT subject_id, date_trunc('hour', start_time) AS hour_start, sum(value) AS steps
    FROM ({STEP_RECORDS}) GROUP BY ALL
)
LEFT JOIN ({STREAM_HEART_RATE_HOURLY}) USING (subject_id, hour_start)
"""
