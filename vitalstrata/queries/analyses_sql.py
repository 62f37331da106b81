"""Brute-force reference SQL for the analytics queries. A constant named after a query defines its expected result."""

from vitalstrata.queries import layers_sql as layers
from vitalstrata.queries import loads_sql as bronze
from vitalstrata.queries.shared_sql import (
    RECORDS,
    SAMPLES,
    json_time,
    local,
    member,
    string,
    to_utc,
)

WEIGHT_READINGS = f"""
SELECT subject_id, grpid, date, unix_date, make_timestamp(unix_date * 1000000) AS measured_at, poids_kg AS weight_kg
FROM ({bronze.WITHINGS_LOAD}) WHERE date IS NOT NULL AND poids_kg > 0
"""

WEATHER_REVISION_HISTORY = f"""
WITH listed AS (
    SELECT *, struct_pack(temp_max, temp_min, precipitation, pressure_msl) AS readings
    FROM ({bronze.WEATHER_VERSIONS}) QUALIFY position = max(position) OVER (PARTITION BY landing_id, date)
),
openings AS (
    SELECT * FROM listed
    QUALIFY readings IS DISTINCT FROM lag(readings) OVER (PARTITION BY location_id, date ORDER BY landed_at, landing_id)
)
SELECT location_id, date, (row_number() OVER day)::INT AS version_no, temp_max, temp_min, precipitation, pressure_msl,
       {to_utc("landed_at")} AS valid_from, {to_utc("lead(landed_at) OVER day")} AS valid_to
FROM openings WINDOW day AS (PARTITION BY location_id, date ORDER BY landed_at, landing_id)
"""

WEATHER_MONTHLY_ANOMALIES = f"""
WITH days AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start, (temp_max + temp_min) / 2 AS temperature
    FROM ({bronze.WEATHER_LOAD})
),
months AS (
    SELECT location_id, month_start, count(temperature) AS day_count, avg(temperature) AS mean_temp,
           sum(precipitation) AS total_precipitation
    FROM days GROUP BY ALL
)
SELECT m.*, avg(d.temperature) AS normal_temp, any_value(m.mean_temp) - avg(d.temperature) AS anomaly
FROM months m LEFT JOIN days d
  ON d.location_id = m.location_id AND month(d.date) = month(m.month_start) AND d.date < m.month_start
GROUP BY ALL
"""

STEPS_BY_WEATHER = f"""
SELECT 5 * floor(temp_max / 5)::BIGINT AS temp_band, precipitation >= 1 AS rainy, count(*) AS day_count,
       count(DISTINCT subject_id) AS subject_count, avg(steps) AS mean_steps, avg(steps / usual) AS mean_ratio
FROM (
    SELECT subject_id, date, steps, avg(steps) OVER (PARTITION BY subject_id) AS usual
    FROM ({layers.SILVER_GOOGLE_DAILY}) WHERE date IS NOT NULL AND steps > 0
)
JOIN subjects USING (subject_id) JOIN ({bronze.WEATHER_LOAD}) USING (location_id, date)
WHERE temp_max IS NOT NULL AND precipitation IS NOT NULL GROUP BY ALL
"""


def _unpivot_shared_metrics(daily_sql: str, value_column: str) -> str:
    return f"""(
    UNPIVOT (SELECT subject_id, date, steps::DOUBLE AS steps, distance_km, resting_heart_rate, sleep_hours
             FROM ({daily_sql}))
    ON COLUMNS(* EXCLUDE (subject_id, date)) INTO NAME metric VALUE {value_column})"""


SOURCE_AGREEMENT = f"""
SELECT subject_id, metric, count(*) AS day_count, avg(g) AS google_mean, avg(a) AS apple_mean,
       avg(abs(g - a)) AS mean_abs_diff,
       CASE WHEN count(*) >= 3 AND max(g) - min(g) >= 1e-6 AND max(a) - min(a) >= 1e-6
            THEN corr(g, a) END AS correlation
FROM {_unpivot_shared_metrics(layers.SILVER_GOOGLE_DAILY, "g")}
JOIN {_unpivot_shared_metrics(layers.SILVER_APPLE_DAILY, "a")} USING (subject_id, date, metric)
GROUP BY ALL
"""

ACTIVITY_RING_STREAKS = f"""
WITH rings AS (
    SELECT subject_id, date,
           active_energy_goal_kcal > 0 AND active_energy_kcal >= active_energy_goal_kcal AS "move",
           exercise_goal_minutes > 0 AND exercise_minutes >= exercise_goal_minutes AS exercise,
           stand_goal_hours > 0 AND stand_hours >= stand_goal_hours AS stand,
           "move" AND exercise AND stand AS "all"
    FROM ({layers.SILVER_APPLE_ACTIVITY})
)
SELECT subject_id, ring, min(date) AS streak_start, max(date) AS streak_end, count(*) AS day_count
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY subject_id, ring ORDER BY date)::INT AS streak
    FROM (UNPIVOT rings ON "move", exercise, stand, "all" INTO NAME ring VALUE closed) WHERE closed
)
GROUP BY subject_id, ring, streak
"""

RESTING_HEART_RATE_BASELINE = f"""
WITH days AS (
    SELECT subject_id, date, resting_bpm FROM ({bronze.GOOGLE_DAILY_METRICS_LOAD}) WHERE resting_bpm IS NOT NULL
)
SELECT *, resting_bpm >= baseline_bpm + 5 AS elevated
FROM (
    SELECT d.*, count(h.date) AS history_days,
           CASE WHEN count(h.date) >= 7 THEN median(h.resting_bpm) END AS baseline_bpm
    FROM days d LEFT JOIN days h ON h.subject_id = d.subject_id AND d.date - h.date BETWEEN 1 AND 28
    GROUP BY ALL
)
"""


def _stage_epoch_seconds(name: str) -> str:
    return f"epoch_us({local(json_time(member('s', name)), 'start_utc_offset_s')}) // 1000000"


GOOGLE_SLEEP_STAGES_BY_DAY = f"""
WITH stages AS (
    SELECT subject_id, {string("s", "type")} AS stage,
           {_stage_epoch_seconds("startTime")} AS began, {_stage_epoch_seconds("endTime")} AS ended
    FROM (SELECT *, unnest(stages) AS s FROM ({bronze.SLEEP_WITH_STAGES}))
),
pieces AS (
    SELECT *, least(ended, (day + 1) * 86400) - greatest(began, day * 86400) AS length
    FROM (SELECT *, unnest(generate_series(began // 86400, ended // 86400)) AS day FROM stages)
)
SELECT subject_id, DATE '1970-01-01' + day::INT AS date, stage, sum(length)::BIGINT AS seconds, count(*) AS pieces
FROM pieces WHERE stage IS NOT NULL AND length > 0 GROUP BY ALL
"""

EXERCISE_PERSONAL_BESTS = f"""
SELECT subject_id, exercise_type, data_point_id, start_ts, distance_km,
       cume_dist() OVER (PARTITION BY exercise_type ORDER BY distance_km) AS share_not_longer,
       row_number() OVER (
           PARTITION BY subject_id, exercise_type ORDER BY distance_km DESC, start_ts NULLS LAST, data_point_id
       )::INT AS place
FROM ({layers.SILVER_GOOGLE_EXERCISE}) WHERE exercise_type IS NOT NULL AND distance_km > 0 QUALIFY place <= 3
"""

EXERCISE_HEART_RATE_PROFILE = f"""
SELECT e.subject_id, data_point_id, count(*) FILTER (sample_time < end_time) AS samples,
       avg(bpm) FILTER (sample_time < end_time) AS avg_bpm, max(bpm) FILTER (sample_time < end_time) AS max_bpm,
       avg(bpm) FILTER (sample_time >= end_time) AS recovery_bpm
FROM ({bronze.GOOGLE_EXERCISE_LOAD}) e LEFT JOIN ({SAMPLES}) s
  ON s.subject_id = e.subject_id AND sample_time >= start_time AND sample_time < end_time + INTERVAL 5 MINUTE
WHERE start_time < end_time GROUP BY ALL
"""

EXERCISE_WEIGHT_AS_OF = f"""
SELECT e.subject_id, data_point_id, grpid, measured_at AS weighed_at, weight_kg,
       calories_kcal / weight_kg AS kcal_per_kg
FROM ({bronze.GOOGLE_EXERCISE_LOAD}) e
LEFT JOIN ({WEIGHT_READINGS}) w ON w.subject_id = e.subject_id AND measured_at <= start_time
QUALIFY row_number() OVER (PARTITION BY e.subject_id, data_point_id ORDER BY measured_at DESC, grpid DESC) = 1
"""

WORKOUT_DUPLICATE_GROUPS = f"""
WITH RECURSIVE recordings AS MATERIALIZED (
    SELECT *, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e
    FROM (
        SELECT subject_id, 'apple:' || workout_id AS recording_id, start_ts, end_ts
        FROM ({layers.SILVER_APPLE_WORKOUTS})
        UNION ALL SELECT subject_id, 'google:' || data_point_id, start_ts, end_ts FROM ({layers.SILVER_GOOGLE_EXERCISE})
    ) WHERE start_ts < end_ts
),
links AS MATERIALIZED (
    SELECT subject_id, a.recording_id AS member, b.recording_id AS partner
    FROM recordings a JOIN recordings b USING (subject_id)
    WHERE 2 * (least(a.e, b.e) - greatest(a.s, b.s)) >= greatest(a.e - a.s, b.e - b.s)
),
reached AS (
    SELECT subject_id, recording_id, recording_id AS member FROM recordings
    UNION SELECT subject_id, recording_id, partner FROM reached JOIN links USING (subject_id, member)
)
SELECT r.subject_id, r.recording_id, min(member) AS group_id, count(*) AS group_size,
       min(start_ts) AS group_start, max(end_ts) AS group_end
FROM reached r JOIN recordings m ON m.subject_id = r.subject_id AND m.recording_id = r.member GROUP BY ALL
"""

WEIGHT_SMOOTHED_TREND = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY unix_date, grpid) AS n FROM ({WEIGHT_READINGS})
),
trend AS (
    SELECT *, weight_kg AS trend_kg FROM numbered WHERE n = 1
    UNION ALL
    SELECT w.*, trend_kg + greatest(-3, least(3, w.weight_kg - trend_kg))
                           * (1 - pow(0.5, (w.unix_date - t.unix_date) / 604800))
    FROM trend t JOIN numbered w ON w.subject_id = t.subject_id AND w.n = t.n + 1
)
SELECT subject_id, grpid, measured_at, weight_kg, trend_kg FROM trend
"""

HEART_RATE_ZONE_MINUTES = f"""
WITH instants AS (
    SELECT subject_id, sample_time, max(bpm) AS bpm, max(local_time)::DATE AS date,
           epoch_us(lead(sample_time) OVER (PARTITION BY subject_id ORDER BY sample_time))
               - epoch_us(sample_time) AS until_next
    FROM ({SAMPLES}) GROUP BY subject_id, sample_time
)
SELECT subject_id, date,
       CASE WHEN bpm >= 0.85 * top THEN 'PEAK' WHEN bpm >= 0.70 * top THEN 'CARDIO'
            WHEN bpm >= 0.50 * top THEN 'FAT_BURN' ELSE 'REST' END AS zone,
       count(*) AS instants, sum(least(coalesce(until_next, 0), 600e6)) / 60e6 AS minutes
FROM (
    SELECT *, 220 - CASE WHEN birth_year BETWEEN 1920 AND 2020 THEN 2025 - birth_year ELSE 40 END AS top
    FROM instants LEFT JOIN subjects USING (subject_id)
)
GROUP BY ALL
"""

HEART_RATE_REGULAR_GRID = f"""
WITH observed AS (
    SELECT subject_id, time_bucket(INTERVAL 5 MINUTE, sample_time) AS slot_start, count(*) AS samples, avg(bpm) AS bpm
    FROM ({SAMPLES}) GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER w) AS span, lead(bpm) OVER w AS next_bpm
    FROM observed WINDOW w AS (PARTITION BY subject_id ORDER BY slot_start)
)
SELECT * FROM observed
UNION ALL
SELECT subject_id, slot_start + to_minutes(gone), 0, (bpm * (span - gone) + next_bpm * gone) / span
FROM (SELECT *, unnest(range(5, span, 5)) AS gone FROM gaps WHERE span <= 30)
"""

APPROX_HEART_RATE_PERCENTILES = f"""
SELECT subject_id, month_start, len(bpms) AS samples, bpms[(5 * len(bpms) + 99) // 100] AS p05_bpm,
       bpms[(50 * len(bpms) + 99) // 100] AS p50_bpm, bpms[(95 * len(bpms) + 99) // 100] AS p95_bpm
FROM (
    SELECT subject_id, date_trunc('month', local_time)::DATE AS month_start, list(bpm ORDER BY bpm) AS bpms
    FROM ({SAMPLES}) GROUP BY ALL
)
"""

RECORDS_TYPE_INVENTORY = f"""
SELECT record_type, unit_name, count(*) AS records, count(DISTINCT subject_id) AS subject_count,
       count(value) AS numeric_records, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       min(date) AS first_date, max(date) AS last_date
FROM ({RECORDS}) GROUP BY ALL
"""

RECORDS_SLEEP_EPISODES = f"""
WITH asleep AS (
    SELECT subject_id, start_time, end_time, max(end_time) OVER (
               PARTITION BY subject_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reach
    FROM ({RECORDS})
    WHERE record_type = 'HKCategoryTypeIdentifierSleepAnalysis' AND contains(value_text, 'Asleep')
      AND start_time < end_time
)
SELECT subject_id, min(start_time) AS episode_start, max(end_time) AS episode_end, count(*) AS records,
       sum(date_diff('second', start_time, end_time))::BIGINT AS recorded_seconds,
       sum(greatest(0, date_diff('second', greatest(start_time, reach), end_time)))::BIGINT AS asleep_seconds
FROM (
    SELECT *, count(*) FILTER (start_time > reach + INTERVAL 1 HOUR)
                  OVER (PARTITION BY subject_id ORDER BY start_time) AS episode
    FROM asleep
)
GROUP BY subject_id, episode
"""

STEP_RECORDS = f"""
SELECT * FROM ({RECORDS})
WHERE record_type = 'HKQuantityTypeIdentifierStepCount' AND value IS NOT NULL AND start_time IS NOT NULL
"""

RECORDS_STEPS_ACROSS_DEVICES = f"""
SELECT subject_id, date, sum(counted) FILTER (place = 1) AS steps, sum(counted) AS raw_steps,
       count(DISTINCT [source_name]) AS devices
FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, hour ORDER BY counted DESC) AS place
    FROM (
        SELECT subject_id, date, left(start_date, 13) AS hour, source_name, sum(value) AS counted
        FROM ({STEP_RECORDS}) GROUP BY ALL
    )
)
GROUP BY ALL
"""

RECORDS_BLOOD_PRESSURE_DAILY = f"""
SELECT subject_id, date, count(high + low) AS paired, count(*) - count(high + low) AS unpaired,
       avg(high) FILTER (low IS NOT NULL) AS mean_systolic, avg(low) FILTER (high IS NOT NULL) AS mean_diastolic
FROM (
    SELECT subject_id, date,
           last(value ORDER BY landed_at, delivery_id) FILTER (record_type LIKE '%Systolic') AS high,
           last(value ORDER BY landed_at, delivery_id) FILTER (record_type LIKE '%Diastolic') AS low
    FROM ({RECORDS})
    WHERE regexp_full_match(record_type, 'HKQuantityTypeIdentifierBloodPressure(Systolic|Diastolic)')
      AND value IS NOT NULL AND date IS NOT NULL
    GROUP BY subject_id, date, source_name, start_date
)
GROUP BY ALL
"""

EXACT_ACTIVE_SUBJECTS = f"""
WITH records AS (SELECT subject_id, record_type, date FROM ({RECORDS}))
SELECT d.record_type, d.date, count(DISTINCT subject_id) AS subjects_7d, count(*) AS records_7d
FROM (SELECT DISTINCT record_type, date FROM records) d
JOIN records r ON r.record_type = d.record_type AND d.date - r.date BETWEEN 0 AND 6
GROUP BY ALL
"""
