"""Reference SQL for the operational reports. Each public constant gives the expected result of the same-named query."""

from vitalstrata.queries import layers_sql as layers
from vitalstrata.queries import loads_sql as bronze
from vitalstrata.queries.shared_sql import (
    IS_JSON_OBJECT,
    IS_COMPLETE_EXPORT,
    SAMPLES,
    content_hash,
    latest_by_key,
    member,
    string,
    to_utc,
    whole,
)

_IN_FIRST_BATCH = f"{to_utc('landed_at')} < TIMESTAMP '2025-03-01'"

# Each entry is (layer, table name, SQL query, unique key column, build group).
_MODELS = [
    ("silver", "weather_daily", layers.SILVER_WEATHER_DAILY, "date", "weather"),
    ("silver", "withings_measures", layers.SILVER_WITHINGS_MEASURES, "grpid", "core"),
    ("silver", "health_daily", layers.SILVER_APPLE_DAILY, "date", "apple"),
    ("silver", "health_workouts", layers.SILVER_APPLE_WORKOUTS, "workout_id", "apple"),
    (
        "silver",
        "health_activity_summary",
        layers.SILVER_APPLE_ACTIVITY,
        "date",
        "apple",
    ),
    ("silver", "google_health_daily", layers.SILVER_GOOGLE_DAILY, "date", "core"),
    (
        "silver",
        "google_health_exercise",
        layers.SILVER_GOOGLE_EXERCISE,
        "data_point_id",
        "core",
    ),
    (
        "gold",
        "google_health_exercise_minutes_by_type",
        layers.GOLD_EXERCISE_MINUTES_BY_TYPE,
        "exercise_type",
        "gold",
    ),
]
_MODEL_NAMES = f"""(
    VALUES {", ".join(str((layer, table, column, group)) for layer, table, _, column, group in _MODELS)}
) models(layer, table_name, column_name, build_group)"""
_MODEL_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {"location_id" if group == "weather" else "subject_id"} AS owner,
               {column}::VARCHAR AS row_key, {"date IS NULL" if column == "grpid" else "false"} AS undated
        FROM ({query})"""
    for _, table, query, column, group in _MODELS
)
_MODEL_KEY_COUNTS = f"""(
    SELECT table_name, owner, row_key, count(*) AS n, count(*) FILTER (undated) AS undated
    FROM ({_MODEL_ROWS}) GROUP BY ALL
)"""

LAKE_KEY_CHECKS = f"""
WITH totals AS (
    SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
           count(row_key) FILTER (n > 1) AS repeats, sum(n) FILTER (row_key IS NULL) AS keyless,
           sum(undated) AS undated
    FROM {_MODEL_NAMES} LEFT JOIN {_MODEL_KEY_COUNTS} USING (table_name) GROUP BY ALL
)
SELECT * EXCLUDE (found), coalesce(found, 0)::BIGINT AS failures, failures = 0 AS passed
FROM (
    SELECT table_name, column_name, 'unique' AS check_name, rows_checked, repeats AS found FROM totals
    UNION ALL SELECT table_name, column_name, 'not_null', rows_checked, keyless FROM totals
    UNION ALL SELECT table_name, 'date', 'not_null', rows_checked, undated FROM totals WHERE column_name = 'grpid'
)
"""

REFRESH_ALL = f"""
SELECT layer, table_name, max(rows_checked) AS row_count, bool_and(passed) AS checks_passed
FROM ({LAKE_KEY_CHECKS}) JOIN {_MODEL_NAMES} USING (table_name) GROUP BY ALL
UNION ALL SELECT 'bronze', 'weather_daily', count(*), NULL FROM ({bronze.WEATHER_LOAD})
UNION ALL SELECT 'bronze', 'withings_measures', count(*), NULL FROM ({bronze.WITHINGS_LOAD})
UNION ALL SELECT 'bronze', table_name, row_count, NULL FROM ({bronze.GOOGLE_LOAD})
UNION ALL SELECT 'bronze', table_name, coalesce(sum(row_count), 0)::BIGINT, NULL
FROM unnest(['health_records', 'health_workouts', 'health_activity_summary']) names(table_name)
LEFT JOIN ({bronze.APPLE_EXPORT_LOAD}) USING (table_name) GROUP BY table_name
"""

REFRESH_GROUP_ISOLATION = f"""
WITH failing AS (
    SELECT owner AS subject_id, build_group, sum(CASE WHEN row_key IS NULL OR n > 1 THEN n ELSE undated END) AS n
    FROM {_MODEL_KEY_COUNTS} JOIN {_MODEL_NAMES} USING (table_name) GROUP BY ALL
)
SELECT subject_id, build_group, status,
       CASE WHEN status IN ('ok', 'failed') THEN coalesce(n, 0)::BIGINT END AS failing_rows
FROM (
    SELECT *, CASE
        WHEN build_group = 'apple'
         AND subject_id NOT IN (SELECT subject_id FROM apple_exports WHERE {IS_COMPLETE_EXPORT}) THEN 'missing_input'
        WHEN build_group = 'gold'
         AND subject_id IN (SELECT subject_id FROM failing WHERE build_group = 'core' AND n > 0) THEN 'skipped'
        WHEN n > 0 THEN 'failed' ELSE 'ok' END AS status
    FROM (SELECT subject_id, unnest(['core', 'apple', 'gold']) AS build_group FROM subjects)
    LEFT JOIN failing USING (subject_id, build_group)
)
"""

REFRESH_RESUME_AFTER_STOP = f"""
SELECT subject_id, count(*) AS day_rows, min(date) AS first_date, max(date) AS last_date,
       sum(steps)::BIGINT AS steps, sum(distance_km) AS distance_km,
       sum(sedentary_minutes)::BIGINT AS sedentary_minutes, sum(sleep_hours) AS sleep_hours,
       avg(resting_heart_rate) AS resting_heart_rate
FROM ({layers.SILVER_GOOGLE_DAILY}) GROUP BY ALL
"""

REFRESH_DAILY_RUNS = f"""
WITH received AS (
    SELECT *, DATE '1970-01-01' + ceil((epoch_us(landed_at) - 6 * 3600e6) / 86400e6)::INT AS run_date
    FROM (
        SELECT 'weather_daily' AS table_name, location_id || '/' || date AS row_key, landed_at
        FROM ({bronze.WEATHER_VERSIONS})
        UNION ALL SELECT 'withings_measures', subject_id || '/' || grpid, landed_at FROM ({bronze.SCALE_VERSIONS})
        UNION ALL SELECT 'google_health_steps', subject_id || '/' || data_point_id, landed_at
        FROM ({bronze.STEP_VERSIONS})
    )
)
SELECT *, sum(keys_inserted) OVER (PARTITION BY table_name ORDER BY run_date)::BIGINT AS rows_stored
FROM (
    SELECT table_name, run_date, count(*) AS rows_received,
           count(DISTINCT row_key) FILTER (run_date = first_run) AS keys_inserted,
           count(DISTINCT row_key) FILTER (run_date > first_run) AS keys_replaced
    FROM (SELECT *, min(run_date) OVER (PARTITION BY table_name, row_key) AS first_run FROM received)
    GROUP BY ALL
)
"""


def _json_validation_sql(
    table: str, id_column: str, error_condition: str, error_code_path: str | None
) -> str:
    error_code = (
        whole(member("payload", error_code_path)) if error_code_path else "NULL"
    )
    return f"""
    SELECT '{table}', {id_column}, landed_at, payload, {IS_JSON_OBJECT},
           CASE WHEN {IS_JSON_OBJECT} THEN {error_condition} END, CASE WHEN {IS_JSON_OBJECT} THEN {error_code} END
    FROM {table}"""


_HAS_ERROR = f"{member('payload', 'error')} IS NOT NULL"
_BAD_STATUS = f"{member('payload', 'status')} IS DISTINCT FROM '0'"

LANDING_QUARANTINE = rf"""
SELECT DISTINCT source_table, landing_id, {to_utc("landed_at")} AS landed_at, error_code,
       CASE WHEN readable THEN 'provider_error' WHEN regexp_matches(payload, '\S') THEN 'unreadable'
            ELSE 'empty' END AS reason
FROM (
    {_json_validation_sql("weather_responses", "response_id", _HAS_ERROR, None)}
    UNION ALL {_json_validation_sql("withings_responses", "response_id", _BAD_STATUS, "status")}
    UNION ALL {_json_validation_sql("google_pages", "page_id", _HAS_ERROR, "error.code")}
    UNION ALL SELECT 'apple_exports', export_id, landed_at, payload, {IS_COMPLETE_EXPORT}, false, NULL FROM apple_exports
) landings(source_table, landing_id, landed_at, payload, readable, failed, error_code)
WHERE failed OR NOT readable
"""

KEYLESS_ITEM_QUARANTINE = f"""
SELECT * REPLACE ({to_utc("landed_at")} AS landed_at, position::INT AS position) FROM ({bronze.KEYLESS_ITEMS})
"""

RECORDS_UPSERT_CHANGES = f"""
WITH sides AS (
    SELECT subject_id, {_IN_FIRST_BATCH} AS is_stored,
           {content_hash("record_type", "source_name", "start_date", "end_date", "value_text")} AS record_id,
           arg_max(struct_pack(delivery_id, unit_name, creation_date), (landed_at, delivery_id)) AS newest
    FROM synced_records GROUP BY ALL
)
SELECT subject_id, record_id, unnest(coalesce(batch.newest, earlier.newest)),
       CASE WHEN batch.newest IS NULL THEN 'kept' WHEN earlier.newest IS NULL THEN 'inserted'
            WHEN batch.newest.unit_name IS DISTINCT FROM earlier.newest.unit_name
              OR batch.newest.creation_date IS DISTINCT FROM earlier.newest.creation_date THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM sides WHERE is_stored) earlier
FULL JOIN (SELECT * FROM sides WHERE NOT is_stored) batch USING (subject_id, record_id)
"""

WITHINGS_SCHEMA_GROWTH = f"""
WITH listed AS (
    SELECT m.code AS type_code, min(CASE WHEN {_IN_FIRST_BATCH} THEN 1 ELSE 2 END) AS first_batch
    FROM (SELECT landed_at, unnest(measures) AS m FROM ({bronze.SCALE_VERSIONS}))
    WHERE m.code IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT m.code AS type_code, m.value
    FROM (
        SELECT subject_id, grpid, unnest(measures) AS m, generate_subscripts(measures, 1) AS n
        FROM ({latest_by_key(bronze.SCALE_VERSIONS, "subject_id, grpid")})
    )
    QUALIFY n = max(n) OVER (PARTITION BY subject_id, grpid, m.code)
)
SELECT coalesce((MAP {bronze.MEASURES})[type_code], 'type_' || type_code) AS column_name, type_code, first_batch,
       count(value) AS filled_rows, avg(value) AS mean_value
FROM listed LEFT JOIN kept USING (type_code) GROUP BY ALL
"""

WITHINGS_EXTRACTION_WINDOW = f"""
SELECT landing_id AS response_id, position::INT AS group_no, n::INT AS measure_no, subject_id, grpid,
       make_timestamp(unix_date * 1000000) AS measured_at, m.code AS type_code, m.value
FROM (SELECT *, unnest(measures) AS m, generate_subscripts(measures, 1) AS n FROM ({bronze.SCALE_GROUPS}))
WHERE measured_at >= {to_utc("landed_at")} - INTERVAL 730 DAY AND type_code IN {tuple(bronze.MEASURES)}
"""

GOOGLE_PAGE_CAP_REPORT = f"""
WITH readable AS MATERIALIZED (SELECT * FROM google_pages WHERE {IS_JSON_OBJECT}),
usable AS (
    SELECT subject_id, run_id, data_type, page_no, {string("payload", "nextPageToken")} != '' AS goes_on,
           coalesce(json_array_length(payload, '$.dataPoints'), 0)
               + coalesce(json_array_length(payload, '$.rollupDataPoints'), 0) AS points
    FROM readable WHERE NOT {_HAS_ERROR}
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, run_id, data_type, page_no ORDER BY landed_at DESC, page_id DESC
    ) = 1
)
SELECT subject_id, run_id, data_type, count(*) FILTER (page_no <= 2) AS pages_kept,
       coalesce(sum(points) FILTER (page_no <= 2), 0)::BIGINT AS points_kept,
       coalesce(sum(points) FILTER (page_no > 2), 0)::BIGINT AS points_beyond,
       count(*) FILTER (page_no = 2 AND goes_on) > 0 AS truncated,
       greatest(max(last_page), 0) - count(*) FILTER (page_no >= 1) AS pages_missing
FROM (SELECT subject_id, run_id, data_type, max(page_no) AS last_page FROM google_pages GROUP BY ALL)
LEFT JOIN usable USING (subject_id, run_id, data_type)
GROUP BY ALL
"""

WEATHER_EXTRACTION_WINDOW = f"SELECT * FROM ({bronze.WEATHER_LOAD}) WHERE date BETWEEN '2018-01-01' AND '2025-04-30'"

WEATHER_WINDOW_GAPS = f"""
WITH calendar AS (
    SELECT location_id, unnest(generate_series(DATE '2018-01-01', DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT location_id FROM weather_responses)
)
SELECT location_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS day_count,
       count(*) FILTER (latitude IS NULL) AS absent_days
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY location_id ORDER BY date)::INT AS gap
    FROM calendar LEFT JOIN ({bronze.WEATHER_LOAD}) USING (location_id, date)
    WHERE temp_max + temp_min + precipitation + pressure_msl IS NULL
)
GROUP BY location_id, gap
"""

HEART_RATE_KEY_AUDIT = f"""
SELECT subject_id, {to_utc("h.sample_time")} AS sample_time,
       CASE WHEN h.sample_time IS NULL THEN 'not_null' ELSE 'unique' END AS check_name,
       count(*) AS row_count, count(DISTINCT (utc_offset_s, bpm)) AS versions,
       {to_utc("min(landed_at)")} AS first_landed_at, {to_utc("max(landed_at)")} AS last_landed_at
FROM heart_rate_samples h GROUP BY subject_id, h.sample_time HAVING h.sample_time IS NULL OR row_count > 1
"""

HEART_RATE_DAILY_ROLLUP = f"""
SELECT subject_id, local_time::DATE AS date, avg(bpm) AS avg_bpm, min(bpm) AS min_bpm, max(bpm) AS max_bpm
FROM ({SAMPLES}) WHERE date BETWEEN '2025-01-30' AND '2025-04-30' GROUP BY ALL
"""

_REQUESTED_DAYS = """
SELECT request_id, subject_id, start_date + n::INT AS date, (n // coalesce(chunk_days, 14) + 1)::INT AS chunk_no
FROM (SELECT *, unnest(range(end_date - start_date)) AS n FROM (SELECT DISTINCT * FROM rollup_requests))
WHERE coalesce(chunk_days, 14) >= 1
"""

ROLLUP_REQUEST_CHUNKS = f"""
SELECT request_id, chunk_no, subject_id, min(date) AS chunk_start, max(date) + 1 AS chunk_end
FROM ({_REQUESTED_DAYS}) GROUP BY ALL
"""

ROLLUP_REQUEST_BODIES = f"""
SELECT subject_id, chunk_start, chunk_end, count(*) AS requests,
       strftime(chunk_start, '{{"range":{{"start":{{"date":{{"year":%Y,"month":%-m,"day":%-d}}}},')
       || strftime(chunk_end, '"end":{{"date":{{"year":%Y,"month":%-m,"day":%-d}}}}}},"windowSizeDays":1}}') AS body
FROM ({ROLLUP_REQUEST_CHUNKS}) GROUP BY subject_id, chunk_start, chunk_end
"""

HEART_RATE_ROLLUP_BACKFILL = f"""
SELECT * FROM ({_REQUESTED_DAYS}) JOIN (
    SELECT subject_id, local_time::DATE AS date, count(*) AS samples, avg(bpm) AS avg_bpm,
           min(bpm) AS min_bpm, max(bpm) AS max_bpm
    FROM ({SAMPLES}) GROUP BY ALL
) USING (subject_id, date)
"""

SOURCE_COVERAGE = f"""
WITH covered AS (
    SELECT subject_id, 'google' AS source, date FROM ({layers.SILVER_GOOGLE_DAILY})
    UNION SELECT subject_id, 'apple', date FROM ({layers.SILVER_APPLE_DAILY})
    UNION SELECT subject_id, 'withings', date FROM ({bronze.WITHINGS_LOAD})
),
landed AS (
    SELECT subject_id, 'google' AS source, max(landed_at) AS landed_at FROM google_pages GROUP BY ALL
    UNION ALL SELECT subject_id, 'apple', max(landed_at) FROM apple_exports GROUP BY ALL
    UNION ALL SELECT subject_id, 'withings', max(landed_at) FROM withings_responses GROUP BY ALL
)
SELECT subject_id, source, {to_utc("landed_at")} AS last_landed_at, count(date) AS day_count,
       min(date) AS first_date, max(date) AS last_date, max(gap) AS longest_gap_days
FROM (SELECT subject_id, unnest(['google', 'apple', 'withings']) AS source FROM subjects)
LEFT JOIN landed USING (subject_id, source)
LEFT JOIN (
    SELECT *, coalesce(date - lag(date) OVER (PARTITION BY subject_id, source ORDER BY date) - 1, 0) AS gap
    FROM covered WHERE date IS NOT NULL
) USING (subject_id, source)
GROUP BY ALL
"""
