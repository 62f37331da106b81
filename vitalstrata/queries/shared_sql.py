"""SQL fragments shared by the reference queries. They import nothing from the Spark code that they validate.

Timestamps use the TIMESTAMP type in UTC. XML is parsed with regular expressions, which is sufficient for exports
that have no comments, CDATA sections or numeric character references.
"""


def number(expr: str) -> str:
    """Parse a finite number in decimal or scientific notation, or NULL if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def whole(expr: str) -> str:
    """Parse a number as a BIGINT, truncating toward zero."""
    return f"try_cast(trunc({number(expr)}) AS BIGINT)"


def seconds(expr: str) -> str:
    """Parse a duration or offset as integer seconds."""
    return whole(f"rtrim({expr}, 's')")


def member(json_expr: str, path: str) -> str:
    """Extract the JSON field at `path` as text, whatever its type."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def string(json_expr: str, path: str) -> str:
    """Extract the JSON field at `path` if it is a string, otherwise NULL."""
    return f"(CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {member(json_expr, path)} END)"


def date(expr: str) -> str:
    """Parse a date in YYYY-MM-DD format."""
    return rf"(CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END)"


def civil_date(json_expr: str) -> str:
    """Build a date from a JSON object with year, month and day fields."""
    year, month, day = (
        whole(member(json_expr, name)) for name in ("year", "month", "day")
    )
    return f"(CASE WHEN {year} BETWEEN 1 AND 9999 THEN try(make_date({year}, {month}, {day})) END)"


def json_time(expr: str) -> str:
    """Parse an ISO 8601 UTC timestamp such as 2025-03-01T23:30:00Z."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END)"


def phone_time(expr: str) -> str:
    """Parse a timestamp with a UTC offset, such as 2025-03-01 23:30:00 +0100."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}"
    parsed = to_utc(f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S %z')")
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END)"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a TIMESTAMP in UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def local(timestamp: str, offset_s: str) -> str:
    """Convert a UTC timestamp to local time, treating a null offset as zero."""
    return f"({timestamp} + to_seconds(coalesce({offset_s}, 0)))"


def content_hash(*fields: str) -> str:
    """Hash `fields` into a surrogate key for a record that has no source ID."""
    coalesced_fields = [f"coalesce({field}, 'None')" for field in fields]
    return f"sha1(concat_ws('|', {', '.join(coalesced_fields)}))"


def xml_attribute(name: str, element: str = "element") -> str:
    """Extract an attribute from the element's opening tag and decode its XML entities."""
    value = f"""regexp_extract_all({element}, '^<[^>]*? {name}="([^"]*)"', 1)[1]"""
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("amp", "&"),
    ):
        value = f"replace({value}, '&{entity};', '{character}')"
    return value


IS_JSON_OBJECT = (
    "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"
)
IS_COMPLETE_EXPORT = r"coalesce(regexp_matches(payload, '(</HealthData>|<HealthData[^>]*/>)\s*$'), false)"


def json_items(table: str, id_column: str, path: str, condition: str = "true") -> str:
    """Explode the array at `path` in each distinct valid landing into `item` and `position` columns."""
    return f"""(
    WITH readable AS MATERIALIZED (SELECT DISTINCT * FROM {table} WHERE {IS_JSON_OBJECT})
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (
        SELECT * EXCLUDE (payload), {id_column} AS landing_id, json_extract(payload, '$.{path}[*]') AS items
        FROM readable WHERE {condition}
    ))"""


def xml_matches(tag: str) -> str:
    """Extract all `tag` elements from the payload. Only workouts need their body as well as the opening tag."""
    pattern = (
        r"(?s)<Workout\b[^>]*?(?:/>|>.*?</Workout>)"
        if tag == "Workout"
        else rf"<{tag}\b[^>]*>"
    )
    return f"regexp_extract_all(payload, '{pattern}')"


def xml_elements(tag: str) -> str:
    """Explode the `tag` elements in each distinct complete export into `element` and `position` columns."""
    return f"""(
    SELECT subject_id, landed_at, export_id AS landing_id,
           unnest({xml_matches(tag)}) AS element, generate_subscripts({xml_matches(tag)}, 1) AS position
    FROM (SELECT DISTINCT * FROM apple_exports WHERE {IS_COMPLETE_EXPORT}))"""


def newest(versions_sql: str, key: str) -> str:
    """Select the latest version of each key, keeping the lineage columns."""
    order_by = "landed_at DESC, landing_id DESC, position DESC"
    return f"SELECT * FROM ({versions_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def latest_by_key(versions_sql: str, key: str) -> str:
    """Select the latest version of each key, dropping the lineage columns."""
    return f"SELECT * EXCLUDE (landed_at, landing_id, position) FROM ({newest(versions_sql, key)})"


SAMPLES = f"""
SELECT DISTINCT subject_id, {to_utc("sample_time")} AS sample_time, utc_offset_s, bpm::BIGINT AS bpm,
       {local(to_utc("sample_time"), "utc_offset_s")} AS local_time
FROM heart_rate_samples WHERE sample_time IS NOT NULL AND bpm BETWEEN 1 AND 254
"""

RECORD_KEY = "subject_id, record_type, source_name, start_date, end_date, value_text"

RECORDS = f"""
SELECT *, {number("value_text")} AS value, {date("left(start_date, 10)")} AS date,
       {phone_time("start_date")} AS start_time, {phone_time("end_date")} AS end_time
FROM synced_records
QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY landed_at DESC, delivery_id DESC) = 1
"""
