"""Parse Withings responses: groups of measures, each with a type code, a mantissa and a base-10 exponent."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from vitalstrata.functions.numbers import number, times_power_of_ten, whole_number
from vitalstrata.functions.times import DAY, epoch_to_date, epoch_to_timestamp
from vitalstrata.sources.entries import (
    LINEAGE_COLUMNS,
    BronzeTable,
    explode_items,
    rejection_exprs,
)
from vitalstrata.sources.json_payloads import (
    with_parsed_document,
    with_rejection_columns,
)

INPUT = "withings_responses"

# Provider type code -> bronze column name.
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

# Provider codes for a successful response and for real measures (as opposed to goals).
SUCCESS_STATUS = 0
REAL_MEASURE_CATEGORY = 1

LOOKBACK_DAYS = 730

_TIME_COLUMNS = ("date", "unix_date")
# Partitioned by subject, not by day: a revision may change a group's timestamp, and queries read a subject's full history.
MEASURE_GROUPS = BronzeTable(
    "withings_measures",
    ("subject_id", "grpid"),
    None,
    (*_TIME_COLUMNS, *MEASURES.values()),
)

_BODY_SCHEMA = """body struct<measuregrps array<struct<
    grpid string, date string, category string,
    measures array<struct<type string, value string, unit string>>
>>>"""


def column_name(code: int) -> str:
    """Return the bronze column name for a measure type code, or `type_<code>` if the code is unknown."""
    return MEASURES.get(code, f"type_{code}")


def type_code(column: str) -> int | None:
    """Return the measure type code for a bronze column, or None if it is not a measure column."""
    if column.startswith("type_"):
        return int(column.removeprefix("type_"))
    return next((code for code, name in MEASURES.items() if name == column), None)


def build_table_spec(codes: Iterable[int]) -> BronzeTable:
    """Return the bronze table spec with measure columns for exactly the given type codes."""
    return replace(MEASURE_GROUPS, values=(*_TIME_COLUMNS, *map(column_name, codes)))


def _validate_responses(responses: DataFrame, *extra_fields: str) -> DataFrame:
    landings = responses.withColumnRenamed("response_id", "landing_id")
    parsed = with_parsed_document(landings, ", ".join(["status string", *extra_fields]))
    error_condition = f"{number('document.status')} IS DISTINCT FROM {SUCCESS_STATUS}"
    return with_rejection_columns(
        parsed, error_condition, error_code=whole_number("document.status")
    )


def verdicts(responses: DataFrame) -> DataFrame:
    """Validate responses and add rejection columns, without extracting measure groups."""
    return _validate_responses(responses)


def groups(responses: DataFrame) -> DataFrame:
    """Return one entry per group in each successful response, with `measures` as an array of (code, value).

    Goals are neither accepted nor rejected: they are valid, but not measures.
    """
    groups_expr = "IF(reason IS NULL, document.body.measuregrps, NULL)"
    value_expr = times_power_of_ten(number("m.value"), whole_number("m.unit"))
    typed_groups = explode_items(
        _validate_responses(responses, _BODY_SCHEMA), groups_expr, "subject_id"
    ).selectExpr(
        "*",
        f"{whole_number('item.grpid')} AS grpid",
        f"{whole_number('item.date')} AS unix_date",
        f"item.category IS NULL OR {number('item.category')} <=> {REAL_MEASURE_CATEGORY} AS is_measure",
    )
    return typed_groups.selectExpr(
        "subject_id",
        *LINEAGE_COLUMNS,
        "grpid",
        "unix_date",
        f"IF(unix_date != 0, {epoch_to_date('unix_date')}, NULL) AS date",
        f"transform(item.measures, m -> struct({whole_number('m.type')} AS code, {value_expr} AS value)) AS measures",
        "is_measure",
        f"IF(position IS NULL, NULL, '{MEASURE_GROUPS.name}') AS table_name",
        "is_measure AND grpid IS NOT NULL AS accepted",
        *rejection_exprs(keyless="is_measure AND grpid IS NULL"),
    )


def pivot_measures(measure_groups: DataFrame, codes: Iterable[int]) -> DataFrame:
    """Pivot `measures` to one column per type without a shuffle, keeping the last value of a duplicated type."""
    with_reversed_measures = measure_groups.selectExpr(
        "* EXCEPT (measures)", "reverse(measures) AS measures"
    )
    pivot_exprs = (
        f"get(measures, int(array_position(measures.code, {code})) - 1).value AS `{column_name(code)}`"
        for code in codes
    )
    return with_reversed_measures.selectExpr("* EXCEPT (measures)", *pivot_exprs)


def entries(responses: DataFrame) -> DataFrame:
    """Return one entry per group, with a column for each of the twelve known measure types."""
    return pivot_measures(groups(responses), MEASURES)


def collect_measure_codes(measure_groups: DataFrame) -> list[int]:
    """Collect the distinct type codes in accepted groups. Each becomes a column, so they determine the schema."""
    codes_df = measure_groups.filter("accepted").selectExpr(
        "explode(measures.code) AS code"
    )
    return sorted(row.code for row in codes_df.dropna().distinct().collect())


def select_extraction_window(
    responses: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select what a refresh requests from the provider: real measures of known types in the lookback window.

    The window is relative to each response's landing time. Returns one row per measure, without merging revisions.
    """
    landed_at_ceil_s = "unix_seconds(landed_at + INTERVAL 999999 MICROSECONDS)"
    return (
        groups(responses)
        .filter(
            f"is_measure AND unix_date >= {landed_at_ceil_s} - {lookback_days * DAY}"
        )
        .selectExpr("*", "posexplode_outer(measures) AS (index, measure)")
        .filter(f"measure.code IN {tuple(MEASURES)}")
        .selectExpr(
            "landing_id AS response_id",
            "position AS group_no",
            "index + 1 AS measure_no",
            "subject_id",
            "grpid",
            f"{epoch_to_timestamp('unix_date')} AS measured_at",
            "measure.code AS type_code",
            "measure.value",
        )
        .distinct()
    )
