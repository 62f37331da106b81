"""Parse daily weather responses, which contain one array per variable, aligned by index with a date array."""

from pyspark.sql import DataFrame

from vitalstrata.functions.numbers import finite_or_null, number
from vitalstrata.functions.times import parse_iso_date
from vitalstrata.sources.entries import (
    LINEAGE_COLUMNS,
    BronzeTable,
    explode_items,
    rejection_exprs,
)
from vitalstrata.sources.json_payloads import (
    FallbackSchema,
    with_parsed_document,
    with_rejection_columns,
)

INPUT = "weather_responses"

# Bronze column name -> provider variable name.
VARIABLES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "pressure_msl": "pressure_msl_mean",
}

DAILY = BronzeTable(
    "weather_daily",
    ("location_id", "date"),
    "date",
    (*VARIABLES, "latitude", "longitude"),
)

_HAS_ERROR = "document.error IS NOT NULL"


def _build_payload_schema(value_type: str) -> str:
    array_fields = ", ".join(
        f"{name} array<{value_type}>" for name in VARIABLES.values()
    )
    return f"error string, daily struct<time array<string>, {array_fields}>"


def _cast_string_arrays(document: str) -> str:
    cast_exprs = (
        f"transform({document}.daily.{name}, text -> {number('text')}) AS {name}"
        for name in VARIABLES.values()
    )
    return f"struct({document}.error, struct({document}.daily.time, {', '.join(cast_exprs)}) AS daily)"


def verdicts(responses: DataFrame) -> DataFrame:
    """Validate responses and add rejection columns, without extracting daily records."""
    landings = responses.withColumnRenamed("response_id", "landing_id")
    return with_rejection_columns(
        with_parsed_document(landings, "error string"), _HAS_ERROR
    )


def entries(responses: DataFrame) -> DataFrame:
    """Return one entry per date, null-padding or truncating value arrays to the length of the date array."""
    landings = responses.withColumnRenamed("response_id", "landing_id")
    # This provider sends unquoted numbers, so only responses with other value types need the string fallback schema.
    parsed = with_parsed_document(
        landings,
        _build_payload_schema("double"),
        otherwise=FallbackSchema(_build_payload_schema("string"), _cast_string_arrays),
    )
    slice_exprs = (
        f"slice(coalesce(document.daily.{variable}, array()), 1, array_size(document.daily.time)) AS {column}"
        for column, variable in VARIABLES.items()
    )
    aligned = with_rejection_columns(parsed, _HAS_ERROR).selectExpr(
        "*", "document.daily.time", *slice_exprs
    )
    location_columns = ("location_id", "latitude", "longitude")
    exploded = explode_items(
        aligned, f"arrays_zip(time, {', '.join(VARIABLES)})", *location_columns
    )
    return exploded.selectExpr(
        "*", f"{parse_iso_date('item.time')} AS date"
    ).selectExpr(
        *(*location_columns, *LINEAGE_COLUMNS, "date"),
        *(f"{finite_or_null(f'item.{column}')} AS {column}" for column in VARIABLES),
        f"IF(position IS NULL, NULL, '{DAILY.name}') AS table_name",
        "date IS NOT NULL AS accepted",
        *rejection_exprs(keyless="date IS NULL"),
    )
