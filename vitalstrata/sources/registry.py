"""User-defined wearable metrics, configured in a registry table (one row per metric) rather than in code."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row

from vitalstrata.functions import named_exprs, string_literal
from vitalstrata.functions.numbers import duration_seconds, number
from vitalstrata.functions.times import civil_date, local_date, utc_instant
from vitalstrata.operators.frames import collect_settings, create_local_df
from vitalstrata.sources.entries import (
    LINEAGE_COLUMNS,
    BronzeTable,
    explode_items,
    select_wide,
)
from vitalstrata.sources.google import validate_pages
from vitalstrata.sources.google_metrics import DATE
from vitalstrata.sources.json_payloads import text

INPUT = "metric_registry"

POINTS = BronzeTable(
    "registered_metrics",
    ("subject_id", "metric", "point_key"),
    "date",
    ("date", "value"),
)

_ENTRY_SCHEMA = """subject_id bigint, metric string, date date, value double,
    landed_at timestamp_ltz, landing_id bigint, position int, point_key string, table_name string, accepted boolean"""

# Shape -> JSON paths of (start or sample time, end time, UTC offset, date), relative to the metric object.
_TIME_PATHS = {
    "interval": (
        "interval.startTime",
        "interval.endTime",
        "interval.startUtcOffset",
        None,
    ),
    "instant": ("sampleTime.physicalTime", None, "sampleTime.utcOffset", None),
    "daily": (None, None, None, "date"),
}


def _metric_struct_expr(metric: Row) -> str:
    """Return SQL for a struct of one metric's settings and the raw fields it reads from a data point."""

    def field_expr(path: str | None, data_type: str = "string") -> str:
        if path is None:
            return f"CAST(NULL AS {data_type})"
        json_path = "".join(
            f'["{name}"]' for name in (metric.value_key, *path.split("."))
        )
        return (
            f"try_variant_get(item, {string_literal('$' + json_path)}, '{data_type}')"
        )

    start_path, end_path, offset_path, date_path = _TIME_PATHS[metric.shape]
    return f"""struct(
        {string_literal(metric.metric)} AS metric, '{metric.shape}' AS shape, double('{metric.factor!r}') AS factor,
        {field_expr(start_path)} AS start_text, {field_expr(end_path)} AS end_text, {field_expr(offset_path)} AS offset_text,
        {field_expr(date_path, DATE.declared)} AS date_parts,
        {field_expr(metric.category_field)} AS category, {field_expr(metric.value_path)} AS value_text
    )"""


def entries(pages_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return one entry per data point and registered metric. Each page is parsed once for all metrics.

    Points without a date are kept, because the latest version of a named point may have no date.
    """
    structs_by_data_type = defaultdict(list)
    for metric in collect_settings(
        registry_df.filter(f"shape IN {tuple(_TIME_PATHS)}")
    ):
        structs_by_data_type[string_literal(metric.data_type)].append(
            _metric_struct_expr(metric)
        )
    if not structs_by_data_type:
        return create_local_df(pages_df.sparkSession, [], _ENTRY_SCHEMA)
    when_clauses = " ".join(
        f"WHEN {data_type} THEN array({', '.join(structs)})"
        for data_type, structs in structs_by_data_type.items()
    )
    validated_df = validate_pages(
        pages_df.filter(f"data_type IN ({', '.join(structs_by_data_type)})"),
        "dataPoints array<variant>",
    )
    point_key = """CASE
        WHEN shape = 'daily' THEN to_json(struct(date))
        WHEN name != '' THEN to_json(struct(name))
        WHEN shape = 'interval' THEN to_json(struct(start_text, end_text, category))
        ELSE to_json(struct(start_text, value + 0.0D AS value))
    END"""
    raw_df = (
        explode_items(validated_df, "document.dataPoints", "subject_id", "data_type")
        .filter("position IS NOT NULL")
        .selectExpr(
            "*",
            "try_variant_get(item, '$.name') AS label",
            f"inline(CASE data_type {when_clauses} END)",
        )
    )
    typed_exprs = {
        "name": text("label"),
        "value": f"{number('value_text')} * factor",
        "start_time": utc_instant("start_text"),
        "offset_s": duration_seconds("offset_text"),
        "own_date": civil_date("date_parts"),
    }
    return (
        select_wide(
            raw_df,
            ("subject_id", "metric", "shape", "start_text", "end_text", "category"),
            typed_exprs,
        )
        .selectExpr(
            "*", f"coalesce({local_date('start_time', 'offset_s')}, own_date) AS date"
        )
        .selectExpr(
            *("subject_id", "metric", "date", "value", *LINEAGE_COLUMNS),
            f"sha1({point_key}) AS point_key",
            f"'{POINTS.name}' AS table_name",
            "true AS accepted",
        )
    )


def summarize_daily(points_df: DataFrame) -> DataFrame:
    """Aggregate stored data points to a count, total and mean per subject, metric and date."""
    agg_exprs = named_exprs(points="count(*)", total="sum(value)", mean="avg(value)")
    return (
        points_df.filter("date IS NOT NULL")
        .groupBy("subject_id", "metric", "date")
        .agg(*agg_exprs)
    )
