"""Parse paginated Google Health responses, extracting any number of metrics in a single pass."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from vitalstrata.functions import string_literal
from vitalstrata.functions.ids import content_hash, name_or_fallback
from vitalstrata.functions.numbers import format_decimal, number, whole_number
from vitalstrata.lake import TableSpec
from vitalstrata.operators.frames import first_per_key
from vitalstrata.sources.entries import (
    LATEST_FIRST_ORDER,
    LINEAGE_COLUMNS,
    REJECTION_COLUMNS,
    explode_items,
    rejection_exprs,
    select_wide,
)
from vitalstrata.sources.google_metrics import (
    METRICS,
    TEXT,
    TIME,
    IdHashMode,
    FieldType,
    Metric,
)
from vitalstrata.sources.json_payloads import (
    with_parsed_document,
    with_rejection_columns,
)

INPUT = "google_pages"

# Matches unquoted JSON numbers that Spark reformats when reading them as strings, e.g. 1.50, 3e0, -0.
_NON_CANONICAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0"
)


def validate_pages(
    pages_df: DataFrame, *field_ddls: str, payload: str = "payload"
) -> DataFrame:
    """Parse each page into a `document` struct with the given fields and add the rejection columns."""
    landings_df = pages_df.withColumnRenamed("page_id", "landing_id")
    parsed_df = with_parsed_document(
        landings_df, ", ".join(["error string", *field_ddls]), payload
    )
    error_code = whole_number("get_json_object(document.error, '$.code')")
    return with_rejection_columns(parsed_df, "document.error IS NOT NULL", error_code)


def verdicts(pages_df: DataFrame) -> DataFrame:
    """Return the pages with their rejection columns, without extracting data points."""
    return validate_pages(pages_df)


def metric_filter(*metrics: Metric) -> str:
    """Return a SQL predicate matching the pages or data points of any of `metrics`."""
    return f"data_type IN ({', '.join(string_literal(metric.data_type) for metric in metrics)})"


def feeding(tables: Sequence[TableSpec]) -> str:
    """Return a SQL predicate matching the pages or data points that load into any of `tables`."""
    return metric_filter(*(metric for metric in METRICS if metric.table in tables))


def entries(pages_df: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Return one entry per data point, with `data_type` and the bronze columns of all `metrics`.

    Columns that do not apply to a row's metric are null.
    """
    field_types, source_paths = _get_column_mappings(metrics)
    point_ddl = _build_struct_type(
        (field.path, field.kind.declared)
        for metric in metrics
        for field in metric.point_fields
    )
    array_ddls = [
        f"{name} array<{point_ddl}>"
        for name in sorted({metric.list_name for metric in metrics})
    ]
    payload_expr = _case_by_metric(
        {metric: _quoted_payload_expr(metric) for metric in metrics}
    )
    points_expr = _case_by_metric(
        {metric: f"document.{metric.list_name}" for metric in metrics}
    )
    validated_df = validate_pages(
        pages_df.filter(metric_filter(*metrics)), *array_ddls, payload=payload_expr
    )
    items_df = explode_items(validated_df, points_expr, "subject_id", "data_type")

    typed_exprs = {
        column: field_type.read(column) for column, field_type in field_types.items()
    }
    if "data_point_id" in typed_exprs:
        hashed_id = _case_by_metric(
            {
                metric: _hashed_id_expr(metric)
                for metric in metrics
                if not metric.keyed_by_date
            }
        )
        typed_exprs["data_point_id"] = name_or_fallback(
            typed_exprs["data_point_id"], hashed_id
        )
    is_missing_key = _case_by_metric(
        {
            metric: "date IS NULL" if metric.keyed_by_date else "false"
            for metric in metrics
        }
    )
    table_name = _case_by_metric(
        {metric: string_literal(metric.table.name) for metric in metrics}
    )
    passthrough_columns = ("subject_id", "data_type", "item", *REJECTION_COLUMNS)
    raw_df = select_wide(
        items_df,
        passthrough_columns,
        {column: _case_by_metric(source_paths[column]) for column in typed_exprs},
    )
    return select_wide(raw_df, passthrough_columns, typed_exprs).selectExpr(
        *("subject_id", "data_type", *LINEAGE_COLUMNS, *typed_exprs),
        f"IF(position IS NULL, NULL, {table_name}) AS table_name",
        f"position IS NOT NULL AND NOT {is_missing_key} AS accepted",
        *rejection_exprs(is_missing_key),
    )


def get_latest_points(pages_df: DataFrame, *metrics: Metric) -> DataFrame:
    """Return the latest version of each data point of `metrics`, with its `data_type`, in one scan and one shuffle."""
    key_columns = [
        "subject_id",
        "data_type",
        *sorted({metric.table.key[-1] for metric in metrics}),
    ]
    accepted_df = entries(pages_df, metrics).filter("accepted")
    return first_per_key(accepted_df, key_columns, LATEST_FIRST_ORDER).drop(
        "table_name", "accepted", *LINEAGE_COLUMNS, *REJECTION_COLUMNS
    )


def _get_column_mappings(
    metrics: Sequence[Metric],
) -> tuple[dict[str, FieldType], dict[str, dict[Metric, str]]]:
    """Return each bronze column's field type and its source path in each metric that has the column."""
    field_types, source_paths = {}, defaultdict(dict)
    for metric in metrics:
        for field in metric.point_fields:
            if field_types.setdefault(field.column, field.kind) != field.kind:
                raise ValueError(
                    f"Column {field.column} of {metric.data_type} has another kind elsewhere"
                )
            source_paths[field.column][metric] = f"item.{field.path}"
    return field_types, source_paths


def _build_struct_type(leaf_fields: Iterable[tuple[str, str]]) -> str:
    """Build the DDL for a nested struct from (dotted path, DDL type) pairs."""
    fields, nested_fields = {}, defaultdict(list)
    for path, ddl_type in leaf_fields:
        name, _, subpath = path.partition(".")
        if subpath:
            nested_fields[name].append((subpath, ddl_type))
        else:
            fields[name] = ddl_type
    fields |= {
        name: _build_struct_type(children) for name, children in nested_fields.items()
    }
    return f"struct<{', '.join(f'`{name}` {ddl_type}' for name, ddl_type in fields.items())}>"


def _case_by_metric(exprs_by_metric: Mapping[Metric, str]) -> str:
    """Build a CASE expression that selects the SQL for the row's metric, or null for unlisted metrics."""
    metrics_by_expr = defaultdict(list)
    for metric, sql in exprs_by_metric.items():
        metrics_by_expr[sql].append(metric)
    return f"CASE {' '.join(f'WHEN {metric_filter(*metrics)} THEN {sql}' for sql, metrics in metrics_by_expr.items())} END"


def _quoted_payload_expr(metric: Metric) -> str:
    """Return SQL for the payload, quoting any non-canonical number whose raw text is hashed into the ID."""
    if metric.hashed is not IdHashMode.FIRST_FIELD_AS_WRITTEN:
        return "payload"
    json_key = metric.fields[0].path.rpartition(".")[2]
    return rf"""regexp_replace(payload, r'"{json_key}"\s*:\s*({_NON_CANONICAL_NUMBER_PATTERN})', '"{json_key}":"$1"')"""


def _hashed_id_expr(metric: Metric) -> str:
    """Return SQL for the hashed ID of an unnamed data point. The input columns must still hold raw values."""
    hash_inputs = [
        string_literal(metric.member),
        *(field.column for field in metric.point_fields if field.kind == TIME),
    ]
    columns = [field.column for field in metric.fields]
    match metric.hashed:
        case IdHashMode.CATEGORY:
            hash_inputs.append(
                TEXT.read("category") if "category" in columns else "NULL"
            )
        case IdHashMode.FIRST_FIELD_AS_WRITTEN:
            hash_inputs.append(columns[0])
        case IdHashMode.FIRST_FIELD_AS_NUMBER:
            hash_inputs.append(format_decimal(number(columns[0])))
    return content_hash(*hash_inputs)
