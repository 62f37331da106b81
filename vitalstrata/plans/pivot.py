"""Pivot long-format phone records into a wide daily table with one column per declared metric."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalstrata.functions import string_literal
from vitalstrata.functions.numbers import number
from vitalstrata.functions.times import (
    leading_date,
    minutes_between,
    parse_offset_timestamp,
)
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import collect_settings
from vitalstrata.sources.records import deduplicate_records

INPUT = "pivot_metrics"

DECLARED_DAILY = TableSpec("silver", "records_daily", ("subject_id", "date"), "date")

# Quantity -> (column to aggregate, divisor applied to the result).
_QUANTITIES = {"number": ("value", 1), "hours": ("minutes", 60)}
_REDUCERS = {"sum": "sum", "mean": "avg", "min": "min", "max": "max"}


@dataclass(frozen=True)
class DailyMetric:
    """A metric column in a daily table. The column is always null if the quantity or reducer is unknown."""

    metric: str
    record_type: str
    reducer: str
    quantity: str = "number"
    value_contains: str | None = None

    @property
    def matches(self) -> str:
        """The SQL predicate that selects this metric's records."""
        type_filter = f"record_type = {string_literal(self.record_type)}"
        if self.value_contains is None:
            return type_filter
        return f"({type_filter} AND contains(value_text, {string_literal(self.value_contains)}))"

    @property
    def aggregates(self) -> tuple[str, str]:
        """The SQL aggregate expressions for the daily value and its reading count."""
        if self.quantity not in _QUANTITIES or self.reducer not in _REDUCERS:
            return "double(NULL)", "0L"
        column, divisor = _QUANTITIES[self.quantity]
        value_expr = f"IF({self.matches}, {column}, NULL)"
        return (
            f"{_REDUCERS[self.reducer]}({value_expr}) / {divisor}",
            f"count({value_expr})",
        )


def _build_metrics_filter(metrics: Sequence[DailyMetric]) -> str:
    return " OR ".join(sorted({metric.matches for metric in metrics})) or "false"


def _make_unique_column_names(metrics: Sequence[DailyMetric]) -> list[str]:
    """Return a unique column name per metric, appending underscores to resolve case-insensitive collisions."""
    used_names = {"subject_id", "date", "readings"}
    names = []
    for metric in metrics:
        name = metric.metric
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def pivot_by_day(records_df: DataFrame, metrics: Sequence[DailyMetric]) -> DataFrame:
    """Pivot records to subject_id, date, one column per metric, and a `readings` map of counts by metric.

    `records_df` must have record_type, value, value_text, start_date and end_date. A day is included if a record
    matches any metric. All metrics are computed in one scan and one aggregation, avoiding a join per metric.
    """
    duration_filter = _build_metrics_filter(
        [metric for metric in metrics if metric.quantity == "hours"]
    )
    minutes_expr = minutes_between(
        parse_offset_timestamp("start_date"), parse_offset_timestamp("end_date")
    )
    map_args = ", ".join(
        f"{string_literal(metric.metric)}, {metric.aggregates[1]}" for metric in metrics
    )
    agg_exprs = [
        *(metric.aggregates[0] for metric in metrics),
        f"CAST(map({map_args}) AS map<string, bigint>)",
    ]
    return (
        records_df.filter(_build_metrics_filter(metrics))
        .selectExpr(
            "*",
            f"{leading_date('start_date')} AS date",
            f"IF({duration_filter}, {minutes_expr}, NULL) AS minutes",
        )
        .groupBy("subject_id", "date")
        .agg(*map(expr, agg_exprs))
        .toDF("subject_id", "date", *_make_unique_column_names(metrics), "readings")
    )


def store_declared_metrics(
    lake: Lake, deliveries_df: DataFrame, declarations_df: DataFrame
) -> DataFrame:
    """Store the wide daily table defined by `declarations_df` and return it unpivoted to one row per day and metric."""
    metrics = [DailyMetric(**row.asDict()) for row in collect_settings(declarations_df)]
    records_df = deduplicate_records(deliveries_df).selectExpr(
        "*", f"{number('value_text')} AS value"
    )
    wide_df = lake.store(
        DECLARED_DAILY, pivot_by_day(records_df, metrics).filter("date IS NOT NULL")
    )
    aliases = [f"value_{index}" for index in range(len(metrics))]
    map_args = ", ".join(
        f"{string_literal(metric.metric)}, {alias}"
        for metric, alias in zip(metrics, aliases, strict=True)
    )
    return (
        wide_df.toDF("subject_id", "date", *aliases, "counts")
        .selectExpr(
            "*",
            f"explode(CAST(map({map_args}) AS map<string, double>)) AS (metric, value)",
        )
        .selectExpr(
            "subject_id", "date", "metric", "value", "counts[metric] AS readings"
        )
        .filter("readings > 0")
    )
