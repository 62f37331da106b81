"""Streaming jobs for landed payloads, applying the batch refresh's parsers and merges to each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import local_date
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import first_per_key, union_all
from vitalstrata.plans import bronze, gold, loads, silver
from vitalstrata.plans.model import Model
from vitalstrata.sources import apple, google, withings
from vitalstrata.sources.google_metrics import DISTANCE, EXERCISE, STEPS, Metric
from vitalstrata.streaming.derived import SourceSpec, GroupedTable
from vitalstrata.streaming.job import StreamJob

CURRENT_MEASURES = TableSpec("gold", "current_body_measures", ("subject_id", "measure"))
DAILY_STEPS = TableSpec("silver", "google_daily_steps", ("subject_id", "date"), "date")

_POINT_LOCAL_DATE = local_date("start_time", "start_utc_offset_s")


def current_measures(groups: DataFrame) -> DataFrame:
    """Return the latest value of each body measure for each subject."""
    stack_args = ", ".join(f"'{name}', {name}" for name in withings.MEASURES.values())
    unpivoted = groups.filter("date IS NOT NULL").selectExpr(
        "subject_id",
        f"stack({len(withings.MEASURES)}, {stack_args}) AS (measure, value)",
        "grpid",
        "timestamp_seconds(unix_date) AS measured_at",
    )
    latest = first_per_key(
        unpivoted.dropna(), CURRENT_MEASURES.key, "measured_at DESC, grpid DESC"
    )
    return latest.select("subject_id", "measure", "grpid", "measured_at", "value")


def daily_steps(steps: DataFrame, distances: DataFrame) -> DataFrame:
    """Aggregate the two bronze tables into data point counts, steps and kilometres per subject and local date."""
    return (
        union_all([steps, distances])
        .groupBy("subject_id", *named_exprs(date=_POINT_LOCAL_DATE))
        .agg(
            *named_exprs(
                points="count(*)",
                steps="try_sum(count)",
                distance_km="sum(value) / 1000000",
            )
        )
        .filter("date IS NOT NULL")
    )


def _make_load_handlers(
    source: bronze.Source,
) -> dict[str, Callable[[Lake, DataFrame], None]]:
    return {
        source.name: lambda lake, landings: bronze.load(
            lake, source, source.entries(landings)
        )
    }


def _load_exports(lake: Lake, landings: DataFrame) -> None:
    if "uri" in landings.columns:
        loads.load_exports(lake, landings)
    else:
        bronze.load(lake, bronze.APPLE, apple.entries(landings))


def _make_merge_handlers(
    *metrics: Metric,
) -> dict[str, Callable[[Lake, DataFrame], None]]:
    tables = [metric.table for metric in metrics]
    return {
        google.INPUT: lambda lake, pages: bronze.merge(
            lake, google.entries(pages, metrics), tables
        )
    }


def _daily_points_source(metric: Metric) -> SourceSpec:
    return SourceSpec(metric.table, {"date": _POINT_LOCAL_DATE})


def _incremental_table_from_model(model: Model) -> GroupedTable:
    """Wrap a batch refresh model as a table that is updated incrementally by key, reusing its build function."""
    return GroupedTable(
        model,
        [SourceSpec(source) for source in model.inputs],
        model.build,
        scope=model.key,
    )


APPLE_EXPORTS = StreamJob("apple_exports", {apple.INPUT_TABLE: _load_exports})

WEATHER = StreamJob(
    "weather",
    _make_load_handlers(bronze.WEATHER),
    [_incremental_table_from_model(silver.WEATHER_DAILY)],
)

BODY_MEASURES = StreamJob(
    "body_measures",
    _make_load_handlers(bronze.WITHINGS),
    [
        GroupedTable(
            CURRENT_MEASURES,
            [SourceSpec(withings.MEASURE_GROUPS)],
            current_measures,
            scope=("subject_id",),
        )
    ],
)

STEPS_AND_DISTANCE = StreamJob(
    "steps_and_distance",
    _make_merge_handlers(STEPS, DISTANCE),
    [
        GroupedTable(
            DAILY_STEPS,
            [_daily_points_source(STEPS), _daily_points_source(DISTANCE)],
            daily_steps,
            DAILY_STEPS.key,
        )
    ],
)

EXERCISE_MINUTES = StreamJob(
    "exercise_minutes",
    _make_merge_handlers(EXERCISE),
    [
        _incremental_table_from_model(silver.GOOGLE_EXERCISE),
        _incremental_table_from_model(gold.EXERCISE_MINUTES),
    ],
)

JOBS = (APPLE_EXPORTS, WEATHER, BODY_MEASURES, STEPS_AND_DISTANCE, EXERCISE_MINUTES)
