"""Streaming jobs for heart-rate samples and records pushed from phones. Both may arrive late or be duplicated."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalstrata.analytics import heart_rate as series
from vitalstrata.analytics.rollups import SUMMARY
from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import (
    HOUR,
    parse_offset_timestamp,
    slot_start,
    utc_date,
)
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import union_all
from vitalstrata.session import run_concurrently
from vitalstrata.sources import heart_rate, records
from vitalstrata.streaming.derived import SourceSpec, GroupedTable, SessionizedTable
from vitalstrata.streaming.job import StreamJob

SAMPLES = TableSpec(
    "bronze", "heart_rate_samples", heart_rate.KEY_COLUMNS, "sample_time"
)
STEP_RECORDS = TableSpec(
    "bronze", "step_records", (*records.IDENTITY, "start_time"), "start_time"
)
FIRST_DELIVERIES = TableSpec(
    "bronze", "first_deliveries", records.IDENTITY, "landed_date"
)
DELIVERY_LOG = TableSpec(
    "ops", "delivery_log", ("delivery_id", "landed_date"), "landed_date"
)

HOURLY = TableSpec(
    "silver", "heart_rate_hourly", ("subject_id", "hour_start"), "hour_start"
)
WEAR_SLOTS = TableSpec(
    "silver", "wear_slots", ("subject_id", "slot_start"), "slot_start"
)
HIGH_RATE_SEGMENTS = TableSpec(
    "silver", "high_rate_pieces", ("subject_id", "first_time"), "slot_start"
)

WEAR_SESSIONS = TableSpec(
    "gold", "wear_sessions", ("subject_id", "session_start"), "session_end"
)
HIGH_RATE_ALERTS = TableSpec(
    "gold", "high_rate_alerts", ("subject_id", "episode_start"), "episode_end"
)
ACTIVE_HOURS = TableSpec(
    "gold", "steps_with_heart_rate", ("subject_id", "hour_start"), "hour_start"
)
ARRIVAL_COUNTS = TableSpec(
    "ops", "record_arrivals", ("landed_date", "record_type"), "landed_date"
)

LATE_THRESHOLD_HOURS = 24

_SLOT_KEY = ("subject_id", "slot_start")


def hourly_summary(samples: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of deduplicated samples per subject and UTC hour."""
    return samples.groupBy(
        "subject_id", *named_exprs(hour_start=slot_start("sample_time", HOUR))
    ).agg(*named_exprs(**SUMMARY))


def steps_with_heart_rate(steps: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate steps across all devices and heart rate per subject, for each UTC hour that has a step record."""
    hour_expr = slot_start("coalesce(start_time, sample_time)", HOUR)
    return (
        union_all([steps, samples])
        .groupBy("subject_id", *named_exprs(hour_start=hour_expr))
        .agg(*named_exprs(steps="sum(steps)", samples="count(bpm)", avg_bpm="avg(bpm)"))
        .filter("steps IS NOT NULL")
    )


def arrival_counts(deliveries: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    """Count new records, late-arriving new records and duplicate deliveries per landing date and record type."""
    delay_micros = (
        f"unix_micros(landed_at) - unix_micros({parse_offset_timestamp('end_date')})"
    )
    return (
        union_all(
            [
                deliveries.selectExpr("*", "false AS is_new"),
                first_deliveries.selectExpr("*", "true AS is_new"),
            ]
        )
        .groupBy(*ARRIVAL_COUNTS.key)
        .agg(
            *named_exprs(
                new_records="count_if(is_new)",
                repeats="count_if(NOT is_new) - count_if(is_new)",
                late_records=f"count_if({delay_micros} > {LATE_THRESHOLD_HOURS * HOUR} * 1000000L)",
            )
        )
    )


def _store_samples(lake: Lake, rows: DataFrame) -> None:
    lake.table(SAMPLES).insert_missing(heart_rate.samples(rows))


def _store_steps(lake: Lake, deliveries: DataFrame) -> None:
    lake.table(STEP_RECORDS).insert_missing(records.extract_step_counts(deliveries))


def _store_deliveries(lake: Lake, deliveries: DataFrame) -> None:
    with_landed_date = deliveries.selectExpr(
        "*", f"{utc_date('landed_at')} AS landed_date"
    )
    log_entries = with_landed_date.select(*DELIVERY_LOG.key, "record_type").distinct()
    write_tasks = [
        lambda: lake.table(DELIVERY_LOG).insert_missing(log_entries),
        lambda: lake.table(FIRST_DELIVERIES).upsert(
            with_landed_date, records.EARLIEST_DELIVERY_ORDER
        ),
    ]
    run_concurrently(lake.spark, write_tasks)


def _bucketed_source(table: TableSpec, column: str, width_s: int) -> SourceSpec:
    """Return a source that computes each row's time slot as `column`. `width_s` must divide a day evenly."""
    return SourceSpec(table, {column: slot_start(table.time_column, width_s)})


def _slot_summary_table(
    table: TableSpec, width_s: int, build: Callable[[DataFrame], DataFrame]
) -> GroupedTable:
    return GroupedTable(
        table, [_bucketed_source(SAMPLES, "slot_start", width_s)], build, _SLOT_KEY
    )


HEART_RATE_HOURLY = StreamJob(
    "heart_rate_hourly",
    {heart_rate.INPUT: _store_samples},
    [
        GroupedTable(
            HOURLY,
            [_bucketed_source(SAMPLES, "hour_start", HOUR)],
            hourly_summary,
            HOURLY.key,
        )
    ],
)

WEAR = StreamJob(
    "wear_sessions",
    {heart_rate.INPUT: _store_samples},
    [
        _slot_summary_table(WEAR_SLOTS, series.WEAR_GAP_S, series.wear_slots),
        SessionizedTable(
            WEAR_SESSIONS,
            [SourceSpec(WEAR_SLOTS)],
            series.wear_sessions,
            series.WEAR_GAP_S,
        ),
    ],
)

HIGH_RATE = StreamJob(
    "high_rate_alerts",
    {heart_rate.INPUT: _store_samples},
    [
        _slot_summary_table(
            HIGH_RATE_SEGMENTS, series.EPISODE_S, series.high_rate_pieces
        ),
        # A late sample can complete an episode that started up to one episode duration plus one gap earlier.
        SessionizedTable(
            HIGH_RATE_ALERTS,
            [SourceSpec(HIGH_RATE_SEGMENTS)],
            series.high_rate_episodes,
            2 * series.EPISODE_S,
        ),
    ],
)

STEPS_WITH_HEART_RATE = StreamJob(
    "steps_with_heart_rate",
    {records.INPUT: _store_steps, heart_rate.INPUT: _store_samples},
    [
        GroupedTable(
            ACTIVE_HOURS,
            [
                _bucketed_source(STEP_RECORDS, "hour_start", HOUR),
                _bucketed_source(SAMPLES, "hour_start", HOUR),
            ],
            steps_with_heart_rate,
            scope=ACTIVE_HOURS.key,
        )
    ],
)

RECORD_ARRIVALS = StreamJob(
    "record_arrivals",
    {records.INPUT: _store_deliveries},
    [
        GroupedTable(
            ARRIVAL_COUNTS,
            [SourceSpec(DELIVERY_LOG), SourceSpec(FIRST_DELIVERIES)],
            arrival_counts,
            ARRIVAL_COUNTS.key,
        )
    ],
)

JOBS = (HEART_RATE_HOURLY, WEAR, HIGH_RATE, STEPS_WITH_HEART_RATE, RECORD_ARRIVALS)
