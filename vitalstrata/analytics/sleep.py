"""Parsing and aggregation of sleep stages, which are not stored in the bronze sleep table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY, epoch_to_date, local_seconds, utc_instant
from vitalstrata.sources.google_metrics import SLEEP, Field, FieldType
from vitalstrata.sources.json_payloads import text


def _parse_stages(stages: str) -> str:
    start = utc_instant("s.startTime")
    end = utc_instant("s.endTime")
    return f"transform({stages}, s -> struct({text('s.type')} AS stage, {start} AS began, {end} AS ended))"


_STAGES_KIND = FieldType(
    "array<struct<type variant, startTime string, endTime string>>", _parse_stages
)

# Sleep sessions with the same ids as in bronze, but with stages instead of the summary fields.
STAGED_SLEEP = replace(SLEEP, fields=(Field("stages", "stages", _STAGES_KIND),))


def stages_by_day(sessions: DataFrame) -> DataFrame:
    """Sum the seconds per sleep stage and local date for `STAGED_SLEEP` data points. Stages are split at midnight."""
    start_s, end_s = (
        local_seconds(name, "start_utc_offset_s") for name in ("began", "ended")
    )
    first_day, last_day = (
        f"unix_date({epoch_to_date(epoch_s)})" for epoch_s in ("since", "until - 1")
    )
    return (
        sessions.selectExpr("subject_id", "start_utc_offset_s", "inline(stages)")
        .select("subject_id", "stage", *named_exprs(since=start_s, until=end_s))
        .filter("stage IS NOT NULL AND since < until")
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS day")
        .groupBy("subject_id", *named_exprs(date="date_from_unix_date(day)"), "stage")
        .agg(
            *named_exprs(
                seconds=f"sum(least(until, (day + 1) * {DAY}L) - greatest(since, day * {DAY}L))",
                pieces="count(*)",
            )
        )
    )
