"""Daily heart-rate rollups and rollup requests. Samples are passed in as raw input rows."""

from datetime import date

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import (
    civil_date_struct,
    local_date,
    local_date_pushdown_filter,
)
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import get_time_bounds
from vitalstrata.session import materialize
from vitalstrata.sources.heart_rate import samples

DAILY_HEART_RATE = TableSpec(
    "silver", "heart_rate_daily", ("subject_id", "date"), "date"
)
DAILY_HISTOGRAMS = TableSpec(
    "silver", "heart_rate_histograms", ("subject_id", "date"), "date"
)

LOOKBACK_DAYS = 90
# Maximum date range the provider allows per request.
CHUNK_DAYS = 14

PERCENTILES = {"p05_bpm": 5, "p50_bpm": 50, "p95_bpm": 95}
SUMMARY = {
    "samples": "count(*)",
    "avg_bpm": "avg(bpm)",
    "min_bpm": "bigint(min(bpm))",
    "max_bpm": "bigint(max(bpm))",
}

_LOCAL_DAY = local_date("sample_time", "utc_offset_s")
_JOIN_BLOCK_DAYS = 8


def daily_rollup(raw_df: DataFrame) -> DataFrame:
    """Compute the sample count and mean, min and max bpm per subject and local date."""
    return (
        samples(raw_df)
        .groupBy("subject_id", *named_exprs(date=_LOCAL_DAY))
        .agg(*named_exprs(**SUMMARY))
    )


def update_daily_rollup(
    lake: Lake, raw_df: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Upsert rollups for `as_of` and the preceding `lookback_days`. Return the full table, including older days."""
    start_date = f"DATE '{as_of}' - {lookback_days}"
    end_date = f"DATE '{as_of}'"
    recent_df = raw_df.filter(
        local_date_pushdown_filter("sample_time", "utc_offset_s", start_date, end_date)
    )
    table = lake.table(DAILY_HEART_RATE)
    table.overwrite_keys(
        daily_rollup(recent_df)
        .filter(f"date BETWEEN {start_date} AND {end_date}")
        .drop("samples")
    )
    return table.read()


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    with_defaults = requests.selectExpr(
        "* EXCEPT (chunk_days)", f"coalesce(chunk_days, {CHUNK_DAYS}) AS chunk_days"
    )
    return with_defaults.filter("start_date < end_date AND chunk_days >= 1").distinct()


def split_requests_into_chunks(requests: DataFrame) -> DataFrame:
    """Split each requested date range (end exclusive) into consecutive chunks. Invalid requests are dropped."""
    offsets = "sequence(0, datediff(end_date, start_date) - 1, chunk_days)"
    chunks = _filter_valid_requests(requests).selectExpr(
        "*", f"posexplode({offsets}) AS (index, days_in)"
    )
    return chunks.selectExpr(
        "request_id",
        "index + 1 AS chunk_no",
        "subject_id",
        "start_date + days_in AS chunk_start",
        "start_date + days_in + least(chunk_days, datediff(end_date, start_date) - days_in) AS chunk_end",
    )


def build_request_bodies(chunks: DataFrame) -> DataFrame:
    """Build the provider's JSON request body for each distinct chunk, and count the requests that share it."""
    date_range = f"struct({civil_date_struct('chunk_start')} AS date) AS start, struct({civil_date_struct('chunk_end')} AS date) AS end"
    return (
        chunks.groupBy("subject_id", "chunk_start", "chunk_end")
        .agg(*named_exprs(requests="count(*)"))
        .selectExpr(
            "*",
            f"to_json(struct(struct({date_range}) AS range, 1 AS windowSizeDays)) AS body",
        )
    )


def backfill(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the daily rollups in each request's date range, with the chunk number of each day.

    Only samples that a request may need are aggregated, and only once even if requests overlap. The range join
    is binned by date, which avoids a cross product of requests and days for high-volume subjects.
    """
    valid_requests = materialize(_filter_valid_requests(requests))
    bounds = get_time_bounds(
        valid_requests.selectExpr("explode(array(start_date, end_date - 1)) AS date"),
        "date",
    )
    in_range_df = raw_df.filter(
        local_date_pushdown_filter("sample_time", "utc_offset_s", *bounds)
    )
    min_date, max_date = get_time_bounds(
        in_range_df.select(*named_exprs(date=_LOCAL_DAY)), "date"
    )

    def date_bin(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {_JOIN_BLOCK_DAYS})"

    clamped_start = f"greatest(start_date, {min_date})"
    clamped_end = f"least(end_date - 1, {max_date})"
    in_range_requests = valid_requests.filter(
        f"start_date <= {max_date} AND end_date > {min_date}"
    )
    binned_requests = in_range_requests.selectExpr(
        "*",
        f"explode(sequence({date_bin(clamped_start)}, {date_bin(clamped_end)})) AS block",
    )
    bins = binned_requests.select("subject_id", "block").distinct()
    daily_df = daily_rollup(
        in_range_df.select("*", *named_exprs(block=date_bin(_LOCAL_DAY))).join(
            bins, bins.columns, "left_semi"
        )
    )
    return (
        binned_requests.join(
            daily_df.selectExpr("*", f"{date_bin('date')} AS block"),
            ["subject_id", "block"],
        )
        .filter("date >= start_date AND date < end_date")
        .selectExpr(
            "request_id",
            "date",
            "int(datediff(date, start_date) DIV chunk_days) + 1 AS chunk_no",
            "subject_id",
            *SUMMARY,
        )
    )


def daily_histograms(raw_df: DataFrame) -> DataFrame:
    """Build a mergeable bpm histogram, with at most 254 entries, per subject and local date."""
    counts = (
        samples(raw_df)
        .groupBy("subject_id", *named_exprs(date=_LOCAL_DAY), "bpm")
        .count()
    )
    histogram = "map_from_entries(sort_array(collect_list(struct(bpm, count))))"
    return counts.groupBy("subject_id", "date").agg(*named_exprs(histogram=histogram))


def monthly_percentiles(histograms: DataFrame) -> DataFrame:
    """Compute monthly percentiles per subject from daily histograms. They are exact because bpm values are integers."""
    partition_by = "PARTITION BY subject_id, month_start"
    percentile_aggs = {
        name: f"bigint(min(IF(100 * up_to >= {pct} * total, bpm, NULL)))"
        for name, pct in PERCENTILES.items()
    }
    return (
        histograms.selectExpr(
            "subject_id",
            "trunc(date, 'month') AS month_start",
            "explode(histogram) AS (bpm, n)",
        )
        .groupBy("subject_id", "month_start", "bpm")
        .agg(*named_exprs(n="sum(n)"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_by} ORDER BY bpm) AS up_to",
            f"sum(n) OVER ({partition_by}) AS total",
        )
        .groupBy("subject_id", "month_start")
        .agg(*named_exprs(samples="sum(n)", **percentile_aggs))
    )
