"""Gaps, revisions and anomalies in the daily weather history."""

from datetime import date

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import HOUR, time_bucket
from vitalstrata.operators.frames import first_per_key, union_all
from vitalstrata.sources.weather import VARIABLES

HISTORY_START = date(2018, 1, 1)


def filter_to_window(
    daily_df: DataFrame, as_of: date, start: date = HISTORY_START
) -> DataFrame:
    """Filter to the date range that a refresh requests from the provider: `start` to `as_of`, inclusive."""
    return daily_df.filter(f"date >= DATE '{start}' AND date <= DATE '{as_of}'")


def find_date_gaps(
    daily_df: DataFrame, locations: DataFrame, as_of: date, start: date = HISTORY_START
) -> DataFrame:
    """Find each location's ranges of missing or incomplete dates from `start` to `as_of`, inclusive.

    Gaps are derived from consecutive complete rows, so no date spine is needed.
    """
    start_date = f"DATE '{start}'"
    end_date = f"DATE '{as_of}'"
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in VARIABLES)
    in_range_df = filter_to_window(daily_df, as_of, start)
    # Add a complete sentinel row the day after `as_of` so that each location's trailing gap is detected.
    sentinel_df = locations.selectExpr(
        "location_id", f"{end_date} + 1 AS date", "true AS complete"
    ).distinct()
    window = "OVER (PARTITION BY location_id ORDER BY date)"
    return (
        union_all(
            [
                in_range_df.selectExpr(
                    "location_id", "date", f"{is_complete} AS complete"
                ),
                sentinel_df,
            ]
        )
        .selectExpr("*", f"row_number() {window} AS row_no")
        .filter("complete")
        .selectExpr(
            "location_id",
            f"lag(date + 1, 1, {start_date}) {window} AS gap_start",
            "date - 1 AS gap_end",
            f"row_no - lag(row_no, 1, 0) {window} - 1 AS partial_days",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1L AS day_count")
        .selectExpr(
            "* EXCEPT (partial_days)", "day_count - partial_days AS absent_days"
        )
    )


def _drop_unchanged_rows(df: DataFrame, partition_key: str) -> DataFrame:
    previous_readings = f"lag(readings) OVER (PARTITION BY {partition_key} ORDER BY landed_at, landing_id)"
    return (
        df.selectExpr("*", f"readings <=> {previous_readings} AS repeats")
        .filter("NOT repeats")
        .drop("repeats")
    )


def revision_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location and date across downloads, with a validity period per version.

    Consecutive duplicates are first dropped within each landing hour, so a frequently downloaded date
    contributes few rows to the window over its full history.
    """
    deduplicated_df = first_per_key(
        versions, ["landing_id", "location_id", "date"], "position DESC"
    )
    readings_df = deduplicated_df.selectExpr(
        *("location_id", "date", "landed_at", "landing_id"),
        f"struct({', '.join(VARIABLES)}) AS readings",
    )
    key = "location_id, date"
    changes_df = _drop_unchanged_rows(
        _drop_unchanged_rows(readings_df, f"{key}, {time_bucket('landed_at', HOUR)}"),
        key,
    )
    window = f"OVER (PARTITION BY {key} ORDER BY landed_at, landing_id)"
    return changes_df.selectExpr(
        "location_id",
        "date",
        f"row_number() {window} AS version_no",
        "readings.*",
        "landed_at AS valid_from",
        f"lead(landed_at) {window} AS valid_to",
    )


def monthly_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compute monthly precipitation and the mean temperature anomaly against the same month in all prior years."""
    prior_years_window = """OVER (
        PARTITION BY location_id, month(month_start) ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return (
        daily_df.selectExpr("*", "(temp_max + temp_min) / 2 AS temp")
        .groupBy("location_id", *named_exprs(month_start="trunc(date, 'month')"))
        .agg(
            *named_exprs(
                day_count="count(temp)",
                mean_temp="avg(temp)",
                total_precipitation="sum(precipitation)",
                degrees="sum(temp)",
            )
        )
        .selectExpr(
            "*",
            f"try_divide(sum(degrees) {prior_years_window}, sum(day_count) {prior_years_window}) AS normal_temp",
        )
        .selectExpr("* EXCEPT (degrees)", "mean_temp - normal_temp AS anomaly")
    )
