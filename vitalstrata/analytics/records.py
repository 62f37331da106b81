"""Analytics on synced phone records. All take raw deliveries and count each record once."""

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.numbers import number
from vitalstrata.functions.times import DAY, HOUR, leading_date, parse_offset_timestamp
from vitalstrata.lake import TableSpec
from vitalstrata.operators.frames import first_per_key
from vitalstrata.operators.runs import label_runs
from vitalstrata.sources import apple
from vitalstrata.sources.records import (
    IDENTITY,
    LATEST_DELIVERY_ORDER,
    deduplicate_records,
    extract_step_counts,
)

DAILY_SKETCHES = TableSpec(
    "silver", "record_type_sketches", ("record_type", "date"), "date"
)

EPISODE_GAP_S = HOUR
# 2^14 registers: 8 KB per sketch, and a standard error below 1%.
SKETCH_BITS = 14


def summarize_record_types(deliveries: DataFrame) -> DataFrame:
    """Compute counts, value statistics and date range per record type and unit, using each record's latest delivery."""
    return (
        first_per_key(deliveries, IDENTITY, LATEST_DELIVERY_ORDER)
        .select(
            "*",
            *named_exprs(value=number("value_text"), date=leading_date("start_date")),
        )
        .groupBy("record_type", "unit_name")
        .agg(
            *named_exprs(
                records="count(*)",
                subject_count="count(DISTINCT subject_id)",
                numeric_records="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                first_date="min(date)",
                last_date="max(date)",
            )
        )
    )


def sleep_episodes(deliveries: DataFrame, max_gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Sessionize sleep records from all devices into episodes, counting overlapping time asleep only once.

    Records are pre-aggregated by start second, then overlapping intervals are merged within each day. The
    per-subject window therefore sorts only a few intervals per day, regardless of the number of devices.
    """
    asleep_df = deliveries.filter(
        f"record_type = '{apple.SLEEP}' AND contains(value_text, '{apple.ASLEEP}')"
    )
    start_s, end_s = (
        f"unix_seconds({parse_offset_timestamp(name)})"
        for name in ("start_date", "end_date")
    )
    intervals = (
        deduplicate_records(asleep_df)
        .select("subject_id", *named_exprs(since=start_s, until=end_s))
        .filter("since < until")
        .groupBy("subject_id", "since", *named_exprs(day=f"floor(since / {DAY})"))
        .agg(
            *named_exprs(
                recorded="sum(until - since)", records="count(*)", until="max(until)"
            )
        )
    )
    merged_intervals = (
        label_runs(intervals, ["subject_id", "day"], "since", "until", 0)
        .groupBy("subject_id", "day", *named_exprs(opens="run_start"))
        .agg(
            *named_exprs(
                closes="max(until)", records="sum(records)", recorded="sum(recorded)"
            )
        )
    )
    return (
        label_runs(merged_intervals, ["subject_id"], "opens", "closes", max_gap_s)
        .groupBy(
            "subject_id", *named_exprs(episode_start="timestamp_seconds(run_start)")
        )
        .agg(
            *named_exprs(
                episode_end="timestamp_seconds(max(closes))",
                records="sum(records)",
                recorded_seconds="sum(recorded)",
                asleep_seconds="sum(greatest(closes - greatest(opens, reach), 0))",
            )
        )
    )


def steps_across_devices(deliveries: DataFrame) -> DataFrame:
    """Compute daily steps, deduplicated across devices by taking the highest device total in each clock hour."""
    hours = [f"{hour:02d}" for hour in range(24)]
    # Pivot hours into columns so that two aggregations suffice: one per device, then one across devices.
    hourly_aggs = {
        f"steps_{hour}": f"sum(IF(hour = '{hour}', steps, NULL))" for hour in hours
    }
    return (
        extract_step_counts(deliveries)
        .selectExpr("*", "substring(start_date, 12, 2) AS hour")
        .groupBy(
            "subject_id", *named_exprs(date=leading_date("start_date")), "source_name"
        )
        .agg(*named_exprs(**hourly_aggs, all_day="sum(steps)"))
        .groupBy("subject_id", "date")
        .agg(
            *named_exprs(
                steps=" + ".join(
                    f"coalesce(max({column}), 0)" for column in hourly_aggs
                ),
                raw_steps="sum(all_day)",
                devices="count(*)",
            )
        )
    )


def blood_pressure_daily(deliveries: DataFrame) -> DataFrame:
    """Pair the latest systolic and diastolic values by device and start time, and average the pairs per day."""
    record_types = {"systolic": apple.SYSTOLIC, "diastolic": apple.DIASTOLIC}
    latest_value_aggs = {
        name: f"max_by(value, IF(record_type = '{record_type}', struct(landed_at, delivery_id), NULL))"
        for name, record_type in record_types.items()
    }
    return (
        deliveries.filter(f"record_type IN {tuple(record_types.values())}")
        .select(
            "*",
            *named_exprs(value=number("value_text"), date=leading_date("start_date")),
        )
        .dropna(subset=["value", "date"])
        .groupBy("subject_id", "date", "source_name", "start_date")
        .agg(*named_exprs(**latest_value_aggs))
        .selectExpr("*", "systolic IS NOT NULL AND diastolic IS NOT NULL AS has_both")
        .groupBy("subject_id", "date")
        .agg(
            *named_exprs(
                paired="count_if(has_both)",
                unpaired="count_if(NOT has_both)",
                **{
                    f"mean_{name}": f"avg(IF(has_both, {name}, NULL))"
                    for name in record_types
                },
            )
        )
    )


def daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct subjects and records per record type and day.

    Sketches ignore duplicates, so the records never need to be shuffled for deduplication.
    """
    # xxhash64 skips nulls, so hash a null indicator for each field as well.
    record_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in IDENTITY)})"
    )
    return (
        deliveries.selectExpr("*", f"{leading_date('start_date')} AS date")
        .dropna(subset=["record_type", "date"])
        .groupBy("record_type", "date")
        .agg(
            *named_exprs(
                subjects=f"hll_sketch_agg(subject_id, {SKETCH_BITS})",
                records=f"hll_sketch_agg({record_hash}, {SKETCH_BITS})",
            )
        )
    )


def trailing_week_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subjects and records over a trailing seven-day window for each day that has a sketch."""
    estimates = {
        f"{name}_7d": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("subjects", "records")
    }
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("record_type", *named_exprs(date="date + age"))
        .agg(*named_exprs(**estimates, newest="min(age)"))
        .filter("newest = 0")
        .drop("newest")
    )
