"""Boundary-value tests for the analytics, using small inputs and hand-computed expected results."""

from tests.building import (
    at,
    day,
    make_synced_record,
    make_input_df,
    collect_sorted_rows,
    sample,
)
from vitalstrata.analytics import heart_rate, records, rollups, sleep, weather, weight
from vitalstrata.operators.frames import create_local_df
from vitalstrata.sources import apple

WEATHER_SCHEMA = "location_id bigint, date date, temp_max double, temp_min double, precipitation double, pressure_msl double"
WEIGH_INS_SCHEMA = (
    "subject_id bigint, grpid bigint, date date, unix_date bigint, poids_kg double"
)


def test_rollup_overwrites_lookback_window_and_keeps_older_days(spark, lake):
    def update_rollup(as_of, *rows: dict) -> list[tuple]:
        rollup_df = rollups.update_daily_rollup(
            lake,
            make_input_df(spark, "heart_rate_samples", rows),
            as_of,
            lookback_days=1,
        )
        return collect_sorted_rows(rollup_df, "date", "avg_bpm")

    initial_rows = [sample(at(days=n), 60) for n in range(-1, 3)]
    assert update_rollup(day(2), *initial_rows) == [(day(1), 60.0), (day(2), 60.0)]
    late_rows = [sample(at(9), 200), sample(at(days=-9), 80, utc_offset_s=10 * 86_400)]
    assert update_rollup(day(3), *initial_rows, *late_rows) == [
        (day(1), 60.0),
        (day(2), 70.0),
        (day(3), 60.0),
    ]


def test_date_ranges_are_split_into_14_day_chunks_by_default(spark):
    ranges = [(day(31), None), (day(1), None), (day(31), 0), (None, 5)]
    requests = [
        {"start_date": day(1), "end_date": end, "chunk_days": size}
        for end, size in ranges
    ]
    chunks_df = rollups.split_requests_into_chunks(
        make_input_df(spark, "rollup_requests", requests)
    )
    expected = [(1, day(1), day(15)), (2, day(15), day(29)), (3, day(29), day(31))]
    assert (
        collect_sorted_rows(chunks_df, "chunk_no", "chunk_start", "chunk_end")
        == expected
    )


def test_date_gaps_distinguish_missing_days_from_incomplete_days(spark):
    rows = [
        (1, day(n), 1.0, 1.0, 1.0, pressure)
        for n, pressure in ((0, 1.0), (2, 1.0), (4, None), (5, 1.0))
    ]
    locations_df = create_local_df(spark, [(1,), (1,), (2,)], "location_id bigint")
    gaps_df = weather.find_date_gaps(
        create_local_df(spark, rows, WEATHER_SCHEMA),
        locations_df,
        as_of=day(5),
        start=day(1),
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, day(1), day(1), 1, 1),
        (1, day(3), day(4), 2, 1),
        (2, day(1), day(5), 5, 5),
    ]


def test_reading_duration_crosses_hour_boundary_and_is_capped_at_10_minutes(spark):
    rows = [
        sample(at(-30), 153),
        sample(at(60), 126),
        sample(at(60), 70),
        sample(at(days=3), 89),
    ]
    zones_df = heart_rate.zone_minutes(
        make_input_df(spark, "heart_rate_samples", rows),
        make_input_df(spark, "subjects", []),
        2025,
    )
    expected = [(day(0), "PEAK", 1.5), (day(1), "CARDIO", 10.0), (day(4), "REST", 0.0)]
    assert collect_sorted_rows(zones_df, "date", "zone", "minutes") == expected


def test_resampling_interpolates_30_minute_gap_but_not_35_minute_gap(spark):
    rows = [
        sample(at(minutes=minute), bpm)
        for minute, bpm in ((-11, 60), (15, 120), (50, 70))
    ]
    grid = collect_sorted_rows(
        heart_rate.resample_to_grid(make_input_df(spark, "heart_rate_samples", rows)),
        "slot_start",
        "bpm",
    )
    assert grid == [
        *((at(minutes=5 * n - 15), 60 + 10 * n) for n in range(7)),
        (at(minutes=50), 70),
    ]


def test_sleep_episodes_merge_across_midnight_and_gaps_up_to_one_hour(spark):
    intervals = [(-7200, 3600), (600, 1200), (7200, 9000), (12_601, 13_000)]
    rows = [
        make_synced_record(apple.SLEEP, at(start), at(end), "Asleep")
        for start, end in intervals * 2
    ]
    assert collect_sorted_rows(
        records.sleep_episodes(make_input_df(spark, "synced_records", rows))
    ) == [
        (1, at(-7200), at(9000), 3, 13_200, 12_600),
        (1, at(12_601), at(13_000), 1, 399, 399),
    ]


def test_steps_use_device_with_highest_count_per_hour(spark):
    step_counts = [
        (0, "Phone", 50),
        (1, "Phone", 50),
        (2, "Watch", 80),
        (3600, "Watch", 7),
        (3601, None, 5),
    ]
    rows = [
        make_synced_record(apple.STEPS, at(start), at(start), steps, source_name=device)
        for start, device, steps in step_counts
    ]
    assert collect_sorted_rows(
        records.steps_across_devices(make_input_df(spark, "synced_records", rows))
    ) == [(1, day(1), 107, 192, 3)]


def test_sleep_stages_are_split_at_local_midnight(spark):
    stages = [
        ("DEEP", at(-3700.5), at(-3400)),
        ("REM", at(-3660), at(-3600)),
        (None, at(), at(9)),
    ]
    schema = """subject_id bigint, start_utc_offset_s bigint,
        stages array<struct<stage string, began timestamp, ended timestamp>>"""
    daily_stages_df = sleep.stages_by_day(
        create_local_df(spark, [(1, 3600, stages)], schema)
    )
    assert collect_sorted_rows(daily_stages_df) == [
        (1, day(0), "DEEP", 101, 1),
        (1, day(0), "REM", 60, 1),
        (1, day(1), "DEEP", 200, 1),
    ]


def test_deduplicates_weight_readings_within_one_minute_and_50_grams(spark):
    scale_df = create_local_df(
        spark, [(1, 5, day(1), int(at().timestamp()), 70.0)], WEIGH_INS_SCHEMA
    )
    readings = [
        (1, "a", at(60), 70.05),
        (1, "b", at(-60), 69.95),
        (1, "c", at(60.001), 70.0),
        (1, "d", at(), 70.051),
    ]
    schema = "subject_id bigint, data_point_id string, sample_time timestamp, weight_kg double"
    history_df = weight.deduplicated_history(
        scale_df, create_local_df(spark, readings, schema)
    )
    assert collect_sorted_rows(history_df, "reading_id", "copies") == [
        ("5", 2),
        ("c", 0),
        ("d", 0),
    ]


def test_trend_clips_outlier_to_3_kg_and_applies_half_after_one_week(spark):
    weigh_ins = [
        (1, 1, day(1), 0, 70.0),
        (1, 2, day(8), 604_800, 99.0),
        (1, 3, day(8), 604_800, 10.0),
    ]
    trend_df = weight.smoothed_trend(
        create_local_df(spark, [*weigh_ins, (1, 4, None, 0, 1.0)], WEIGH_INS_SCHEMA)
    )
    assert collect_sorted_rows(trend_df, "grpid", "trend_kg") == [
        (1, 70.0),
        (2, 71.5),
        (3, 71.5),
    ]
