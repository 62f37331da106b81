"""Check query output against hand-calculated results. All test data is synthetic."""

import json
from datetime import date, timedelta

import pytest

from tests.building import (
    at,
    make_civil_date,
    make_daily_point,
    day,
    make_synced_record,
    element,
    export,
    make_instant_point,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    sample,
    make_measure_group,
    make_scale_response,
    session,
    make_timed_element,
    make_weather_response,
    weighing,
)
from vitalstrata.queries import analyses, layers, loads, operations, streams
from vitalstrata.sources import apple, google, withings


@pytest.fixture
def ask(spark, landing):
    """Return a helper that writes the given tables to the landing folder and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            landing.land(name, rows)
        return query(spark, str(landing.folder))

    return run_query


def make_daily_steps_page(steps_by_day: dict[int, int], **columns) -> dict:
    points = (
        make_interval_point("steps", at(days=n - 1), at(60, days=n - 1), count=count)
        for n, count in steps_by_day.items()
    )
    return make_page("steps", *points, **columns)


def night(
    start_day: int,
    minutes_asleep: object,
    minutes_awake: object = None,
    name: str | None = None,
) -> dict:
    summary = {"minutesAsleep": minutes_asleep, "minutesAwake": minutes_awake}
    start = at(days=start_day - 1, hours=23)
    end = at(days=start_day, hours=7)
    return make_interval_point(
        "sleep", start, end, name, type="STAGES", summary=summary
    )


def make_oxygen_point(point_date: date, lower_bound: float = 93) -> dict:
    percentages = {
        "average": 96.5,
        "lowerBound": lower_bound,
        "upperBound": 99,
        "standardDeviation": "1.25",
    }
    return make_daily_point(
        "dailyOxygenSaturation",
        point_date,
        **{f"{name}Percentage": value for name, value in percentages.items()},
    )


HRV_POINT = make_daily_point(
    "dailyHeartRateVariability",
    day(1),
    averageHeartRateVariabilityMilliseconds=41.5,
    nonRemHeartRateBeatsPerMinute="52",
    entropy=2.75,
    deepSleepRootMeanSquareOfSuccessiveDifferencesMilliseconds=38,
)
DAILY_PAGES = [
    make_page("daily-oxygen-saturation", make_oxygen_point(day(1))),
    make_page("daily-heart-rate-variability", HRV_POINT),
    make_page(
        "daily-resting-heart-rate",
        make_daily_point("dailyRestingHeartRate", day(1), beatsPerMinute="58"),
    ),
]


def test_sleep_load_reads_minutes_from_summary(ask):
    result_df = ask(
        loads.google_sleep_load,
        google_pages=[make_page("sleep", night(1, "412", 37.9))],
    )
    assert collect_sorted_rows(
        result_df, "sleep_type", "minutes_asleep", "minutes_awake"
    ) == [("STAGES", 412, 37)]


def test_daily_metrics_load_parses_spo2_and_hrv_fields(ask):
    result_df = ask(loads.google_daily_metrics_load, google_pages=DAILY_PAGES)
    spo2_rows = collect_sorted_rows(
        result_df.filter("avg_pct > 0"),
        "avg_pct",
        "lower_pct",
        "upper_pct",
        "stddev_pct",
    )
    assert spo2_rows == [(96.5, 93, 99, 1.25)]
    hrv_rows = collect_sorted_rows(
        result_df.filter("entropy > 0"),
        "avg_hrv_ms",
        "non_rem_bpm",
        "entropy",
        "deep_sleep_rmssd_ms",
    )
    assert hrv_rows == [(41.5, 52, 2.75, 38)]


def test_google_daily_aggregates_zones_sleep_body_fat_and_daily_metrics(ask):
    zone_points = [
        make_interval_point(
            "activeZoneMinutes",
            at(),
            at(60),
            activeZoneMinutes=minutes,
            heartRateZone=zone,
        )
        for zone, minutes in (("FAT_BURN", 1), ("PEAK", "2"))
    ]
    heart_rate_stats = {
        "beatsPerMinuteAvg": 71.5,
        "beatsPerMinuteMin": 48,
        "beatsPerMinuteMax": 163,
    }
    pages = [
        make_page("active-zone-minutes", *zone_points),
        make_page("sleep", night(1, 400, name="main"), night(1, 50, name="more")),
        make_page(
            "body-fat",
            *(
                make_instant_point("bodyFat", at(hours=n), percentage=20 + n)
                for n in (1, 2)
            ),
        ),
        make_page(
            "heart-rate",
            {
                "civilStartTime": {"date": make_civil_date(day(1))},
                "heartRate": heart_rate_stats,
            },
        ),
    ]
    (row,) = (
        ask(layers.silver_google_daily, google_pages=pages + DAILY_PAGES)
        .toArrow()
        .to_pylist()
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "subject_id": 1,
        "date": day(1),
        "active_zone_minutes": 3,
        "sleep_hours": 7.5,
        "body_fat_pct": 21.5,
        "avg_heart_rate": 71.5,
        "min_heart_rate": 48,
        "max_heart_rate": 163,
        "resting_heart_rate": 58,
        "avg_hrv_ms": 41.5,
        "spo2_avg_pct": 96.5,
    }


def test_apple_resting_heart_rate_averages_only_resting_records(ask):
    readings = [
        (apple.RESTING_HEART_RATE, 55),
        (apple.RESTING_HEART_RATE, 58),
        (apple.HEART_RATE, 90),
    ]
    document = export(
        *(
            make_timed_element("Record", at(), at(), type=record_type, value=value)
            for record_type, value in readings
        )
    )
    assert collect_sorted_rows(
        ask(layers.silver_apple_daily, apple_exports=[document]), "resting_heart_rate"
    ) == [(56.5,)]


def test_results_are_sorted_newest_or_largest_first(ask, landing):
    input_order = (2, 3, 1)
    sessions = [session(f"s{n}", at(days=n), 10 * n, f"type{n}") for n in input_order]
    landing.land(
        google.INPUT,
        [
            make_page(
                "exercise",
                *sessions,
                {"name": "s0", "exercise": {"exerciseType": "type0"}},
            )
        ],
    )
    landing.land(
        withings.INPUT,
        [
            make_scale_response(
                make_measure_group(0, date=0),
                *(weighing(n, at(days=n), 1) for n in input_order),
            )
        ],
    )
    workouts = (
        make_timed_element("Workout", at(days=n), at(days=n), workoutActivityType=n)
        for n in input_order
    )
    landing.land(
        apple.INPUT_TABLE,
        [export(element("Workout", workoutActivityType=0), *workouts)],
    )
    id_column_by_query = {
        layers.silver_withings_measures: "grpid",
        layers.silver_apple_workouts: "workout_type",
        layers.silver_google_exercise: "data_point_id",
        layers.gold_exercise_minutes_by_type: "exercise_type",
    }
    for query, column in id_column_by_query.items():
        assert [str(row[column])[-1] for row in ask(query).collect()] == [
            "3",
            "2",
            "1",
            "0",
        ]


def test_exercise_totals_at_every_grain(ask):
    first_subject_page = make_page(
        "exercise",
        session("a", at(), 10),
        session("b", at(days=1), 30),
        session("c", at(days=31), 80),
    )
    pages = [
        first_subject_page,
        make_page("exercise", session("a", at(), 20, None), subject_id=2),
    ]
    result_df = ask(layers.gold_exercise_totals, google_pages=pages)
    assert collect_sorted_rows(
        result_df, "grain", "exercise_type", "month_start", *result_df.columns[3:]
    ) == [
        ("all", None, None, 4, 2, 140, 25),
        ("month", None, day(1), 3, 2, 60, 20),
        ("month", None, day(32), 1, 1, 80, 80),
        ("type", "RUNNING", None, 3, 1, 120, 30),
        ("type", None, None, 1, 1, 20, 20),
        ("type_month", "RUNNING", day(1), 2, 1, 40, 20),
        ("type_month", "RUNNING", day(32), 1, 1, 80, 80),
        ("type_month", None, day(1), 1, 1, 20, 20),
    ]


def test_personal_bests_include_percentile_across_all_subjects(ask):
    runs = [("a", 1, 5), ("b", 0, 5), ("c", 2, 9), ("d", 3, 1), ("e", 4, 0)]
    first_subject_page = make_page(
        "exercise",
        *(
            session(name, at(days=n), 30, distanceMillimeters=km * 1e6)
            for name, n, km in runs
        ),
    )
    second_subject_page = make_page(
        "exercise", session("f", at(), 30, distanceMillimeters=7e6), subject_id=2
    )
    result_df = ask(
        analyses.exercise_personal_bests,
        google_pages=[first_subject_page, first_subject_page, second_subject_page],
    )
    assert collect_sorted_rows(
        result_df, "subject_id", "place", "data_point_id", "share_not_longer"
    ) == [
        (1, 1, "c", 1.0),
        (1, 2, "b", 0.6),
        (1, 3, "a", 0.6),
        (2, 1, "f", 0.8),
    ]


def test_steps_by_weather_normalizes_by_subject_mean(ask):
    max_temps = [-0.1, 10, 14.9, 3, 3]
    rain = [1, 0.9, 0, None, 0]
    result_df = ask(
        analyses.steps_by_weather,
        subjects=[{"subject_id": 1, "location_id": 1}],
        google_pages=[
            make_daily_steps_page({1: 1000, 2: 2000, 3: 4000, 4: 9000, 5: 0})
        ],
        weather_responses=[
            make_weather_response([day(n) for n in range(1, 6)], max_temps, rain=rain)
        ],
    )
    assert collect_sorted_rows(result_df) == [
        (-5, True, 1, 1, 1000, 0.25),
        (10, False, 2, 1, 3000, 0.75),
    ]


def test_source_agreement_uses_only_days_in_both_sources(ask):
    apple_steps = {1: 10, 2: 30, 3: 20, 5: 7}
    step_records = (
        make_timed_element(
            "Record", at(days=n - 1), at(days=n), type=apple.STEPS, value=v
        )
        for n, v in apple_steps.items()
    )
    google_page = make_daily_steps_page({1: 100, 2: 200, 3: 300, 4: 9})
    result_df = ask(
        analyses.source_agreement,
        google_pages=[google_page],
        apple_exports=[export(*step_records)],
    )
    assert collect_sorted_rows(result_df) == [
        (1, "steps", 3, 200, 20, 180, pytest.approx(0.5))
    ]


def test_source_coverage_reports_day_count_and_longest_gap(ask):
    result_df = ask(
        operations.source_coverage,
        subjects=[{"subject_id": 1}],
        google_pages=[
            make_daily_steps_page({1: 5, 2: 5, 6: 5, 8: 5}),
            make_daily_steps_page({1: 5}, subject_id=9),
        ],
        apple_exports=[{"payload": "<Health", "landed_at": at(days=2)}],
        withings_responses=[],
    )
    assert collect_sorted_rows(result_df) == [
        (1, "apple", at(days=2), 0, None, None, None),
        (1, "google", at(), 4, day(1), day(8), 3),
        (1, "withings", None, 0, None, None, None),
    ]


def test_reverted_weather_value_creates_new_version(ask):
    responses = [
        make_weather_response([day(1)], [temp_max], landed_at=at(n))
        for n, temp_max in enumerate([5, 5, None, 5])
    ]
    result_df = ask(analyses.weather_revision_history, weather_responses=responses)
    versions = collect_sorted_rows(
        result_df, "version_no", "temp_max", "valid_from", "valid_to"
    )
    assert versions == [
        (1, 5, at(), at(2)),
        (2, None, at(2), at(3)),
        (3, 5, at(3), None),
    ]


def test_monthly_anomaly_baseline_averages_days_from_all_prior_years(ask):
    dates = [date(2023, 3, 1), date(2023, 3, 2), date(2024, 3, 9), day(4), day(5)]
    response = make_weather_response(
        dates, [4, 8, 20, 30, 99], [0, 0, 4, 10, None], [1, 2, None, 0.5, 1]
    )
    assert collect_sorted_rows(
        ask(analyses.weather_monthly_anomalies, weather_responses=[response])
    ) == [
        (1, date(2023, 3, 1), 2, 3, 3, None, None),
        (1, date(2024, 3, 1), 1, 12, None, 3, 9),
        (1, day(1), 1, 20, 1.5, 6, 14),
    ]


def test_weather_extraction_window_bounds_are_inclusive(ask):
    dates = [date(2017, 12, 31), date(2018, 1, 1), date(2025, 4, 30), date(2025, 5, 1)]
    result_df = ask(
        operations.weather_extraction_window,
        weather_responses=[make_weather_response(dates)],
    )
    assert collect_sorted_rows(result_df, "date") == [(dates[1],), (dates[2],)]


def test_type_inventory_counts_each_record_under_latest_unit(ask):
    rows = [
        make_synced_record("d", at(), at(), 2, unit_name="mi"),
        make_synced_record("d", at(), at(), 2, unit_name="km"),
        make_synced_record("d", at(days=3), at(), " 5e0", unit_name="km", subject_id=2),
        make_synced_record("d", at(days=1), at(), "n/a", unit_name="km"),
        make_synced_record("D", at(), at(), "n/a", start_date="soon"),
    ]
    assert collect_sorted_rows(
        ask(analyses.records_type_inventory, synced_records=rows)
    ) == [
        ("D", None, 1, 1, 0, None, None, None, None, None),
        ("d", "km", 3, 2, 2, 2, 5, 3.5, day(1), day(4)),
    ]


def test_blood_pressure_pairs_latest_systolic_and_diastolic(ask):
    readings = [
        (apple.SYSTOLIC, 1, 190),
        (apple.SYSTOLIC, 1, 120),
        (apple.DIASTOLIC, 1, 80),
    ]
    readings += [
        (apple.SYSTOLIC, 2, 130),
        (apple.DIASTOLIC, 2, 85),
        (apple.SYSTOLIC, 3, 200),
        (apple.DIASTOLIC, 3, "n/a"),
    ]
    rows = [
        make_synced_record(record_type, at(hours=hour), at(hours=hour), value)
        for record_type, hour, value in readings
    ]
    assert collect_sorted_rows(
        ask(analyses.records_blood_pressure_daily, synced_records=rows)
    ) == [(1, day(1), 2, 1, 125, 82.5)]


def test_unmet_goal_or_missing_day_ends_streak(ask):
    def make_activity_summary(
        day_number: int, energy_kcal: int, exercise_minutes: int, stand_goal: int
    ) -> str:
        move = {"activeEnergyBurned": energy_kcal, "activeEnergyBurnedGoal": 500}
        exercise = {"appleExerciseTime": exercise_minutes, "appleExerciseTimeGoal": 30}
        stand = {"appleStandHours": 12, "appleStandHoursGoal": stand_goal}
        return element(
            "ActivitySummary",
            dateComponents=day(day_number),
            **move,
            **exercise,
            **stand,
        )

    document = export(
        make_activity_summary(1, 500, 30, 12),
        make_activity_summary(2, 600, 29, 0),
        make_activity_summary(4, 700, 0, 13),
    )
    assert collect_sorted_rows(
        ask(analyses.activity_ring_streaks, apple_exports=[document])
    ) == [
        (1, "all", day(1), day(1), 1),
        (1, "exercise", day(1), day(1), 1),
        (1, "move", day(1), day(2), 2),
        (1, "move", day(4), day(4), 1),
        (1, "stand", day(1), day(1), 1),
    ]


def test_resting_baseline_is_median_of_previous_four_weeks(ask):
    bpm_by_day = {n: 50 + n for n in range(1, 8)} | {8: 59, 29: 59, 31: 70, 33: 70}
    points = (
        make_daily_point("dailyRestingHeartRate", day(n), beatsPerMinute=bpm)
        for n, bpm in bpm_by_day.items()
    )
    result_df = ask(
        analyses.resting_heart_rate_baseline,
        google_pages=[make_page("daily-resting-heart-rate", *points)],
    )
    assert collect_sorted_rows(
        result_df, "date", "history_days", "baseline_bpm", "elevated"
    )[6:] == [
        (day(7), 6, None, None),
        (day(8), 7, 54, True),
        (day(29), 8, 54.5, False),
        (day(31), 7, 56, True),
        (day(33), 6, None, None),
    ]


def test_key_audit_distinguishes_duplicates_from_conflicts(ask):
    rows = [
        sample(at(), 60),
        sample(at(), 60, landed_at=at(9)),
        sample(at(1), 60),
        sample(at(1), None),
    ]
    result_df = ask(
        operations.heart_rate_key_audit,
        heart_rate_samples=[*rows, sample(at(1.5), 60), sample(None, 60)],
    )
    assert collect_sorted_rows(result_df) == [
        (1, at(), "unique", 2, 1, at(), at(9)),
        (1, at(1), "unique", 2, 2, at(), at()),
        (1, None, "not_null", 1, 1, at(), at()),
    ]


def test_backfill_aggregates_each_request_by_local_date(ask):
    requests = [
        {"request_id": 1, "start_date": day(1), "end_date": day(6), "chunk_days": 2},
        {"request_id": 2, "start_date": date.min, "end_date": day(2)},
    ]
    rows = [
        sample(at(), 60),
        sample(at(-60), 80, utc_offset_s=3600),
        sample(at(days=4), 90),
        sample(at(days=5), 99),
    ]
    result_df = ask(
        operations.heart_rate_rollup_backfill,
        rollup_requests=requests,
        heart_rate_samples=rows * 2,
    )
    assert collect_sorted_rows(result_df) == [
        (1, day(1), 1, 1, 2, 70, 60, 80),
        (1, day(5), 3, 1, 1, 90, 90, 90),
        (2, day(1), (day(1) - date.min) // timedelta(14) + 1, 1, 2, 70, 60, 80),
    ]


def test_monthly_percentiles_aggregate_across_days(ask):
    rows = [sample(at(hours=7 * n), 50 + n) for n in range(1, 101)] + [
        sample(at(), 255)
    ]
    result_df = ask(analyses.approx_heart_rate_percentiles, heart_rate_samples=rows)
    assert collect_sorted_rows(result_df) == [(1, day(1), 100, 55, 100, 145)]


def test_monthly_summary_combines_silver_and_bronze_tables(ask):
    pages = [
        make_daily_steps_page({3: 700, 2: 700, 1: 100}),
        make_page("sleep", night(1, 360), night(4, 480)),
        make_page(
            "daily-oxygen-saturation",
            make_oxygen_point(day(2), 94),
            make_oxygen_point(day(3), 91),
            make_oxygen_point(day(32), 95),
        ),
    ]
    result_df = ask(layers.lake_sql_monthly_summary, google_pages=pages)
    assert collect_sorted_rows(result_df) == [
        (1, day(1), 4, 1500, day(2), 7, 91),
        (1, day(32), 1, None, None, None, 95),
    ]


def test_rollup_calls_are_deduplicated_per_chunk(ask):
    requests = [{"start_date": day(18), "end_date": day(end)} for end in (32, 33)]
    calls_df = ask(operations.rollup_request_bodies, rollup_requests=requests)
    shared_call, last_call = collect_sorted_rows(
        calls_df, "chunk_start", "requests", "body"
    )
    assert (shared_call[:2], last_call[:2]) == ((day(18), 2), (day(32), 1))
    expected_range = {
        "start": {"date": make_civil_date(day(18))},
        "end": {"date": {"year": 2025, "month": 4, "day": 1}},
    }
    assert json.loads(shared_call[2]) == {"range": expected_range, "windowSizeDays": 1}


def test_latest_measure_falls_back_to_older_group_when_revision_removes_it(ask):
    original = make_scale_response(
        weighing(1, at(), 70_000),
        make_measure_group(2, (1, 72, 0), (54, 97, 0), when=at(9)),
    )
    revision = make_scale_response(make_measure_group(2, (11, 64, 0), when=at(9)))
    result_df = ask(
        streams.stream_withings_latest, withings_responses=[original, revision]
    )
    assert collect_sorted_rows(result_df) == [
        (1, "poids_kg", 1, at(), 70),
        (1, "pouls", 2, at(9), 64),
    ]


def test_arrivals_are_classified_as_new_duplicate_or_late(ask):
    arrivals = [
        (1, at(days=1)),
        (2, at(1, days=1)),
        (1, at(9, days=1)),
        (2, at(days=3)),
    ]
    rows = [
        make_synced_record("t", at(), at(), value, landed_at=landed_at)
        for value, landed_at in arrivals
    ]
    result_df = ask(streams.stream_records_first_arrivals, synced_records=rows)
    assert collect_sorted_rows(result_df) == [
        (day(2), "t", 2, 1, 1),
        (day(4), "t", 0, 1, 0),
    ]


def test_steps_are_joined_to_heart_rate_by_hour(ask):
    step_records = [
        make_synced_record(apple.STEPS, at(minutes=n), at(hours=9), steps)
        for n, steps in ((0, 10), (59, 5), (60, 7))
    ]
    samples = [
        sample(at(minutes=minute), bpm) for minute, bpm in ((1, 70), (2, 90), (120, 60))
    ]
    result_df = ask(
        streams.stream_steps_with_heart_rate,
        synced_records=step_records * 2,
        heart_rate_samples=samples,
    )
    assert collect_sorted_rows(result_df) == [
        (1, at(), 15, 2, 80),
        (1, at(hours=1), 7, 0, None),
    ]
