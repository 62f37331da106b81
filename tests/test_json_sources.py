"""Tests for parsing weather, scale and wearable payloads. The malformed payloads are synthetic."""

import hashlib
import json
import random
from dataclasses import replace

import pytest

from tests.building import (
    at,
    make_civil_date,
    make_daily_point,
    day,
    make_input_df,
    make_instant_point,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    make_measure_group,
    make_scale_response,
    make_weather_response,
)
from vitalstrata.sources import google, registry, weather, withings
from vitalstrata.sources import google_metrics as wearable
from vitalstrata.sources.entries import get_latest_rows

HOUR_TEXT = "2025-03-01T00:00:00Z|2025-03-01T01:00:00Z"


def sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def make_first_hour_point(payload_key: str, **fields) -> dict:
    return make_interval_point(payload_key, at(), at(hours=1), **fields)


def points(spark, metric: wearable.Metric, *pages: dict):
    return google.get_latest_points(make_input_df(spark, google.INPUT, pages), metric)


def test_payload_must_be_a_single_complete_json_object(spark):
    unreadable = [
        "<html>",
        '{"a": [1',
        '{"a": {"b": 1}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        "[{}]",
        "null",
        "7",
    ]
    unreadable += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"dataPoints": [{"steps": {"count": 007}}]}',
        '""',
    ]
    expected = dict.fromkeys(unreadable, "unreadable") | dict.fromkeys(
        [None, "", " \n\t"], "empty"
    )
    expected |= dict.fromkeys(
        [
            "{}",
            ' {"error": null}\n',
            '{"dataPoints": 5}',
            '{"a": 1, "a": 2, "dataPoints": {}}',
        ]
    )
    expected |= {
        '{"error": {"code": 429}}': "provider_error",
        '{"error": false}': "provider_error",
    }
    rows = [
        {"page_id": page_id, "data_type": "steps", "payload": payload}
        for page_id, payload in enumerate(expected)
    ]
    pages_df = make_input_df(spark, google.INPUT, rows)
    for parse in (google.verdicts, google.entries):
        actual = collect_sorted_rows(
            parse(pages_df), "landing_id", "reason", "rejected_text"
        )
        assert (
            dict(zip(expected, (reason for _, reason, _ in actual), strict=True))
            == expected
        )
        assert [payload for _, reason, payload in actual if reason] == [
            payload for payload in expected if expected[payload]
        ]


def test_fuzzed_pages_are_accepted_iff_they_are_valid_json_objects(spark):
    def count_points(payload: str) -> int | None:
        try:
            document = json.loads(payload)
        except ValueError:
            return None
        data_points = document.get("dataPoints")
        return len(data_points) if isinstance(data_points, list) else 0

    rng, payloads = random.Random(4), []
    valid_payload = make_page(
        "steps",
        make_first_hour_point("steps", count=1.5),
        {"steps": {"count": [1, {}]}},
        {},
    )["payload"]
    for _ in range(3000):
        start = rng.randrange(len(valid_payload))
        mutation = rng.choice(["", "", *'{}[]",:\\ 0e', "null", "[]", "{}", "7,"])
        payloads.append(
            valid_payload[:start]
            + mutation
            + valid_payload[start + rng.choice([0, 1, 1, 2, 9, 40]) :]
        )
    rows = [
        {"page_id": page_id, "data_type": "steps", "payload": payload}
        for page_id, payload in enumerate(payloads)
    ]
    entries_df = google.entries(
        make_input_df(spark, google.INPUT, rows), [wearable.STEPS]
    ).filter("reason IS NULL")
    expected = [
        (page_id, count)
        for page_id, count in enumerate(map(count_points, payloads))
        if count is not None
    ]
    assert (
        collect_sorted_rows(entries_df.groupBy("landing_id").agg({"position": "count"}))
        == expected
    )


def test_weather_arrays_align_with_dates(spark):
    response = make_weather_response(
        [day(1), "2025-02-30", day(3)],
        highs=[9.5, 1],
        lows=[1, 2, 3, 4],
        pressure="none",
    )
    entries_df = weather.entries(make_input_df(spark, weather.INPUT, [response]))
    assert collect_sorted_rows(get_latest_rows(entries_df, weather.DAILY)) == [
        (1, day(1), 9.5, 1.0, None, None, 48.5, 2.25),
        (1, day(3), None, 3.0, None, None, 48.5, 2.25),
    ]
    assert collect_sorted_rows(
        entries_df.filter("reason IS NOT NULL"), "position", "reason"
    ) == [(2, "missing_key")]


def test_weather_values_of_wrong_type_become_null_without_shifting_others(spark):
    response = make_weather_response(
        [day(n) for n in range(1, 7)], highs=[" 4 ", "1d", True, {}, [1], 6]
    )
    entries_df = weather.entries(make_input_df(spark, weather.INPUT, [response]))
    assert [
        high for _, high in collect_sorted_rows(entries_df, "date", "temp_max")
    ] == [4.0, None, None, None, None, 6.0]


def test_latest_weather_version_replaces_entire_row(spark):
    responses = [
        make_weather_response(
            [day(1), day(1)], highs=[7, None], lows=[1, 2], landed_at=at(days=1)
        ),
        make_weather_response([day(1), day(2)], highs=[5, 6], lows=[0, 0]),
        make_weather_response([day(1)], highs=[30], location_id=2),
    ]
    daily_df = get_latest_rows(
        weather.entries(make_input_df(spark, weather.INPUT, responses)), weather.DAILY
    )
    expected = [(1, day(1), None, 2.0), (1, day(2), 6.0, 0.0), (2, day(1), 30.0, None)]
    assert (
        collect_sorted_rows(daily_df, "location_id", "date", "temp_max", "temp_min")
        == expected
    )


def test_scale_measure_groups_are_pivoted_to_wide_rows(spark):
    response = make_scale_response(
        make_measure_group(
            2**62 + 1, (1, 60, 0), (1, 6825, -2), (11, 7, 1), (999, 1, 0)
        ),
        make_measure_group(2, (1, 60, 0), (1, None, 0), date=0, category=None),
        make_measure_group(3, (1, 80, 0), (11, 50, 0)),
        make_measure_group(3, measures=None),
        make_measure_group(4, (1, 55, 0), category=2),
        make_measure_group(None, (1, 55, 0)),
    )
    error_responses = [
        make_scale_response(make_measure_group(5, (1, 1, 0)), status=status)
        for status in (401, None)
    ]
    entries_df = withings.entries(
        make_input_df(spark, withings.INPUT, [response, *error_responses])
    )
    assert collect_sorted_rows(
        get_latest_rows(entries_df, withings.MEASURE_GROUPS),
        "grpid",
        "date",
        "poids_kg",
        "pouls",
    ) == [
        (2, None, None, None),
        (3, day(1), None, None),
        (2**62 + 1, day(1), 68.25, 70.0),
    ]
    rejected = collect_sorted_rows(
        entries_df.filter("reason IS NOT NULL"), "reason", "error_code"
    )
    assert rejected == [
        ("missing_key", None),
        ("provider_error", 401),
        ("provider_error", None),
    ]


def test_extraction_window_lookback_is_exactly_730_days(spark):
    groups = [
        make_measure_group(n, (99, 1, 0), (1, 70, 0), when=at(n, days=-730))
        for n in (-1, 0, 1)
    ]
    responses = [
        make_scale_response(*groups, response_id=n, landed_at=at(n / 2))
        for n in (0, 0, 1)
    ]
    window_df = withings.select_extraction_window(
        make_input_df(spark, withings.INPUT, responses)
    )
    assert collect_sorted_rows(window_df, "response_id", "group_no", "measure_no") == [
        (0, 2, 2),
        (0, 3, 2),
        (1, 3, 2),
    ]


def test_unnamed_step_points_are_hashed_with_raw_count_text(spark):
    json_literals = ["12.50", "3e0", "7", '" 7 "', "null"]
    template = make_page("steps", make_first_hour_point("steps", name="", count="?"))
    pages = [
        template | {"payload": template["payload"].replace('"?"', literal)}
        for literal in json_literals
    ]
    counts = {"12.50": 12, "3e0": 3, "7": 7, " 7 ": 7, "None": None}
    expected = {
        sha1(f"steps|{HOUR_TEXT}|{raw_count}"): count
        for raw_count, count in counts.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                points(spark, wearable.STEPS, *pages), "data_point_id", "count"
            )
        )
        == expected
    )


def test_interval_points_are_deduplicated_by_interval_and_category(spark):
    zones = [("PEAK", 1), ("CARDIO", 2), ("PEAK", "3")]
    data_points = [
        make_first_hour_point(
            "activeZoneMinutes", heartRateZone=zone, activeZoneMinutes=value
        )
        for zone, value in zones
    ]
    points_df = points(
        spark, wearable.ZONE_MINUTES, make_page("active-zone-minutes", *data_points)
    )
    assert collect_sorted_rows(points_df, "value", "data_point_id") == [
        (2.0, sha1(f"activeZoneMinutes|{HOUR_TEXT}|CARDIO")),
        (3.0, sha1(f"activeZoneMinutes|{HOUR_TEXT}|PEAK")),
    ]


def test_weight_points_are_hashed_with_parsed_grams(spark):
    data_points = [
        make_instant_point("weight", at(), weightGrams=grams)
        for grams in ("68250", 68250.0, "6.825e4")
    ]
    points_df = points(spark, wearable.WEIGHT, make_page("weight", *data_points))
    assert collect_sorted_rows(points_df, "data_point_id", "weight_kg") == [
        (sha1("weight|2025-03-01T00:00:00Z|68250.0"), 68.25)
    ]


def test_fields_of_wrong_type_become_null_without_dropping_the_point(spark):
    malformed_point = {
        "name": "odd",
        "dataSource": {"platform": 3},
        "distance": {"interval": [1], "millimeters": {"a": 1}},
    }
    pages = [
        make_page(
            "distance",
            5,
            malformed_point,
            {"name": 12},
            make_first_hour_point("distance", name="sound", millimeters=9),
        )
    ]
    assert collect_sorted_rows(
        points(spark, wearable.DISTANCE, *pages),
        "platform",
        "start_time",
        "value",
        "data_point_id",
    ) == [
        ("WATCH", at(), 9.0, "sound"),
        (None, None, None, sha1("distance|None|None|None")),
        (None, None, None, "odd"),
    ]


def test_parses_exercise_fields(spark):
    summary = {
        "caloriesKcal": 310,
        "distanceMillimeters": "5120500",
        "steps": "6.1e3",
        "activeZoneMinutes": "--",
    }
    fields = {
        "displayName": "Vélo",
        "activeDuration": "95.600s",
        "metricsSummary": summary,
    }
    point = make_first_hour_point("exercise", offset="-18000s", **fields)
    points_df = points(spark, wearable.EXERCISE, make_page("exercise", point)).select(
        *wearable.EXERCISE.table.columns
    )
    common_values = (
        1,
        sha1(f"exercise|{HOUR_TEXT}"),
        "WATCH",
        at(),
        -18000,
        at(hours=1),
    )
    assert collect_sorted_rows(points_df) == [
        (*common_values, None, "Vélo", 95, 310.0, 5120.5, 6100, None, None)
    ]


def test_daily_points_without_a_date_are_rejected(spark):
    rollup = {
        "civilStartTime": {"date": make_civil_date(day(2))},
        "heartRate": {"beatsPerMinuteMin": 44.9},
    }
    pages = [
        make_page("heart-rate", rollup, {"civilStartTime": {"date": {"year": 2025}}}),
        make_page(
            "daily-resting-heart-rate",
            make_daily_point("dailyRestingHeartRate", day(1), beatsPerMinute="58.5"),
            None,
        ),
        make_page("Steps", make_first_hour_point("steps", count=1)),
    ]
    entries_df = google.entries(make_input_df(spark, google.INPUT, pages))
    assert collect_sorted_rows(
        entries_df, "date", "resting_bpm", "min_bpm", "accepted", "reason"
    ) == [
        (day(1), 58.5, None, True, None),
        (day(2), None, 44, True, None),
        *[(None, None, None, False, "missing_key")] * 2,
    ]


def test_new_metric_requires_only_a_metric_definition(spark):
    climbed_field = wearable.Field("climbed", "up.n")
    floors_metric = wearable.Metric(
        "floors", "floors", wearable.TimeShape.INTERVAL, "floors", (climbed_field,)
    )
    points_df = points(
        spark,
        floors_metric,
        make_page("floors", make_first_hour_point("floors", up={"n": "4"})),
    )
    assert collect_sorted_rows(points_df, "start_time", "climbed") == [(at(), 4.0)]


def test_conflicting_types_for_a_shared_column_raise(spark):
    conflicting_metric = replace(
        wearable.BODY_FAT,
        fields=(wearable.Field("value", "percentage", wearable.TEXT),),
    )
    with pytest.raises(ValueError, match="another kind"):
        google.entries(
            make_input_df(spark, google.INPUT, []),
            [wearable.DISTANCE, conflicting_metric],
        )


def test_registered_metrics_can_share_a_data_type_and_use_latest_point_version(spark):
    common_fields = {
        "data_type": "lab's",
        "shape": "instant",
        "value_key": "lab result",
    }
    definitions = [
        common_fields | {"metric": "low", "value_path": "range.low", "factor": 0.5},
        common_fields | {"metric": "whole", "value_path": "range", "factor": 1.0},
        common_fields
        | {
            "metric": "ignored",
            "value_path": "range.low",
            "factor": 1.0,
            "shape": "spiral",
        },
    ]
    data_points = [
        make_instant_point("lab result", at(), range={"low": low})
        for low in (4, "4.0", 10)
    ]
    data_points += [
        make_instant_point("lab result", at(), "moved", range={"low": 99}),
        {"name": "moved"},
    ]
    pages_df = make_input_df(
        spark,
        google.INPUT,
        [{"data_type": "lab's", "payload": json.dumps({"dataPoints": data_points})}],
    )
    latest_df = get_latest_rows(
        registry.entries(pages_df, make_input_df(spark, registry.INPUT, definitions)),
        registry.POINTS,
    )
    expected = [(1, "low", day(1), 2, 7.0, 3.5), (1, "whole", day(1), 1, None, None)]
    assert collect_sorted_rows(registry.summarize_daily(latest_df)) == expected

    empty_df = get_latest_rows(
        registry.entries(pages_df, make_input_df(spark, registry.INPUT, [])),
        registry.POINTS,
    )
    assert (empty_df.dtypes, empty_df.count()) == (latest_df.dtypes, 0)
