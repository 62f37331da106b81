"""Tests for date coverage and metric values in the silver and gold daily tables."""

from datetime import timedelta, timezone

from tests.building import (
    at,
    day,
    export,
    make_instant_point,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    make_scale_response,
    session,
    make_timed_element,
    make_weather_response,
    weighing,
)
from vitalstrata.plans import silver, unstored
from vitalstrata.queries import layers
from vitalstrata.sources import apple, google, weather, withings
from vitalstrata.sources.google_metrics import EXERCISE


def non_null_metrics_by_date(daily_df) -> dict:
    """Return a mapping from each date to its non-null metrics."""
    rows = daily_df.drop("subject_id").toArrow().to_pylist()
    return {
        row.pop("date"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    }


def test_google_daily_metrics_use_local_dates_and_are_not_zero_filled(landing):
    def make_activity_level(level: str, start):
        return make_interval_point(
            "activityLevel",
            start,
            start + timedelta(seconds=20),
            activityLevelType=level,
        )

    landing.land(
        google.INPUT,
        [
            make_page(
                "steps",
                make_interval_point(
                    "steps", at(hours=23), at(hours=25), offset=None, count=10
                ),
            ),
            make_page("steps", {"steps": {"count": 3}}),
            make_page(
                "distance",
                make_interval_point(
                    "distance",
                    at(hours=23),
                    at(hours=25),
                    offset="3600s",
                    millimeters=2.5e6,
                ),
            ),
            make_page(
                "activity-level",
                make_activity_level("VERY_ACTIVE", at(50)),
                make_activity_level("SEDENTARY", at(days=4)),
            ),
            make_page(
                "sedentary-period",
                make_interval_point("sedentaryPeriod", at(120, days=1), at(days=1)),
            ),
            make_page(
                "weight",
                *(
                    make_instant_point("weight", at(grams), weightGrams=grams)
                    for grams in (70_000, 71_000)
                ),
            ),
            make_page("exercise", session("alone", at(days=9), 30)),
        ],
    )
    assert non_null_metrics_by_date(unstored.google_days(landing.inputs)) == {
        day(1): {"steps": 10, "very_active_minutes": 1, "weight_kg": 70.5},
        day(2): {
            "distance_km": 2.5,
            "sedentary_periods_count": 1,
            "sedentary_minutes": -2,
        },
        day(5): {},
        None: {"steps": 3},
    }


def test_apple_daily_metrics_use_recorded_local_dates_and_require_supported_type(
    landing,
):
    def make_record(
        record_type: str, start, value: object, **attributes: object
    ) -> str:
        return make_timed_element(
            "Record",
            start,
            start + timedelta(minutes=90),
            type=record_type,
            value=value,
            **attributes,
        )

    just_after_midnight = at(minutes=-110).astimezone(timezone(timedelta(hours=2)))
    export_row = export(
        *(
            make_record(apple.STEPS, just_after_midnight, 100, sourceName=device)
            for device in ("Phone", "Watch")
        ),
        *(make_record(apple.HEART_RATE, at(), bpm) for bpm in (50, 70, "n/a")),
        make_record(apple.SLEEP, at(), "DeeplyAsleep"),
        make_record(apple.DISTANCE, at(days=1), "n/a"),
        make_record(apple.SLEEP, at(days=2), "InBed, not asleep"),
        make_record(apple.ENERGY, at(days=3), 9),
    )
    landing.land(apple.INPUT_TABLE, [export_row])
    heart_rate_metrics = {
        "avg_heart_rate": 60.0,
        "min_heart_rate": 50.0,
        "max_heart_rate": 70.0,
    }
    expected = {
        day(1): {"steps": 200.0, "sleep_hours": 1.5, **heart_rate_metrics},
        day(2): {},
    }
    assert non_null_metrics_by_date(unstored.apple_days(landing.inputs)) == expected


def test_session_duration_uses_active_duration_without_rounding(landing):
    landing.land(
        google.INPUT,
        [
            make_page(
                "exercise",
                make_interval_point("exercise", at(), at(hours=1), activeDuration="7s"),
            )
        ],
    )
    sessions_df = silver.google_exercise(
        unstored.read_google_points(landing.inputs, EXERCISE)
    )
    assert collect_sorted_rows(sessions_df, "duration_minutes") == [(7 / 60,)]


def test_daily_overview_joins_sources_into_separate_columns(spark, landing):
    landing.land("subjects", [{"subject_id": 1, "location_id": 1}])
    landing.land(
        google.INPUT,
        [make_page("steps", make_interval_point("steps", at(), at(60), count=10))],
    )
    landing.land(
        apple.INPUT_TABLE,
        [
            export(
                make_timed_element("Record", at(), at(60), type=apple.STEPS, value=12)
            )
        ],
    )
    landing.land(
        withings.INPUT,
        [
            make_scale_response(
                weighing(1, at(days=1), 70_000), weighing(2, at(days=1), 71_000)
            )
        ],
    )
    landing.land(weather.INPUT, [make_weather_response([day(1), day(3)], highs=[9, 9])])
    assert non_null_metrics_by_date(
        layers.gold_daily_overview(spark, str(landing.folder))
    ) == {
        day(1): {
            "google_steps": 10,
            "apple_steps": 12.0,
            "location_id": 1,
            "temp_max": 9.0,
        },
        day(2): {"scale_weight_kg": 70.5, "location_id": 1},
    }
