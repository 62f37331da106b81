"""Test that an incremental refresh parses only the days whose landings changed and counts the changed rows."""

import os

import pytest

from tests.building import (
    at,
    day,
    element,
    export,
    make_input_df,
    collect_sorted_rows,
    make_scale_response,
    make_weather_response,
)
from vitalstrata.lake import TableSpec
from vitalstrata.operators.frames import create_local_df
from vitalstrata.plans import bronze, loads, refresh, reports
from vitalstrata.sources import apple, weather, withings


@pytest.fixture
def parsed(monkeypatch) -> list[list[int]]:
    """Record the landing IDs parsed by each load."""
    parsed_ids, original_merges = [], bronze._merges

    def spy(lake, entries, tables, run):
        parsed_ids.append(
            sorted(
                {
                    landing_id
                    for (landing_id,) in collect_sorted_rows(entries, "landing_id")
                }
            )
        )
        return original_merges(lake, entries, tables, run)

    monkeypatch.setattr(bronze, "_merges", spy)
    return parsed_ids


def test_parses_only_new_days_and_days_with_late_landings(
    landing, lake, parsed, monkeypatch
):
    def land_and_build(*responses: dict) -> None:
        landing.land(weather.INPUT, responses)
        refresh.build(lake, landing.inputs, [bronze.WEATHER])

    # The malformed payload is synthetic test data.
    land_and_build(
        make_weather_response([day(1)], [5], response_id=1),
        {"response_id": 2, "payload": "{"},
    )
    land_and_build(
        make_weather_response([day(2)], [6], response_id=3, landed_at=at(days=1))
    )
    land_and_build(make_weather_response([day(1)], [7], response_id=4))
    assert parsed == [[1, 2], [3], [1, 2, 4]]
    monkeypatch.setattr(bronze, "PARSER_VERSION", bronze.PARSER_VERSION + 1)
    land_and_build()
    assert parsed[-1] == [1, 2, 3, 4]
    assert collect_sorted_rows(lake.read(weather.DAILY), "date", "temp_max") == [
        (day(1), 7),
        (day(2), 6),
    ]
    assert collect_sorted_rows(lake.read(bronze.WEATHER.quarantine), "landing_id") == [
        (2,)
    ]
    assert collect_sorted_rows(lake.read(bronze.WEATHER.receipts), "landing_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_export_is_reparsed_when_content_changes_with_same_mtime(
    lake, tmp_path, parsed
):
    export_path = tmp_path / "exports/subject_id=7/export_id=1/export.xml"
    export_path.parent.mkdir(parents=True)
    for hours in (8, 8, 9):
        export_path.write_text(
            export(
                element("ActivitySummary", dateComponents=day(1), appleStandHours=hours)
            )["payload"]
        )
        os.utime(export_path, (at().timestamp(),) * 2)
        status_df = loads.load_export_folder(lake, str(tmp_path / "exports"))
        assert collect_sorted_rows(status_df, "status", "summaries") == [("loaded", 1)]
        assert collect_sorted_rows(lake.read(apple.ACTIVITY), "stand_hours") == [
            (hours,)
        ]
    assert parsed == [[1], [], [1]]


def test_strict_load_raises_on_previously_loaded_error_response(spark, lake):
    responses_df = make_input_df(
        spark, withings.INPUT, [make_scale_response(status=503)]
    )
    bronze.load_landings(lake, bronze.WITHINGS, responses_df)
    with pytest.raises(bronze.ProviderError, match="503"):
        bronze.load_landings(lake, bronze.WITHINGS, responses_df, strict=True)


def test_diff_tables_matches_null_keys_and_tolerates_rounding_errors(spark, lake):
    spec = TableSpec("silver", "days", ("id", "date"))
    schema = "id bigint, date date, amount double, note string"
    old_rows = [
        (1, None, 1.0, "a"),
        (2, None, None, "a"),
        (3, day(1), 1.0, None),
        (4, day(1), 1.0, "a"),
        (5, None, 1.0, ""),
    ]
    new_rows = [
        (1, None, 1 + 1e-10, "a"),
        (2, None, 0.0, "a"),
        (3, day(1), 1.0, ""),
        (4, None, 1.0, "a"),
        old_rows[-1],
    ]
    lake.store(spec, create_local_df(spark, old_rows, schema))
    old_versions = lake.versions([spec])
    lake.store(
        spec, create_local_df(spark, [*new_rows, (None, None, None, None)], schema)
    )
    assert collect_sorted_rows(reports.diff_tables(lake, old_versions)) == [
        ("silver", "days", 5, 6, 2, 1, 2)
    ]
