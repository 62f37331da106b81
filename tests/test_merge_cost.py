"""Merges and micro-batches scan and rewrite only the affected folders."""

from collections import defaultdict

import pytest

from tests.building import (
    at,
    day,
    make_synced_record,
    make_input_df,
    make_page,
    collect_sorted_rows,
    sample,
    make_scale_response,
    session,
    make_weather_response,
    weighing,
)
from vitalstrata.lake import Table
from vitalstrata.plans import bronze, gold, loads, refresh, silver
from vitalstrata.queries import streams
from vitalstrata.sources import google, heart_rate, records, weather, withings
from vitalstrata.streaming import landings, readings

WEEK_DATES = [day(n) for n in range(1, 8)]


@pytest.fixture(autouse=True)
def one_folder_per_zone(monkeypatch):
    """Simulate a large table, where each day's data fills its own folder."""
    monkeypatch.setattr("vitalstrata.lake.table.FOLDER_ROWS", 1)


@pytest.fixture
def scanned(monkeypatch) -> dict[str, set[str]]:
    """Track, per table, the version 1 folders scanned since the returned dict was last cleared."""
    scanned_folders = defaultdict(set)
    original_scan = Table._scan

    def scan_spy(table: Table, schema, folders):
        scanned_folders[table.spec.full_name] |= {
            folder for folder in folders if folder.startswith("v1-")
        }
        return original_scan(table, schema, folders)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_folders


def count_rewritten_folders(table: Table) -> tuple[int, int]:
    """Return the (removed, added) folder counts for the latest write."""
    current_version = table.version()
    before = set(table.version(current_version.number - 1).folders)
    after = set(current_version.folders)
    return len(before - after), len(after - before)


def test_full_history_reload_rewrites_only_the_changed_day(spark, lake):
    def load(response_id: int, highs: list[float]) -> None:
        response = make_weather_response(
            WEEK_DATES, highs, response_id=response_id, landed_at=at(response_id)
        )
        bronze.load(
            lake,
            bronze.WEATHER,
            weather.entries(make_input_df(spark, weather.INPUT, [response])),
        )

    table = lake.table(weather.DAILY)
    for _ in range(2):
        load(1, [5] * 7)
    assert [
        count_rewritten_folders(lake.open(name)) for name in lake.table_names()
    ] == [(0, 0)] * 3
    load(3, [5] * 6 + [9])
    assert count_rewritten_folders(table) == (1, 1)
    load(2, [7] * 7)
    assert count_rewritten_folders(table) == (0, 0)
    expected = [(5, 3)] * 6 + [(9, 3)]
    assert (
        collect_sorted_rows(table.read_with_latest_lineage(), "temp_max", "landing_id")
        == expected
    )
    lake.open(weather.DAILY.full_name).compact()
    assert collect_sorted_rows(table.read(), "temp_max", "landing_id") == expected


def test_single_day_upsert_with_hashed_keys_touches_only_that_day_after_initial_load(
    spark, lake, scanned
):
    def upsert_days(days: range, unit: str) -> None:
        rows = [
            make_synced_record("t", at(days=n), at(days=n), value, unit_name=unit)
            for n in days
            for value in range(9)
        ]
        table.upsert(
            records.with_record_id(make_input_df(spark, records.INPUT, rows)),
            records.LATEST_DELIVERY_ORDER,
        )

    table = lake.table(loads.SYNCED_RECORDS)
    upsert_days(range(7), "km")
    upsert_days(range(3, 4), "mi")
    assert (len(scanned[table.spec.full_name]), count_rewritten_folders(table)) == (
        1,
        (1, 1),
    )
    assert collect_sorted_rows(table.read().groupBy("unit_name").count()) == [
        ("km", 54),
        ("mi", 9),
    ]


def test_already_loaded_landings_do_not_trigger_a_rescan(spark, lake, scanned):
    def load(*responses: dict) -> list[tuple]:
        scanned.clear()
        bronze.load(
            lake,
            bronze.WEATHER,
            weather.entries(make_input_df(spark, weather.INPUT, responses)),
        )
        scan_counts.append(len(scanned[weather.DAILY.full_name]))
        return [
            row[1:]
            for row in collect_sorted_rows(
                lake.read(weather.DAILY), "date", "temp_max", "temp_min"
            )
        ]

    scan_counts = []
    history = make_weather_response(WEEK_DATES, [5] * 7, response_id=1)
    revision = make_weather_response(
        WEEK_DATES[-1:], [9], response_id=2, landed_at=at(days=1)
    )
    replaced_history = make_weather_response(WEEK_DATES, lows=[5] * 7, response_id=1)
    assert load(history) == load(history) == [(5, None)] * 7
    assert load(history, revision) == [(5, None)] * 6 + [(9, None)]
    assert load(replaced_history, revision) == [(None, 5)] * 6 + [(9, None)]
    assert load(history) == [(5, None)] * 6 + [(9, None)]
    # Only six version 1 folders remain after the revision rewrites the seventh.
    assert scan_counts == [0, 0, 1, 6, 0]


@pytest.mark.parametrize("bulk_ratio", [0, 100])
def test_merge_resolves_multiple_key_versions_against_stored_and_resent_rows(
    spark, lake, monkeypatch, bulk_ratio
):
    monkeypatch.setattr("vitalstrata.lake.table.BULK_RATIO", bulk_ratio)
    table = lake.table(weather.DAILY)
    batches = [
        ({1: 5}, (5, 1)),
        ({2: 6, 3: 7, 4: 8, 9: 5}, (5, 9)),
        ({7: 1, 8: 2}, (5, 9)),
        ({10: 5, 11: 3}, (3, 11)),
    ]
    for highs, expected in batches:
        responses = [
            make_weather_response(WEEK_DATES[:1], [high], response_id=response_id)
            for response_id, high in highs.items()
        ]
        bronze.load(
            lake,
            bronze.WEATHER,
            weather.entries(make_input_df(spark, weather.INPUT, responses)),
        )
        assert collect_sorted_rows(
            table.read_with_latest_lineage(), "temp_max", "landing_id"
        ) == [expected]


def test_new_keys_are_appended_without_rewrite(spark, lake):
    for location_id in (1, 2):
        response_df = make_input_df(
            spark,
            weather.INPUT,
            [make_weather_response(WEEK_DATES[:2], location_id=location_id)],
        )
        bronze.merge(lake, weather.entries(response_df), [weather.DAILY])
    assert count_rewritten_folders(lake.table(weather.DAILY)) == (0, 2)


def test_small_merges_are_compacted_without_rewriting_the_large_folder(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("vitalstrata.lake.table.FOLDERS_PER_ZONE", 2)
    table = lake.table(readings.SAMPLES)
    for seconds in (range(50), *([n] for n in range(50, 55))):
        table.insert_missing(
            make_input_df(spark, heart_rate.INPUT, [sample(at(n), 60) for n in seconds])
        )
    assert sorted(folder[:2] for folder in table.version().folders) == ["v1", "v6"]
    assert collect_sorted_rows(table.read(), "sample_time") == [
        (at(n),) for n in range(55)
    ]
    assert collect_sorted_rows(
        table.changes(table.version(5), table.version()), "sample_time"
    ) == [(at(54),)]


def test_batch_with_late_arriving_sample_scans_only_the_two_affected_days(
    lake, landing, scanned
):
    for timestamps in ([at(days=n) for n in range(9)], [at(60), at(60, days=8)]):
        scanned.clear()
        landing.land(
            heart_rate.INPUT, [sample(timestamp, 60) for timestamp in timestamps]
        )
        readings.HEART_RATE_HOURLY.catch_up(lake, landing.inputs)
    assert [len(folders) for folders in scanned.values()] == [2, 2]
    assert [
        row[1]
        for row in collect_sorted_rows(
            lake.read(readings.HOURLY), "hour_start", "samples"
        )
    ] == [2, *[1] * 7, 2]


@pytest.mark.parametrize(
    ("job", "landed"),
    [
        (
            landings.BODY_MEASURES,
            lambda value, **kwargs: make_scale_response(
                weighing(1, at(), value), **kwargs
            ),
        ),
        (
            landings.EXERCISE_MINUTES,
            lambda value, **kwargs: make_page(
                "exercise", session("s", at(), value), **kwargs
            ),
        ),
    ],
    ids=[withings.INPUT, google.INPUT],
)
def test_revision_for_one_subject_scans_only_their_bucket(
    lake, landing, scanned, job, landed
):
    for value, subject_ids in ((30, range(8)), (45, [5])):
        scanned.clear()
        landing.land(
            *job.absorb,
            [landed(value, subject_id=subject_id) for subject_id in subject_ids]
        )
        job.catch_up(lake, landing.inputs)
    assert max(len(folders) for folders in scanned.values()) == 1
    assert count_rewritten_folders(lake.table(job.derived[-1].table)) == (1, 1)


def test_resent_day_reports_latest_response_id_without_rewrite(spark, lake, landing):
    for response_id in (1, 2):
        landing.land(
            weather.INPUT,
            [make_weather_response(WEEK_DATES[:1], [5], response_id=response_id)],
        )
        daily_df = streams.stream_weather_reingest(spark, str(landing.folder), lake)
    assert collect_sorted_rows(daily_df, "response_id", "temp_max") == [(2, 5)]
    assert [
        count_rewritten_folders(lake.table(table))
        for table in (weather.DAILY, silver.WEATHER_DAILY)
    ] == [(0, 0)] * 2


def test_stream_resumes_after_refresh_with_same_schema_and_no_rebuild(lake, landing):
    landing.land(weather.INPUT, [make_weather_response(WEEK_DATES, [5] * 7)])
    landing.land(google.INPUT, [make_page("exercise", session("s", at(), 30))])
    refresh.build(lake, landing.inputs, [bronze.WEATHER, bronze.GOOGLE])
    for job, model in (
        (landings.WEATHER, silver.WEATHER_DAILY),
        (landings.EXERCISE_MINUTES, gold.EXERCISE_MINUTES),
    ):
        refreshed_schema = lake.read(model).schema
        job.catch_up(lake, landing.inputs)
        assert (
            lake.read(model).schema,
            count_rewritten_folders(lake.table(model)),
        ) == (refreshed_schema, (0, 0))
