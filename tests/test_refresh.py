"""Test loads, refreshes and the CLI on a small landing zone with injected data errors."""

import re
from dataclasses import replace
from itertools import count

import pytest

from tests.building import (
    at,
    make_daily_point,
    day,
    make_synced_record,
    element,
    export,
    make_input_df,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    make_measure_group,
    make_scale_response,
    session,
    make_timed_element,
    make_weather_response,
    weighing,
)
from tests.comparing import assert_same_rows
from vitalstrata.cli import main
from vitalstrata.lake import Lake
from vitalstrata.operators.frames import create_local_df
from vitalstrata.plans import (
    bronze,
    gold,
    loads,
    pivot,
    refresh,
    reports,
    screening,
    silver,
)
from vitalstrata.plans.model import evaluate_checks
from vitalstrata.sources import apple, google, records, weather, withings
from vitalstrata.sources.inputs import Inputs


def make_steps_page(steps: int, **columns) -> dict:
    return make_page(
        "steps",
        make_interval_point("steps", at(), at(60), "walk", count=steps),
        **columns,
    )


@pytest.fixture
def landed(landing):
    """Land four subjects: 1 is valid, 2 has an undated weigh-in, 3 an untyped session and undated record, 4 no data."""
    landing.land(
        "subjects", [{"subject_id": subject_id} for subject_id in (1, 2, 3, 4)]
    )
    landing.land(
        weather.INPUT,
        [make_weather_response([day(2), day(1)], highs=[11.4, 9], lows=[2.2, None])],
    )
    undated_response = make_scale_response(make_measure_group(2, date=0), subject_id=2)
    landing.land(
        withings.INPUT,
        [make_scale_response(weighing(1, at(), 70_000)), undated_response],
    )
    exercise_types = {1: "RUNNING", 2: "RUNNING", 3: None}
    sessions = [
        make_page(
            "exercise", session("s", at(), 30, exercise_type), subject_id=subject_id
        )
        for subject_id, exercise_type in exercise_types.items()
    ]
    landing.land(google.INPUT, [make_steps_page(100), *sessions])
    return landing


def land_exports(landing) -> None:
    valid_export = export(
        make_timed_element("Record", at(), at(60), type=apple.STEPS, value=5)
    )
    undated_export = export(element("Record", type=apple.STEPS), subject_id=3)
    landing.land(
        apple.INPUT_TABLE,
        [
            valid_export,
            undated_export,
            {"subject_id": 2, "payload": valid_export["payload"][:-9]},
        ],
    )


def test_cli_refreshes_and_queries_lake(spark, landed, lake, tmp_path, capsys):
    land_exports(landed)
    command = ["refresh", "--input", str(landed.folder), "--lake", lake.root]
    assert main([*command, "--source", withings.INPUT, "--strict"]) == 1
    assert "withings_measures.date not_null: 1" in capsys.readouterr().err

    assert main([*command, "--overview", "--output", str(tmp_path / "report")]) == 0
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df.groupBy("layer").count()) == [
        ("bronze", 18),
        ("gold", 1),
        ("silver", 7),
    ]
    expected_failures = [
        ("google_health_exercise_minutes_by_type", 3),
        ("health_daily", 2),
        ("withings_measures", 2),
    ]
    assert (
        collect_sorted_rows(
            report_df.filter("NOT checks_passed"), "table_name", "row_count"
        )
        == expected_failures
    )

    assert collect_sorted_rows(
        lake.read(gold.DAILY_OVERVIEW), "google_steps", "apple_steps"
    ) == [(100, 5.0)]
    assert main(["check", "--lake", lake.root]) == 1
    captured = capsys.readouterr()
    assert len(re.findall("unique|not_null", captured.out)) == 17
    assert "health_daily.date not_null: 1" in captured.err
    assert (
        main(
            [
                "sql",
                "--lake",
                lake.root,
                "SELECT max(temp_range) FROM silver.weather_daily",
            ]
        )
        == 0
    )
    assert "9.2" in capsys.readouterr().out
    assert [row.date for row in silver.WEATHER_DAILY.presented(lake).collect()] == [
        day(1),
        day(2),
    ]
    for model in (silver.APPLE_DAILY, silver.WITHINGS_MEASURES):
        assert [row.date for row in model.presented(lake).collect()] == [day(1), None]


def test_refresh_loads_new_and_overwritten_export_files_and_reports_changes(
    spark, landing, lake, tmp_path
):
    def write_export_and_refresh(
        report_name: str, *stand_hours: tuple[int, int]
    ) -> list[tuple]:
        summaries = (
            element("ActivitySummary", dateComponents=day(n), appleStandHours=h)
            for n, h in stand_hours
        )
        export_path.write_text(export(*summaries)["payload"])
        path_args = [
            "--input",
            str(landing.folder),
            "--lake",
            lake.root,
            "--output",
            str(tmp_path / report_name),
        ]
        assert (
            main(
                [
                    "refresh",
                    *path_args,
                    "--source",
                    apple.INPUT_TABLE,
                    "--strict",
                    "--changes",
                ]
            )
            == 0
        )
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / report_name)).filter(
                "layer = 'silver' AND rows_after > 0"
            )
        )

    export_path = (
        landing.folder
        / apple.INPUT_TABLE
        / "subject_id=7/export_id=1/landed_at=2025-03-02T00%3A00%3A00Z/export.xml"
    )
    export_path.parent.mkdir(parents=True)
    landing.land(
        apple.INPUT_TABLE,
        [export(make_timed_element("Record", at(), at(60), type=apple.STEPS, value=5))],
    )
    assert write_export_and_refresh("first", (1, 8), (2, 9), (3, 10)) == [
        ("silver", "health_activity_summary", 0, 3, 3, 0, 0),
        ("silver", "health_daily", 0, 1, 1, 0, 0),
    ]
    assert write_export_and_refresh("second", (3, 12), (2, 9), (4, 1)) == [
        ("silver", "health_activity_summary", 3, 4, 1, 0, 1),
        ("silver", "health_daily", 1, 1, 0, 0, 0),
    ]


def test_strict_refresh_skips_tables_downstream_of_failure(landed, lake):
    def refresh_and_collect_failures() -> list[tuple]:
        with pytest.raises(refresh.RefreshError, match="gold.* skipped") as exc_info:
            refresh.refresh(lake, landed.inputs, strict=True)
        return collect_sorted_rows(
            reports.get_table_statuses(lake, exc_info.value.statuses).filter(
                "status != 'ok'"
            )
        )

    def expected_statuses(core_status: str) -> list[tuple]:
        row_counts = {
            "google_health_daily": 1,
            "google_health_exercise": 3,
            "weather_daily": 2,
            "withings_measures": 2,
        }
        return [
            ("gold", gold.EXERCISE_MINUTES.name, "skipped", 0),
            *(("silver", name, core_status, row_counts[name]) for name in row_counts),
        ]

    landed.land(weather.INPUT, [{"payload": '{"error": true}'}])
    assert refresh_and_collect_failures() == expected_statuses("failed")
    landed.land(
        withings.INPUT,
        [
            make_scale_response(status=503),
            make_scale_response(weighing(9, at(), 70_000)),
        ],
    )
    landed.land(weather.INPUT, [make_weather_response([day(9)])])
    assert refresh_and_collect_failures() == [
        ("bronze", "withings_measures", "failed", 2),
        *expected_statuses("skipped"),
    ]
    assert lake.read(weather.DAILY).count() == 3


@pytest.mark.parametrize("source", bronze.SOURCES, ids=lambda source: source.name)
def test_staged_load_matches_cached_load(spark, tmp_path, sample_folder, source):
    lakes = [Lake(spark, str(tmp_path / name)) for name in ("cached", "staged")]
    for lake, input_bytes in zip(lakes, (1, 2**50), strict=True):
        entries_df = source.entries(Inputs(spark, sample_folder).read(source.name))
        bronze.load(lake, source, entries_df, input_bytes=input_bytes)
    for table in (*source.tables, source.receipts, source.quarantine):
        assert_same_rows(*(lake.read(table) for lake in lakes))


def test_cli_loads_lists_and_compacts_tables(landed, lake, capsys):
    assert main(["tables", "--lake", lake.root]) == 1
    assert (
        main(
            ["load", weather.INPUT, "--input", str(landed.folder), "--lake", lake.root]
        )
        == 0
    )
    assert main(["compact", "bronze.weather_daily", "--lake", lake.root]) == 0
    assert "/bronze/weather_daily/data/v1-" in capsys.readouterr().out
    assert main(["tables", "--lake", lake.root]) == 0
    assert re.search(r"bronze *\|weather_daily *\|2 ", capsys.readouterr().out)


def test_cli_runs_query_and_reports_missing_input_directory(landed, lake, capsys):
    assert (
        main(
            [
                "query",
                "gold_exercise_minutes_by_type",
                "--input",
                str(landed.folder),
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("RUNNING") == 1
    assert (
        main(
            [
                "load-exports",
                "--input",
                str(landed.folder / "absent"),
                "--lake",
                lake.root,
            ]
        )
        == 1
    )
    assert "does not exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["load-registry"], "bronze.registered_metrics"),
        (["load-records"], "bronze.synced_records"),
        (["pivot"], "silver.records_daily"),
        (["rollup", "--as-of", "2025-04-30"], "silver.heart_rate_daily"),
    ],
)
def test_cli_writes_individual_tables(sample_folder, lake, command, table):
    assert main([*command, "--input", sample_folder, "--lake", lake.root]) == 0
    assert lake.table_names() == [table]
    assert not lake.open(table).read().isEmpty()


def test_build_group_failures_are_isolated(landed, lake):
    land_exports(landed)
    status_df = refresh.refresh_by_group(lake, landed.inputs)
    assert collect_sorted_rows(status_df.filter("status != 'ok'")) == [
        (2, "apple", "missing_input", None),
        (2, "core", "failed", 1),
        (2, "gold", "skipped", None),
        (3, "apple", "failed", 1),
        (3, "gold", "failed", 1),
        (4, "apple", "missing_input", None),
    ]
    assert (
        collect_sorted_rows(status_df.filter("status = 'ok'"), "failing_rows")
        == [(0,)] * 6
    )
    assert collect_sorted_rows(lake.read(gold.EXERCISE_MINUTES)) == [
        (1, "RUNNING", 1, 30.0),
        (3, None, 1, 30.0),
    ]


def test_core_and_gold_are_built_when_no_export_has_landed(landed, lake):
    assert (
        main(["refresh-groups", "--input", str(landed.folder), "--lake", lake.root])
        == 0
    )
    status_df = lake.read(refresh.GROUP_STATUS).filter("subject_id = 1")
    assert collect_sorted_rows(status_df, "build_group", "status") == [
        ("apple", "missing_input"),
        ("core", "ok"),
        ("gold", "ok"),
    ]


def test_missing_source_fails_refresh_after_other_sources_are_built(landing, lake):
    landing.land(weather.INPUT, [make_weather_response([day(1)])])
    with pytest.raises(FileNotFoundError, match=withings.INPUT):
        refresh.refresh(lake, landing.inputs, [bronze.WITHINGS, bronze.WEATHER])
    assert lake.read(silver.WEATHER_DAILY).count() == 1


def test_resumed_refresh_merges_only_pending_tables(landing, lake):
    def count_tables_merged_twice() -> int:
        return sum(
            lake.table(table).version().number == 2 for table in bronze.GOOGLE.tables
        )

    landing.land(
        google.INPUT, [make_steps_page(100, landed_at=at(-1)), make_steps_page(250)]
    )
    earlier_inputs, later_inputs = landing.inputs.split_at(at())
    refresh.build(lake, earlier_inputs, [bronze.GOOGLE])
    stop_check_counter = count()
    with pytest.raises(bronze.RunStopped):
        refresh.build(
            lake,
            later_inputs,
            [bronze.GOOGLE],
            bronze.RunContext("march", lambda: next(stop_check_counter) >= 4),
        )
    assert (
        count_tables_merged_twice(),
        collect_sorted_rows(lake.read(silver.GOOGLE_DAILY), "steps"),
    ) == (4, [(100,)])
    refresh.build(lake, later_inputs, [bronze.GOOGLE], bronze.RunContext("march"))
    assert (
        count_tables_merged_twice(),
        collect_sorted_rows(lake.read(silver.GOOGLE_DAILY), "steps"),
    ) == (13, [(250,)])


def test_resumed_load_parses_only_pages_of_pending_tables(landing, lake):
    resting_hr_page = make_page(
        "daily-resting-heart-rate",
        make_daily_point("dailyRestingHeartRate", day(1), beatsPerMinute=60),
    )
    landing.land(
        google.INPUT,
        [make_steps_page(100), {"data_type": "steps", "payload": "{"}, resting_hr_page],
    )
    tables = {
        "steps": bronze.GOOGLE.tables[0],
        "daily-resting-heart-rate": bronze.GOOGLE.tables[7],
    }
    source = replace(bronze.GOOGLE, tables=tuple(tables.values()))
    pages_df = landing.inputs.read(google.INPUT)
    stop_check_counter = count()
    with pytest.raises(bronze.RunStopped):
        bronze.load(
            lake,
            source,
            source.entries(pages_df),
            run=bronze.RunContext("march", lambda: next(stop_check_counter) >= 1),
        )
    (merged_type,) = (
        data_type for data_type, table in tables.items() if lake.table(table).version()
    )
    fail_on_reparse_expr = f"IF(data_type = '{merged_type}', raise_error('parsed again'), payload) AS payload"
    bronze.load(
        lake,
        source,
        source.entries(pages_df.selectExpr("* EXCEPT (payload)", fail_on_reparse_expr)),
        run=bronze.RunContext("march"),
    )
    assert (
        collect_sorted_rows(
            reports.get_load_counts(lake, source), "items_read", "row_count"
        )
        == [(1, 1)] * 2
    )
    assert collect_sorted_rows(lake.read(source.quarantine), "payload") == [("{",)]


def test_load_is_idempotent_for_large_and_small_inputs(landing, lake):
    points = [make_daily_point("dailyRestingHeartRate", day(1), beatsPerMinute=60), {}]
    pages = [
        make_page("daily-resting-heart-rate", *points, page_id=1),
        {"page_id": 2, "data_type": "steps", "payload": "{"},
    ]
    source = replace(
        bronze.GOOGLE, tables=(bronze.GOOGLE.tables[0], bronze.GOOGLE.tables[7])
    )
    for input_bytes in (2**50, 1):
        landing.land(google.INPUT, pages * 2)
        bronze.load(
            lake,
            source,
            source.entries(landing.inputs.read(google.INPUT)),
            input_bytes=input_bytes,
        )
        assert collect_sorted_rows(reports.get_load_counts(lake, source)) == [
            (1, "google_health_resting_heart_rate_daily", 2, 1, 1),
            (1, "google_health_steps", 0, 0, 0),
        ]
        quarantined = collect_sorted_rows(
            lake.read(source.quarantine), "landing_id", "position", "reason", "payload"
        )
        assert quarantined == [
            (1, 2, "missing_key", "{}"),
            (2, None, "unreadable", "{"),
        ]


def test_strict_load_raises_on_provider_error_status(landing, lake):
    landing.land(
        withings.INPUT,
        [
            make_scale_response(weighing(1, at(), 70_000)),
            make_scale_response(status=503),
        ],
    )
    with pytest.raises(bronze.ProviderError, match="503"):
        bronze.load(
            lake,
            bronze.WITHINGS,
            withings.entries(landing.inputs.read(withings.INPUT)),
            strict=True,
        )
    assert lake.table_names() == ["quarantine.withings_responses"]


def test_reads_responses_from_raw_json_files(spark, tmp_path):
    response_path = (
        tmp_path
        / withings.INPUT
        / "subject_id=7/response_id=12/landed_at=2025-03-01T06%3A00%3A00Z/body.json"
    )
    response_path.parent.mkdir(parents=True)
    response_path.write_text('{\n "status": 0\n}')
    response_path.with_name("notes.txt").write_text("not a response")
    assert collect_sorted_rows(Inputs(spark, str(tmp_path)).read(withings.INPUT)) == [
        (12, 7, at(hours=6), '{\n "status": 0\n}')
    ]


def test_zero_byte_file_is_quarantined_as_empty(spark, tmp_path, lake):
    relative_path = "location_id=7/latitude=48.5/longitude=2.25/response_id=12/landed_at=2025-03-01T06%3A00%3A00Z/body.json"
    (tmp_path / weather.INPUT / relative_path).parent.mkdir(parents=True)
    (tmp_path / weather.INPUT / relative_path).touch()
    refresh.build(lake, Inputs(spark, str(tmp_path)), [bronze.WEATHER])
    quarantined = collect_sorted_rows(
        lake.read(bronze.WEATHER.quarantine),
        "location_id",
        "landing_id",
        "landed_at",
        "reason",
    )
    assert quarantined == [(7, 12, at(hours=6), "empty")]


@pytest.mark.parametrize(
    "points", ['{"name":"x"}', '7,{"name":"x"}'], ids=["well typed", "badly typed"]
)
def test_json_payload_with_trailing_content_is_unreadable(spark, points):
    payload = f'{{"dataPoints":[{points}]}}'
    suffixes = [
        '],"more":[1',
        '],"documents":[{},{}',
        ',{"_seal":"0"}]}',
        "]}",
        ",{}",
        "}",
        " x",
    ]
    pages = [
        {"page_id": n, "data_type": "steps", "payload": payload + suffix}
        for n, suffix in enumerate(["\n", *suffixes])
    ]
    result_df = (
        google.entries(make_input_df(spark, google.INPUT, pages))
        .select("landing_id", "accepted", "reason")
        .distinct()
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, None),
        *((n + 1, False, "unreadable") for n in range(len(suffixes))),
    ]


def test_checks_count_duplicates_per_owner_and_nulls_separately(spark):
    rows = [(1, 5, day(1))] * 3 + [(2, 5, None), (1, None, None), (1, None, day(1))]
    measures_df = create_local_df(
        spark, rows, "subject_id bigint, grpid bigint, date date"
    )
    checks_df = evaluate_checks(
        {
            silver.WITHINGS_MEASURES: measures_df,
            silver.APPLE_DAILY: measures_df.limit(0),
        }
    )
    assert collect_sorted_rows(checks_df) == [
        ("health_daily", "date", "not_null", 0, 0, True),
        ("health_daily", "date", "unique", 0, 0, True),
        ("withings_measures", "date", "not_null", 6, 2, False),
        ("withings_measures", "grpid", "not_null", 6, 2, False),
        ("withings_measures", "grpid", "unique", 6, 1, False),
    ]


def test_merge_synced_records_reports_upsert_outcomes(spark, lake):
    def make_batch(units_by_value: dict, landed_at):
        rows = [
            make_synced_record(
                "t", at(), at(1), value, unit_name=unit, landed_at=landed_at
            )
            for value, unit in units_by_value.items()
        ]
        return make_input_df(spark, records.INPUT, rows)

    loads.merge_synced_records(lake, make_batch({1: "km", 2: "km", 3: None}, at()))
    merged_df = loads.merge_synced_records(
        lake, make_batch({2: None, 3: None, 4: "mi"}, at(1))
    )
    expected = [
        ("1", "km", "kept"),
        ("2", None, "updated"),
        ("3", None, "unchanged"),
        ("4", "mi", "inserted"),
    ]
    assert (
        collect_sorted_rows(merged_df, "value_text", "unit_name", "outcome") == expected
    )


def test_schema_evolution_adds_column_for_each_new_measure_type(spark, lake):
    def merge(*groups: dict) -> None:
        loads.merge_all_measure_types(
            lake, make_input_df(spark, withings.INPUT, [make_scale_response(*groups)])
        )

    merge(make_measure_group(1))
    assert collect_sorted_rows(loads.profile_measure_columns(lake)) == []
    merge(
        make_measure_group(2, (1, 70, 0), (-4, None, 0), (None, 1, 0)),
        make_measure_group(3, (1, 80, 0)),
    )
    merge(make_measure_group(3, (91, 65, -1)))
    expected = [
        ("poids_kg", 1, 2, 1, 70.0),
        ("type_-4", -4, 2, 0, None),
        ("type_91", 91, 3, 1, 6.5),
    ]
    assert collect_sorted_rows(loads.profile_measure_columns(lake)) == expected
    silver.WITHINGS_MEASURES.rebuild(lake)
    assert collect_sorted_rows(
        lake.read(silver.WITHINGS_MEASURES), "poids_kg", "pouls"
    ) == [(70.0, None), *[(None, None)] * 2]


def test_loads_large_number_of_measure_types(spark, lake):
    for value in (1, 2):
        wide_response = make_scale_response(
            make_measure_group(1, *((code, value, 0) for code in range(1001)))
        )
        loads.merge_all_measure_types(
            lake, make_input_df(spark, withings.INPUT, [wide_response])
        )
    assert collect_sorted_rows(
        loads.profile_measure_columns(lake), "type_code", "mean_value"
    ) == [(code, 2) for code in range(1001)]


def test_daily_run_cutoff_is_inclusive(spark):
    landing_times = {1: at(hours=6), 2: at(1e-6, hours=6)}
    responses = [
        make_weather_response([day(1), day(n)], response_id=n, landed_at=time)
        for n, time in landing_times.items()
    ]
    runs_df = reports.summarise_daily_runs(
        {
            weather.DAILY: weather.entries(
                make_input_df(spark, weather.INPUT, responses * 2)
            )
        }
    )
    assert collect_sorted_rows(runs_df.drop("table_name")) == [
        (day(1), 2, 1, 0, 1),
        (day(2), 2, 1, 1, 2),
    ]


def test_page_cap_logs_truncated_downloads(spark, caplog):
    pages = [
        make_page("steps", {}, page_no=2, token="old"),
        make_page("steps", {}, 7, page_no=2, token="more"),
    ]
    pages += [
        make_page("steps", {}, page_no=3),
        {"data_type": "steps", "page_no": 5, "payload": '{"error": {}}'},
    ]
    pages_df = make_input_df(spark, google.INPUT, pages)
    assert collect_sorted_rows(screening.build_page_cap_report(pages_df)) == [
        (1, 1, "steps", 2, 3, 0, False, 3)
    ]
    assert not caplog.messages
    assert collect_sorted_rows(screening.build_page_cap_report(pages_df, 2)) == [
        (1, 1, "steps", 1, 2, 1, True, 3)
    ]
    assert screening.apply_page_cap(pages_df, 2).count() == 2
    assert caplog.messages == ["1 downloads go on beyond the cap of 2 pages"] * 2


def test_pivot_handles_reserved_and_special_character_metric_names(spark, lake):
    metric_rows = [
        ("Date", "hours", "max", "5%"),
        ("a.b `c`", "number", "mean", None),
        ("odd", "number", "mode", None),
    ]
    columns = ("metric", "quantity", "reducer", "value_contains")
    declarations = [
        dict(zip(columns, row, strict=True), record_type="it's") for row in metric_rows
    ]
    record_rows = [
        make_synced_record("it's", at(), at(hours=2), value)
        for value in (1, 1, 4, "5%")
    ]
    records_df = make_input_df(spark, records.INPUT, record_rows)
    values_df = pivot.store_declared_metrics(
        lake, records_df, make_input_df(spark, pivot.INPUT, declarations)
    )
    assert collect_sorted_rows(values_df) == [
        (1, day(1), "Date", 2.0, 1),
        (1, day(1), "a.b `c`", 2.5, 2),
    ]
    assert lake.read(pivot.DECLARED_DAILY).columns == [
        "subject_id",
        "date",
        "Date_",
        "a.b `c`",
        "odd",
        "readings",
    ]
