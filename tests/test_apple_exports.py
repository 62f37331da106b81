"""Tests for parsing Apple Health exports from rows and files. The malformed documents are synthetic."""

import hashlib
from dataclasses import replace
from pathlib import Path

import pytest

from tests.building import (
    at,
    day,
    element,
    export,
    make_input_df,
    collect_sorted_rows,
    make_timed_element,
)
from vitalstrata.operators.frames import create_local_df
from vitalstrata.plans import bronze, loads
from vitalstrata.sources import apple
from vitalstrata.sources.entries import get_latest_rows
from vitalstrata.sources.xml_scan import ElementSearch, scan_texts


def parse_current_rows(spark, table, *exports: dict):
    return get_latest_rows(
        apple.entries(make_input_df(spark, apple.INPUT_TABLE, exports)), table
    )


def write_file(folder: Path, relative_path: str, text: str) -> None:
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (folder / relative_path).write_text(text, encoding="utf-8")


def test_parses_records_at_any_depth_in_document_order(spark):
    nested_record = element(
        "Correlation",
        element("Box", element("Record", type="t", value=" 007 ", unit="second")),
    )
    ignored_markup = '<!-- <Record type="comment"/> --><Note><![CDATA[<Record type="text"/>]]></Note>'
    escaped_record = (
        "<Record type='a&amp;b&#233;' sourceName=''><MetadataEntry value='1'/></Record>"
    )
    export_row = export(
        element("Record", type="t", value=" 007 ", unit="first"),
        nested_record,
        ignored_markup,
        escaped_record,
    )
    records_df = parse_current_rows(spark, apple.RECORDS, export_row)
    assert collect_sorted_rows(
        records_df, "type", "source_name", "unit", "value", "value_text"
    ) == [
        ("a&bé", "", None, None, None),
        ("t", None, "second", 7.0, " 007 "),
    ]
    assert (
        hashlib.sha1(b"t|None|None|None| 007 ").hexdigest(),
    ) in collect_sorted_rows(records_df, "record_id")


def test_workout_totals_fall_back_to_first_matching_statistic(spark):
    def make_statistic(total: object, statistic_type: str = apple.DISTANCE) -> str:
        return element("WorkoutStatistics", type=statistic_type, sum=total)

    def make_workout(activity_type: str, *children: str, **totals: object) -> str:
        return element(
            "Workout", *children, workoutActivityType=activity_type, **totals
        )

    export_row = export(
        make_workout("a", make_statistic(9), totalDistance=4.5, totalEnergyBurned=100),
        make_workout(
            "b",
            make_statistic(250, apple.ENERGY),
            make_statistic(2),
            make_statistic(9),
            totalDistance=0,
        ),
        make_workout("c", make_statistic("n/a"), make_statistic(9)),
        make_workout("d", element("Lap", make_statistic(9)), totalDistance=0),
    )
    actual = collect_sorted_rows(
        parse_current_rows(spark, apple.WORKOUTS, export_row),
        "workout_type",
        "total_distance_km",
        "total_energy_kcal",
    )
    assert actual == [
        ("a", 4.5, 100.0),
        ("b", 2.0, 250.0),
        ("c", None, None),
        ("d", None, None),
    ]


def test_keeps_latest_activity_summary_even_if_less_complete(spark):
    newer = export(
        element("ActivitySummary", dateComponents=day(1), appleStandHours=0),
        landed_at=at(1),
    )
    older = export(
        element(
            "ActivitySummary",
            dateComponents=day(1),
            appleStandHours=9,
            appleExerciseTime=30,
        )
    )
    activity_df = parse_current_rows(
        spark,
        apple.ACTIVITY,
        newer,
        older,
        export(element("ActivitySummary", dateComponents="soon")),
    )
    assert collect_sorted_rows(
        activity_df, "date", "stand_hours", "exercise_minutes"
    ) == [(day(1), 0.0, None)]


def test_malformed_or_empty_export_is_rejected_entirely(spark):
    valid_xml = export(element("Record", type="t"))["payload"]
    malformed_payloads = [
        valid_xml[:-5],
        valid_xml + "<x/>",
        "<html><Record/></html>",
        valid_xml.replace('"t"', '"&"'),
    ]
    expected = dict.fromkeys(malformed_payloads, "unreadable")
    expected |= {
        None: "empty",
        " ": "empty",
        "<!DOCTYPE HealthData [<!ELEMENT Record ANY>]><HealthData/>": None,
    }
    exports_df = make_input_df(
        spark,
        apple.INPUT_TABLE,
        [{"export_id": n, "payload": text} for n, text in enumerate(expected)],
    )
    actual = collect_sorted_rows(
        apple.entries(exports_df), "landing_id", "reason", "accepted"
    )
    assert actual == [(n, reason, False) for n, reason in enumerate(expected.values())]


def test_xml_scan_is_independent_of_chunk_size(spark):
    text = element(
        "Root",
        *(element("Item", element("Part", n=n), label=f"é{n}") for n in range(12_000)),
    )
    documents_df = create_local_df(
        spark, [(1, text), (2, text[:-3])], "id int, text string"
    )
    search = ElementSearch("Root", frozenset({"Item"}), ("label",), "Part", ("n",))
    expected = [
        *((1, n + 1, f"é{n}", str(n), True) for n in range(12_000)),
        (1, None, None, None, True),
    ]
    for search_config in (search, replace(search, chunk_bytes=1001)):
        columns = (
            "id",
            "element.position",
            "element.attributes.label",
            "element.children[0].n",
            "readable",
        )
        assert collect_sorted_rows(
            scan_texts(documents_df, "text", search_config), *columns
        ) == [*expected, (2, None, None, None, False)]


def test_folder_load_reports_status_per_file(lake, tmp_path):
    def make_export_xml(unit: str) -> str:
        return export(
            make_timed_element("Record", at(), at(60), type="t", unit=unit),
            element("ActivitySummary"),
        )["payload"]

    folder = tmp_path / "mes exports+"
    write_file(
        folder,
        "subject_id=7/export_id=1/landed_at=2025-03-02T00%3A00%3A00Z/unzipped/export.xml",
        make_export_xml("é"),
    )
    write_file(
        folder,
        "subject_id=7/export_id=2/landed_at=2025-03-01T00%3A00%3A00Z/export.xml",
        make_export_xml("older"),
    )
    write_file(
        folder, "subject_id=7/export_id=3/export.xml", make_export_xml("cut")[:-9]
    )
    write_file(folder, "subject_id=8/export_id=4/export.xml", "")
    write_file(folder, "subject_id=8/export_id=5/export.xml", "<HealthData/>")
    write_file(
        folder, "subject_id=8/export_id=5/export_cda.xml", make_export_xml("other file")
    )
    write_file(folder, "export.xml", make_export_xml("nobody's"))
    status_df = loads.load_export_folder(lake, str(folder))
    assert collect_sorted_rows(
        status_df, "export_id", "status", "records", "workouts", "summaries"
    ) == [
        (1, "loaded", 1, 0, 1),
        (2, "loaded", 1, 0, 1),
        (3, "rejected", None, None, None),
        (4, "rejected", None, None, None),
        (5, "loaded", 0, 0, 0),
        (None, "rejected", None, None, None),
    ]
    assert collect_sorted_rows(status_df.filter("export_id = 1"), "size_bytes") == [
        (len(make_export_xml("é").encode()),)
    ]
    assert collect_sorted_rows(lake.read(apple.RECORDS), "subject_id", "unit") == [
        (7, "é")
    ]
    quarantined_files_df = lake.read(bronze.APPLE.quarantine).filter("position IS NULL")
    assert collect_sorted_rows(quarantined_files_df, "landing_id", "reason") == [
        (3, "unreadable"),
        (4, "empty"),
    ]


def test_partially_copied_file_loads_on_next_run_once_complete(lake, tmp_path):
    relative_path = (
        "subject_id=7/export_id=1/landed_at=2025-03-02T00%3A00%3A00Z/export.xml"
    )
    complete_xml = export(element("Record", type="t"))["payload"]
    for text, expected in (
        (complete_xml[:-9], ("rejected", None)),
        (complete_xml, ("loaded", 1)),
    ):
        write_file(tmp_path / "exports", relative_path, text)
        assert collect_sorted_rows(
            loads.load_export_folder(lake, str(tmp_path / "exports")),
            "status",
            "records",
        ) == [expected]


def test_load_status_reflects_latest_version_of_overwritten_file(lake, tmp_path):
    relative_path = (
        "subject_id=7/export_id=1/landed_at=2025-03-02T00%3A00%3A00Z/export.xml"
    )
    first_xml = export(element("Record", value=0), element("Workout"))["payload"]
    second_xml = export(*(element("Record", value=n) for n in range(3)))["payload"]
    expected_by_payload = {
        first_xml: ("loaded", 1, 1),
        second_xml: ("loaded", 3, 0),
        second_xml[:-9]: ("rejected", None, None),
    }
    for text, expected in expected_by_payload.items():
        write_file(tmp_path / "exports", relative_path, text)
        status_df = loads.load_export_folder(lake, str(tmp_path / "exports"))
        assert collect_sorted_rows(status_df, "status", "records", "workouts") == [
            expected
        ]


def test_missing_folder_raises_descriptive_error(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="Unzip each export"):
        loads.load_export_folder(lake, str(tmp_path / "absent"))
