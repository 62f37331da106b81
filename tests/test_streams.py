"""Test that streams produce the same final tables regardless of arrival order, batching and failures."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    Landing,
    at,
    day,
    element,
    export,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    sample,
    make_scale_response,
    session,
    make_weather_response,
    weighing,
)
from tests.comparing import assert_same_rows, run_sql
from tests.crowded import generate_fact_tables
from vitalstrata.cli import main
from vitalstrata.lake import Lake
from vitalstrata.plans import bronze, refresh
from vitalstrata.queries import layers_sql, loads_sql, streams, streams_sql
from vitalstrata.sources import apple, google, heart_rate, weather, withings
from vitalstrata.streaming import landings, readings
from vitalstrata.streaming.job import StreamJob

BATCHES = 3

FINAL_STATE_SQL = {
    "apple_exports": loads_sql.APPLE_RECORDS_LOAD,
    "weather": layers_sql.SILVER_WEATHER_DAILY,
    "body_measures": streams_sql.STREAM_WITHINGS_LATEST,
    "steps_and_distance": streams_sql.STREAM_GOOGLE_DAILY_STEPS,
    "exercise_minutes": streams_sql.STREAM_GOLD_EXERCISE_MINUTES,
    "heart_rate_hourly": streams_sql.STREAM_HEART_RATE_HOURLY,
    "wear_sessions": streams_sql.STREAM_HEART_RATE_WEAR_SESSIONS,
    "high_rate_alerts": streams_sql.STREAM_HEART_RATE_HIGH_EPISODES,
    "steps_with_heart_rate": streams_sql.STREAM_STEPS_WITH_HEART_RATE,
    "record_arrivals": streams_sql.STREAM_RECORDS_FIRST_ARRIVALS,
}
JOBS = {job.name: job for job in (*landings.JOBS, *readings.JOBS)}


def read_job_output(job: StreamJob, lake: Lake):
    return lake.read(job.derived[-1].table if job.derived else apple.RECORDS)


def after(
    job: StreamJob, lake: Lake, landing: Landing, name: str, *rows: dict
) -> list[tuple]:
    """Land the rows as a new file, restart the job, and return its output rows without subject_id."""
    landing.land(name, rows)
    job.catch_up(lake, landing.inputs)
    return collect_sorted_rows(read_job_output(job, lake).drop("subject_id"))


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory) -> dict[str, Future]:
    """Return each job's lake and landing zone after one large and two small out-of-order batches, with a restart."""
    tables = generate_fact_tables(seed=2)

    def run_job(job: StreamJob, base_dir) -> tuple[Lake, Landing]:
        lake = Lake(spark, str(base_dir / "lake"))
        landing = Landing(spark, base_dir / "input")
        for splits in ([(0, 0.8)], [(0.8, 0.97), (0.97, 1)]):
            for name in job.absorb:
                for start, end in splits:
                    landing.land(
                        name,
                        tables[name][
                            int(start * len(tables[name])) : int(
                                end * len(tables[name])
                            )
                        ],
                    )
            job.catch_up(lake, replace(landing.inputs, max_files_per_batch=1))
        return lake, landing

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, job, tmp_path_factory.mktemp(name))
            for name, job in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_stream_final_state_matches_batch_result(streamed, name):
    lake, landing = streamed[name].result()
    expected = run_sql(FINAL_STATE_SQL[name], landing.folder)
    assert expected.num_rows > 0
    assert_same_rows(
        read_job_output(JOBS[name], lake).select(*expected.column_names), expected
    )
    assert (
        landing.folder.parent / "lake" / "streams" / name / "commits" / str(BATCHES - 1)
    ).exists()


@pytest.mark.parametrize(
    ("name", "query", "statement"),
    [
        (
            "apple_exports",
            streams.stream_apple_reingest,
            streams_sql.STREAM_APPLE_REINGEST,
        ),
        (
            "weather",
            streams.stream_weather_reingest,
            streams_sql.STREAM_WEATHER_REINGEST,
        ),
    ],
    ids=["apple_exports", "weather"],
)
def test_rows_reference_latest_landing_after_out_of_order_batches(
    spark, streamed, name, query, statement
):
    lake, landing = streamed[name].result()
    assert_same_rows(
        query(spark, str(landing.folder), lake), run_sql(statement, landing.folder)
    )


def test_crash_between_bronze_and_daily_table_writes_loses_no_data(lake, landing):
    def make_walk_page(days: int) -> dict:
        return make_page(
            "steps",
            make_interval_point(
                "steps", at(days=days), at(days=days), "walk", count=10
            ),
        )

    job = landings.STEPS_AND_DISTANCE
    after(job, lake, landing, google.INPUT, make_walk_page(0))
    failing_job = replace(
        job, derived=[Mock(**{"update.side_effect": RuntimeError("made-up crash")})]
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        after(failing_job, lake, landing, google.INPUT, make_walk_page(5))
    job.catch_up(lake, landing.inputs)
    assert collect_sorted_rows(read_job_output(job, lake)) == [(1, day(6), 1, 10, None)]


def test_updated_session_moves_minutes_to_new_exercise_type(lake, landing):
    for exercise_type, minutes in ((None, 30), ("YOGA", 9)):
        revision = make_page("exercise", session("s", at(), minutes, exercise_type))
        assert after(
            landings.EXERCISE_MINUTES, lake, landing, google.INPUT, revision
        ) == [(exercise_type, 1, minutes)]


def test_late_sample_merges_two_wear_sessions(lake, landing):
    initial_samples = [sample(at(minutes=minute), 60) for minute in (-600, -10, 0, 30)]
    assert (
        len(after(readings.WEAR, lake, landing, heart_rate.INPUT, *initial_samples))
        == 3
    )
    merged_sessions = after(
        readings.WEAR, lake, landing, heart_rate.INPUT, sample(at(minutes=15), 100)
    )
    assert merged_sessions == [
        (at(minutes=-600), at(minutes=-600), 1, 60.0),
        (at(minutes=-10), at(minutes=30), 4, 70.0),
    ]


def test_late_samples_trigger_and_retract_alert(lake, landing):
    def ingest_samples(*minute_bpm_pairs: tuple[float, int]) -> list[tuple]:
        rows = (sample(at(minutes=minute), bpm) for minute, bpm in minute_bpm_pairs)
        return after(readings.HIGH_RATE, lake, landing, heart_rate.INPUT, *rows)

    assert ingest_samples((1, 130), (10, 120)) == []
    assert ingest_samples((20, 150)) == [(at(minutes=1), at(minutes=20), 3, 150)]
    assert ingest_samples((10, 60)) == [(at(minutes=1), at(minutes=20), 3, 150)]
    assert ingest_samples((10.5, 119)) == []


def test_streams_sharing_a_table_can_run_together(lake, landing):
    landing.land(heart_rate.INPUT, [sample(at(), 60), sample(at(60), 80)])
    path_args = ["--input", str(landing.folder), "--lake", lake.root]
    assert main(["stream", "heart_rate_hourly", "wear_sessions", *path_args]) == 0
    for table in (readings.HOURLY, readings.WEAR_SESSIONS):
        assert collect_sorted_rows(lake.read(table), "samples", "avg_bpm") == [
            (2, 70.0)
        ]


def test_builtin_stream_resumes_from_checkpoint_in_given_lake(spark, lake, landing):
    for bpm in (60, 80):
        landing.land(heart_rate.INPUT, [sample(at(), 60), sample(at(bpm), bpm)])
        hourly_df = streams.stream_heart_rate_hourly(spark, str(landing.folder), lake)
    streams.stream_heart_rate_hourly(spark, str(landing.folder), lake)
    assert collect_sorted_rows(hourly_df, "samples", "max_bpm") == [(3, 80)]
    assert lake.table(readings.SAMPLES).version().number == 2


def test_streams_ingest_raw_files(lake, landing):
    def write_raw_file(source: str, path_template: str, row: dict) -> None:
        path = (
            landing.folder
            / source
            / "subject_id=7"
            / path_template.format("landed_at=2025-03-01T06%3A00%3A00Z")
        )
        path.parent.mkdir(parents=True)
        path.write_text(row["payload"])

    for n in (1, 2):
        write_raw_file(
            apple.INPUT_TABLE,
            f"export_id={n}/{{}}/my phone/export.xml",
            export(element("Record", value=n)),
        )
        write_raw_file(
            withings.INPUT,
            f"response_id={n}/{{}}/body.json",
            make_scale_response(weighing(n, at(n), 1000 * n)),
        )
        for job in (landings.APPLE_EXPORTS, landings.BODY_MEASURES):
            job.catch_up(lake, landing.inputs)
    stored_rows = collect_sorted_rows(
        lake.read(apple.RECORDS), "subject_id", "value", "landed_at"
    )
    assert stored_rows == [(7, 1, at(hours=6)), (7, 2, at(hours=6))]
    assert collect_sorted_rows(
        lake.read(landings.CURRENT_MEASURES), "subject_id", "value"
    ) == [(7, 2)]


def test_stream_raises_on_missing_input(lake, landing):
    with pytest.raises(FileNotFoundError, match=weather.INPUT):
        landings.WEATHER.catch_up(lake, landing.inputs)


def test_stream_upserts_into_tables_built_by_batch_refresh(lake, landing):
    landing.land(weather.INPUT, [make_weather_response([day(1), day(2)], highs=[5, 5])])
    refresh.build(lake, landing.inputs, [bronze.WEATHER])
    after(
        landings.WEATHER,
        lake,
        landing,
        weather.INPUT,
        make_weather_response([day(1)], highs=[8]),
    )
    assert collect_sorted_rows(
        read_job_output(landings.WEATHER, lake), "date", "temp_max"
    ) == [(day(1), 8.0), (day(2), 5.0)]
