"""Task count must scale with input size, keeping task size bounded and results unchanged."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.building import (
    at,
    day,
    make_input_df,
    make_interval_point,
    make_page,
    collect_sorted_rows,
    make_weather_response,
)
from vitalstrata.lake import Table
from vitalstrata.operators import frames
from vitalstrata.plans import bronze, refresh, silver
from vitalstrata.plans.model import evaluate_stored_checks
from vitalstrata.sources import google, weather


def get_shuffle_task_counts(df: DataFrame) -> list[int]:
    """Return the task count after each hash-partitioned shuffle, in execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in reversed(
            re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        )
    ]


@pytest.mark.parametrize("days", [10, 20])
def test_merge_ranks_fixed_row_count_per_task(spark, lake, monkeypatch, days):
    def load_responses(*response_ids: int) -> None:
        responses = [
            make_weather_response(
                list(map(day, range(days))), [n] * days, response_id=n
            )
            for n in response_ids
        ]
        bronze.load(
            lake,
            bronze.WEATHER,
            weather.entries(make_input_df(spark, weather.INPUT, responses)),
        )

    def spy_on(method_name: str, df_arg_index: int) -> None:
        def spy(table: Table, *args) -> None:
            if table.spec == weather.DAILY:
                task_counts.setdefault(
                    method_name, get_shuffle_task_counts(args[df_arg_index])
                )
            original(table, *args)

        original = getattr(Table, method_name)
        monkeypatch.setattr(Table, method_name, spy)

    task_counts = {}
    spy_on("_swap", 2)
    spy_on("_apply", 1)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    load_responses(1, 2)
    load_responses(3)
    # The stored row count is estimated from the batch that loaded it, so the second merge counts three rows per day.
    assert task_counts == {"_swap": [days], "_apply": [3 * days // 2]}
    assert collect_sorted_rows(lake.read(weather.DAILY), "date", "temp_max") == [
        (day(n), 3) for n in range(days)
    ]


@pytest.mark.parametrize("tasks", [10, 20])
def test_failing_row_count_uses_fixed_size_tasks(spark, lake, monkeypatch, tasks):
    rows = [(1, day(1)), (1, day(1)), (2, day(1)), (3, None)]
    stored_df = lake.store(
        silver.APPLE_DAILY,
        frames.create_local_df(spark, rows, "subject_id bigint, date date"),
    )
    monkeypatch.setattr(
        frames, "STORED_BYTES_PER_TASK", frames.scanned_bytes(stored_df) // tasks + 1
    )
    failure_counts_df = refresh._count_failing_rows(lake, "apple", [silver.APPLE_DAILY])
    assert get_shuffle_task_counts(failure_counts_df) == [tasks]
    assert collect_sorted_rows(failure_counts_df) == [(1, 2), (3, 1)]


@pytest.mark.parametrize("tasks", [10, 20])
def test_key_checks_use_fixed_size_tasks(spark, lake, monkeypatch, tasks):
    rows = [(1, day(1)), (1, day(1)), (2, day(1)), (3, None)]
    stored_df = lake.store(
        silver.GOOGLE_DAILY,
        frames.create_local_df(spark, rows, "subject_id bigint, date date"),
    )
    monkeypatch.setattr(
        frames, "STORED_BYTES_PER_TASK", frames.scanned_bytes(stored_df) // tasks + 1
    )
    checks_df = evaluate_stored_checks(lake, [silver.GOOGLE_DAILY])
    assert get_shuffle_task_counts(checks_df)[0] == tasks
    assert collect_sorted_rows(checks_df, "check_name", "rows_checked", "failures") == [
        ("not_null", 4, 1),
        ("unique", 4, 1),
    ]


@pytest.mark.parametrize("tasks", [10, 20])
def test_google_daily_aggregation_uses_fixed_size_tasks(
    spark, lake, monkeypatch, tasks
):
    step_points = [
        make_interval_point("steps", at(hours=hour), at(60, hours=hour), count=hour)
        for hour in (1, 2, 25)
    ]
    bronze.merge(
        lake,
        google.entries(
            make_input_df(spark, google.INPUT, [make_page("steps", *step_points)])
        ),
        bronze.GOOGLE.tables,
    )
    input_dfs = lake.read_all(silver.GOOGLE_DAILY.inputs)
    monkeypatch.setattr(
        frames,
        "STORED_BYTES_PER_TASK",
        sum(map(frames.scanned_bytes, input_dfs)) // tasks + 1,
    )
    daily_df = silver.GOOGLE_DAILY.build(*input_dfs)
    assert get_shuffle_task_counts(daily_df) == [tasks]
    assert collect_sorted_rows(daily_df, "date", "steps") == [(day(1), 3), (day(2), 25)]
