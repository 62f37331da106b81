"""Test the physical plan properties that affect scalability."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from vitalstrata.analytics import rollups, weight
from vitalstrata.analytics.heart_rate import high_rate_pieces
from vitalstrata.operators.frames import scanned_bytes
from vitalstrata.operators.robust_lines import fit_shard_lines
from vitalstrata.plans import unstored
from vitalstrata.session import cached, run_concurrently
from vitalstrata.sources import heart_rate, weather
from vitalstrata.sources.entries import get_latest_rows
from vitalstrata.sources.google_metrics import EXERCISE
from vitalstrata.sources.inputs import Inputs

JSON_QUERIES = [unstored.weather_days, unstored.scale_groups, unstored.google_days]


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(build) -> str:
        build(Inputs(spark, sample_folder)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("build", JSON_QUERIES)
def test_json_is_scanned_and_parsed_once_in_the_jvm(plan_of, build):
    plan = plan_of(build)
    assert (plan.count("ReadSchema"), plan.count("from_json(")) == (1, 1)
    assert not re.search("Python|Arrow|Join", plan)


def test_cached_entries_are_reused_across_threads(spark, plan_of):
    def explain_while_cached(inputs: Inputs) -> DataFrame:
        # The first cache simulates another source: Spark only normalises a plan eagerly if it has one to compare it to.
        with cached(spark.range(1)), cached(
            weather.entries(inputs.read(weather.INPUT))
        ) as entries_df:
            daily_df = get_latest_rows(entries_df, weather.DAILY)
            run_concurrently(spark, [daily_df.explain])
            return daily_df

    plan = plan_of(
        lambda inputs: run_concurrently(spark, [partial(explain_while_cached, inputs)])[
            0
        ]
    )
    assert "InMemoryTableScan" in plan


@pytest.mark.parametrize("build", [*JSON_QUERIES, unstored.apple_days])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_folder, capsys, build):
    # Disable AQE so that code is generated for all stages before any of them runs.
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    build(Inputs(no_aqe_spark, sample_folder)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scanned_bytes_of_parsed_entries_equals_input_file_size(spark, sample_folder):
    entries_df = weather.entries(Inputs(spark, sample_folder).read(weather.INPUT))
    assert (
        scanned_bytes(entries_df)
        == Path(sample_folder, f"{weather.INPUT}.parquet").stat().st_size
    )


def test_exports_are_scanned_once_for_all_daily_metrics(plan_of):
    plan = plan_of(unstored.apple_days)
    assert (plan.count("ReadSchema"), plan.count(") MapInArrow")) == (1, 1)


def test_page_filter_is_pushed_down_and_versions_are_deduplicated_before_shuffle(
    plan_of,
):
    plan = plan_of(lambda inputs: unstored.read_google_points(inputs, EXERCISE))
    assert re.search(r"PushedFilters: .*EqualTo\(data_type,exercise\)", plan)
    assert "row_number(), 1, Partial" in plan


def test_shards_of_one_subject_are_fitted_in_separate_tasks(
    spark, sample_folder, capsys
):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    points_df = weight.prepare_regression_points(
        unstored.scale_groups(Inputs(no_broadcast_spark, sample_folder))
    )
    fit_shard_lines(points_df, "subject_id", "grpid").explain()
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )
    assert exchanges[:2] == ["subject_id, shard", "subject_id, salt"]


def test_backfill_rolls_up_only_requested_samples(plan_of):
    plan = plan_of(
        lambda inputs: rollups.backfill(
            inputs.read("rollup_requests"), inputs.read(heart_rate.INPUT)
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sample_time,", plan)
    assert "LeftSemi" in plan


@pytest.mark.parametrize("step", [heart_rate.samples, high_rate_pieces])
def test_partition_count_scales_with_input_size(
    spark, sample_folder, monkeypatch, step
):
    readings_df = heart_rate.readings(
        Inputs(spark, sample_folder).read(heart_rate.INPUT)
    )
    baseline_df = step(readings_df)
    for num_tasks in (10, 20):
        monkeypatch.setattr(
            "vitalstrata.operators.frames.STORED_BYTES_PER_TASK",
            scanned_bytes(readings_df) // num_tasks + 1,
        )
        assert (
            step(readings_df).selectExpr("spark_partition_id()").distinct().count()
            == num_tasks
        )
    assert_same_rows(step(readings_df), baseline_df)
