"""Tests for the ML models: held-out accuracy, data leakage and handling of edge-case rows."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests.building import at, day, make_input_df, collect_sorted_rows, sample
from vitalstrata.models import (
    exercise,
    sleep_detection,
    step_rhythms,
    steps_forecast,
    unusual_days,
)
from vitalstrata.models.training import REPORT_FILE
from vitalstrata.operators.frames import create_local_df
from vitalstrata.queries import models
from vitalstrata.sources import heart_rate

START_TIMES_SCHEMA = (
    "subject_id bigint, start_time timestamp, start_utc_offset_s bigint"
)
SESSIONS_SCHEMA = """subject_id bigint, data_point_id string, start_time timestamp, exercise_type string, calories_kcal double,
    active_duration_s bigint, distance_m double, steps bigint, avg_heart_rate double, active_zone_minutes bigint"""


def read_report(folder: Path) -> dict:
    return json.loads((folder / REPORT_FILE).read_text())


def sessions(spark, held_out_type: str | None, held_out_kcal: float | None):
    """Build 20 typical training sessions before 1 March and three held-out edge cases on that date."""
    exercise_profiles = [(" yoga", 3, None, 80.0), ("RUNNING", 11, 180.0, 150.0)]
    training_rows = [
        (
            1,
            f"{exercise_type}{n}",
            at(days=-1),
            exercise_type,
            kcal * n,
            60 * n,
            metres and metres * n,
            None,
            bpm,
            1,
        )
        for (exercise_type, kcal, metres, bpm), n in product(
            exercise_profiles, range(20, 70, 5)
        )
    ]
    edge_cases = [
        (1, None, None, None, None),
        (2**62, 1e308, -5, -1.0, 0),
        (1800, 5400.0, None, 150.0, 1),
    ]
    held_out_rows = [
        (1, f"odd{n}", at(), held_out_type, held_out_kcal, *metrics)
        for n, metrics in enumerate(edge_cases)
    ]
    return create_local_df(spark, training_rows + held_out_rows, SESSIONS_SCHEMA)


def test_calorie_model_mae_is_under_half_of_mean_baseline(spark, large_sample_folder):
    scored_pdf = (
        models.exercise_calorie_model(spark, large_sample_folder).toPandas().dropna()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    training_mean = scored_pdf.calories_kcal[~scored_pdf.held_out].mean()
    model_mae, baseline_mae = (
        (held_out_pdf.calories_kcal - prediction).abs().mean()
        for prediction in (held_out_pdf.predicted_kcal, training_mean)
    )
    assert model_mae < baseline_mae / 2


def test_calorie_predictions_ignore_held_out_calories_and_stay_finite(spark, tmp_path):
    scored_dfs = [
        exercise.train_calorie_model(
            sessions(spark, "UNSEEN", kcal), at(), f"{tmp_path}/{kcal}"
        )
        for kcal in (1.0, 9e9)
    ]
    first, second = (
        collect_sorted_rows(scored_df, "predicted_kcal") for scored_df in scored_dfs
    )
    assert np.array(first) == pytest.approx(np.array(second))
    assert all(0 <= kcal < np.inf for (kcal,) in first)
    assert read_report(tmp_path / "1.0")["held_out_rows"] == 3


def test_type_classifier_error_is_under_half_of_majority_class_baseline(
    spark, large_sample_folder
):
    scored_pdf = (
        models.exercise_type_model(spark, large_sample_folder).toPandas().dropna()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    majority_class = scored_pdf.label[~scored_pdf.held_out].mode()[0]
    assert (held_out_pdf.label != held_out_pdf.predicted_type).mean() < (
        held_out_pdf.label != majority_class
    ).mean() / 2


def test_predicted_types_come_from_training_labels(spark, tmp_path):
    scored_pdf = exercise.train_type_classifier(
        sessions(spark, "unseen", None), at(), str(tmp_path)
    ).toPandas()
    assert set(scored_pdf.predicted_type) == {"YOGA", "RUNNING"}
    assert scored_pdf.set_index("data_point_id").predicted_type["odd2"] == "RUNNING"
    assert scored_pdf.confidence.between(0, 1).all()


def test_type_classifier_learns_rarest_class_with_high_cardinality_labels(
    spark, tmp_path
):
    common_rows = [
        (1, f"{n}", at(days=-1), f"TYPE{n // 2}", None, 600, None, None, 80.0, 1)
        for n in range(2000)
    ]
    rare_row = (1, "rare", at(days=-1), "ZORBING", None, 9000, 700.0, 50, 170.0, 90)
    scored_df = exercise.train_type_classifier(
        create_local_df(spark, [*common_rows, rare_row], SESSIONS_SCHEMA),
        at(),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        scored_df.where("data_point_id = 'rare'"), "predicted_type"
    ) == [("ZORBING",)]
    assert (
        spark.read.parquet(f"{tmp_path}/model").select("label").distinct().count()
        == 1001
    )


def test_empty_training_set_yields_null_predictions(spark, tmp_path):
    sessions_df = sessions(spark, None, None)
    early_cutoff = at(days=-9)
    assert set(
        collect_sorted_rows(
            exercise.train_calorie_model(sessions_df, early_cutoff, str(tmp_path)),
            "predicted_kcal",
        )
    ) == {(None,)}
    assert set(
        collect_sorted_rows(
            exercise.train_type_classifier(sessions_df, early_cutoff, str(tmp_path)),
            "predicted_type",
        )
    ) == {(None,)}


def test_models_train_on_a_single_session(spark, tmp_path):
    sessions_df = sessions(spark, None, None).where(
        "data_point_id IN ('RUNNING20', 'odd0')"
    )
    calories = collect_sorted_rows(
        exercise.train_calorie_model(sessions_df, at(), f"{tmp_path}/calories"),
        "predicted_kcal",
    )
    assert np.array(calories) == pytest.approx(220)
    assert set(
        collect_sorted_rows(
            exercise.train_type_classifier(sessions_df, at(), f"{tmp_path}/types"),
            "predicted_type",
        )
    ) == {("RUNNING",)}


def test_steps_forecast_beats_previous_day_baseline(spark, large_sample_folder):
    held_out_pdf = (
        models.daily_steps_forecast(spark, large_sample_folder)
        .where("held_out")
        .toPandas()
    )
    assert (held_out_pdf.steps - held_out_pdf.predicted_steps).abs().mean() < 0.95 * (
        held_out_pdf.steps - held_out_pdf.previous_steps
    ).abs().mean()


def test_steps_forecast_does_not_leak_same_day_or_future_data(spark, tmp_path):
    def forecast(future_steps: int, held_out_from) -> dict:
        steps = {
            n: future_steps if n >= 25 else 4000 + 700 * (n % 5) for n in range(1, 30)
        } | {7: None, 9: -3}
        rows = [(1, day(n), count) for n, count in steps.items()]
        daily_steps_df = create_local_df(
            spark, rows, "subject_id bigint, date date, steps bigint"
        )
        weather_df = create_local_df(
            spark,
            [],
            "location_id bigint, date date, temp_max double, precipitation double",
        )
        model_dir = f"{tmp_path}/{future_steps}"
        scored_df = steps_forecast.forecast_steps(
            daily_steps_df,
            make_input_df(spark, "subjects", []),
            weather_df,
            held_out_from,
            model_dir,
        )
        return dict(
            collect_sorted_rows(
                scored_df.where(f"date <= '{day(25)}'"), "date", "predicted_steps"
            )
        )

    reference_forecast = forecast(0, day(20))
    assert reference_forecast == pytest.approx(forecast(90_000, day(20)))
    assert set(reference_forecast) == {day(n) for n in range(2, 26)} - {day(7), day(8)}
    assert forecast(1, day(1))[day(2)] == 4700


def test_step_clustering_matches_brute_force_optimum(spark, tmp_path):
    counts = np.random.default_rng(5).integers(0, 9, (7, 8)) ** 2
    counts[6] = 3 * counts[0]
    rows = [
        (subject_id, at(hours=3 * block + 1), -3600, int(count))
        for (subject_id, block), count in np.ndenumerate(counts)
    ]
    steps_df = create_local_df(
        spark,
        [*rows, (0, None, 0, 99), (9, at(), 0, -5)],
        f"{START_TIMES_SCHEMA}, count bigint",
    )
    clusters_pdf = (
        step_rhythms.cluster_subjects(steps_df, str(tmp_path))
        .toPandas()
        .sort_values("subject_id")
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_inertia(assignments: np.ndarray) -> float:
        return sum(
            profiles[assignments == n].var(axis=0).sum() * (assignments == n).sum()
            for n in set(assignments)
        )

    assert np.stack(clusters_pdf.profile) == pytest.approx(profiles)
    min_inertia = min(
        compute_inertia(np.array([0, *rest])) for rest in product(range(4), repeat=6)
    )
    assert (clusters_pdf.distance**2).sum() == pytest.approx(min_inertia)
    assert set(clusters_pdf.cluster_no) == {0, 1, 2, 3}
    assert spark.read.parquet(f"{tmp_path}/centres").count() == 4


def test_injected_anomaly_ranks_as_most_unusual_day(spark):
    rng = np.random.default_rng(2)
    values = rng.normal([60, 40, 96, 7.5, 8000], [2, 5, 1, 0.6, 1500], (40, 5)).astype(
        object
    )
    values[rng.random(values.shape) < 0.2] = None
    values[17] = 72, 22, None, 9, 1500
    rows = [(1, day(n), *metrics) for n, metrics in enumerate(values)]
    rows += [(2, day(1), *values[17]), (1, None, *values[17])]
    schema = ", ".join(
        [
            "subject_id bigint, date date",
            *(f"{name} double" for name in unusual_days.MIN_SPREAD),
        ]
    )
    ranked_df = unusual_days.rank_days(create_local_df(spark, rows, schema))
    assert collect_sorted_rows(
        ranked_df.where("unusual"), "subject_id", "date", "day_rank", "metrics_used"
    ) == [(1, day(17), 1, 4)]
    assert collect_sorted_rows(ranked_df.where("subject_id = 1"), "day_rank") == [
        (rank,) for rank in range(1, 41)
    ]
    columns = ("date", "steps", "metrics_used", "score", "day_rank", "unusual")
    unscored_rows = collect_sorted_rows(ranked_df.where("subject_id = 2"), *columns)
    assert unscored_rows == [(day(1), 1500, 0, None, None, False)]


def test_anomaly_rate_on_sample_data_is_low(spark, sample_folder):
    assert (
        0
        < models.unusual_health_days(spark, sample_folder).toPandas().unusual.mean()
        < 0.1
    )


def test_slots_are_labelled_from_recorded_sleep_without_broadcast_join(spark, capsys):
    sessions_df = create_local_df(
        spark,
        [(1, at(hours=23), 0, at(hours=30))],
        f"{START_TIMES_SCHEMA}, end_time timestamp",
    )
    samples_df = make_input_df(
        spark, heart_rate.INPUT, [sample(at(hours=hour), 60) for hour in (22, 24, 48)]
    )
    slots_df = sleep_detection._label_slots(
        sleep_detection._build_slot_features(samples_df),
        sleep_detection._get_recorded_sleeps(sessions_df),
    )
    slots_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [label for _, label in collect_sorted_rows(slots_df, "slot", "label")] == [
        0,
        1,
        None,
    ]


def test_sleep_is_imputed_for_nights_without_a_recorded_session(spark, tmp_path):
    bedtimes = [
        at(days=night, hours=hour)
        for night, hour in enumerate([22, 25, 23, 26, 21, 24, 25, 22])
    ]
    sleep_intervals = [(start, start + (at(hours=7) - at())) for start in bedtimes]
    timestamps = [
        at(hours=12, minutes=5 * step) for step in range(288 * len(sleep_intervals))
    ]
    rows = [
        sample(ts, (55 if any(a <= ts < b for a, b in sleep_intervals) else 80) + n % 7)
        for n, ts in enumerate(timestamps)
    ]
    recorded_sessions = [(1, start, 0, end) for start, end in sleep_intervals[:-1]] + [
        (1, at(), None, None),
        (1, at(9), 0, at()),
    ]
    nights_df = sleep_detection.estimate_nightly_sleep(
        heart_rate.samples(make_input_df(spark, heart_rate.INPUT, rows)),
        create_local_df(
            spark, recorded_sessions, f"{START_TIMES_SCHEMA}, end_time timestamp"
        ),
        day(6),
        str(tmp_path),
    )
    *recorded_nights, (_, source, start, end) = collect_sorted_rows(
        nights_df, "night", "source", "sleep_start", "sleep_end"
    )
    assert recorded_nights == [
        (day(n + 1), "recorded", *interval)
        for n, interval in enumerate(sleep_intervals[:-1])
    ]
    assert source == "detected"
    assert (
        max(
            abs(start - sleep_intervals[-1][0]), abs(end - sleep_intervals[-1][1])
        ).total_seconds()
        <= 1200
    )
    assert read_report(tmp_path)["model"] < read_report(tmp_path)["baseline"] / 2


def test_detected_sleep_duration_is_close_to_recorded_on_held_out_nights(
    spark, sample_folder
):
    nights_df = models.sleep_from_heart_rate(spark, sample_folder).where(
        "held_out AND observed_minutes > 1200"
    )
    errors = [
        abs(error)
        for (error,) in collect_sorted_rows(
            nights_df.dropna(), "recorded_minutes - detected_minutes"
        )
    ]
    assert np.median(errors) < 60
