"""Tests for model fits and sketches. These have no SQL equivalent, so they are checked against brute force."""

import numpy as np
import pytest

from tests.brute_force import huber_loss, min_huber_loss
from tests.building import at, make_input_df, collect_sorted_rows, sample
from tests.comparing import run_sql
from vitalstrata.analytics.heart_rate import fit_circadian_rhythm
from vitalstrata.queries import analyses, analyses_sql, shared_sql
from vitalstrata.sources import heart_rate


def test_circadian_fit_matches_least_squares(spark, sample_folder):
    expected = []
    for subject_id, rows in (
        run_sql(shared_sql.SAMPLES, sample_folder).to_pandas().groupby("subject_id")
    ):
        if rows.local_time.dt.hour.nunique() >= 12:
            angle = (
                2
                * np.pi
                * (rows.local_time - rows.local_time.dt.normalize()).dt.total_seconds()
                / 86400
            )
            design_matrix = np.column_stack(
                [np.ones(len(rows)), np.cos(angle), np.sin(angle)]
            )
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                design_matrix, rows.bpm
            )
            expected.append(
                (
                    subject_id,
                    len(rows),
                    *coefficients,
                    np.hypot(*coefficients[1:]),
                    np.sqrt(residual_sum_squares / len(rows)),
                )
            )
    fits = collect_sorted_rows(
        analyses.heart_rate_daily_rhythm_fit(spark, sample_folder)
    )
    assert np.array(fits) == pytest.approx(np.array(expected), rel=1e-9)


def test_circadian_fit_requires_12_distinct_local_hours_and_allows_zero_amplitude(
    spark,
):
    constant_samples = [
        sample(at(), 60, utc_offset_s=-3600 * hour or None) for hour in range(12)
    ]
    insufficient_samples = [
        sample(at(hours=hour), 60 if hour else 255, subject_id=2) for hour in range(12)
    ]
    (fit,) = collect_sorted_rows(
        fit_circadian_rhythm(
            make_input_df(
                spark,
                heart_rate.INPUT,
                constant_samples * 2 + insufficient_samples + [sample(None, 99)],
            )
        )
    )
    assert fit == pytest.approx((1, 12, 60, 0, 0, 0, 0), abs=1e-9)


def test_robust_weight_slope_minimizes_huber_loss(spark, sample_folder):
    readings_by_subject = (
        run_sql(analyses_sql.WEIGHT_READINGS, sample_folder)
        .to_pandas()
        .groupby("subject_id")
    )
    fits = collect_sorted_rows(analyses.weight_robust_slope(spark, sample_folder))
    assert [fit[:2] for fit in fits] == [
        (key, len(rows))
        for key, rows in readings_by_subject
        if rows.date.nunique() >= 5
    ]
    for subject_id, _, intercept, slope, loss in fits:
        rows = readings_by_subject.get_group(subject_id)
        weeks = (rows.unix_date - rows.unix_date.max()).to_numpy() / 604_800
        weights_kg = rows.weight_kg.to_numpy()
        assert loss == pytest.approx(huber_loss(weights_kg - intercept - slope * weeks))
        assert loss <= 1.001 * min_huber_loss(weeks, weights_kg)


def test_approx_weekly_active_subjects_are_within_tolerance_of_exact_counts(
    spark, sample_folder
):
    key_columns = ["record_type", "date"]
    exact = (
        run_sql(analyses_sql.EXACT_ACTIVE_SUBJECTS, sample_folder)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    estimated = (
        analyses.approx_active_subjects(spark, sample_folder)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert estimated.index.equals(exact.index)
    assert ((estimated - exact).abs() <= np.maximum(2, 0.05 * exact)).all(axis=None)
