"""Rank each subject's days by how far their daily metrics deviate from the subject's baseline.

Each metric is standardized by its median and median absolute deviation (MAD), which are robust to the outliers
being detected. A day's z-scores are then combined into a Mahalanobis distance using the subject's own correlations,
so a high resting heart rate on a low-step day scores higher for someone whose heart rate normally rises only with
exercise.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstrata.plans.silver import aggregate_google_daily
from vitalstrata.session import register_pickle_by_value
from vitalstrata.sources.google import metric_filter
from vitalstrata.sources.google_metrics import (
    OXYGEN,
    RESTING_HEART_RATE,
    SLEEP,
    STEPS,
    HEART_RATE_VARIABILITY,
)

register_pickle_by_value(__name__)

METRICS = (RESTING_HEART_RATE, HEART_RATE_VARIABILITY, OXYGEN, SLEEP, STEPS)

# Minimum spread per column, so that a small change in a very stable metric is not flagged as an anomaly.
MIN_SPREAD = {
    "resting_heart_rate": 1.5,
    "avg_hrv_ms": 3.0,
    "spo2_avg_pct": 0.7,
    "sleep_hours": 0.6,
    "steps": 800.0,
}
MIN_DAYS = 7
MAX_NAP_MINUTES = 120
ANOMALY_THRESHOLD = 3.0

# Shrink correlations toward zero, as if this many extra days had shown no correlation.
_UNCORRELATED_DAYS = 20
_MAD_OF_STANDARD_NORMAL = NormalDist().inv_cdf(0.75)


def compute_daily_metrics(points: DataFrame) -> DataFrame:
    """Aggregate the data points of the five `METRICS` by day.

    A day's sleep is the longest session ending on that day, or null if that is only a nap. Summing by start time, as
    silver does, would make a bedtime just after midnight or a night recorded by two devices look like an anomaly.
    """
    wake_time_sql = f"IF({metric_filter(SLEEP)}, coalesce(end_time, start_time), start_time) AS start_time"
    aligned_points = points.selectExpr("* EXCEPT (start_time)", wake_time_sql)
    main_sleep_sql = (
        f"max(minutes_asleep) FILTER (WHERE minutes_asleep > {MAX_NAP_MINUTES}) / 60"
    )
    return aggregate_google_daily(aligned_points, METRICS, sleep_hours=main_sleep_sql)


def rank_days(days: DataFrame) -> DataFrame:
    """Score and rank the dated rows of `compute_daily_metrics`. A metric needs `MIN_DAYS` values per subject.

    `score` is comparable to a z-score regardless of `metrics_used`, and `day_rank` 1 is the subject's most
    anomalous day. `main_metric` deviates most, with robust z-score `main_deviation` (negative if below the median).
    Days with no usable metric are kept, with `metrics_used` 0, a null score and `unusual` false.
    """
    metrics = days.filter("date IS NOT NULL").selectExpr(
        "subject_id", "date", *(f"double({name}) AS {name}" for name in MIN_SPREAD)
    )
    schema = f"{metrics.schema.toDDL()}, metrics_used bigint, score double, main_metric string, main_deviation double"
    # Each group has one row per day, so its size is bounded by the date range.
    return (
        metrics.groupBy("subject_id")
        .applyInArrow(_rank_subject_days, f"{schema}, day_rank bigint")
        .selectExpr("*", f"(score >= {ANOMALY_THRESHOLD}) IS TRUE AS unusual")
        .fillna(0, "metrics_used")
    )


def _compute_robust_z_scores(values: np.ndarray, min_spread: float) -> np.ndarray:
    observed = values[~np.isnan(values)]
    if len(observed) < MIN_DAYS:
        return np.full_like(values, np.nan)
    median = np.median(observed)
    return (values - median) / max(
        np.median(np.abs(observed - median)) / _MAD_OF_STANDARD_NORMAL, min_spread
    )


def _rank_subject_days(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    z_scores = np.column_stack(
        [
            _compute_robust_z_scores(days[name].to_numpy(), min_spread)
            for name, min_spread in MIN_SPREAD.items()
        ]
    )
    is_scorable = ~np.isnan(z_scores).all(axis=1)
    is_observed = ~np.isnan(z_scores[is_scorable])
    z_scores = np.nan_to_num(z_scores[is_scorable])

    identity = np.eye(len(MIN_SPREAD))
    clipped = z_scores.clip(-2, 2)
    scatter = clipped.T @ clipped + _UNCORRELATED_DAYS * identity
    correlation = scatter / np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal()))
    masked_correlation = np.where(
        is_observed[:, :, None] & is_observed[:, None, :], correlation, identity
    )
    mahalanobis_sq = (
        z_scores * np.linalg.solve(masked_correlation, z_scores[:, :, None])[:, :, 0]
    ).sum(axis=1)

    # Wilson-Hilferty transformation: the cube root of chi-squared over its degrees of freedom is approximately normal.
    num_metrics = is_observed.sum(axis=1)
    variance = 2 / (9 * num_metrics)
    score = (np.cbrt(mahalanobis_sq / num_metrics) - 1 + variance) / np.sqrt(variance)
    main_index = np.abs(z_scores).argmax(axis=1)
    ranked = (
        days.filter(is_scorable)
        .append_column("metrics_used", pa.array(num_metrics))
        .append_column("score", pa.array(score))
        .append_column("main_metric", pa.array(list(MIN_SPREAD)).take(main_index))
        .append_column(
            "main_deviation", pa.array(z_scores[np.arange(len(main_index)), main_index])
        )
        .append_column(
            "day_rank", pa.array(np.argsort(np.argsort(-score, kind="stable")) + 1)
        )
    )
    return pa.concat_tables(
        [ranked, days.filter(~is_scorable)], promote_options="default"
    )
