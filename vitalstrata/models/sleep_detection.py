"""Detect sleep from raw heart-rate samples for nights with no recorded sleep session.

A night runs from local noon to noon and is keyed by its start date. On nights with a recorded main sleep, each
ten-minute slot is labelled asleep or awake, and those slots are used to train a logistic regression.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_to_date,
    local_seconds,
    time_bucket,
)
from vitalstrata.models.training import get_model_path, report_errors
from vitalstrata.operators.frames import union_all
from vitalstrata.operators.runs import label_runs
from vitalstrata.session import materialize

SLOT_S = 10 * MINUTE
# Duration range of a main sleep. Shorter sessions are naps and cannot label a whole night; longer ones are invalid.
MAIN_SLEEP_S = (3 * HOUR, DAY)
# Maximum gap within a detected sleep period (awake slots or slots without samples), and its minimum asleep slots.
MAX_AWAKE_SLOTS = 3
MAX_UNOBSERVED_SLOTS = 18
MIN_SLEEP_SLOTS = 6

_NIGHT_KEY = ("subject_id", "night")
_FEATURES = (
    "bpm",
    "above_calm",
    "above_calm_around",
    "unrest",
    "clock_cos",
    "clock_sin",
)


def _night_date_sql(local_seconds_expr: str) -> str:
    return epoch_to_date(f"try_subtract({local_seconds_expr}, {DAY // 2})")


def _build_slot_features(samples: DataFrame) -> DataFrame:
    """Build per-slot features: heart rate, both raw and relative to the subject's 10th percentile, and local time."""
    by_subject = "PARTITION BY subject_id"
    rolling_window = (
        f"OVER ({by_subject} ORDER BY slot RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
    )
    return (
        samples.groupBy(
            "subject_id", *named_exprs(slot=time_bucket("sample_time", SLOT_S))
        )
        .agg(
            *named_exprs(
                bpm="avg(bpm)",
                clock=f"min({local_seconds('sample_time', 'utc_offset_s')})",
            )
        )
        .select(
            "*",
            *named_exprs(
                calm=f"percentile(bpm, 0.1) OVER ({by_subject})",
                hour=f"pmod(clock, {DAY}) / {HOUR}",
            ),
        )
        .select(
            *("subject_id", "slot", "bpm", "hour"),
            *named_exprs(
                night=_night_date_sql("clock"),
                above_calm="bpm - calm",
                above_calm_around=f"avg(bpm) {rolling_window} - calm",
                unrest=f"stddev_pop(bpm) {rolling_window}",
                clock_cos="cos(hour * pi() / 12)",
                clock_sin="sin(hour * pi() / 12)",
            ),
        )
    )


def _get_recorded_sleeps(sessions: DataFrame) -> DataFrame:
    min_duration_s, max_duration_s = MAIN_SLEEP_S
    time_cols = named_exprs(
        since="unix_seconds(start_time)", until="unix_seconds(end_time)"
    )
    night_expr = _night_date_sql(local_seconds("start_time", "start_utc_offset_s"))
    return (
        sessions.select("subject_id", *time_cols, *named_exprs(night=night_expr))
        .filter(
            f"since < until AND until - since <= {max_duration_s} AND night IS NOT NULL"
        )
        .selectExpr("*", f"until - since >= {min_duration_s} AS is_main")
    )


def _label_slots(slots: DataFrame, sleeps: DataFrame) -> DataFrame:
    """Add `label`: 1 if the slot's midpoint falls within a session, else 0, or null on nights without a main sleep."""
    start_slot, end_slot = (
        f"ceil({bound} / {SLOT_S} - 0.5D)" for bound in ("since", "until")
    )
    slot_range = (
        f"IF({start_slot} < {end_slot}, sequence({start_slot}, {end_slot} - 1), NULL)"
    )
    asleep_slots = sleeps.selectExpr("subject_id", f"explode({slot_range}) AS slot")
    labelled_nights = sleeps.filter("is_main").selectExpr(*_NIGHT_KEY, "true AS known")
    # Force sort-merge joins: Spark's size estimate ignores that pages explode into sessions and sessions into slots,
    # so it would otherwise broadcast both tables.
    return (
        slots.join(
            asleep_slots.distinct().selectExpr("*", "1D AS asleep").hint("merge"),
            ["subject_id", "slot"],
            "left",
        )
        .join(labelled_nights.distinct().hint("merge"), list(_NIGHT_KEY), "left")
        .selectExpr(
            "* EXCEPT (asleep, known)", "IF(known, coalesce(asleep, 0), NULL) AS label"
        )
    )


def _train_and_predict(
    slots: DataFrame, held_out_from: date, model_folder: str
) -> DataFrame:
    train_df = slots.filter(f"label IS NOT NULL AND night < DATE '{held_out_from}'")
    if train_df.select("label").distinct().count() < 2:
        return slots.selectExpr("*", "double(NULL) AS prediction")
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df).save(
        get_model_path(model_folder)
    )
    scored = LogisticRegressionModel.load(get_model_path(model_folder)).transform(slots)
    holdout_df = scored.filter(f"label IS NOT NULL AND night >= DATE '{held_out_from}'")
    baseline_expr = "double(hour >= 23 OR hour < 7)"
    report_errors(
        holdout_df,
        model_folder,
        "error rate per slot",
        "label != prediction",
        f"label != {baseline_expr}",
    )
    return scored


def _detect_sleep_periods(slots: DataFrame) -> DataFrame:
    # Weight observed slots more than unobserved ones (weight 1), so a single gap threshold enforces both limits.
    observed_weight = MAX_UNOBSERVED_SLOTS // MAX_AWAKE_SLOTS
    position_expr = f"slot + {observed_weight - 1} * row_number() OVER (PARTITION BY subject_id, night ORDER BY slot)"
    asleep_slots = slots.selectExpr(
        *_NIGHT_KEY, "slot", "prediction", f"{position_expr} AS place"
    ).filter("prediction = 1")
    return (
        label_runs(
            asleep_slots,
            _NIGHT_KEY,
            "place",
            f"place + {observed_weight}",
            MAX_UNOBSERVED_SLOTS,
        )
        .groupBy(*_NIGHT_KEY, "run_start")
        .agg(
            *named_exprs(
                since=f"min(slot) * {SLOT_S}",
                until=f"(max(slot) + 1) * {SLOT_S}",
                slots="count(*)",
            )
        )
        .filter(f"slots >= {MIN_SLEEP_SLOTS}")
    )


def estimate_nightly_sleep(
    samples: DataFrame, sessions: DataFrame, held_out_from: date, model_folder: str
) -> DataFrame:
    """Return the longest sleep period and its `source` for each subject and night with samples or a main sleep.

    `source` is `recorded` if a main sleep session exists, otherwise `detected` or `none`. recorded_minutes and
    detected_minutes allow the two to be compared; observed_minutes measures the night's sample coverage.
    Nights on or after `held_out_from` are excluded from training.
    """
    recorded = materialize(_get_recorded_sleeps(sessions))
    slots = materialize(_label_slots(_build_slot_features(samples), recorded))
    features = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(slots)
    detected = _detect_sleep_periods(
        _train_and_predict(features, held_out_from, model_folder)
    )
    sleep_struct = f"struct((until - since) / {MINUTE} AS minutes, since, until)"
    dfs = [
        recorded.filter("is_main").selectExpr(
            *_NIGHT_KEY, f"{sleep_struct} AS recorded"
        ),
        detected.selectExpr(*_NIGHT_KEY, f"{sleep_struct} AS detected"),
        slots.select(*_NIGHT_KEY, "slot"),
    ]
    return (
        union_all(dfs)
        .groupBy(*_NIGHT_KEY)
        .agg(
            *named_exprs(
                recorded="max(recorded)", detected="max(detected)", slots="count(slot)"
            )
        )
        .selectExpr("*", "coalesce(recorded, detected) AS sleep")
        .selectExpr(
            *_NIGHT_KEY,
            f"night >= DATE '{held_out_from}' AS held_out",
            "IF(recorded IS NOT NULL, 'recorded', IF(detected IS NOT NULL, 'detected', 'none')) AS source",
            "timestamp_seconds(sleep.since) AS sleep_start",
            "timestamp_seconds(sleep.until) AS sleep_end",
            "sleep.minutes AS sleep_minutes",
            "recorded.minutes AS recorded_minutes",
            "detected.minutes AS detected_minutes",
            f"slots * {SLOT_S // MINUTE} AS observed_minutes",
        )
    )
