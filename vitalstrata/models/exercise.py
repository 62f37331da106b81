"""Impute missing calories and exercise types for exercise sessions.

`sessions` are rows of the bronze google_health_exercise table. Sessions starting at or after `held_out_from` are
scored but excluded from training. Both models are fitted from single-pass sums, so neither depends on row order.
"""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import timestamp_literal
from vitalstrata.models.training import (
    expm1_sql,
    log1p_sql,
    get_model_path,
    report_errors,
)
from vitalstrata.operators.frames import create_local_df
from vitalstrata.session import materialize

_ACTIVE_MINUTES = "IF(active_duration_s > 0, active_duration_s / 60, NULL)"
_INTENSITIES = {
    "speed": f"distance_m / {_ACTIVE_MINUTES}",
    "cadence": f"steps / {_ACTIVE_MINUTES}",
    "zone_share": f"active_zone_minutes / {_ACTIVE_MINUTES}",
    "pulse": "avg_heart_rate",
}
_TYPE_FEATURES = {
    **_INTENSITIES,
    "minutes": _ACTIVE_MINUTES,
    "stride_cm": "try_divide(100 * distance_m, steps)",
}
# Log-scale bins are about 10% wide, so roughly 400 of them cover the full output range of `log1p_sql`.
_BINS_PER_LOG_UNIT = 10
_BINS_PER_FEATURE = 416
_ANY_BIN = "any"
_SMOOTHING = 0.02


def _mark_holdout(sessions: DataFrame, held_out_from: datetime) -> DataFrame:
    valid_sessions = sessions.filter("start_time IS NOT NULL").drop(
        "display_name", "platform"
    )
    return materialize(
        valid_sessions.selectExpr(
            "*", f"start_time >= {timestamp_literal(held_out_from)} AS held_out"
        )
    )


def _build_calorie_features(sessions: DataFrame) -> DataFrame:
    numeric_exprs = {"log_minutes": f"ln({_ACTIVE_MINUTES})"}
    for name, expr in _INTENSITIES.items():
        numeric_exprs |= {
            name: f"coalesce({log1p_sql(expr)}, 0)",
            f"lacks_{name}": f"double({expr} IS NULL)",
        }
    features = sessions.select(
        "*", *named_exprs(kind="upper(trim(exercise_type))", **numeric_exprs)
    )
    hashed = FeatureHasher(
        numFeatures=256, inputCols=["kind"], outputCol="kinds"
    ).transform(features)
    return VectorAssembler(
        inputCols=[*numeric_exprs, "kinds"], outputCol="features"
    ).transform(hashed)


def score_calories(sessions: DataFrame, model_folder: str) -> DataFrame:
    """Add `predicted_kcal` using a saved model. Sessions must have an active duration."""
    scored = LinearRegressionModel.load(get_model_path(model_folder)).transform(
        _build_calorie_features(sessions)
    )
    return scored.selectExpr(
        *sessions.columns, f"{expm1_sql('prediction')} AS predicted_kcal"
    )


def train_calorie_model(
    sessions: DataFrame, held_out_from: datetime, model_folder: str
) -> DataFrame:
    """Fit and save a log-log linear regression, then score every session that has an active duration.

    Calories are roughly the product of duration, intensity and a per-type factor, which is linear in log space.
    """
    dataset = _mark_holdout(sessions.filter("active_duration_s > 0"), held_out_from)
    output_cols = ("subject_id", "data_point_id", "held_out", "calories_kcal")
    train_df = dataset.filter("NOT held_out AND calories_kcal IS NOT NULL")
    (mean_kcal,) = train_df.selectExpr("avg(calories_kcal)").first()
    if mean_kcal is None:
        return dataset.selectExpr(*output_cols, "double(NULL) AS predicted_kcal")

    examples = _build_calorie_features(train_df).selectExpr(
        "features", f"{log1p_sql('calories_kcal')} AS label"
    )
    LinearRegression(regParam=1e-5, solver="normal").fit(examples).save(
        get_model_path(model_folder)
    )
    scored = score_calories(dataset, model_folder).select(
        *output_cols, "predicted_kcal"
    )
    error_exprs = (
        f"abs(calories_kcal - {prediction})"
        for prediction in ("predicted_kcal", f"double('{mean_kcal}')")
    )
    report_errors(
        scored.filter("held_out").dropna(),
        model_folder,
        "mean absolute error in kcal",
        *error_exprs,
    )
    return scored


def _bin_features(sessions: DataFrame) -> DataFrame:
    """Bin each feature on a log scale. Nulls get their own bin: cycling has no steps, and yoga has no distance."""
    bin_exprs = (
        f"concat_ws(' ', '{name}', floor({_BINS_PER_LOG_UNIT} * {log1p_sql(expr)}))"
        for name, expr in _TYPE_FEATURES.items()
    )
    return sessions.selectExpr("*", f"array({', '.join(bin_exprs)}) AS bands")


def score_types(sessions: DataFrame, model_folder: str) -> DataFrame:
    """Add `predicted_type` and `confidence` using a saved model. Each distinct combination of bins is scored once.

    The candidate labels are the majority class and every type seen in training with one of the session's bins.
    """
    binned = _bin_features(sessions)
    model = sessions.sparkSession.read.parquet(get_model_path(model_folder))
    predictions = (
        binned.select("bands")
        .distinct()
        .selectExpr("bands", f"explode(array_append(bands, '{_ANY_BIN}')) AS band")
        .join(model, "band")
        .groupBy("bands", "label")
        .agg(*named_exprs(weight="exp(round(max(base) + sum(gain), 9))"))
        .groupBy("bands")
        .agg(
            *named_exprs(
                predicted_type="max(struct(weight, label)).label",
                confidence="max(weight) / sum(weight)",
            )
        )
    )
    return binned.join(predictions, "bands").drop("bands")


def train_type_classifier(
    sessions: DataFrame, held_out_from: datetime, model_folder: str
) -> DataFrame:
    """Fit and save a naive Bayes classifier for the normalized exercise type (`label`), then score every session.

    The model is a table keyed by label and bin, so it supports any number of labels. A label's log score is its
    `base`, the score when none of a session's bins was seen with that label, plus a `gain` for each bin that was.
    """
    dataset = _mark_holdout(sessions, held_out_from).selectExpr(
        "*", "nullif(upper(trim(exercise_type)), '') AS label"
    )
    output_cols = ("subject_id", "data_point_id", "held_out", "label")
    train_df = dataset.filter("NOT held_out AND label IS NOT NULL")
    label_counts = train_df.groupBy("label").count()
    majority_class = label_counts.orderBy(desc("count"), "label").first()
    if majority_class is None:
        return dataset.selectExpr(
            *output_cols, "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )

    label_bins = _bin_features(train_df).selectExpr("label", "explode(bands) AS band")
    gains = label_bins.groupBy("label", "band").agg(
        *named_exprs(gain=f"log1p(count(*) / {_SMOOTHING}D)")
    )
    fallback = create_local_df(
        dataset.sparkSession,
        [(majority_class.label, _ANY_BIN, 0.0)],
        gains.schema.toDDL(),
    )
    unseen_log_prob = f"ln({_SMOOTHING}D / (count + {_SMOOTHING * _BINS_PER_FEATURE}D))"
    base_scores = label_counts.selectExpr(
        "label", f"ln(count) + {len(_TYPE_FEATURES)} * {unseen_log_prob} AS base"
    )
    gains.union(fallback).join(base_scores, "label").write.parquet(
        get_model_path(model_folder)
    )
    scored = score_types(dataset, model_folder).select(
        *output_cols, "predicted_type", "confidence"
    )
    holdout_df = scored.filter("held_out AND label IS NOT NULL").withColumn(
        "commonest", lit(majority_class.label)
    )
    report_errors(
        holdout_df,
        model_folder,
        "error rate",
        "label != predicted_type",
        "label != commonest",
    )
    return scored
