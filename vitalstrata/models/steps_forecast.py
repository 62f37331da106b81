"""Forecast daily steps from the subject's step history, calendar features and home weather."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.models.training import (
    expm1_sql,
    log1p_sql,
    get_model_path,
    report_errors,
)
from vitalstrata.plans.gold import with_home_weather
from vitalstrata.session import materialize

_SUBJECT_WINDOW = "PARTITION BY subject_id ORDER BY unix_date(date)"

# Calendar and weather features, treated as known before the forecast day.
_CONTEXT_FEATURES = {
    "weekend": "double(weekday(date) >= 5)",
    "warmth": "coalesce(tanh((temp_max - 15) / 20), 0)",
    "rain": "coalesce(double(precipitation >= 1), 0)",
    "no_weather": "double(temp_max IS NULL)",
}
# Shrink weekend effects estimated from few days toward zero, as if this many extra days had shown no effect.
_HABIT_PRIOR_DAYS = 2
# Divided by the training row count, so the ridge penalty decreases as the training set grows.
_REGULARIZATION = 10


def _trailing_window_sql(agg_expr: str, lookback_days: int) -> str:
    return f"{agg_expr} OVER ({_SUBJECT_WINDOW} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"


def _build_features(daily_df: DataFrame) -> DataFrame:
    """Build `features` for days whose previous day has steps. Windows exclude the current day to avoid leakage."""
    lag_features = {
        "previous_steps": _trailing_window_sql("max(steps)", 1),
        "yesterday": _trailing_window_sql("avg(label)", 1),
        "last_week": _trailing_window_sql("avg(label)", 7),
        "usual": _trailing_window_sql("avg(label)", 56),
        **{
            f"{name}_yesterday": _trailing_window_sql(f"avg({name})", 1)
            for name in _CONTEXT_FEATURES
        },
        **{
            f"{name}_usual": _trailing_window_sql(f"avg({name})", 56)
            for name in _CONTEXT_FEATURES
        },
        "weekend_habit": (
            f"{_trailing_window_sql('regr_sxy(label, weekend)', 56)}"
            f" / ({_trailing_window_sql('regr_sxx(label, weekend)', 56)} + {_HABIT_PRIOR_DAYS})"
        ),
    }
    interactions = {
        f"habit_{flag}": f"weekend_habit * ({flag} - weekend_usual)"
        for flag in ("weekend", "weekend_yesterday")
    }
    features_df = (
        daily_df.select(
            "*", *named_exprs(label=log1p_sql("steps"), **_CONTEXT_FEATURES)
        )
        .select("*", *named_exprs(**lag_features))
        .filter("previous_steps IS NOT NULL")
        .select("*", *named_exprs(**interactions))
    )
    input_cols = [
        name
        for name in (*_CONTEXT_FEATURES, *lag_features, *interactions)
        if name not in ("previous_steps", "weekend_habit")
    ]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        materialize(features_df)
    )


def forecast_steps(
    daily_df: DataFrame,
    subjects: DataFrame,
    weather: DataFrame,
    holdout_start: date,
    model_folder: str,
) -> DataFrame:
    """Return `predicted_steps` for each day that has a step count, as does the day before it.

    Days from `holdout_start` onward are scored but excluded from training. A single regression is fitted for all
    subjects: on the log scale, their trailing means capture the differences between them.
    """
    steps_df = daily_df.select("subject_id", "date", "steps").dropna()
    features_df = _build_features(with_home_weather(steps_df, subjects, weather))
    features_df = features_df.selectExpr(
        "*", f"date >= DATE '{holdout_start}' AS held_out"
    )
    output_cols = ("subject_id", "date", "held_out", "steps", "previous_steps")
    train_df = features_df.filter("NOT held_out")
    train_count = train_df.count()
    if not train_count:
        return features_df.selectExpr(
            *output_cols, "double(greatest(previous_steps, 0)) AS predicted_steps"
        )

    LinearRegression(regParam=_REGULARIZATION / train_count, solver="normal").fit(
        train_df
    ).save(get_model_path(model_folder))
    model = LinearRegressionModel.load(get_model_path(model_folder))
    predictions = model.transform(features_df).selectExpr(
        *output_cols, f"{expm1_sql('prediction')} AS predicted_steps"
    )
    error_exprs = (
        f"abs(double(steps) - {prediction_col})"
        for prediction_col in ("predicted_steps", "previous_steps")
    )
    report_errors(
        predictions.filter("held_out"),
        model_folder,
        "mean absolute error in steps",
        *error_exprs,
    )
    return predictions
