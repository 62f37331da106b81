"""Shared helpers for the supervised models: model paths, evaluation reports and log transforms."""

import json
import logging

from pyspark.sql import DataFrame

from vitalstrata.lake.folders import Folder

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"

# A finite upper bound, far above any real measurement.
_MAX_PREDICTION = "1e18"


def get_model_path(model_folder: str) -> str:
    """Return the path of the fitted model. Saving to it fails if a model already exists there."""
    return f"{model_folder}/model"


def report_errors(
    holdout_df: DataFrame,
    model_folder: str,
    metric_name: str,
    model_error: str,
    baseline_error: str,
) -> None:
    """Log the mean per-row error of the model and the baseline, and write both as JSON next to the model."""
    report = holdout_df.selectExpr(
        f"'{metric_name}' AS measure",
        "count(*) AS held_out_rows",
        f"avg(double({model_error})) AS model",
        f"avg(double({baseline_error})) AS baseline",
    ).first()
    log.info("Held-out %s over %d rows: model %s, baseline %s", *report)
    Folder(holdout_df.sparkSession, model_folder).publish_text(
        REPORT_FILE, json.dumps(report.asDict())
    )


def log1p_sql(expr: str) -> str:
    """Return SQL for ln(1 + x), which turns ratios into differences. The input is clamped to [0, _MAX_PREDICTION]."""
    return f"log1p(CASE WHEN {expr} < 0 THEN 0 WHEN {expr} > {_MAX_PREDICTION} THEN {_MAX_PREDICTION} ELSE {expr} END)"


def expm1_sql(expr: str) -> str:
    """Return SQL for the inverse of `log1p_sql`, clamped so that any prediction is finite and non-negative."""
    return f"expm1(least(greatest({expr}, 0), log1p({_MAX_PREDICTION})))"
