"""Weight histories from the scale and the wearable. `measure_groups` holds rows of bronze withings_measures."""

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import MICROS_PER_SECOND, MINUTE, WEEK
from vitalstrata.operators.frames import union_all
from vitalstrata.operators.neighbours import count_opposite_neighbours
from vitalstrata.operators.robust_lines import fit_huber_lines
from vitalstrata.operators.smoothing import Smoothing, with_trend
from vitalstrata.session import materialize

# A wearable reading within these tolerances of a scale reading is treated as a duplicate.
DUPLICATE_TOLERANCE_S = MINUTE
DUPLICATE_TOLERANCE_GRAMS = 50

TREND_SMOOTHING = Smoothing(
    "subject_id", "unix_date", "grpid", "weight_kg", half_life=WEEK, max_step=3.0
)
MIN_SLOPE_DAYS = 5
_SALT_BUCKETS = 64


def weighings(measure_groups: DataFrame) -> DataFrame:
    """Select subject_id, grpid, date, unix_date and weight_kg from groups with a date and a positive weight."""
    valid_df = measure_groups.filter("date IS NOT NULL AND poids_kg > 0")
    return valid_df.selectExpr(
        "subject_id", "grpid", "date", "unix_date", "poids_kg AS weight_kg"
    )


def deduplicated_history(
    measure_groups: DataFrame, wearable_weights: DataFrame
) -> DataFrame:
    """Return scale readings, with their wearable duplicates counted in `copies`, plus unmatched wearable readings."""
    scale_df = measure_groups.selectExpr(
        "subject_id",
        "'withings' AS source",
        "string(grpid) AS reading_id",
        "timestamp_seconds(IF(date IS NULL, NULL, unix_date)) AS measured_at",
        "poids_kg AS weight_kg",
    )
    wearable_df = wearable_weights.selectExpr(
        "subject_id",
        "'google' AS source",
        "data_point_id AS reading_id",
        "sample_time AS measured_at",
        "weight_kg",
    )
    # Scale timestamps are whole seconds, so all fractional timestamps within a second match the same scale
    # readings and can share a bucket.
    time_key = f"2 * unix_seconds(measured_at) + int(pmod(unix_micros(measured_at), {MICROS_PER_SECOND}) > 0)"
    match_cols = named_exprs(
        from_scale="source = 'withings'",
        tick=time_key,
        grams="try_cast(round(weight_kg * 1000) AS bigint)",
    )
    readings = materialize(
        union_all([scale_df, wearable_df]).dropna().select("*", *match_cols)
    )
    tolerances = {"tick": 2 * DUPLICATE_TOLERANCE_S, "grams": DUPLICATE_TOLERANCE_GRAMS}
    return (
        count_opposite_neighbours(readings, ["subject_id"], "from_scale", tolerances)
        .filter("from_scale OR nearby = 0")
        .selectExpr(*scale_df.columns, "nearby AS copies")
    )


def smoothed_trend(measure_groups: DataFrame) -> DataFrame:
    """Add a smoothed trend with a one-week half-life that is robust to outliers, such as a guest using the scale."""
    return with_trend(
        weighings(measure_groups).drop("date"), TREND_SMOOTHING
    ).selectExpr(
        "subject_id",
        "grpid",
        "timestamp_seconds(unix_date) AS measured_at",
        "weight_kg",
        "trend AS trend_kg",
    )


def prepare_regression_points(measure_groups: DataFrame) -> DataFrame:
    """Build regression points for subjects with enough data: `x` in weeks relative to the last weighing, `y` in kg.

    Per-subject aggregates are joined back on a salted key, so a long history does not skew a single task.
    """
    salted_df = materialize(weighings(measure_groups)).selectExpr(
        "*", f"pmod(xxhash64(grpid), {_SALT_BUCKETS}) AS salt"
    )
    subject_aggs = named_exprs(
        key_rows="count(*)", days="count(DISTINCT date)", last_time="max(unix_date)"
    )
    subject_stats = (
        salted_df.groupBy("subject_id")
        .agg(*subject_aggs, *named_exprs(salts="collect_set(salt)"))
        .filter(f"days >= {MIN_SLOPE_DAYS}")
        .selectExpr("subject_id", "explode(salts) AS salt", "key_rows", "last_time")
    )
    return salted_df.join(subject_stats, ["subject_id", "salt"]).selectExpr(
        "subject_id",
        "grpid",
        "key_rows",
        f"(unix_date - last_time) / {WEEK} AS x",
        "weight_kg AS y",
    )


def fit_robust_slope(measure_groups: DataFrame) -> DataFrame:
    """Estimate each subject's weight at their last weighing and its weekly change using robust (Huber) regression."""
    fits_df = fit_huber_lines(
        prepare_regression_points(measure_groups), "subject_id", "grpid"
    )
    return fits_df.toDF(
        "subject_id", "weighings", "level_kg", "slope_kg_per_week", "loss"
    )
