"""Analytics on daily tables. These have one row per subject and day, so per-subject window partitions stay small."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.numbers import array_median
from vitalstrata.operators.frames import union_all
from vitalstrata.operators.runs import label_runs
from vitalstrata.plans.gold import with_home_weather

# Activity ring -> (actual column, goal column).
RING_COLUMNS = {
    "move": ("active_energy_kcal", "active_energy_goal_kcal"),
    "exercise": ("exercise_minutes", "exercise_goal_minutes"),
    "stand": ("stand_hours", "stand_goal_hours"),
}

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
ELEVATED_MARGIN_BPM = 5

TEMPERATURE_BAND_WIDTH = 5
MIN_RAINY_DAY_MM = 1

SHARED_METRICS = ("steps", "distance_km", "resting_heart_rate", "sleep_hours")
MIN_CORRELATION_DAYS = 3
MIN_CORRELATION_SPREAD = 1e-6


def subject_totals(google_daily_df: DataFrame) -> DataFrame:
    """Aggregate daily wearable metrics to one row per subject, for quickly comparing two builds of the table."""
    sum_exprs = {
        name: f"try_sum({name})"
        for name in ("steps", "distance_km", "sedentary_minutes", "sleep_hours")
    }
    date_aggs = named_exprs(
        day_rows="count(*)", first_date="min(date)", last_date="max(date)"
    )
    return google_daily_df.groupBy("subject_id").agg(
        *date_aggs,
        *named_exprs(**sum_exprs, resting_heart_rate="avg(resting_heart_rate)"),
    )


def ring_streaks(activity_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which each activity goal was met, and on which all three were met."""
    goal_conditions = {
        ring: f"{goal} > 0 AND {actual} >= {goal}"
        for ring, (actual, goal) in RING_COLUMNS.items()
    }
    goal_conditions["all"] = " AND ".join(goal_conditions.values())
    stack_args = ", ".join(
        f"'{ring}', {condition}" for ring, condition in goal_conditions.items()
    )
    daily_rings_df = activity_df.selectExpr(
        "subject_id",
        "date",
        f"stack({len(goal_conditions)}, {stack_args}) AS (ring, closed)",
    )
    return (
        label_runs(
            daily_rings_df.filter("closed"), ["subject_id", "ring"], "date", "date", 1
        )
        .groupBy("subject_id", "ring", *named_exprs(streak_start="run_start"))
        .agg(*named_exprs(streak_end="max(date)", day_count="count(*)"))
    )


def resting_baseline(resting_df: DataFrame) -> DataFrame:
    """Compare each day's resting heart rate with the subject's rolling median over the previous four weeks."""
    history_expr = f"""collect_list(resting_bpm) OVER (
        PARTITION BY subject_id ORDER BY unix_date(date) RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING
    )"""
    return (
        resting_df.filter("resting_bpm IS NOT NULL")
        .selectExpr("subject_id", "date", "resting_bpm", f"{history_expr} AS history")
        .selectExpr(
            "* EXCEPT (history)",
            "bigint(size(history)) AS history_days",
            f"IF(size(history) >= {MIN_BASELINE_DAYS}, {array_median('history')}, NULL) AS baseline_bpm",
        )
        .selectExpr(
            "*", f"resting_bpm >= baseline_bpm + {ELEVATED_MARGIN_BPM} AS elevated"
        )
    )


def steps_by_weather(
    daily_df: DataFrame, subjects_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Average daily steps, and their ratio to the subject's mean, by temperature band and rain at the home location."""
    daily_steps_df = daily_df.filter("date IS NOT NULL AND steps > 0").selectExpr(
        "subject_id",
        "date",
        "steps",
        "steps / avg(steps) OVER (PARTITION BY subject_id) AS ratio",
    )
    group_cols = named_exprs(
        temp_band=f"{TEMPERATURE_BAND_WIDTH} * floor(temp_max / {TEMPERATURE_BAND_WIDTH})",
        rainy=f"precipitation >= {MIN_RAINY_DAY_MM}",
    )
    return (
        with_home_weather(daily_steps_df, subjects_df, weather_df)
        .filter("temp_max IS NOT NULL AND precipitation IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                day_count="count(*)",
                subject_count="count(DISTINCT subject_id)",
                mean_steps="avg(steps)",
                mean_ratio="avg(ratio)",
            )
        )
    )


def source_agreement(
    google_daily_df: DataFrame, apple_daily_df: DataFrame
) -> DataFrame:
    """Measure agreement between Google and Apple data per subject and metric, on days when both have a value."""
    google_df = google_daily_df.selectExpr(
        "subject_id", "date", *(f"double({m}) AS google_{m}" for m in SHARED_METRICS)
    )
    apple_df = apple_daily_df.selectExpr(
        "subject_id", "date", *(f"{m} AS apple_{m}" for m in SHARED_METRICS)
    )
    stack_args = ", ".join(
        f"'{name}', google_{name}, apple_{name}" for name in SHARED_METRICS
    )
    spread_expr = "least(max(google) - min(google), max(apple) - min(apple))"
    can_correlate = f"count(*) >= {MIN_CORRELATION_DAYS} AND {spread_expr} >= {MIN_CORRELATION_SPREAD}"
    pearson_expr = "covar_pop(google, apple) / (stddev_pop(google) * stddev_pop(apple))"
    return (
        google_df.join(apple_df, ["subject_id", "date"])
        .selectExpr(
            "subject_id",
            f"stack({len(SHARED_METRICS)}, {stack_args}) AS (metric, google, apple)",
        )
        .dropna()
        .groupBy("subject_id", "metric")
        .agg(
            *named_exprs(
                day_count="count(*)",
                google_mean="avg(google)",
                apple_mean="avg(apple)",
                mean_abs_diff="avg(abs(google - apple))",
                correlation=f"IF({can_correlate}, {pearson_expr}, NULL)",
            )
        )
    )


def source_coverage(
    subjects_df: DataFrame, sources: Mapping[str, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Report freshness and completeness per subject and source. `sources` maps names to (landing rows, dated rows)."""
    source_literals = ", ".join(f"'{name}'" for name in sources)
    fact_dfs = [
        subjects_df.selectExpr(
            "subject_id",
            "true AS listed",
            f"explode(array({source_literals})) AS source",
        )
    ]
    for name, (landing_df, dated_df) in sources.items():
        fact_dfs.append(
            landing_df.selectExpr("subject_id", f"'{name}' AS source", "landed_at")
        )
        fact_dfs.append(
            dated_df.selectExpr("subject_id", f"'{name}' AS source", "date")
        )
    previous_date = "lag(date) OVER (PARTITION BY subject_id, source ORDER BY date)"
    return (
        union_all(fact_dfs)
        .groupBy("subject_id", "source", "date")
        .agg(*named_exprs(landed_at="max(landed_at)", listed="max(listed)"))
        .selectExpr("*", f"datediff(date, coalesce({previous_date} + 1, date)) AS gap")
        .groupBy("subject_id", "source")
        .agg(
            *named_exprs(
                listed="max(listed)",
                last_landed_at="max(landed_at)",
                day_count="count(date)",
                first_date="min(date)",
                last_date="max(date)",
                longest_gap_days="bigint(max(gap))",
            )
        )
        .filter("listed")
        .drop("listed")
    )
