"""Exercise analytics. `sessions_df` holds rows of the bronze google_health_exercise table unless stated otherwise."""

from pyspark.sql import DataFrame

from vitalstrata.analytics.weight import weighings
from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import MINUTE, local_date
from vitalstrata.operators.frames import top_n_per_key, union_all
from vitalstrata.operators.overlaps import label_overlap_groups
from vitalstrata.operators.ranges import join_partial_aggregates
from vitalstrata.operators.running import as_of_join, running
from vitalstrata.session import materialize
from vitalstrata.sources.heart_rate import readings

PERSONAL_BESTS_TOP_N = 3
RECOVERY_S = 5 * MINUTE

_GRAINS = """stack(4,
    'type_month', exercise_type, month_start,
    'type', exercise_type, NULL,
    'month', NULL, month_start,
    'all', NULL, NULL
) AS (grain, exercise_type, month_start)"""


def totals(sessions_df: DataFrame) -> DataFrame:
    """Compute exact session and distinct subject counts and total and median minutes by type and month, with subtotals.

    Medians are computed from a histogram of durations in seconds, so even the grand total sorts few rows.
    """
    month_expr = f"trunc({local_date('start_time', 'start_utc_offset_s')}, 'month')"
    facts_df = materialize(
        sessions_df.selectExpr(
            "subject_id",
            "exercise_type",
            f"{month_expr} AS month_start",
            "active_duration_s AS seconds",
        )
    ).selectExpr("subject_id", "seconds", _GRAINS)
    group_cols = ("grain", "exercise_type", "month_start")
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    histogram_df = (
        facts_df.groupBy(*group_cols, "seconds")
        .agg(*named_exprs(sessions="count(*)", timed="count(seconds)"))
        .selectExpr(
            "*",
            f"sum(timed) OVER ({partition_clause} ORDER BY seconds) AS up_to",
            f"sum(timed) OVER ({partition_clause}) AS all_timed",
        )
    )
    subject_counts_df = facts_df.groupBy(*group_cols).agg(
        *named_exprs(subjects="count(DISTINCT subject_id)")
    )
    lower_median, upper_median = (
        f"min(IF(2 * up_to {op} all_timed, seconds / 60, NULL))" for op in (">=", ">")
    )
    return (
        union_all([histogram_df, subject_counts_df])
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                sessions="sum(sessions)",
                subject_count="sum(subjects)",
                total_minutes="sum(double(seconds) * timed) / 60",
                median_minutes=f"({lower_median} + {upper_median}) / 2",
            )
        )
    )


def personal_bests(
    silver_sessions_df: DataFrame, top_n: int = PERSONAL_BESTS_TOP_N
) -> DataFrame:
    """Return each subject's top sessions by distance per type, with their `cume_dist` across all subjects."""
    valid_df = silver_sessions_df.filter(
        "exercise_type IS NOT NULL AND distance_km > 0"
    )
    distances_df = materialize(
        valid_df.select(
            "subject_id", "exercise_type", "data_point_id", "start_ts", "distance_km"
        )
    )
    order_by = "distance_km DESC, start_ts NULLS LAST, data_point_id"
    # Bucket distances in 0.1% steps to avoid skew: one type, such as walking, can make up most of the table.
    cumulative_counts_df = running(
        distances_df,
        ["exercise_type"],
        "distance_km",
        "floor(1000 * ln(distance_km))",
        "sum",
        "1",
    )
    distribution_df = cumulative_counts_df.join(
        distances_df.groupBy("exercise_type").count(), "exercise_type"
    )
    return (
        top_n_per_key(distances_df, ["subject_id", "exercise_type"], order_by, top_n)
        .join(distribution_df, ["exercise_type", "distance_km"])
        .selectExpr(
            *(
                "subject_id",
                "exercise_type",
                "place",
                "data_point_id",
                "start_ts",
                "distance_km",
            ),
            "running / count AS share_not_longer",
        )
    )


def heart_rate_profile(
    sessions_df: DataFrame, raw_samples_df: DataFrame, recovery_s: int = RECOVERY_S
) -> DataFrame:
    """Compute each session's heart-rate statistics from raw samples, plus the mean over the recovery period after it."""
    phases_expr = f"""stack(2,
        true, start_time, end_time,
        false, end_time, end_time + INTERVAL {recovery_s} SECONDS
    ) AS (during, range_start, range_end)"""
    ranges_df = materialize(
        sessions_df.filter("start_time < end_time").selectExpr(
            "subject_id", "data_point_id", phases_expr
        )
    )
    return (
        join_partial_aggregates(
            ranges_df, readings(raw_samples_df), ["subject_id"], "sample_time", "bpm"
        )
        .groupBy("subject_id", "data_point_id")
        .agg(
            *named_exprs(
                samples="coalesce(sum(points) FILTER (WHERE during), 0)",
                avg_bpm="sum(total) FILTER (WHERE during) / sum(points) FILTER (WHERE during)",
                max_bpm="bigint(max(peak) FILTER (WHERE during))",
                recovery_bpm="sum(total) FILTER (WHERE NOT during) / sum(points) FILTER (WHERE NOT during)",
            )
        )
    )


def weight_as_of(sessions_df: DataFrame, measure_groups_df: DataFrame) -> DataFrame:
    """Join each session to the latest scale weight as of its start time, and compute calories burned per kilogram."""
    session_starts_df = materialize(
        sessions_df.selectExpr(
            "subject_id",
            "data_point_id",
            "calories_kcal",
            "unix_seconds(start_time) AS second",
        )
    )
    weight_history_df = weighings(measure_groups_df).selectExpr(
        "subject_id",
        "unix_date AS second",
        "struct(grpid, timestamp_seconds(unix_date) AS weighed_at, weight_kg) AS weighing",
    )
    return as_of_join(
        session_starts_df, weight_history_df, ["subject_id"], "second", "weighing"
    ).selectExpr(
        "subject_id",
        "data_point_id",
        "weighing.*",
        "calories_kcal / weighing.weight_kg AS kcal_per_kg",
    )


def duplicate_groups(
    silver_workouts_df: DataFrame, silver_sessions_df: DataFrame
) -> DataFrame:
    """Transitively group recordings from any device or provider that overlap for at least half of each one's duration."""
    time_cols = ("start_ts", "end_ts")
    source_dfs = [
        silver_workouts_df.selectExpr(
            "subject_id", "concat('apple:', workout_id) AS recording_id", *time_cols
        ),
        silver_sessions_df.selectExpr(
            "subject_id", "concat('google:', data_point_id) AS recording_id", *time_cols
        ),
    ]
    recordings_df = materialize(union_all(source_dfs).filter("start_ts < end_ts"))
    labelled_df = label_overlap_groups(recordings_df, ["subject_id"], *time_cols)
    group_cols = ["subject_id", "overlap_group"]
    time_aggs = named_exprs(group_start="min(start_ts)", group_end="max(end_ts)")
    group_stats_df = labelled_df.groupBy(*group_cols).agg(
        *named_exprs(group_id="min(recording_id)", group_size="count(*)"), *time_aggs
    )
    return (
        labelled_df.drop(*time_cols)
        .join(group_stats_df, group_cols)
        .drop("overlap_group")
    )
