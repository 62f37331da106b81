"""The gold layer: aggregates and cross-source tables."""

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.lake import TableSpec
from vitalstrata.operators.frames import union_all
from vitalstrata.plans import silver
from vitalstrata.plans.model import Model

SUBJECTS = TableSpec("silver", "subjects", ("subject_id",))
WEIGHT_HISTORY = TableSpec(
    "gold", "weight_history", ("subject_id", "source", "reading_id"), "measured_at"
)
EXERCISE_TOTALS = TableSpec(
    "gold", "exercise_totals", ("grain", "exercise_type", "month_start")
)

_COMPARED_METRICS = ("steps", "sleep_hours", "resting_heart_rate")


def exercise_minutes_by_type(sessions: DataFrame) -> DataFrame:
    """Return the session count and total active minutes per subject and exercise type."""
    agg_exprs = named_exprs(sessions="count(*)", total_minutes="sum(duration_minutes)")
    return sessions.groupBy("subject_id", "exercise_type").agg(*agg_exprs)


def with_home_weather(
    daily_df: DataFrame, subjects: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add location_id, temp_max and precipitation to rows with a subject and date; null where unknown.

    Many subjects share a location, but the weather join key also includes the date, which limits skew.
    """
    with_location_df = daily_df.join(
        subjects.select("subject_id", "location_id"), "subject_id", "left"
    )
    weather_lookup_df = weather.select(
        "location_id", "date", "temp_max", "precipitation"
    )
    joined_df = with_location_df.join(
        weather_lookup_df, ["location_id", "date"], "left"
    )
    return joined_df.select(
        *daily_df.columns, "location_id", "temp_max", "precipitation"
    )


def daily_overview(
    google_daily_df: DataFrame,
    apple_daily_df: DataFrame,
    measures: DataFrame,
    weather: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Combine daily wearable, scale and home weather data in separate columns. Sources are not ranked or summed."""
    wearables = {"google": google_daily_df, "apple": apple_daily_df}
    wearable_dfs = [
        daily_df.selectExpr(
            "subject_id",
            "date",
            *(f"{name} AS {source}_{name}" for name in _COMPARED_METRICS),
        )
        for source, daily_df in wearables.items()
    ]
    weights_df = measures.filter("poids_kg IS NOT NULL").select(
        "subject_id", "date", "poids_kg"
    )
    wearable_aggs = {
        f"{source}_{name}": f"max({source}_{name})"
        for name in _COMPARED_METRICS
        for source in wearables
    }
    daily_df = (
        union_all([*wearable_dfs, weights_df])
        .filter("date IS NOT NULL")
        .groupBy("subject_id", "date")
        .agg(*named_exprs(**wearable_aggs, scale_weight_kg="avg(poids_kg)"))
    )
    return with_home_weather(daily_df, subjects, weather)


EXERCISE_MINUTES = Model(
    "gold",
    "google_health_exercise_minutes_by_type",
    ("subject_id", "exercise_type"),
    lineage=("sessions",),
    inputs=(silver.GOOGLE_EXERCISE,),
    build=exercise_minutes_by_type,
    sort_column="total_minutes",
    descending=True,
)
DAILY_OVERVIEW = Model(
    "gold",
    "daily_overview",
    ("subject_id", "date"),
    "date",
    inputs=(
        silver.GOOGLE_DAILY,
        silver.APPLE_DAILY,
        silver.WITHINGS_MEASURES,
        silver.WEATHER_DAILY,
        SUBJECTS,
    ),
    build=daily_overview,
    sort_column="date",
)
