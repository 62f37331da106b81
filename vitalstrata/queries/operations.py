"""Operational queries: full refreshes, incremental merges, data quality checks and extraction reports."""

from contextlib import suppress
from datetime import UTC, date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.analytics import daily, rollups
from vitalstrata.analytics.heart_rate import audit_keys
from vitalstrata.analytics.weather import filter_to_window, find_date_gaps
from vitalstrata.lake import Lake
from vitalstrata.plans import (
    bronze,
    loads,
    refresh,
    reports,
    screening,
    silver,
    unstored,
)
from vitalstrata.plans.model import evaluate_checks
from vitalstrata.sources import apple, google, heart_rate, records, weather, withings
from vitalstrata.sources.google_metrics import STEPS
from vitalstrata.sources.inputs import Inputs

AS_OF = date(2025, 4, 30)
SECOND_BATCH_START = datetime(2025, 3, 1, tzinfo=UTC)
MAX_PAGES = 2


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new lake from all four sources and return row counts and check results for its 26 tables."""
    return refresh.refresh(Lake.scratch(spark), Inputs(spark, folder))


def refresh_group_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new lake in strict mode and return a status for each subject and build group."""
    return refresh.refresh_by_group(Lake.scratch(spark), Inputs(spark, folder))


def refresh_resume_after_stop(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = SECOND_BATCH_START,
    merges_before_stop: int = 6,
) -> DataFrame:
    """Test recovery: refresh, interrupt the next refresh midway, restart it, and summarise the daily table."""
    lake = Lake.scratch(spark)
    sources = [bronze.GOOGLE]
    earlier, later = Inputs(spark, folder).split_at(cutoff)
    refresh.build(lake, earlier, sources, bronze.RunContext("earlier"))
    merge_count = count()
    with suppress(bronze.RunStopped):
        refresh.build(
            lake,
            later,
            sources,
            bronze.RunContext("later", lambda: next(merge_count) >= merges_before_stop),
        )
    restarted_lake = Lake(spark, lake.root)
    refresh.build(restarted_lake, later, sources, bronze.RunContext("later"))
    return daily.subject_totals(restarted_lake.read(silver.GOOGLE_DAILY))


def refresh_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys inserted, replaced and stored by each daily refresh of weather, body measures and steps."""
    inputs = Inputs(spark, folder)
    entries_by_table = {
        weather.DAILY: weather.entries(inputs.read(weather.INPUT)),
        withings.MEASURE_GROUPS: withings.entries(inputs.read(withings.INPUT)),
        STEPS.table: google.entries(inputs.read(google.INPUT), [STEPS]),
    }
    return reports.summarise_daily_runs(entries_by_table)


def lake_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every declared uniqueness and not-null check on the silver and gold tables."""
    return evaluate_checks(unstored.models(Inputs(spark, folder)))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return landed payloads that are empty, malformed or provider error responses."""
    return screening.validate_landings(Lake.scratch(spark), Inputs(spark, folder))


def keyless_item_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return items (days, groups, summaries or points) with a missing key in a valid payload."""
    return screening.validate_items(Lake.scratch(spark), Inputs(spark, folder))


def records_upsert_changes(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Load the records landed before `cutoff`, upsert the rest, and return each record's merge outcome."""
    lake = Lake.scratch(spark)
    earlier, later = Inputs(spark, folder).split_at(cutoff)
    loads.merge_synced_records(lake, earlier.read(records.INPUT))
    merged_df = loads.merge_synced_records(lake, later.read(records.INPUT))
    return merged_df.select(
        "subject_id",
        "record_id",
        "delivery_id",
        "unit_name",
        "creation_date",
        "outcome",
    )


def withings_schema_growth(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Load body measures in two batches and list the columns each batch added through schema evolution."""
    lake = Lake.scratch(spark)
    for batch in Inputs(spark, folder).split_at(cutoff):
        loads.merge_all_measure_types(lake, batch.read(withings.INPUT))
    return loads.profile_measure_columns(lake)


def withings_extraction_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed measures in the extraction window: actual measurements of known types from the last two years."""
    return withings.select_extraction_window(Inputs(spark, folder).read(withings.INPUT))


def google_page_cap_report(
    spark: SparkSession, folder: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Report which downloads are truncated by the page limit and which have missing pages."""
    return screening.build_page_cap_report(
        Inputs(spark, folder).read(google.INPUT), max_pages
    )


def weather_extraction_window(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return landed daily weather in the extraction window, from the history start date through `as_of`."""
    return filter_to_window(unstored.weather_days(Inputs(spark, folder)), as_of)


def weather_window_gaps(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date ranges of weather history that still need a backfill for each location."""
    inputs = Inputs(spark, folder)
    return find_date_gaps(
        unstored.weather_days(inputs), inputs.read(weather.INPUT), as_of
    )


def heart_rate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate keys in raw heart-rate rows, distinguishing exact duplicates from conflicts."""
    return audit_keys(Inputs(spark, folder).read(heart_rate.INPUT))


def heart_rate_daily_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Store and return the daily mean, minimum and maximum heart rate over the refresh lookback window."""
    return rollups.update_daily_rollup(
        Lake.scratch(spark), Inputs(spark, folder).read(heart_rate.INPUT), as_of
    )


def rollup_request_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Split the requested date ranges into chunks that each fit in one provider API call."""
    return rollups.split_requests_into_chunks(
        Inputs(spark, folder).read("rollup_requests")
    )


def rollup_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deduplicated provider API request bodies for the requested date ranges."""
    return rollups.build_request_bodies(rollup_request_chunks(spark, folder))


def heart_rate_rollup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily heart-rate rollups from the raw samples for every requested range."""
    inputs = Inputs(spark, folder)
    return rollups.backfill(
        inputs.read("rollup_requests"), inputs.read(heart_rate.INPUT)
    )


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness and completeness of each subject's three sources."""
    inputs = Inputs(spark, folder)
    sources = {
        "google": (inputs.read(google.INPUT), unstored.google_days(inputs)),
        "apple": (inputs.read(apple.INPUT_TABLE), unstored.apple_days(inputs)),
        "withings": (inputs.read(withings.INPUT), unstored.scale_groups(inputs)),
    }
    return daily.source_coverage(inputs.read("subjects"), sources)
