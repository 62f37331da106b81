"""Pre-load validation of landings: report rejected records and the data that a page cap would truncate."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.lake import Lake
from vitalstrata.operators.frames import union_all
from vitalstrata.plans import bronze
from vitalstrata.session import materialize, run_concurrently
from vitalstrata.sources import google
from vitalstrata.sources.entries import MISSING_KEY, REJECTION_COLUMNS
from vitalstrata.sources.inputs import Inputs
from vitalstrata.sources.json_payloads import text

log = logging.getLogger(__name__)


def validate_landings(lake: Lake, inputs: Inputs) -> DataFrame:
    """Quarantine invalid payloads and return the rejected landings, without loading any data."""

    def validate_source(source: bronze.Source) -> DataFrame:
        null_item_columns = ("string(NULL) AS table_name", "int(NULL) AS position")
        columns = (
            source.owner,
            "landed_at",
            "landing_id",
            *null_item_columns,
            *REJECTION_COLUMNS,
        )
        bronze.quarantine(
            lake, source, source.verdicts(inputs.read(source.name)).selectExpr(*columns)
        )
        return (
            lake.read(source.quarantine)
            .filter(f"reason != '{MISSING_KEY}'")
            .selectExpr(
                f"'{source.name}' AS source_table",
                "landing_id",
                "landed_at",
                "reason",
                "error_code",
            )
        )

    return union_all(
        run_concurrently(
            lake.spark, [partial(validate_source, source) for source in bronze.SOURCES]
        )
    )


def validate_items(lake: Lake, inputs: Inputs) -> DataFrame:
    """Like `validate_landings`, but also validate the items in each payload and return those with a missing key."""

    def validate_source(source: bronze.Source) -> DataFrame:
        bronze.quarantine(lake, source, source.entries(inputs.read(source.name)))
        return (
            lake.read(source.quarantine)
            .filter(f"reason = '{MISSING_KEY}'")
            .selectExpr(
                f"'{source.name}' AS source_table",
                "landing_id",
                "landed_at",
                "table_name",
                "position",
            )
        )

    return union_all(
        run_concurrently(
            lake.spark, [partial(validate_source, source) for source in bronze.SOURCES]
        )
    )


def apply_page_cap(pages_df: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Keep the first `max_pages` pages of each download, or all if None. Logs a warning if any download is truncated."""
    if max_pages is None:
        return pages_df
    build_page_cap_report(pages_df, max_pages)
    return pages_df.filter(f"page_no <= {max_pages}")


def build_page_cap_report(
    pages_df: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Report, per download, the data kept and dropped by the page cap and the number of missing or invalid pages."""
    within_cap, at_cap = (
        ("true", "false")
        if max_pages is None
        else (f"page_no <= {max_pages}", f"page_no = {max_pages}")
    )
    download_key = ("subject_id", "run_id", "data_type")
    array_fields = ("dataPoints", "rollupDataPoints")
    point_count_expr = " + ".join(
        f"coalesce(array_size(document.{name}), 0)" for name in array_fields
    )
    page_expr = f"struct(landed_at, landing_id, {point_count_expr} AS points, {text('document.nextPageToken')} != '' AS more)"
    # Only the array sizes are needed, so the element schema is a placeholder field that no data point has.
    array_field_ddls = [
        f"{name} array<struct<uncounted string>>" for name in array_fields
    ]
    report_df = materialize(
        google.validate_pages(pages_df, *array_field_ddls, "nextPageToken variant")
        .selectExpr(
            *download_key, "page_no", f"IF(reason IS NULL, {page_expr}, NULL) AS page"
        )
        .groupBy(*download_key, "page_no")
        .agg(*named_exprs(page="max(page)"))
        .groupBy(*download_key)
        .agg(
            *named_exprs(
                pages_kept=f"count(IF({within_cap}, page, NULL))",
                points_kept=f"coalesce(sum(IF({within_cap}, page.points, 0)), 0)",
                points_beyond=f"coalesce(sum(IF({within_cap}, 0, page.points)), 0)",
                truncated=f"count_if({at_cap} AND page.more) > 0",
                pages_missing="greatest(max(page_no), 0) - count(IF(page_no >= 1, page, NULL))",
            )
        )
    )
    if truncated_count := report_df.filter("truncated").count():
        log.warning(
            "%d downloads go on beyond the cap of %d pages", truncated_count, max_pages
        )
    return report_df
