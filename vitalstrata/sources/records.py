"""Apple Health records that are pushed individually and often delivered more than once."""

from pyspark.sql import DataFrame

from vitalstrata.functions.ids import content_hash
from vitalstrata.functions.numbers import number
from vitalstrata.functions.times import parse_offset_timestamp
from vitalstrata.sources import apple

INPUT = "synced_records"

# Together with subject_id, these columns form the deduplication key. Nulls compare equal.
_CONTENT_COLUMNS = (
    "record_type",
    "source_name",
    "start_date",
    "end_date",
    "value_text",
)
IDENTITY = ("subject_id", *_CONTENT_COLUMNS)

LATEST_DELIVERY_ORDER = "landed_at DESC, delivery_id DESC"
EARLIEST_DELIVERY_ORDER = "landed_at, delivery_id"


def deduplicate_records(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per distinct record, with only the `IDENTITY` columns."""
    return deliveries_df.select(*IDENTITY).distinct()


def with_record_id(deliveries_df: DataFrame) -> DataFrame:
    """Add `record_id`, which matches the ID of the same record in an XML export."""
    return deliveries_df.selectExpr(
        "*", f"{content_hash(*_CONTENT_COLUMNS)} AS record_id"
    )


def extract_step_counts(deliveries_df: DataFrame) -> DataFrame:
    """Return deduplicated step records with `steps` and `start_time`, dropping rows where either fails to parse."""
    return (
        deduplicate_records(deliveries_df.filter(f"record_type = '{apple.STEPS}'"))
        .selectExpr(
            "*",
            f"{number('value_text')} AS steps",
            f"{parse_offset_timestamp('start_date')} AS start_time",
        )
        .dropna(subset=["steps", "start_time"])
    )
