"""Filter and deduplicate raw heart-rate readings, by far the largest input."""

from pyspark.sql import DataFrame

from vitalstrata.operators.frames import estimate_partition_count

INPUT = "heart_rate_samples"

# Deduplication key. Nulls compare equal, and the source platform is ignored.
KEY_COLUMNS = ("subject_id", "sample_time", "utc_offset_s", "bpm")


def readings(rows: DataFrame) -> DataFrame:
    """Return valid readings, including duplicates. Devices send 0 or 255 when they have no reading."""
    return rows.filter("sample_time IS NOT NULL AND bpm >= 1 AND bpm <= 254").select(
        *KEY_COLUMNS
    )


def samples(rows: DataFrame) -> DataFrame:
    """Deduplicate valid readings. Large inputs are repartitioned first to avoid hash-aggregating whole input splits."""
    valid_df = readings(rows)
    num_partitions = estimate_partition_count(rows)
    return (
        valid_df.repartition(num_partitions, *KEY_COLUMNS)
        if num_partitions
        else valid_df
    ).distinct()
