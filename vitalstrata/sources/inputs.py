"""Read the input folder: raw provider data and the reference tables for subjects and metrics."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from vitalstrata.functions.times import timestamp_literal
from vitalstrata.lake.folders import Folder
from vitalstrata.operators.frames import create_local_df, repartition_small_scan
from vitalstrata.session import LOAD_CONF, set_conf_defaults
from vitalstrata.sources import apple
from vitalstrata.sources.file_listing import (
    find_files,
    partition_value_expr,
    stream_files,
)

SCHEMAS = {
    "subjects": "subject_id bigint, location_id bigint, birth_year int",
    "weather_responses": (
        "response_id bigint, location_id bigint, latitude double, longitude double, "
        "landed_at timestamp_ltz, payload string"
    ),
    "withings_responses": "response_id bigint, subject_id bigint, landed_at timestamp_ltz, payload string",
    "apple_exports": "export_id bigint, subject_id bigint, landed_at timestamp_ltz, payload string",
    "google_pages": (
        "page_id bigint, subject_id bigint, run_id bigint, data_type string, page_no int, "
        "landed_at timestamp_ltz, payload string"
    ),
    "synced_records": (
        "delivery_id bigint, subject_id bigint, record_type string, source_name string, unit_name string, "
        "value_text string, creation_date string, start_date string, end_date string, landed_at timestamp_ltz"
    ),
    "heart_rate_samples": (
        "subject_id bigint, sample_time timestamp_ltz, utc_offset_s int, bpm int, platform string, "
        "landed_at timestamp_ltz"
    ),
    "rollup_requests": "request_id bigint, subject_id bigint, start_date date, end_date date, chunk_days int",
    "metric_registry": (
        "metric string, data_type string, shape string, value_key string, value_path string, "
        "category_field string, factor double"
    ),
    "pivot_metrics": "metric string, record_type string, value_contains string, quantity string, reducer string",
}

JSON_SOURCES = ("weather_responses", "withings_responses", "google_pages")


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that stores each input table as `<name>.parquet`, either a file or a directory.

    A JSON source may instead be a `<name>/` directory of raw responses; see `read_json_files`. Apple Health
    exports may also be placed as files in `apple_exports/`, or read exclusively from `exports_folder`.
    `landed_from` (inclusive) and `landed_before` (exclusive) filter batch reads on `landed_at`.
    `max_files_per_batch` limits the number of files in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    landed_from: datetime | None = None
    landed_before: datetime | None = None
    max_files_per_batch: int = 10_000
    exports_folder: str | None = None

    def __post_init__(self) -> None:
        set_conf_defaults(self.spark, LOAD_CONF)

    def split_at(self, cutoff: datetime) -> tuple[Self, Self]:
        """Split into the inputs that landed before `cutoff` and those that landed at or after it."""
        return replace(self, landed_before=cutoff), replace(self, landed_from=cutoff)

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. Raises FileNotFoundError if it does not exist."""
        path = f"{self.folder}/{name}"
        if self.holds_table(name):
            df = self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
        elif name in JSON_SOURCES and Folder(self.spark, path).exists():
            df = read_json_files(self.spark, path, name)
        else:
            raise FileNotFoundError(
                f"Input table {name} was not found in {self.folder}"
            )
        df = self._in_period(df) if "landed_at" in df.columns else df
        return repartition_small_scan(df) if "payload" in df.columns else df

    def holds_table(self, name: str) -> bool:
        """Return whether an input table exists as Parquet and is not overridden by `exports_folder`."""
        is_overridden = name == apple.INPUT_TABLE and self.exports_folder
        return (
            not is_overridden
            and Folder(self.spark, f"{self.folder}/{name}.parquet").exists()
        )

    def export_files(self) -> DataFrame | None:
        """List the raw export.xml files, or return None if there is no exports folder."""
        folder = self.exports_folder or f"{self.folder}/{apple.INPUT_TABLE}"
        if self.exports_folder or Folder(self.spark, folder).exists():
            return self._in_period(apple.export_files(self.spark, folder))
        return None

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the schema of an input table."""
        return create_local_df(self.spark, [], SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream of new files. Each file must land under a new name.

        A source with no Parquet table is streamed from its raw files: JSON responses as rows, Apple Health exports
        as a file listing. Spark's file source skips zero-byte files, so only a refresh quarantines those.
        """
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        if self.holds_table(name):
            # The file source rejects a literal path to a single file, but accepts a glob that matches it.
            return reader.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{{{name}.parquet}}"
            )
        raw_folder = (
            name == apple.INPUT_TABLE and self.exports_folder
        ) or f"{self.folder}/{name}"
        if (
            name not in (*JSON_SOURCES, apple.INPUT_TABLE)
            or not Folder(self.spark, raw_folder).exists()
        ):
            raise FileNotFoundError(
                f"Input table {name} was not found in {self.folder}"
            )
        if name == apple.INPUT_TABLE:
            return apple.add_export_metadata(
                stream_files(reader, raw_folder, apple.EXPORT_FILE)
            )
        return _load_json_rows(reader, raw_folder, name)

    def _in_period(self, df: DataFrame) -> DataFrame:
        for comparison, bound in ((">=", self.landed_from), ("<", self.landed_before)):
            if bound:
                df = df.filter(f"landed_at {comparison} {timestamp_literal(bound)}")
        return df


def read_json_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw `*.json` responses, one per file, as rows of the input table `name`.

    The other columns come from partition directory names, as in
    `subject_id=7/response_id=12/landed_at=2025-03-01T06%3A00%3A00Z/response.json`.
    """
    # Spark's reader skips zero-byte files, which must be quarantined like any other empty payload.
    partition_fields = StructType.fromDDL(SCHEMAS[name])[:-1]
    partition_columns = (
        expr(partition_value_expr(field.name)).try_cast(field.dataType)
        for field in partition_fields
    )
    empty_files_df = (
        find_files(spark, folder, "*.json")
        .filter("size_bytes = 0")
        .select(*partition_columns, lit(""))
    )
    return _load_json_rows(spark.read, folder, name).union(empty_files_df)


def _load_json_rows(
    reader: DataFrameReader | DataStreamReader, folder: str, name: str
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    files_df = reader.schema(schema[:-1].add("value", "string")).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.withColumnRenamed("value", "payload").select(*schema.names)
