"""List and open files on the executors.

Spark's built-in listing skips empty files, which need validating like any other, and collects every path on
the driver. This module repartitions each directory level across tasks before listing the next.
"""

import hashlib
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from vitalstrata.functions import string_literal
from vitalstrata.lake.folders import Folder
from vitalstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Directories have a null size_bytes.
_LISTING_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_CHECKSUM_CHUNK_BYTES = 256 << 10


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def partition_value_expr(name: str) -> str:
    """Return SQL that extracts the value of the `name=value` partition directory from a file's `uri`."""
    return f"try_url_decode(regexp_extract(url_decode(uri), '/{name}=([^/]*)/', 1))"


def find_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List the uri, size_bytes and modified_at of every file under `folder` that matches the glob pattern `name`."""
    num_partitions = spark.sparkContext.defaultParallelism
    listing_df = spark.sql(f"SELECT {string_literal(Folder(spark, folder).uri)} AS uri")
    for recursive in (False, False, True):
        list_fn = partial(_list_folders, name=name, recursive=recursive)
        listing_df = listing_df.mapInArrow(
            list_fn, from_arrow_schema(_LISTING_SCHEMA)
        ).repartition(num_partitions, "uri")
    return listing_df


def stream_files(reader: DataStreamReader, folder: str, name: str) -> DataFrame:
    """Stream the `find_files` columns for new files as they arrive. File contents are not read."""
    schema = (
        "path string, modificationTime timestamp_ltz, length bigint, content binary"
    )
    files_df = reader.load(
        folder, "binaryFile", schema, pathGlobFilter=name, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "_metadata.file_path AS uri",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


def with_checksum(files_df: DataFrame) -> DataFrame:
    """Add the SHA-256 `checksum` of the file at each `uri`. Files are read in chunks to bound memory use."""
    return files_df.mapInArrow(
        _add_checksums, StructType([*files_df.schema]).add("checksum", "binary")
    )


def _add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [_compute_checksum(uri) for uri in batch.column("uri").to_pylist()]
        yield batch.append_column("checksum", pa.array(checksums, pa.binary()))


def _compute_checksum(uri: str) -> bytes:
    file_system, path = resolve_uri(uri)
    digest = hashlib.sha256()
    with file_system.open_input_file(path) as file:
        while chunk := file.read(_CHECKSUM_CHUNK_BYTES):
            digest.update(chunk)
    return digest.digest()


def _list_folders(
    batches: Iterator[pa.RecordBatch], name: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            is_folder = row.get("size_bytes") is None
            output_rows = (
                list(_list_entries(row["uri"], name, recursive)) if is_folder else [row]
            )
            yield pa.RecordBatch.from_pylist(output_rows, _LISTING_SCHEMA)


def _list_entries(uri: str, name: str, recursive: bool) -> Iterator[dict]:
    file_system, path = resolve_uri(uri)
    for entry in file_system.get_file_info(fs.FileSelector(path, recursive=recursive)):
        entry_uri = uri + quote(entry.path.removeprefix(path), safe="/=")
        if entry.is_file and fnmatchcase(entry.base_name, name):
            yield {
                "uri": entry_uri,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
        elif entry.type == fs.FileType.Directory and not recursive:
            yield {"uri": entry_uri}
