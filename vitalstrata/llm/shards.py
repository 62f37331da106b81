"""Co-locating an index with its queries: broadcast a small index, or route queries to the shards of a large one."""

import mmap
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstrata.lake.folders import Folder
from vitalstrata.llm.texts import iter_runs
from vitalstrata.operators.frames import union_all
from vitalstrata.session import new_scratch_path

ShardSearchFn = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


class SharedBytes:
    """Broadcast bytes that all Python workers on an executor memory-map from a single on-disk copy.

    Reading the broadcast's value would load a separate copy into each worker, so that is only a fallback for when
    Spark does not store a plain file, such as when encryption is enabled.
    """

    # Marks the start of the payload in the stored pickle. Its length keeps large payloads 64-bit aligned.
    _MARK = b"<start of bytes> "

    def __init__(self, context: SparkContext, data: bytes) -> None:
        self._broadcast = context.broadcast(self._MARK + data)
        self._size = len(data)

    def view(self) -> memoryview:
        """Return a read-only view of the bytes. Call this from within a task."""
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        start = buffer.find(self._MARK) + len(self._MARK)
        return memoryview(buffer)[start : start + self._size]


def store_file(folder: str, data: bytes) -> str:
    """Write `data` to a new file in a `mounted_folder` and return its path, which is unique to each task attempt."""
    path = Path(folder, uuid.uuid4().hex)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


def get_memory_view(source: str | SharedBytes) -> memoryview:
    """Return a read-only view of a stored file or broadcast. All Python workers on a machine share one copy."""
    if not isinstance(source, str):
        return source.view()
    with open(source, "rb") as file:
        return memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def mounted_folder(spark: SparkSession, purpose: str) -> str | None:
    """Return an unused path in the shared scratch directory, or None if tasks cannot access it as local files."""
    parsed_uri = urlsplit(Folder(spark, new_scratch_path(spark, purpose)).uri)
    return unquote(parsed_uri.path) if parsed_uri.scheme == "file" else None


def search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    search: ShardSearchFn,
    schema: str,
    num_shards: int,
) -> DataFrame:
    """Call `search(index_table, query_batches)` once for each `shard` with index rows, and return the rows it yields.

    Only a shard's index rows are held in memory, and the caller must bound their size. Queries are streamed in
    batches, so there may be any number. The data is explicitly repartitioned into `num_shards` tasks because the
    search is compute-heavy relative to its input size.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_shard_batches(batches), key=itemgetter(0)
        ):
            index_batches, query_batches = [], []
            for _, is_query, batch in shard_batches:
                (query_batches if is_query else index_batches).append(batch)
                if is_query:
                    break
            if index_batches:
                yield from search(
                    pa.Table.from_batches(index_batches),
                    chain(query_batches, map(itemgetter(2), shard_batches)),
                )

    combined_df = union_all(
        [
            index_df.withColumn("visiting", lit(0)),
            queries_df.withColumn("visiting", lit(1)),
        ]
    )
    sorted_df = combined_df.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "visiting"
    )
    return sorted_df.mapInArrow(search_partition, schema)


def _split_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_query = batch["visiting"].to_numpy()
        for start, stop in iter_runs(2 * shard_ids + is_query):
            yield shard_ids[start], is_query[start], batch.slice(start, stop - start)
