"""Spark session setup and helpers for checkpointing, caching and concurrent job submission."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

# Settings required by any session that runs load jobs.
LOAD_CONF = {
    # JSON allows duplicate keys and `from_json` keeps the last one, but variant parsing rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # At the default 64 MB, each task holds several copies of an XML Arrow batch, and the parser idles while it fills.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Prevents a small cached batch from being written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Lets each task keep one writer open per target table instead of first sorting its parsed rows by table.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# The remaining settings are tuning only: every job returns the same rows without them.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use small batches because a landed row can hold hundreds of kilobytes of payload.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Caches here are short-lived and bounded, so compressing them costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression quadruples the time to build one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("vitalstrata").config(
        map=STARTUP_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, LOAD_CONF | RUNTIME_CONF)
    return spark


def set_conf_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply runtime configuration defaults without overriding values already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="vitalstrata-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    The path comes from `spark.checkpoint.dir`. Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that small jobs use the task slots that large ones leave idle.

    Every job runs to completion even if another fails; the first failure in submission order is then raised.
    """

    def run_job(job: Callable[[], T]) -> T:
        # A new thread has no active session, so plans would be normalised under default settings and miss the cache.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
    return [future.result() for future in futures]
