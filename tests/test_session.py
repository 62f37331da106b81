"""Test the session helpers: checkpoint directory, configuration, concurrent jobs and caching."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from vitalstrata import session


def make_mock_session(master: str, checkpoint_dir_conf: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir_conf
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(spark, "lake").startswith("hdfs:///shared/lake-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_mock_session("yarn", None))


def test_tuning_preserves_explicit_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_local_session_falls_back_to_temp_dir():
    spark = make_mock_session("local[2]", None)
    session.get_checkpoint_dir(spark)
    (checkpoint_dir,) = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_cached_unpersists_on_exit(spark):
    with session.cached(spark.range(3)) as df:
        assert df.is_cached
    assert not df.is_cached
