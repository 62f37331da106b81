"""Per-task memory usage must not grow with input size."""

import pytest

from vitalstrata.plans import bronze
from vitalstrata.queries import layers, loads, operations

STAGING_QUERIES = [
    loads.google_load,
    operations.refresh_all,
    operations.refresh_group_isolation,
    layers.silver_google_daily,
    layers.lake_sql_monthly_summary,
]


class StagingComplete(Exception):
    """Raised to stop a load after staging. Carries the query plan of a write to the staging directories."""


@pytest.mark.parametrize("query", STAGING_QUERIES)
def test_staging_write_does_not_sort(spark, sample_folder, monkeypatch, query):
    def explain_write(_lake, staged_df, tables, _run) -> None:
        view_name = f"staged_{tables[0].name}"
        staged_df.createOrReplaceTempView(view_name)
        (plan,) = spark.sql(
            f"EXPLAIN INSERT INTO {view_name} SELECT * FROM {view_name}"
        ).first()
        spark.catalog.dropTempView(view_name)
        raise StagingComplete(plan)

    monkeypatch.setattr(bronze, "MAX_CACHED_BYTES_PER_CORE", 0)
    monkeypatch.setattr(bronze, "_merges", explain_write)
    with pytest.raises(StagingComplete, match="WriteFiles") as exc_info:
        query(spark, sample_folder)
    assert "Sort [" not in str(exc_info.value)
