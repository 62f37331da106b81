"""Models (tables fully rebuilt from the upstream layer) and the data quality checks on their keys."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from vitalstrata.functions import named_exprs
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import repartition_by_key, create_local_df, union_all
from vitalstrata.session import run_concurrently

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a table fails a data quality check in a strict run."""


@dataclass(frozen=True, kw_only=True)
class Model(TableSpec):
    """A table that `build` computes from the `inputs` tables, sorted by `sort_column` for presentation.

    The key is the subject or location plus one column that must be non-null and unique per subject or location.
    `also_required` lists additional columns that must not be null.
    """

    inputs: tuple[TableSpec, ...]
    build: Callable[..., DataFrame]
    sort_column: str
    descending: bool = False
    also_required: tuple[str, ...] = ()

    @property
    def checks(self) -> list[tuple[str, str]]:
        """The (column, check name) pairs for all declared checks."""
        not_null_checks = [
            (column, "not_null") for column in (self.key[-1], *self.also_required)
        ]
        return [(self.key[-1], "unique"), *not_null_checks]

    def rebuild(self, lake: Lake) -> None:
        """Rebuild and overwrite the table from its inputs, recording their versions so a stream can resume from them."""
        input_versions = lake.versions(self.inputs)
        read_jobs = [
            partial(lake.table(spec).read, version)
            for spec, version in input_versions.items()
        ]
        df = self.build(*run_concurrently(lake.spark, read_jobs))
        lake.table(self).replace(
            df,
            {
                spec.full_name: version.number
                for spec, version in input_versions.items()
            },
        )

    def presented(self, lake: Lake) -> DataFrame:
        """Read the table in display order, nulls last, without lineage columns. Storage itself is unordered."""
        sort_fn = desc_nulls_last if self.descending else asc_nulls_last
        return (
            lake.read(self)
            .drop(*self.lineage)
            .orderBy(sort_fn(self.sort_column), *self.key)
        )


def evaluate_checks(model_dfs: Mapping[Model, DataFrame]) -> DataFrame:
    """Return one row per declared check, with rows_checked, failures and passed. All tables share one shuffle.

    not_null counts null rows. unique counts the non-null values that are duplicated within a subject or location.
    """
    spark = next(iter(model_dfs.values())).sparkSession
    declared_checks = [
        (model.name, column, check)
        for model in model_dfs
        for column, check in model.checks
    ]

    def unpivot_checked_columns(model: Model) -> DataFrame:
        map_args = ", ".join(
            f"'{column}', string({column})" for column in dict(model.checks)
        )
        return model_dfs[model].selectExpr(
            f"'{model.name}' AS table_name",
            f"{model.key[0]} AS owner",
            f"explode(map({map_args})) AS (column_name, value)",
        )

    totals_df = (
        repartition_by_key(
            union_all(map(unpivot_checked_columns, model_dfs)), ("owner", "value")
        )
        .groupBy("table_name", "column_name", "owner", "value")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            *named_exprs(
                rows="sum(count)",
                nulls="sum(IF(value IS NULL, count, 0))",
                repeats="count_if(value IS NOT NULL AND count > 1)",
            )
        )
    )
    return (
        create_local_df(
            spark,
            declared_checks,
            "table_name string, column_name string, check_name string",
        )
        .join(totals_df, ["table_name", "column_name"], "left")
        .selectExpr(
            *("table_name", "column_name", "check_name"),
            "coalesce(rows, 0) AS rows_checked",
            "coalesce(IF(check_name = 'unique', repeats, nulls), 0) AS failures",
        )
        .selectExpr("*", "failures = 0 AS passed")
    )


def evaluate_stored_checks(lake: Lake, models: Sequence[Model]) -> DataFrame:
    """Run `evaluate_checks` on the stored tables."""
    return evaluate_checks(dict(zip(models, lake.read_all(models), strict=True)))


def run_checks(lake: Lake, models: Sequence[Model], strict: bool = False) -> list[Row]:
    """Check the stored tables and report failures; see `report_failed_checks`."""
    return report_failed_checks(evaluate_stored_checks(lake, models), strict)


def report_failed_checks(checks_df: DataFrame, strict: bool = False) -> list[Row]:
    """Log and return the failed checks. With `strict`, raise `DataQualityError` if there are any."""
    failed_checks = checks_df.filter("NOT passed").collect()
    messages = sorted(
        f"{row.table_name}.{row.column_name} {row.check_name}: {row.failures}"
        for row in failed_checks
    )
    for message in messages:
        log.warning("Check failed: %s", message)
    if strict and failed_checks:
        raise DataQualityError("; ".join(messages))
    return failed_checks
