"""Refresh pipeline: load raw payloads into 18 bronze tables, then build and validate 7 silver tables and 1 gold table.

Every step is idempotent and commits atomically, so an interrupted refresh can safely be rerun.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.operators.frames import repartition_by_key, union_all
from vitalstrata.plans import bronze, gold, loads, silver
from vitalstrata.plans.bronze import RunContext, Source
from vitalstrata.plans.model import DataQualityError, Model, run_checks
from vitalstrata.session import materialize, run_concurrently
from vitalstrata.sources.inputs import Inputs

log = logging.getLogger(__name__)

SILVER_MODELS_BY_SOURCE = {
    bronze.WEATHER: (silver.WEATHER_DAILY,),
    bronze.WITHINGS: (silver.WITHINGS_MEASURES,),
    bronze.APPLE: (silver.APPLE_DAILY, silver.APPLE_WORKOUTS, silver.APPLE_ACTIVITY),
    bronze.GOOGLE: (silver.GOOGLE_DAILY, silver.GOOGLE_EXERCISE),
}
GOLD_MODELS_BY_SOURCE = {bronze.GOOGLE: (gold.EXERCISE_MINUTES,)}

GROUP_STATUS = TableSpec("ops", "build_group_status", ("subject_id", "build_group"))


class RefreshError(RuntimeError):
    """Raised when a strict refresh fails. `statuses` maps each table to ok, failed or skipped."""

    def __init__(self, errors: Sequence[str], statuses: Mapping[TableSpec, str]):
        failed_or_skipped = [
            f"{table.full_name} {status}"
            for table, status in statuses.items()
            if status != "ok"
        ]
        super().__init__(f"{'; '.join(errors)} ({', '.join(failed_or_skipped)})")
        self.statuses = statuses


def get_models(sources: Sequence[Source] = bronze.SOURCES) -> list[Model]:
    """Return the silver and gold models built by a refresh of `sources`."""
    return [
        model
        for layer in (SILVER_MODELS_BY_SOURCE, GOLD_MODELS_BY_SOURCE)
        for source in sources
        for model in layer.get(source, ())
    ]


def get_tables(sources: Sequence[Source] = bronze.SOURCES) -> list[TableSpec]:
    """Return the bronze, silver and gold tables written by a refresh of `sources`."""
    return [
        *(table for source in sources for table in source.tables),
        *get_models(sources),
    ]


def build(
    lake: Lake,
    inputs: Inputs,
    sources: Sequence[Source],
    run: RunContext = bronze.UNNAMED_RUN,
) -> None:
    """Load each source into bronze, then rebuild its silver and gold tables from the stored upstream layer.

    Sources run concurrently, and a failure in one does not stop the others.
    """

    def build_source(source: Source) -> None:
        _refresh_through_silver(lake, inputs, source, run)
        for model in GOLD_MODELS_BY_SOURCE.get(source, ()):
            model.rebuild(lake)

    run_concurrently(lake.spark, [partial(build_source, source) for source in sources])


def build_strictly(
    lake: Lake,
    inputs: Inputs,
    sources: Sequence[Source],
    run: RunContext = bronze.UNNAMED_RUN,
) -> dict[TableSpec, str]:
    """Like `build`, but skip steps downstream of a failure and raise RefreshError once the rest have finished.

    A Withings response with an error status fails that source, and none of its rows are merged. Silver and gold
    are built in groups, each written and then validated: `apple` from the Apple Health exports, `core` from the
    other sources, and `gold` from `core`. A group whose dependencies did not succeed is skipped, leaving its
    tables unchanged. Returns the status of each table.
    """
    statuses = dict.fromkeys(get_tables(sources), "skipped")
    errors = []

    def run_step(tables: Sequence[TableSpec], step: Callable[[], None]) -> bool:
        try:
            step()
        except (bronze.ProviderError, DataQualityError) as error:
            errors.append(str(error))
            statuses.update(dict.fromkeys(tables, "failed"))
            return False
        statuses.update(dict.fromkeys(tables, "ok"))
        return True

    def rebuild_and_check(models: Sequence[Model]) -> None:
        run_concurrently(lake.spark, [partial(model.rebuild, lake) for model in models])
        run_checks(lake, models, strict=True)

    def build_branch(branch: Sequence[Source]) -> None:
        load_steps = {
            source: partial(
                _load_source, lake, inputs, source, run, source is bronze.WITHINGS
            )
            for source in branch
        }
        succeeded = all(
            run_concurrently(
                lake.spark,
                [
                    partial(run_step, source.tables, load_steps[source])
                    for source in branch
                ],
            )
        )
        for layer in (SILVER_MODELS_BY_SOURCE, GOLD_MODELS_BY_SOURCE):
            if succeeded and (
                group := [model for source in branch for model in layer.get(source, ())]
            ):
                succeeded = run_step(group, partial(rebuild_and_check, group))

    branches = [
        [source for source in sources if (source is bronze.APPLE) == is_apple]
        for is_apple in (True, False)
    ]
    run_concurrently(lake.spark, [partial(build_branch, branch) for branch in branches])
    if errors:
        raise RefreshError(sorted(errors), statuses)
    return statuses


def refresh(
    lake: Lake,
    inputs: Inputs,
    sources: Sequence[Source] = bronze.SOURCES,
    *,
    strict: bool = False,
    run: RunContext = bronze.UNNAMED_RUN,
) -> DataFrame:
    """Build and validate the tables. Returns layer, table_name, row_count and checks_passed for each one.

    Failed data quality checks are reported without raising unless `strict` is set; see `build_strictly`.
    """
    (build_strictly if strict else build)(lake, inputs, sources, run)
    failed_checks = [] if strict else run_checks(lake, get_models(sources))
    failure_conditions = [
        f"table_name = '{check.table_name}'" for check in failed_checks
    ]
    counts_df = lake.row_counts(get_tables(sources))
    passed_expr = f"IF(layer = 'bronze', NULL, NOT ({' OR '.join(failure_conditions) or 'false'}))"
    return counts_df.selectExpr("*", f"{passed_expr} AS checks_passed")


def build_overview(lake: Lake, inputs: Inputs, strict: bool = False) -> None:
    """Build and validate the cross-source gold overview table. The lake must already be refreshed."""
    lake.table(gold.SUBJECTS).replace(inputs.read("subjects"))
    gold.DAILY_OVERVIEW.rebuild(lake)
    run_checks(lake, [gold.DAILY_OVERVIEW], strict)


def refresh_by_group(lake: Lake, inputs: Inputs) -> DataFrame:
    """Run a strict refresh with failures isolated per subject and build group. Returns the stored status table.

    `core` covers Withings and Google Health, `apple` the manual Apple Health export, and `gold` depends on `core`:
    a subject whose core rows fail a check gets no gold rows. Other subjects are unaffected.
    """

    def build_core_and_gold() -> DataFrame:
        sources = (bronze.WITHINGS, bronze.GOOGLE)
        run_concurrently(
            lake.spark,
            [
                partial(_refresh_through_silver, lake, inputs, source)
                for source in sources
            ],
        )
        core_failures_df = materialize(
            _count_failing_rows(
                lake,
                "core",
                [
                    model
                    for source in sources
                    for model in SILVER_MODELS_BY_SOURCE[source]
                ],
            )
        )
        valid_sessions_df = lake.read(silver.GOOGLE_EXERCISE).join(
            core_failures_df, "subject_id", "left_anti"
        )
        lake.table(gold.EXERCISE_MINUTES).replace(
            gold.EXERCISE_MINUTES.build(valid_sessions_df)
        )
        return union_all(
            [
                core_failures_df,
                _count_failing_rows(lake, "gold", [gold.EXERCISE_MINUTES]),
            ]
        )

    def build_apple() -> DataFrame:
        _refresh_through_silver(lake, inputs, bronze.APPLE)
        return _count_failing_rows(lake, "apple", SILVER_MODELS_BY_SOURCE[bronze.APPLE])

    failures_df = union_all(
        run_concurrently(lake.spark, [build_core_and_gold, build_apple])
    )
    valid_exports_df = lake.read(bronze.APPLE.receipts).filter("reason IS NULL")
    return lake.store(
        GROUP_STATUS,
        _build_group_status(inputs.read("subjects"), valid_exports_df, failures_df),
    )


def _build_group_status(
    subjects_df: DataFrame, valid_exports_df: DataFrame, failures_df: DataFrame
) -> DataFrame:
    status_dfs = [
        subjects_df.selectExpr("subject_id", "true AS listed"),
        valid_exports_df.selectExpr("subject_id", "true AS exported"),
        failures_df,
    ]
    unpivot_expr = """stack(3,
        'core', core, NULL,
        'apple', apple, IF(exported, NULL, 'missing_input'),
        'gold', gold, IF(core > 0, 'skipped', NULL)
    ) AS (build_group, failing, not_built)"""
    failure_totals = {
        group: f"coalesce(sum({group}), 0)" for group in ("core", "apple", "gold")
    }
    return (
        union_all(status_dfs)
        .groupBy("subject_id")
        .agg(
            *named_exprs(
                listed="max(listed)", exported="max(exported)", **failure_totals
            )
        )
        .filter("listed")
        .selectExpr("subject_id", unpivot_expr)
        .selectExpr(
            "subject_id",
            "build_group",
            "coalesce(not_built, IF(failing > 0, 'failed', 'ok')) AS status",
            "IF(not_built IS NULL, failing, NULL) AS failing_rows",
        )
    )


def _refresh_through_silver(
    lake: Lake, inputs: Inputs, source: Source, run: RunContext = bronze.UNNAMED_RUN
) -> None:
    _load_source(lake, inputs, source, run)
    run_concurrently(
        lake.spark,
        [partial(model.rebuild, lake) for model in SILVER_MODELS_BY_SOURCE[source]],
    )


def _load_source(
    lake: Lake, inputs: Inputs, source: Source, run: RunContext, strict: bool = False
) -> None:
    """Load a source into bronze. Only the manual Apple Health export is optional; it may arrive as rows, files or both."""
    if source is not bronze.APPLE:
        bronze.load_landings(
            lake, source, inputs.read(source.name), strict=strict, run=run
        )
        return
    files_df = inputs.export_files()
    landings_df = inputs.read(source.name) if inputs.holds_table(source.name) else None
    if files_df is not None:
        loads.load_exports(lake, materialize(files_df), landings_df, run)
        return
    if landings_df is None:
        log.warning("No phone export has landed in %s", inputs.folder)
    bronze.load_landings(
        lake,
        source,
        inputs.empty(source.name) if landings_df is None else landings_df,
        run=run,
    )


def _count_failing_rows(lake: Lake, group: str, models: Sequence[Model]) -> DataFrame:
    """Count stored rows of `models` that fail a uniqueness or not-null check. Returns subject_id and a count column named `group`."""
    keyed_df = union_all(
        lake.read(model).selectExpr(
            "subject_id",
            f"'{model.name}' AS table_name",
            f"string({model.key[-1]}) AS row_key",
            " OR ".join(f"{column} IS NULL" for column in dict(model.checks))
            + " AS incomplete",
        )
        for model in models
    )
    return (
        repartition_by_key(keyed_df, ("subject_id", "row_key"))
        .groupBy("subject_id", "table_name", "row_key")
        .agg(*named_exprs(failing="IF(count(*) > 1, count(*), count_if(incomplete))"))
        .filter("failing > 0")
        .selectExpr("subject_id", f"failing AS {group}")
    )
