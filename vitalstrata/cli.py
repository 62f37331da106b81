"""Command-line interface."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalstrata import queries
from vitalstrata.analytics import rollups
from vitalstrata.lake import Lake
from vitalstrata.plans import bronze, loads, pivot, refresh, reports, screening
from vitalstrata.plans.model import (
    DataQualityError,
    report_failed_checks,
    evaluate_stored_checks,
)
from vitalstrata.session import build_session, materialize
from vitalstrata.sources import google, heart_rate, records, registry
from vitalstrata.sources.inputs import Inputs
from vitalstrata.streaming import landings, readings

SOURCES = {source.name: source for source in bronze.SOURCES}
STREAMS = {job.name: job for job in (*landings.JOBS, *readings.JOBS)}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load what has landed into bronze, rebuild silver and gold, and check them."""
    inputs = Inputs(
        spark,
        args.input,
        args.landed_from,
        args.landed_before,
        exports_folder=args.exports,
    )
    sources = [SOURCES[name] for name in dict.fromkeys(args.source or SOURCES)]
    lake = Lake(spark, args.lake)
    previous_versions = lake.versions(refresh.get_tables(sources))
    report = refresh.refresh(
        lake, inputs, sources, strict=args.strict, run=bronze.RunContext(args.batch_id)
    )
    if args.overview:
        refresh.build_overview(lake, inputs, args.strict)
    return reports.diff_tables(lake, previous_versions) if args.changes else report


def _refresh_groups(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh with a status for each subject and build group; a subject whose core fails gets no gold rows."""
    return refresh.refresh_by_group(Lake(spark, args.lake), Inputs(spark, args.input))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one source into bronze only."""
    lake = Lake(spark, args.lake)
    source = SOURCES[args.source]
    raw_df = Inputs(spark, args.input, args.landed_from, args.landed_before).read(
        source.name
    )
    if source is bronze.GOOGLE:
        raw_df = screening.apply_page_cap(raw_df, args.max_pages)
    bronze.load(
        lake,
        source,
        source.entries(raw_df),
        strict=args.strict,
        run=bronze.RunContext(args.batch_id),
    )
    return lake.row_counts(source.tables)


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the export.xml files under the input folder into bronze."""
    return loads.load_export_folder(Lake(spark, args.lake), args.input)


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the wearable metrics that metric_registry declares into bronze.registered_metrics."""
    lake = Lake(spark, args.lake)
    inputs = Inputs(spark, args.input)
    return loads.merge_registered_metrics(
        lake, inputs.read(google.INPUT), inputs.read(registry.INPUT)
    )


def _load_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge pushed phone records into bronze.synced_records, and count the outcomes."""
    deliveries = Inputs(spark, args.input).read(records.INPUT)
    return (
        loads.merge_synced_records(Lake(spark, args.lake), deliveries)
        .groupBy("outcome")
        .count()
    )


def _pivot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build silver.records_daily with the columns that pivot_metrics declares."""
    lake = Lake(spark, args.lake)
    inputs = Inputs(spark, args.input)
    return pivot.store_declared_metrics(
        lake, inputs.read(records.INPUT), inputs.read(pivot.INPUT)
    )


def _rollup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll recent heart-rate samples up into silver.heart_rate_daily."""
    raw_df = Inputs(spark, args.input).read(heart_rate.INPUT)
    return rollups.update_daily_rollup(
        Lake(spark, args.lake), raw_df, args.as_of, args.lookback_days
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from newly landed files."""
    lake = Lake(spark, args.lake)
    inputs = Inputs(spark, args.input)
    active_queries = [
        STREAMS[name].start(lake, inputs, args.every)
        for name in dict.fromkeys(args.jobs)
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the key checks on the stored silver and gold tables, and fail if any does."""
    check_results = materialize(
        evaluate_stored_checks(Lake(spark, args.lake), refresh.get_models())
    )
    _output_result(check_results, args)
    report_failed_checks(check_results, strict=True)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over the stored tables, named as in silver.weather_daily."""
    return Lake(spark, args.lake).sql(args.text)


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored tables with their row counts."""
    lake = Lake(spark, args.lake)
    if not (names := lake.table_names()):
        raise FileNotFoundError(f"There are no tables in {lake.root}")
    return lake.row_counts([lake.open(name).spec for name in names])


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather a table's small folders, and print the folders that its current version no longer uses."""
    table = Lake(spark, args.lake).open(args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on an input folder."""
    return queries.get_queries()[args.name](spark, args.input)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vitalstrata", description="A lake of wearable, scale and weather data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folder_options:
            subparser.add_argument(
                f"--{folder}",
                required=True,
                metavar="FOLDER",
                help=f"the {folder} folder",
            )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="else print this many rows of it",
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "input", "lake")
    load_parser = add_command("load", _load, "input", "lake")
    refresh_parser.add_argument(
        "--source",
        action="append",
        choices=SOURCES,
        help="only this source; may be repeated",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="build nothing on a failed check or scale response",
    )
    refresh_parser.add_argument(
        "--exports",
        metavar="FOLDER",
        help="take phone exports from the export.xml files here alone",
    )
    refresh_parser.add_argument(
        "--changes",
        action="store_true",
        help="report the rows added, removed and changed",
    )
    refresh_parser.add_argument(
        "--overview",
        action="store_true",
        help="also build gold.daily_overview; needs subjects",
    )
    load_parser.add_argument("source", choices=SOURCES)
    load_parser.add_argument(
        "--strict", action="store_true", help="fail if a provider reported an error"
    )
    load_parser.add_argument(
        "--max-pages",
        type=int,
        metavar="N",
        help="read only so many pages of each download",
    )
    for subparser in (refresh_parser, load_parser):
        subparser.add_argument(
            "--landed-from",
            type=_parse_timestamp,
            metavar="TIME",
            help="skip earlier landings (UTC)",
        )
        subparser.add_argument(
            "--landed-before",
            type=_parse_timestamp,
            metavar="TIME",
            help="skip this and later landings",
        )
        subparser.add_argument(
            "--batch-id",
            metavar="ID",
            help="a restart under the same id skips merged tables",
        )
    add_command("refresh-groups", _refresh_groups, "input", "lake")
    add_command("load-exports", _load_exports, "input", "lake")
    add_command("load-registry", _load_registry, "input", "lake")
    add_command("load-records", _load_records, "input", "lake")
    add_command("pivot", _pivot, "input", "lake")
    rollup_parser = add_command("rollup", _rollup, "input", "lake")
    rollup_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        metavar="DATE",
        help="the last day",
    )
    rollup_parser.add_argument(
        "--lookback-days", type=int, default=rollups.LOOKBACK_DAYS, metavar="N"
    )
    stream_parser = add_command("stream", _stream, "input", "lake")
    stream_parser.add_argument("jobs", nargs="+", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling, e.g. '10 minutes'; else stop once caught up",
    )
    add_command("check", _check, "lake")
    add_command("tables", _tables, "lake")
    add_command("compact", _compact, "lake").add_argument("table", help="as layer.name")
    add_command("sql", _sql, "lake").add_argument("text")
    add_command("query", _query, "input").add_argument(
        "name", choices=queries.get_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vitalstrata").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        DataQualityError,
        refresh.RefreshError,
        bronze.ProviderError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _output_result(result, args)
    return 0
