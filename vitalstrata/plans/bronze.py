"""Load parsed entries into the lake: upsert by key, quarantine rejected data, and write receipts for every landing."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY, time_bucket
from vitalstrata.lake import Lake, Table, TableSpec
from vitalstrata.lake.folders import Folder
from vitalstrata.lake.table import COMPRESSION, Tags, Version, Zones
from vitalstrata.operators.frames import (
    first_per_key,
    scanned_bytes,
    union_all,
    semi_join,
)
from vitalstrata.session import cached, run_concurrently
from vitalstrata.sources import apple, google, weather, withings
from vitalstrata.sources.entries import (
    LAST_POSITION_ORDER,
    LATEST_LANDING_ORDER,
    MISSING_KEY,
    PARSER_VERSION,
    PROVIDER_ERROR,
    BronzeTable,
    select_wide,
    versions,
)
from vitalstrata.sources.google_metrics import METRICS

# Up to this stored input size per core, parsed entries are cached rather than staged as Parquet.
MAX_CACHED_BYTES_PER_CORE = 6 << 20
# Maximum number of bytes that a staging task buffers per table.
STAGED_ROW_GROUP_BYTES = 16 << 20

# Tag prefix, followed by a day number. The tag holds the digest of the data last loaded from that day's landings.
_DIGEST_TAG = "landed_"
_LANDING_DAY = time_bucket("landed_at", DAY)
_ALL_DAYS = "true"
_DIGEST = "concat(count(*), ':', sum(CAST(row_hash AS decimal(20))))"


class ProviderError(RuntimeError):
    """Raised when a strict load encounters an error response from the provider."""


class RunStopped(RuntimeError):
    """Raised between table merges when a run has been asked to stop."""


@dataclass(frozen=True)
class RunContext:
    """Context that makes a load resumable and cancellable.

    `batch_id` identifies the set of landings being loaded. It is committed with each table's merge, so a restart
    with the same ID skips completed tables. `should_stop` is polled before every merge. `digests` holds the result
    of `compute_landing_digests` for the input, if available.
    """

    batch_id: str | None = None
    should_stop: Callable[[], bool] = lambda: False
    digests: Mapping[int, str] | None = None

    @property
    def tags(self) -> Tags:
        return {"batch_id": self.batch_id} if self.batch_id else {}

    def has_merged(self, table: Table) -> bool:
        version = self.batch_id and table.version()
        return bool(version) and version.tags.get("batch_id") == self.batch_id


UNNAMED_RUN = RunContext()


@dataclass(frozen=True)
class Source:
    """A provider's input table, its parsers, and its target bronze tables.

    `feeding` returns a SQL predicate that matches all entries of the given tables without parsing any payload.
    """

    name: str
    entries: Callable[[DataFrame], DataFrame]
    verdicts: Callable[[DataFrame], DataFrame]
    tables: tuple[BronzeTable, ...]
    feeding: Callable[[Sequence[BronzeTable]], str] = lambda _tables: "true"

    @property
    def owner(self) -> str:
        """The column that identifies a landing's owner: the subject or the location."""
        return self.tables[0].key[0]

    @property
    def receipts(self) -> TableSpec:
        """The audit table of items read and rejected per landing and target table."""
        key = (self.owner, "landed_at", "landing_id", "table_name")
        return TableSpec("ops", f"{self.name}_receipts", key, "landed_at")

    @property
    def quarantine(self) -> TableSpec:
        """The table of rejected landings (null `table_name` and `position`) and items with a missing key."""
        return TableSpec(
            "quarantine", self.name, (*self.receipts.key, "position"), "landed_at"
        )


WEATHER = Source(weather.INPUT, weather.entries, weather.verdicts, (weather.DAILY,))
WITHINGS = Source(
    withings.INPUT, withings.entries, withings.verdicts, (withings.MEASURE_GROUPS,)
)
APPLE = Source(apple.INPUT_TABLE, apple.entries, apple.verdicts, apple.TABLES)
GOOGLE = Source(
    google.INPUT,
    google.entries,
    google.verdicts,
    tuple(metric.table for metric in METRICS),
    google.feeding,
)
SOURCES = (WEATHER, WITHINGS, APPLE, GOOGLE)


def read_without_lineage(lake: Lake, table: BronzeTable) -> DataFrame:
    """Read a bronze table without its lineage columns."""
    return lake.read(table).select(*table.columns)


def merge(lake: Lake, entries: DataFrame, tables: Sequence[BronzeTable]) -> None:
    """Upsert the accepted entries into `tables`. The latest landed version of each key replaces the entire row."""
    if len(tables) == 1:
        _upsert(lake, entries, tables[0], UNNAMED_RUN, None, {})
        return
    with _materialize_entries(entries) as batch_df:
        run_concurrently(lake.spark, _merges(lake, batch_df, tables, UNNAMED_RUN))


def load_landings(
    lake: Lake,
    source: Source,
    landings_df: DataFrame,
    *,
    strict: bool = False,
    run: RunContext = UNNAMED_RUN,
) -> None:
    """Parse and `load` a source's landings. All are read, but days unchanged since the last load are not reparsed.

    A `strict` load parses every day, because provider errors in older landings must also fail it.
    """
    digests = compute_landing_digests(source, landings_df)
    if (
        not strict
        and (pending_filter := build_pending_filter(lake, source, digests)) != _ALL_DAYS
    ):
        # Repartition to avoid skew: new days tend to sit in a few files, whose tasks would do all the parsing.
        num_partitions = max(
            lake.spark.sparkContext.defaultParallelism,
            landings_df.rdd.getNumPartitions(),
        )
        landings_df = landings_df.filter(pending_filter).repartition(
            num_partitions, *landings_df.drop("payload").columns
        )
    load(
        lake,
        source,
        source.entries(landings_df),
        strict=strict,
        run=replace(run, digests=digests),
    )


def compute_landing_digests(source: Source, *landing_dfs: DataFrame) -> dict[int, str]:
    """Return a digest per landing day, covering all landing columns, the parser version and the target layout."""
    layout = " ".join(
        name for table in source.tables for name in (table.name, *table.columns)
    )
    hashes_df = union_all(
        df.filter("landed_at IS NOT NULL").select(
            *named_exprs(
                day=_LANDING_DAY,
                row_hash=_row_hash(f"{PARSER_VERSION} {layout}", df.columns),
            )
        )
        for df in landing_dfs
    )
    return dict(hashes_df.groupBy("day").agg(*named_exprs(digest=_DIGEST)).collect())


def build_pending_filter(lake: Lake, source: Source, digests: Mapping[int, str]) -> str:
    """Build a SQL predicate for landing days whose digest is new to any bronze, quarantine or receipts table."""
    return _build_new_days_filter(
        digests,
        lake.versions([*source.tables, source.quarantine, source.receipts]).values(),
    )


def load(
    lake: Lake,
    source: Source,
    entries: DataFrame,
    tables: Sequence[BronzeTable] | None = None,
    *,
    strict: bool = False,
    run: RunContext = UNNAMED_RUN,
    input_bytes: int | None = None,
) -> None:
    """Merge entries into `tables` (by default all of the source's) and update the quarantine and receipts tables.

    With `strict`, a provider error is quarantined and then raised before anything is merged. Pass
    `input_bytes` if the entries come from files that Spark does not scan itself.

    A restarted `run` that already wrote its quarantine and receipts parses only the landings of unmerged tables.
    """
    tables = tables or source.tables
    audit_writers = {source.quarantine: quarantine, source.receipts: _write_receipts}
    if (
        not strict
        and run.batch_id
        and all(run.has_merged(lake.table(spec)) for spec in audit_writers)
    ):
        tables = [table for table in tables if not run.has_merged(lake.table(table))]
        if not tables:
            return
        entries, audit_writers = entries.filter(source.feeding(tables)), {}
    with _materialize_entries(entries, input_bytes) as batch_df:
        if strict and (
            error_row := batch_df.filter(f"reason = '{PROVIDER_ERROR}'").first()
        ):
            quarantine(lake, source, batch_df)
            raise ProviderError(
                f"Landing {error_row.landing_id} of {source.name} has status {error_row.error_code}"
            )
        jobs = _merges(lake, batch_df, tables, run)
        for spec, write_audit in audit_writers.items():
            digest_tags = (
                {}
                if run.digests is None
                else _build_digest_tags(lake.table(spec).version(), run.digests)
            )
            jobs.append(
                partial(
                    write_audit, lake, source, batch_df, {**digest_tags, **run.tags}
                )
            )
        run_concurrently(lake.spark, jobs)


def quarantine(
    lake: Lake, source: Source, entries: DataFrame, tags: Tags | None = None
) -> None:
    """Write rejected entries to the quarantine table with their raw text, skipping those already present."""
    rejected_df = entries.filter("reason IS NOT NULL").selectExpr(
        source.owner,
        "landed_at",
        "landing_id",
        f"IF(reason = '{MISSING_KEY}', table_name, NULL) AS table_name",
        f"IF(reason = '{MISSING_KEY}', position, NULL) AS position",
        "reason",
        "error_code",
        "rejected_text AS payload",
    )
    lake.table(source.quarantine).insert_missing(
        first_per_key(rejected_df, source.quarantine.key, "reason"), tags
    )


def _write_receipts(lake: Lake, source: Source, entries: DataFrame, tags: Tags) -> None:
    # Positions are contiguous and identical across copies of a landing, so duplicates are counted once.
    receipts_df = entries.groupBy(*source.receipts.key).agg(
        *named_exprs(
            items_read="bigint(coalesce(max(position), 0))",
            items_rejected=f"size(collect_set(IF(reason = '{MISSING_KEY}', position, NULL)))",
            reason=f"max(nullif(reason, '{MISSING_KEY}'))",
        )
    )
    table = lake.table(source.receipts)
    landing_key = source.receipts.key[:-1]
    if table.version() is None:
        table.replace_by_zone(receipts_df, tags)
        return
    # A file may be replaced under the same landing key. Overwrite receipts only for the landings that changed.
    with cached(receipts_df):
        existing_df = semi_join(
            table.read(zones=table.zones_of(receipts_df)),
            receipts_df.select(*landing_key),
        )
        unmatched_df = (
            union_all([existing_df, receipts_df])
            .groupBy(receipts_df.columns)
            .count()
            .filter("count = 1")
        )
        with cached(unmatched_df.select(*landing_key)) as changed_keys_df:
            table.replace_matching(
                changed_keys_df, semi_join(receipts_df, changed_keys_df), tags
            )


def _merges(
    lake: Lake, entries: DataFrame, tables: Sequence[BronzeTable], run: RunContext
) -> list[Callable[[], None]]:
    """Build one merge job per table. The initial scan also warms the cache, which each job would otherwise wait for.

    Landings remain in the input, so a load may parse many rows that were already merged. Merges are idempotent,
    so a day's landings are compared with the stored rows only if their digest is new.
    """
    digests = (
        _compute_daily_digests(entries, tables)
        if run.digests is None
        else {table.name: run.digests for table in tables}
    )
    tags, pending_filters = {}, {}
    for table, version in lake.versions(tables).items():
        tags[table] = _build_digest_tags(version, digests[table.name])
        pending_filters[table] = _build_new_days_filter(digests[table.name], [version])
    zone_expr = _case_by_table({table: table.zone(entries.schema) for table in tables})
    counts_df = (
        entries.filter(f"accepted AND {_case_by_table(pending_filters)}")
        .groupBy("table_name", *named_exprs(zone=zone_expr))
        .count()
    )
    zones = defaultdict(dict)
    for table_name, zone, row_count in counts_df.collect():
        zones[table_name][zone] = row_count
    return [
        partial(
            _upsert,
            lake,
            entries.filter(pending_filters[table]),
            table,
            run,
            zones[table.name],
            tags[table],
        )
        for table in tables
    ]


def _build_digest_tags(version: Version | None, digests: Mapping[int, str]) -> Tags:
    """Return the table version's existing digest tags, updated with `digests`."""
    existing_tags = {
        name: tag
        for name, tag in (version.tags if version else {}).items()
        if name.startswith(_DIGEST_TAG)
    }
    return existing_tags | {
        f"{_DIGEST_TAG}{day}": digest for day, digest in digests.items()
    }


def _build_new_days_filter(
    digests: Mapping[int, str], table_versions: Collection[Version | None]
) -> str:
    """Build a SQL predicate that excludes landing days whose digest is already recorded in all `table_versions`."""
    loaded_days = [
        f"{day}L"
        for day, digest in digests.items()
        if all(
            version and version.tags.get(f"{_DIGEST_TAG}{day}") == digest
            for version in table_versions
        )
    ]
    return (
        f"({_LANDING_DAY} IN ({', '.join(loaded_days)})) IS NOT TRUE"
        if loaded_days
        else _ALL_DAYS
    )


def _row_hash(layout: str, columns: Sequence[str]) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return f"xxhash64(xxhash64('{layout}'), {hash_args})"


def _compute_daily_digests(
    entries: DataFrame, tables: Sequence[BronzeTable]
) -> dict[str, dict[int, str]]:
    """Return a digest per table and landing day: the accepted row count and sum of row hashes, including lineage."""
    row_hashes = {
        table: _row_hash(" ".join(table.columns), (*table.columns, *table.lineage))
        for table in tables
    }
    hash_exprs = {"row_hash": _case_by_table(row_hashes)}
    digests_df = (
        select_wide(
            entries.filter("accepted AND landed_at IS NOT NULL"),
            ["table_name"],
            hash_exprs,
        )
        .groupBy("table_name", *named_exprs(day=_LANDING_DAY))
        .agg(*named_exprs(digest=_DIGEST))
    )
    digests = defaultdict(dict)
    for table_name, day, digest in digests_df.collect():
        digests[table_name][day] = digest
    return digests


def _case_by_table(choices: Mapping[BronzeTable, str]) -> str:
    """Build a CASE expression that selects the SQL for each entry's table, or null for unlisted tables."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {sql}" for table, sql in choices.items()
    )
    return f"CASE table_name {cases} END"


def _upsert(
    lake: Lake,
    entries: DataFrame,
    spec: BronzeTable,
    run: RunContext,
    zones: Zones | None,
    digests: Tags,
) -> None:
    table = lake.table(spec)
    if run.has_merged(table):
        return
    if run.should_stop():
        raise RunStopped(f"Stopped before merging {spec.full_name}")
    tags = {**digests, **run.tags}
    table.upsert(
        versions(entries, spec),
        LATEST_LANDING_ORDER,
        tags,
        tie_break=LAST_POSITION_ORDER,
        zones=zones,
    )


@contextmanager
def _materialize_entries(
    entries: DataFrame, input_bytes: int | None = None
) -> Iterator[DataFrame]:
    """Materialize entries so that multiple jobs can reuse a single parse.

    Only small inputs are cached, because every job scans the entire cache. Larger inputs are staged on shared
    storage, partitioned by table, so each merge reads only its own rows. With `LOAD_CONF` applied, the partitioned
    write needs no sort.
    """
    spark = entries.sparkSession
    if (
        input_bytes or scanned_bytes(entries)
    ) <= MAX_CACHED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism:
        with cached(entries):
            yield entries
    else:
        with Folder.temporary(spark) as staging_dir:
            path = f"{staging_dir.path}/entries"
            writer = entries.write.option(
                "parquet.block.size", STAGED_ROW_GROUP_BYTES
            ).partitionBy("table_name")
            writer.parquet(path, compression=COMPRESSION)
            yield spark.read.schema(entries.schema).parquet(path)
