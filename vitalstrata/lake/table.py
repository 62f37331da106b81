"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a folder it is reading, and a failed overwrite loses the table. Each write therefore
goes to new folders under `data/` and is committed by a small manifest under `versions/` that lists the
active folders. Until the commit, readers see the previous version. Existing files are never modified or deleted.

Each row belongs to a zone (a logical partition): its date, or a hash bucket of the first key column if the table
has no time column. A folder holds one zone or several small ones. Reads and merges prune folders by zone.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping
from dataclasses import KW_ONLY, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import leading_date, utc_date
from vitalstrata.lake.folders import Folder
from vitalstrata.operators.frames import (
    repartition_by_key,
    first_per_key,
    create_local_df,
    top_n_per_key,
    union_all,
    semi_join,
    anti_join,
)
from vitalstrata.session import cached

log = logging.getLogger(__name__)

# A zone with at least this many rows is written to its own folder.
FOLDER_ROWS = 20_000
# When a zone spans more folders than this, the next merge compacts the smaller half of them.
FOLDERS_PER_ZONE = 16
OWNER_BUCKETS = 256
# Up to this ratio of existing to incoming rows, comparing all rows is cheaper than semi-joining on the batch keys.
BULK_RATIO = 16
# IDs are hex hashes, which zstd compresses by half and Spark's default codec does not compress at all.
COMPRESSION = "zstd"
_NULL_DATE_ZONE = -1_000_000

Tags = Mapping[str, str | int]
# Approximate row count per zone. Its size is bounded by the number of dates or buckets.
Zones = Mapping[int, int]


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, primary key and time column.

    `day` is a SQL expression for a row's date, overriding the date of the time column. `id_fixes_time` means that
    the key determines the time, even though the time column is not part of the key. `lineage` lists the columns
    that record a row's provenance rather than its data.
    """

    layer: str
    name: str
    key: tuple[str, ...]
    time_column: str | None = None
    _: KW_ONLY
    day: str | None = None
    id_fixes_time: bool = False
    lineage: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    def zone(self, schema: StructType) -> str:
        """Return the SQL expression that computes a row's zone."""
        if self.time_column is None:
            return f"int(pmod(xxhash64(string({self.key[0]})), {OWNER_BUCKETS}))"
        to_date = {"date": str, "timestamp": utc_date, "string": leading_date}
        date_expr = self.day or to_date[schema[self.time_column].dataType.typeName()](
            self.time_column
        )
        return f"coalesce(unix_date({date_expr}), {_NULL_DATE_ZONE})"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `folders` maps paths relative to `data/` to their zones, or None if unknown."""

    number: int
    spec: TableSpec
    schema: StructType
    folders: Mapping[str, Zones | None]
    tags: Tags

    def folders_of(self, zones: Container[int] | None) -> set[str]:
        """Return the folders that may contain rows in `zones`, or all folders if `zones` is None."""
        return {
            folder
            for folder, folder_zones in self.folders.items()
            if zones is None
            or folder_zones is None
            or any(zone in zones for zone in folder_zones)
        }

    def scattered_folders(self) -> set[str]:
        """Return the folders to compact: the smaller half for each zone that exceeds FOLDERS_PER_ZONE."""
        by_zone = defaultdict(list)
        for folder in sorted(
            filter(self.folders.get, self.folders),
            key=lambda name: sum(self.folders[name].values()),
        ):
            for zone in self.folders[folder]:
                by_zone[zone].append(folder)
        return {
            name
            for names in by_zone.values()
            if len(names) > FOLDERS_PER_ZONE
            for name in names[: len(names) // 2 + 1]
        }


class Table:
    """Reads and writes one table. Supports concurrent readers, but only one writer at a time.

    `tags` are metadata about the source of a version's rows. They are committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._versions = Folder(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> Version | None:
        """Load the given version (default: current). Return None if the table has never been written."""
        number = number or self._count_versions()
        if not number:
            return None
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        spec_fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in manifest["spec"].items()
        }
        spec = TableSpec(self.spec.layer, self.spec.name, **spec_fields)
        folders = {
            folder: zones and dict(zones)
            for folder, zones in manifest["folders"].items()
        }
        return Version(
            number,
            spec,
            StructType.fromJson(manifest["schema"]),
            folders,
            manifest["tags"],
        )

    def read(
        self, version: Version | None = None, zones: Container[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the given version (default: current). Later writes do not affect the result.

        Passing `zones` prunes the scan to the folders containing them, so rows from other zones may be missing.
        """
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(
                f"Table {self.spec.full_name} has not been written to {self.path}"
            )
        return self._scan(version.schema, version.folders_of(zones))

    def read_with_latest_lineage(self) -> DataFrame:
        """Read the current rows with the lineage of the latest delivery of their values instead of the first."""
        df = self.read()
        resends = self._resends()
        lineage = self.spec.lineage
        if resends.version() is None:
            return df
        key_expr = f"struct({', '.join(self.spec.key)}) AS _key"
        lineage_expr = f"struct({', '.join(lineage)})"
        joined_df = df.selectExpr("*", key_expr).join(
            resends.read().selectExpr(key_expr, f"{lineage_expr} AS _resent"),
            "_key",
            "left",
        )
        latest_lineage = {
            name: expr(f"greatest({lineage_expr}, _resent).{name}") for name in lineage
        }
        return joined_df.withColumns(latest_lineage).drop("_key", "_resent")

    def differing(
        self, old: Version | None, new: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the folders removed and of the folders added between two versions."""
        old_folders = set(old.folders if old else ())
        new_folders = set(new.folders)
        return self._scan(new.schema, old_folders - new_folders), self._scan(
            new.schema, new_folders - old_folders
        )

    def changes(self, old: Version, new: Version) -> DataFrame:
        """Return the rows present in exactly one of the two versions (their symmetric difference)."""
        df = union_all(self.differing(old, new))
        counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_versions"))
        return counts_df.where("_versions = 1").drop("_versions")

    def zones_of(self, df: DataFrame) -> Zones:
        """Count the rows of `df` per zone, using this table's partitioning."""
        return dict(df.groupBy(expr(self.spec.zone(df.schema))).count().collect())

    def replace(self, df: DataFrame, tags: Tags | None = None) -> None:
        """Overwrite the table with `df`, writing a single folder without a shuffle."""
        base = self.version()
        folder = f"{self._new_folder(base)}/_part=0"
        df.write.parquet(f"{self.path}/data/{folder}", compression=COMPRESSION)
        self._publish(base, {folder: None}, df.schema, tags)

    def replace_by_zone(self, df: DataFrame, tags: Tags | None = None) -> None:
        """Overwrite the table with `df`, partitioned by zone. Use for tables that are updated incrementally."""
        base = self.version()
        with cached(df):
            self._swap(base, base.folders if base else (), df, self.zones_of(df), tags)

    def upsert(
        self,
        batch_df: DataFrame,
        precedence: str,
        tags: Tags | None = None,
        *,
        tie_break: str | None = None,
        zones: Zones | None = None,
    ) -> None:
        """Merge `batch_df` by key, keeping the first existing or incoming row per key when ordered by `precedence`.

        Incoming rows win ties with existing rows, and `tie_break` resolves ties within the batch. Only folders with
        changed values are rewritten. New keys are appended, and lineage-only updates are recorded in the narrow
        resends side table. New columns are added to the schema and read as null in older rows. Pass the batch's
        `zones` if they are known: their row counts also determine the number of tasks.
        """
        base = self.version()
        order_by = ", ".join(filter(None, (precedence, tie_break)))
        num_rows = sum((zones or {}).values())
        deduped_df = first_per_key(
            repartition_by_key(batch_df, self.spec.key, num_rows),
            self.spec.key,
            order_by,
        )
        if base is None and zones is None:
            self.replace_by_zone(deduped_df, tags)
        elif base is None:
            self._swap(base, (), deduped_df, zones, tags)
        elif zones == {}:
            self._keep_rows(base, deduped_df, tags)
        elif zones and self._is_bulk(base, zones):
            search_zones = self._zones_to_search(zones)
            folders = base.folders_of(search_zones)
            num_rows += sum(sum(base.folders[folder].values()) for folder in folders)
            self._apply(
                base,
                self._news(
                    self._known(base, folders, search_zones),
                    batch_df,
                    precedence,
                    order_by,
                    num_rows,
                ),
                tags,
            )
        else:
            with cached(deduped_df):
                self._apply(
                    base,
                    self._news(
                        self._rivals(base, deduped_df),
                        deduped_df,
                        precedence,
                        order_by,
                        2 * num_rows,
                    ),
                    tags,
                )

    def insert_missing(self, df: DataFrame, tags: Tags | None = None) -> None:
        """Insert the rows whose key is not already in the table. `df` must be unique by key."""
        base = self.version()
        if base is None:
            self.replace_by_zone(df, tags)
            return
        with cached(df):
            zones = self.zones_of(df)
            existing_df = self.read(
                base, zones if self._fixes_zone(self.spec.key) else None
            )
            with cached(
                anti_join(df, existing_df.select(*self.spec.key))
            ) as missing_df:
                self._rewrite(base, set(), missing_df, None, tags)

    def replace_matching(
        self, delete_keys_df: DataFrame, df: DataFrame, tags: Tags | None = None
    ) -> None:
        """Delete the existing rows that match `delete_keys_df` on all of its columns, then insert `df`."""
        base = self.version()
        if base is None:
            self.replace_by_zone(df, tags)
            return
        with cached(df):
            self._rewrite(
                base,
                self._folders_holding(base, delete_keys_df, delete_keys_df.columns),
                df,
                delete_keys_df,
                tags,
            )

    def overwrite_keys(self, df: DataFrame) -> None:
        """Upsert `df`, unconditionally replacing existing rows with the same key. `df` must be unique by key."""
        base = self.version()
        if base is None:
            self.replace_by_zone(df)
            return
        with cached(df):
            self._rewrite(
                base, self._folders_holding(base, df, self.spec.key), df, None, None
            )

    def compact(self) -> None:
        """Rewrite the table by zone to consolidate the small folders left by repeated merges."""
        self.replace_by_zone(self.read_with_latest_lineage(), self.version().tags)
        if (resends := self._resends()).version():
            resends.replace_by_zone(resends.read().limit(0))

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for a retention job to delete."""
        current = self.version()
        data_path = f"{self.path}/data"
        all_folders = {
            f"{write_dir}/{part}"
            for write_dir in Folder(self.spark, data_path).names()
            for part in Folder(self.spark, f"{data_path}/{write_dir}").names()
            if part.startswith("_part=")
        }
        unused = [
            f"{data_path}/{folder}"
            for folder in sorted(all_folders - set(current.folders if current else ()))
        ]
        return unused + (self._resends().unused_folders() if self.spec.lineage else [])

    def _count_versions(self) -> int:
        """Count versions by binary search rather than by listing, because streaming jobs commit very many."""

        def is_missing(number: int) -> bool:
            return not self._versions.holds(_version_file_name(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _resends(self) -> "Table":
        """Return the side table with the key and lineage of each row's latest redelivery with unchanged values."""
        parent = self.spec
        spec = TableSpec(
            parent.layer,
            f"{parent.name}/resends",
            parent.key,
            parent.time_column,
            id_fixes_time=parent.id_fixes_time,
        )
        return Table(self.spark, f"{self.path}/resends", spec)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in sorted(folders)]
        if not paths:
            # Unlike an empty list, an empty Arrow table has a known size, which is used to choose the task count.
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _located(self, base: Version, folders: set[str]) -> DataFrame:
        """Read `folders`, adding each row's source folder as `_folder`."""
        folder_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
            if folders
            else "string(NULL)"
        )
        return self._scan(base.schema, folders).selectExpr(
            "*", f"{folder_expr} AS _folder"
        )

    def _fixes_zone(self, columns: Iterable[str]) -> bool:
        """Return whether the values of `columns` determine a row's zone."""
        spec, columns = self.spec, set(columns)
        determined_by_key = spec.id_fixes_time and columns >= set(spec.key)
        return not spec.day and (
            determined_by_key or (spec.time_column or spec.key[0]) in columns
        )

    def _folders_holding(
        self, base: Version, df: DataFrame, columns: Iterable[str]
    ) -> set[str]:
        """Return the folders containing a row that matches `df` on `columns`. Only those columns are read."""
        existing_df = self._located(
            base,
            base.folders_of(self.zones_of(df) if self._fixes_zone(columns) else None),
        )
        return {
            row[0]
            for row in semi_join(existing_df, df.select(*columns))
            .select("_folder")
            .distinct()
            .collect()
        }

    def _zones_to_search(self, zones: Zones) -> Zones | None:
        """Return the zones that may contain the keys of a batch in `zones`, or None if pruning is not possible."""
        return zones if self._fixes_zone(self.spec.key) or not zones else None

    def _is_bulk(self, base: Version, zones: Zones) -> bool:
        """Return whether a batch with these zones is large relative to the existing rows it could replace."""
        folder_zones = [
            base.folders[folder]
            for folder in base.folders_of(self._zones_to_search(zones))
        ]
        return None not in folder_zones and sum(
            sum(counts.values()) for counts in folder_zones
        ) <= BULK_RATIO * sum(zones.values())

    def _known(
        self, base: Version, folders: set[str], zones: Zones | None
    ) -> DataFrame:
        """Union the rows in `folders`, including their `_folder`, with the resends in `zones`."""
        resends = self._resends()
        return union_all(
            [
                self._located(base, folders),
                *([resends.read(zones=zones)] if resends.version() else []),
            ]
        )

    def _rivals(self, base: Version, deduped_df: DataFrame) -> DataFrame:
        """Return the existing rows and resends whose key appears in `deduped_df`."""
        key = self.spec.key
        zones = self._zones_to_search(self.zones_of(deduped_df))
        folders = (
            self._folders_holding(base, deduped_df, key)
            if zones is None
            else base.folders_of(zones)
        )
        return semi_join(self._known(base, folders, zones), deduped_df.select(*key))

    def _news(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        precedence: str,
        order_by: str,
        num_rows: int,
    ) -> DataFrame:
        """Return the incoming rows that rank first for their key and insert a row or update its values or lineage.

        `_changed` flags new or changed values, and `_folder` locates the existing row. Requires one shuffle of about
        `num_rows` rows. A key has at most one existing row and one resend, so its top three rows include the first
        incoming row by `order_by`.
        """
        spec = self.spec
        combined_df = union_all(
            [
                existing_df.withColumn("_new", lit(False)),
                batch_df.withColumn("_new", lit(True)),
            ]
        )
        columns = [
            name for name in combined_df.columns if name not in ("_folder", "_new")
        ]
        values_expr = f"struct({', '.join(f'`{name}`' for name in columns if name not in spec.lineage)})"
        lineage_expr = f"struct({', '.join((*spec.key, *spec.lineage))})"
        rank_window = f"PARTITION BY {', '.join(spec.key)} ORDER BY {precedence}, _new DESC, _place"
        following_window = f"{rank_window} ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING"
        comparison_cols = named_exprs(
            _wins=f"_new AND row_number() OVER ({rank_window}) = 1",
            _stored=f"first(IF(_folder IS NULL, NULL, struct(_folder, {values_expr} AS content)), true) OVER ({following_window})",
            _advanced=f"NOT {lineage_expr} <=> first(IF(_new, NULL, {lineage_expr}), true) OVER ({following_window})",
        )
        return (
            top_n_per_key(
                repartition_by_key(combined_df, spec.key, num_rows),
                spec.key,
                f"_new, {order_by}",
                3,
                "_place",
            )
            .select("*", *comparison_cols)
            .withColumns(
                {
                    "_changed": expr(f"NOT {values_expr} <=> _stored.content"),
                    "_folder": col("_stored._folder"),
                }
            )
            .where("_wins AND (_changed OR _advanced)")
            .drop("_new", "_place", "_wins", "_stored", "_advanced")
        )

    def _apply(self, base: Version, updates_df: DataFrame, tags: Tags | None) -> None:
        """Commit `updates_df`. Resends are written first: they remain valid if the merge fails and is retried."""
        spec = self.spec
        changed_df = updates_df.where("_changed").drop("_changed", "_folder")
        # Caching tells Spark how few keys are replaced, so it can avoid shuffling the unchanged rows.
        replaced_keys_df = updates_df.where("_changed AND _folder IS NOT NULL").select(
            *spec.key, "_folder"
        )
        with cached(updates_df), cached(replaced_keys_df):
            count_exprs = (
                "count_if(NOT _changed)",
                "count_if(_changed)",
                "count(IF(_changed, _folder, NULL))",
            )
            num_resent, num_changed, num_replaced = updates_df.selectExpr(
                *count_exprs
            ).first()
            if num_resent:
                resend_cols = dict.fromkeys(
                    name
                    for name in (*spec.key, spec.time_column, *spec.lineage)
                    if name
                )
                self._resends().overwrite_keys(
                    updates_df.where("NOT _changed").select(*resend_cols)
                )
            stale_folders = (
                {
                    row[0]
                    for row in replaced_keys_df.select("_folder").distinct().collect()
                }
                if num_replaced
                else set()
            )
            if num_changed:
                self._rewrite(
                    base,
                    stale_folders,
                    changed_df,
                    replaced_keys_df.drop("_folder"),
                    tags,
                )
            else:
                self._keep_rows(base, changed_df, tags)

    def _keep_rows(self, base: Version, batch_df: DataFrame, tags: Tags | None) -> None:
        """Commit a metadata-only version with new tags, adding any new columns in `batch_df` to the schema."""
        new_fields = [
            field for field in batch_df.schema if field.name not in base.schema.names
        ]
        self._publish(base, base.folders, StructType([*base.schema, *new_fields]), tags)

    def _rewrite(
        self,
        base: Version,
        stale_folders: set[str],
        df: DataFrame,
        delete_keys_df: DataFrame | None,
        tags: Tags | None,
    ) -> None:
        """Insert `df` and rewrite `stale_folders` without rows matching `delete_keys_df` (default: keys of `df`)."""
        stale_folders = stale_folders | base.scattered_folders()
        existing_df = self._scan(base.schema, stale_folders)
        retained_df = anti_join(
            existing_df,
            df.select(*self.spec.key) if delete_keys_df is None else delete_keys_df,
        )
        self._swap(
            base,
            stale_folders,
            union_all([retained_df, df]),
            self.zones_of(union_all([existing_df, df])),
            tags,
        )

    def _swap(
        self,
        base: Version | None,
        removed_folders: Container[str],
        df: DataFrame,
        zones: Zones,
        tags: Tags | None,
    ) -> None:
        """Commit a version that drops `removed_folders` and adds `df`. Every row of `df` must be in `zones`."""
        retained = {
            folder: counts
            for folder, counts in (base.folders.items() if base else ())
            if folder not in removed_folders
        }
        write_dir = self._new_folder(base)
        parts = _group_zones(zones)
        if len(parts) == 1:
            df.write.parquet(
                f"{self.path}/data/{write_dir}/_part=0", compression=COMPRESSION
            )
        elif parts:
            zone_parts = [
                (zone, number) for number, part in enumerate(parts) for zone in part
            ]
            lookup_df = broadcast(
                create_local_df(self.spark, zone_parts, "_zone int, _part int")
            )
            assigned_df = df.join(
                lookup_df, expr(f"_zone = {self.spec.zone(df.schema)}")
            ).drop("_zone")
            writer = assigned_df.hint("rebalance", "_part").write.partitionBy("_part")
            writer.parquet(f"{self.path}/data/{write_dir}", compression=COMPRESSION)
        written = set(Folder(self.spark, f"{self.path}/data/{write_dir}").names())
        added = {
            f"{write_dir}/_part={number}": part
            for number, part in enumerate(parts)
            if f"_part={number}" in written
        }
        self._publish(base, retained | added, df.schema, tags)

    def _new_folder(self, base: Version | None) -> str:
        return f"v{base.number + 1 if base else 1}-{uuid.uuid4().hex}"

    def _publish(
        self,
        base: Version | None,
        folders: Mapping[str, Zones | None],
        schema: StructType,
        tags: Tags | None,
    ) -> None:
        number = base.number + 1 if base else 1
        spec_fields = ("key", "time_column", "day", "id_fixes_time", "lineage")
        manifest = {
            "spec": {name: getattr(self.spec, name) for name in spec_fields},
            "schema": schema.toNullable().jsonValue(),
            "folders": {
                folder: zones and list(zones.items())
                for folder, zones in folders.items()
            },
            "tags": dict(tags or {}),
        }
        self._versions.publish_text(_version_file_name(number), json.dumps(manifest))
        log.info("Published version %d of %s", number, self.spec.full_name)


def _group_zones(zones: Zones) -> list[Zones]:
    """Pack adjacent zones into groups of at most FOLDER_ROWS rows. A larger zone gets its own group."""
    parts, capacity = [], 0
    for zone, num_rows in sorted(zones.items()):
        if num_rows > capacity:
            parts.append({})
            capacity = FOLDER_ROWS
        parts[-1][zone] = num_rows
        capacity -= num_rows
    return parts


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
