"""Incrementally maintained tables that recompute only the rows affected by source changes.

Each table records its source versions in the same atomic write as its rows. An update compares the recorded
versions with the current ones, so after a crash it processes exactly the changes that were not yet applied.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY
from vitalstrata.lake import Lake, Table, TableSpec
from vitalstrata.lake.table import Tags
from vitalstrata.operators.frames import union_all, semi_join
from vitalstrata.session import cached

# Reads the given zones (partitions) of a table, or the whole table if passed None.
Reader = Callable[[Container[int] | None], DataFrame]


@dataclass(frozen=True)
class SourceSpec:
    """A source of a derived table.

    `computed` maps scope columns that are missing from the source to the SQL expressions that derive them.
    """

    table: TableSpec
    computed: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class DerivedTable(ABC):
    """A materialized view, equivalent to applying `build` to the full contents of the sources in `feeds`."""

    table: TableSpec
    feeds: Sequence[SourceSpec]
    build: Callable[..., DataFrame]

    def update(self, lake: Lake) -> None:
        """Apply pending source changes, or fully rebuild if the table is missing or its tags name different sources."""
        target = lake.table(self.table)
        sources = {spec.table.full_name: lake.table(spec.table) for spec in self.feeds}
        source_versions = {name: source.version() for name, source in sources.items()}
        readers = [
            partial(source.read, source_versions[name])
            for name, source in sources.items()
        ]
        tags = {name: version.number for name, version in source_versions.items()}
        target_version = target.version()
        if target_version is None or target_version.tags.keys() != tags.keys():
            target.replace_by_zone(self.build(*(read(None) for read in readers)), tags)
        elif target_version.tags != tags:
            changes = [
                source.changes(
                    source.version(target_version.tags[name]), source_versions[name]
                )
                for name, source in sources.items()
            ]
            self._apply(target, readers, changes, tags)

    @abstractmethod
    def _apply(
        self, target: Table, readers: list[Reader], changes: list[DataFrame], tags: Tags
    ) -> None:
        """Update `target`, given a reader for each source's current version and its inserted or deleted rows."""


@dataclass(frozen=True)
class GroupedTable(DerivedTable):
    """A derived table where each row depends only on source rows with the same `scope` values and shares their zone."""

    scope: tuple[str, ...]

    def _apply(
        self, target: Table, readers: list[Reader], changes: list[DataFrame], tags: Tags
    ) -> None:
        changed_keys = [
            _with_scope_columns(spec, changed_rows).select(*self.scope)
            for spec, changed_rows in zip(self.feeds, changes, strict=True)
        ]
        with cached(union_all(changed_keys).distinct()) as affected_keys:
            zones = target.zones_of(affected_keys)
            inputs = [
                semi_join(_with_scope_columns(spec, read(zones)), affected_keys).drop(
                    *spec.computed
                )
                for spec, read in zip(self.feeds, readers, strict=True)
            ]
            target.replace_matching(affected_keys, self.build(*inputs), tags)


@dataclass(frozen=True)
class SessionizedTable(DerivedTable):
    """A derived table of sessions built from each subject's slot summaries.

    A session's start is the last key column and its end is the time column. The single source must have
    `slot_start` and `last_time`. A change can affect all later sessions, but none that ended more than
    `reach_s` seconds before it, so each subject is recomputed from the earliest session that may be affected.
    """

    reach_s: int

    def _apply(
        self, target: Table, readers: list[Reader], changes: list[DataFrame], tags: Tags
    ) -> None:
        (read_slots,), (changed_slots,) = readers, changes
        start_column = self.table.key[-1]
        end_column = self.table.time_column
        cutoff_exprs = named_exprs(
            since=f"min(slot_start) - INTERVAL {self.reach_s} SECONDS"
        )
        with cached(changed_slots.groupBy("subject_id").agg(*cutoff_exprs)) as cutoffs:
            stale_sessions = (
                target.read(zones=_day_range_from_earliest(cutoffs))
                .join(cutoffs, "subject_id")
                .filter(f"{end_column} >= since")
            )
            candidate_starts = union_all(
                [
                    cutoffs,
                    stale_sessions.selectExpr("subject_id", f"{start_column} AS since"),
                ]
            )
            with cached(
                candidate_starts.groupBy("subject_id").agg(
                    *named_exprs(since="min(since)")
                )
            ) as recompute_starts:
                affected_slots = (
                    read_slots(_day_range_from_earliest(recompute_starts))
                    .join(recompute_starts, "subject_id")
                    .filter("last_time >= since")
                )
                target.replace_matching(
                    stale_sessions.select(*self.table.key, end_column),
                    self.build(affected_slots),
                    tags,
                )


def _day_range_from_earliest(cutoffs: DataFrame) -> range:
    (first_day,) = cutoffs.selectExpr(
        f"floor(unix_seconds(min(since)) / {DAY})"
    ).first()
    return range(0) if first_day is None else range(first_day, sys.maxsize)


def _with_scope_columns(spec: SourceSpec, df: DataFrame) -> DataFrame:
    return df.select("*", *named_exprs(**spec.computed))
