"""Catalog of the tables stored under `<root>/<layer>/<name>`, with SQL query support."""

import re
from collections.abc import Iterable, Sequence
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from vitalstrata.lake.folders import Folder
from vitalstrata.lake.table import Table, TableSpec, Version
from vitalstrata.operators.frames import create_local_df, union_all
from vitalstrata.session import run_concurrently, new_scratch_path

LAYERS = ("bronze", "silver", "gold", "quarantine", "ops")

# Matches layer.table, with or without backticks. Also matches comments, string literals and other quoted
# identifiers, so that their contents are skipped.
_TABLE_NAME_PATTERN = re.compile(
    rf"(?<![\w.`])(`?)(?P<layer>{'|'.join(LAYERS)})\1\s*\.\s*(`?)(?P<name>\w+)\3|"
    r"""--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""",
    re.IGNORECASE | re.DOTALL,
)


class Lake:
    """A file-based table catalog. All table state is under the root folder, so any process can open it at any time.

    Streaming queries serialize their writes with `write_lock`, so several of them can share a table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.write_lock = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def open(self, full_name: str) -> Table:
        """Open an existing table by layer.name, using the key it was last written with."""
        layer, _, name = full_name.partition(".")
        version = self.table(TableSpec(layer, name, key=())).version()
        if version is None:
            raise FileNotFoundError(f"There is no table {full_name} in {self.root}")
        return self.table(version.spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table."""
        return self.table(spec).read()

    def read_all(self, specs: Iterable[TableSpec]) -> list[DataFrame]:
        """Read the current version of several tables. They are opened concurrently because opening is I/O-bound."""
        return run_concurrently(
            self.spark, [partial(self.read, spec) for spec in specs]
        )

    def versions(self, specs: Sequence[TableSpec]) -> dict[TableSpec, Version | None]:
        """Return the current version of each table, or None for a table that was never written."""
        return dict(
            zip(
                specs,
                run_concurrently(
                    self.spark, [self.table(spec).version for spec in specs]
                ),
                strict=True,
            )
        )

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def table_names(self) -> list[str]:
        """List every table that has been written, as layer.name."""
        folders = {
            layer: Folder(self.spark, f"{self.root}/{layer}") for layer in LAYERS
        }
        candidates = [
            TableSpec(layer, name, key=())
            for layer, folder in folders.items()
            for name in folder.names()
        ]
        return [spec.full_name for spec in candidates if self.table(spec).version()]

    def row_counts(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return layer, table_name and row_count for the given stored tables, in one scan that reads no columns."""
        table_index = [
            (index, spec.layer, spec.name) for index, spec in enumerate(specs)
        ]
        tagged_dfs = [
            df.selectExpr(f"{index} AS index")
            for index, df in enumerate(self.read_all(specs))
        ]
        union_df = union_all(
            tagged_dfs or [create_local_df(self.spark, [], "index int")]
        )
        return (
            create_local_df(
                self.spark, table_index, "index int, layer string, table_name string"
            )
            .join(union_df.groupBy("index").count(), "index", "left")
            .select("layer", "table_name", coalesce("count", lit(0)).alias("row_count"))
        )

    def sql(self, query: str) -> DataFrame:
        """Run a query in which stored tables go by layer and name, as in `silver.weather_daily`.

        The tables are opened as views of this session, so a shared metastore is left alone. Statements
        that are not queries fail to parse, and therefore cannot change anything.
        """

        def register_temp_view(match: re.Match) -> str:
            table = match["layer"] and self.table(
                TableSpec(match["layer"].lower(), match["name"].lower(), key=())
            )
            # Leave anything that is not a stored table for Spark to resolve: it may be an alias.column reference.
            if not table or table.version() is None:
                return match[0]
            view_name = f"{table.spec.layer}_{table.spec.name}"
            table.read().createOrReplaceTempView(view_name)
            return f"`{view_name}`"

        rewritten_query = (
            _TABLE_NAME_PATTERN.sub(register_temp_view, query).strip().rstrip(";")
        )
        return self.spark.sql(f"({rewritten_query}\n)")
