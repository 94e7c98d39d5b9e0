"""Named Parquet tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmart.operators.frames import create_small_df
from labmart.operators.joins import prefilter_by_keys
from labmart.schemas import (
    FEED_TABLES,
    OPERATIONAL_TABLES,
    TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from labmart.session import READ_SETTINGS, apply_defaults
from labmart.sources.layout import (
    TABLE_LAYOUTS,
    PartitionLayout,
    prune_folders,
    part_of,
)

# File path and row index columns added by ``Tables.located``.
FILE, ROW_IN_FILE = "_file", "_row_in_file"


@dataclass
class Tables:
    """A point-in-time set of tables, mapping each name to the Parquet paths that hold its rows.

    Tables not declared in ``labmart.schemas``, such as quarantine tables and job outputs, keep
    their schema in ``schemas`` and their partition layout, if any, in ``layouts``.
    """

    spark: SparkSession
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    layouts: dict[str, Sequence] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_defaults(self.spark, READ_SETTINGS)

    @staticmethod
    def in_folder(
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table] = OPERATIONAL_TABLES + FEED_TABLES,
    ) -> Tables:
        """Return the tables stored as ``<name>.parquet`` under ``folder``."""
        return Tables(
            spark, {table.name: [f"{folder}/{table.name}.parquet"] for table in tables}
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self.paths

    def all_paths(self) -> set[str]:
        return {path for paths in self.paths.values() for path in paths}

    def layout(self, table: str) -> PartitionLayout | None:
        return (
            PartitionLayout(*self.layouts[table])
            if table in self.layouts
            else TABLE_LAYOUTS.get(table)
        )

    def since(self, baseline: Tables) -> Tables:
        """Return these tables restricted to the rows written since ``baseline``."""
        old_paths = baseline.all_paths()
        new_paths = {
            name: [p for p in paths if p not in old_paths]
            for name, paths in self.paths.items()
        }
        return Tables(self.spark, new_paths, self.schemas, self.layouts)

    def read(
        self,
        table: str,
        folders: Sequence[str] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read a table, optionally restricted to ``folders``.

        Unwritten operational and warehouse tables read as empty; all other tables must exist.
        """
        if (
            not self.has(table)
            and TABLES.get(table) not in OPERATIONAL_TABLES + WAREHOUSE_TABLES
        ):
            raise LookupError(
                f"There is no table {table}, only: {', '.join(sorted(self.paths))}."
            )
        if table in TABLES:
            schema = (TABLES[table].as_stored if bookkeeping else TABLES[table]).ddl
        else:
            schema = self.schemas[table]
        paths = self.paths.get(table) if folders is None else folders
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def located(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but add each row's file path and row index."""
        df = self.read(table, folders)
        if self.paths.get(table) if folders is None else folders:
            return with_file_position(df)
        return df.withColumns({FILE: F.lit(""), ROW_IN_FILE: F.lit(0).cast("long")})

    def folders_for(self, table: str, keys_df: DataFrame) -> list[str]:
        """Return the folders that may contain rows matching ``keys_df``, using partition pruning.

        Only distinct partition IDs are collected, bounded by the number of periods or hash buckets.
        """
        folders = self.paths.get(table, [])
        layout = self.layout(table)
        if not (
            layout and layout.column in keys_df.columns and any(map(part_of, folders))
        ):
            return folders
        return prune_folders(
            folders, keys_df.agg(F.collect_set(F.expr(layout.part))).first()[0]
        )

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, pruning partitions where possible."""
        return prefilter_by_keys(
            self.read(table, self.folders_for(table, keys_df)), keys_df
        )

    def stored_schema(self, table: str) -> StructType:
        """Return the schema of the table's files, rather than the one that ``read`` applies."""
        if not self.paths.get(table):
            return self.read(table).schema
        return self.spark.read.parquet(*self.paths[table]).schema


def with_file_position(df: DataFrame) -> DataFrame:
    """Add file path and row index columns to a DataFrame read directly from Parquet."""
    return df.selectExpr(
        "*", f"_metadata.file_path AS {FILE}", f"_metadata.row_index AS {ROW_IN_FILE}"
    )
