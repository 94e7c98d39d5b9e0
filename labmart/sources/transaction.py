"""Multi-table transactions whose writes are invisible to readers until the store commits them."""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmart import files
from labmart.operators.frames import conform_to_schema
from labmart.operators.joins import broadcast_keys_if_small, without
from labmart.schemas import TABLES
from labmart.session import map_concurrently, new_scratch_path
from labmart.sources.layout import (
    PARTITION_COLUMN,
    PartitionLayout,
    choose_hash_partition_count,
    part_of,
)
from labmart.sources.tables import FILE, Tables

Transform = Callable[[DataFrame], DataFrame]

# Most stored bytes are hexadecimal IDs, which Spark's default codec fails to compress.
COMPRESSION_CODEC = "zstd"


@dataclass
class Snapshot(Tables):
    """A committed version of a store, including the progress of each recurring job.

    ``catalog_prefix`` is set if the Spark catalog should be kept in sync with the store.
    """

    progress: dict[str, int] = field(default_factory=dict)
    catalog_prefix: str | None = None
    version: int = 0


class Transaction(Tables):
    """A view of the base snapshot (``before``) plus this transaction's uncommitted writes."""

    def __init__(self, root: str, snapshot: Snapshot) -> None:
        metadata_copies = map(
            dict, (snapshot.paths, snapshot.schemas, snapshot.layouts)
        )
        super().__init__(snapshot.spark, *metadata_copies)
        self.root = root
        self.before = snapshot
        self.progress: dict[str, int] = {}
        self.catalog_prefix: str | None = None
        self.folders: list[str] = []
        # Tables read or replaced. Writes to them are valid only against the rows this job saw.
        self.relies_on: set[str] = set()

    def read(
        self,
        table: str,
        folders: Sequence[str] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        self.relies_on.add(table)
        return super().read(table, folders, bookkeeping)

    def claim(self, job: str, step: int) -> bool:
        """Claim a job's next step. Return False if this or a later step is already committed."""
        if job in self.before.progress and self.before.progress[job] >= step:
            return False
        self.progress[job] = step
        return True

    def adopt(self, source: Tables) -> None:
        """Register the tables of ``source`` in place. Their files are never copied or modified."""
        self.paths.update(source.paths)
        self.schemas.update(source.schemas)
        self.layouts.update(source.layouts)
        self.relies_on.update(source.paths)

    def create(
        self, table: str, like: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Create an empty table with the schema of ``like``, unless it already exists."""
        if not self.has(table):
            self.paths[table] = []
            self.schemas[table] = like.schema.toDDL()
            if layout:
                self.layouts[table] = layout

    def append(self, table: str, df: DataFrame, spread: bool = False) -> None:
        """Append rows. Hash partitioning is deferred until they are compacted or rewritten."""
        self._swap(table, [], df, parts=1, spread=spread)

    def replace(
        self,
        table: str,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        min_parts: int = 1,
        spread: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given ``folders``, with ``df``.

        Set ``spread`` if ``df`` is deterministic and evenly distributed across tasks.
        """
        replaced_folders = self.paths.get(table, []) if folders is None else folders
        self.relies_on.add(table)
        self._swap(
            table,
            replaced_folders,
            df,
            max(choose_hash_partition_count(df, replaced_folders), min_parts),
            spread,
        )

    def write(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append to or overwrite several tables concurrently."""
        writes = [(self.append, *write) for write in (append or {}).items()]
        writes += [(self.replace, *write) for write in (replace or {}).items()]
        map_concurrently(self.spark, lambda write: write[0](*write[1:]), writes)

    def rewrite(self, table: str, matched_df: DataFrame, transform: Transform) -> None:
        """Apply ``transform`` to the folders containing ``matched_df``, read via ``located``.

        All other folders keep their paths. Nothing is written if ``matched_df`` is empty.
        """
        folder_rows = (
            matched_df.select(F.regexp_replace(FILE, "/[^/]*$", ""))
            .distinct()
            .collect()
        )
        matched_folders = {
            files.qualify_path(self.spark, unquote(uri)) for (uri,) in folder_rows
        }
        folders = self.paths.get(table, [])
        affected_folders = [folder for folder in folders if folder in matched_folders]
        if len(affected_folders) < len(matched_folders):
            # An external table may be a single file, or be registered under an equivalent path.
            external_paths = [
                folder for folder in folders if not folder.startswith(f"{self.root}/")
            ]
            affected_folders = list(
                dict.fromkeys(affected_folders + (external_paths or folders))
            )
        if affected_folders:
            transformed_df = transform(
                self.read(table, affected_folders, bookkeeping=True)
            )
            self.replace(table, transformed_df, affected_folders, spread=True)

    def rewrite_matching(
        self, table: str, keys_df: DataFrame, transform: Transform
    ) -> None:
        """Apply ``transform`` to the folders that contain a row matching ``keys_df``."""
        df = self.located(table, self.folders_for(table, keys_df))
        self.rewrite(
            table,
            df.join(broadcast_keys_if_small(keys_df), keys_df.columns, "left_semi"),
            transform,
        )

    def delete_matching(self, table: str, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``."""
        self.rewrite_matching(table, keys_df, lambda df: without(df, keys_df))

    def stage(self, df: DataFrame, read_as: StructType | None = None) -> DataFrame:
        """Materialize ``df`` for reuse. The staged copy is deleted when the transaction ends."""
        folder = new_scratch_path(self.spark, "staging")
        self.folders.append(folder)
        df.write.parquet(folder, compression=COMPRESSION_CODEC)
        return self.spark.read.schema(read_as or df.schema).parquet(folder)

    def compact(self, table: str, small_bytes: int = 1024**3) -> None:
        """Merge each partition's small folders, and partition any large unpartitioned appends."""
        managed_paths = [
            path for path in self.paths[table] if path.startswith(f"{self.root}/")
        ]
        small_paths = {
            path for path in managed_paths if files.size(self.spark, path) < small_bytes
        }
        count_by_partition = Counter(map(part_of, small_paths))

        def needs_compaction(path: str) -> bool:
            if path in small_paths:
                return count_by_partition[part_of(path)] > 1
            return self.layout(table) is not None and part_of(path) is None

        if paths_to_compact := list(filter(needs_compaction, managed_paths)):
            self.replace(
                table,
                self.read(table, paths_to_compact, bookkeeping=True),
                paths_to_compact,
            )

    def added(self, table: str) -> DataFrame:
        """Return the rows that this transaction wrote to a table."""
        return self.since(self.before).read(table)

    def unseen(self, table: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        self.relies_on.add(table)
        if not self.has(table):
            return df
        return df.join(
            self.lookup(table, df.select(*key_columns)), list(key_columns), "left_anti"
        )

    def unread(self, table: str, consumer: str) -> DataFrame:
        """Return rows appended since ``consumer`` last read, or all if the table was rewritten."""
        paths = self.paths.get(table, [])
        progress_key = f"{consumer}/{table}"
        checksums = list(
            accumulate(
                paths, lambda crc, path: zlib.crc32(path.encode(), crc), initial=0
            )
        )
        last_checksum, self.progress[progress_key] = (
            self.before.progress.get(progress_key),
            checksums[-1],
        )
        return self.read(
            table,
            paths[
                checksums.index(last_checksum) if last_checksum in checksums else 0 :
            ],
        )

    def changed_tables(self) -> list[str]:
        return [
            name
            for name, paths in self.paths.items()
            if paths != self.before.paths.get(name)
        ]

    def _swap(
        self,
        table: str,
        replaced_folders: Sequence[str],
        df: DataFrame,
        parts: int,
        spread: bool,
    ) -> None:
        if table in TABLES:
            df = conform_to_schema(df, TABLES[table].as_stored)
        else:
            self.schemas[table] = df.schema.toDDL()
        folder = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        layout = self.layout(table)
        self.folders.append(folder)
        codec = COMPRESSION_CODEC if table in TABLES else None
        if layout and (parts > 1 or not layout.hashed):
            partitioned_df = layout.arranged(df, parts, spread)
            partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
                folder, compression=codec
            )
            new_paths = [
                f"{folder}/{name}"
                for name in files.list_subdirectories(self.spark, folder)
            ]
            self.folders += new_paths
        else:
            df.write.parquet(folder, compression=codec)
            new_paths = [folder]
        removed_paths = set(replaced_folders)
        self.paths[table] = [
            *(p for p in self.paths.get(table, []) if p not in removed_paths),
            *new_paths,
        ]
