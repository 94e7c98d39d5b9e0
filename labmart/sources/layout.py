"""Partition layouts for large tables, so that jobs can prune the folders they do not need.

A time-partitioned table has folders named ``part=<period>``. A hash-partitioned table has folders
named ``part=<k>of<n>``, holding the keys whose hash modulo n is k. A folder without such a name is
unpartitioned and may hold any rows.
"""

import math
import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.files import estimate_input_bytes
from labmart.functions.dates import MICROS_PER_SECOND
from labmart.operators.frames import union_all

PARTITION_COLUMN = "part"
TARGET_PARTITION_BYTES = 512 * 1024**2
MAX_HASH_PARTITIONS = 4_096

# Input up to this size fits in a single task, regardless of partition skew.
ONE_TASK_BYTES = 64 * 1024**2

# Without a shuffle, each task writes one file per partition: too many files above these limits.
MAX_UNSHUFFLED_PARTITIONS = 32
MAX_UNSHUFFLED_BYTES = MAX_UNSHUFFLED_PARTITIONS * TARGET_PARTITION_BYTES

_PARTITION_DIR_PATTERN = re.compile(rf"/{PARTITION_COLUMN}=(-?\d+)(?:of(\d+))?$")


class PartitionLayout(NamedTuple):
    """A partitioning scheme. ``part`` is a SQL expression over only ``column``, the sort key."""

    column: str
    part: str
    hashed: bool = False

    def arranged(
        self, df: DataFrame, num_partitions: int, evenly_distributed: bool = False
    ) -> DataFrame:
        """Add the partition column and cluster rows into few sorted files, splitting skewed ones.

        Input that is already ``evenly_distributed`` skips the shuffle if the file count stays low.
        """
        partition_value = partition_id = F.expr(self.part)
        if self.hashed:
            # concat_ws is non-nullable. The writer would re-sort by a nullable value alone.
            partition_value = F.concat_ws(
                "of", partition_id % num_partitions, F.lit(num_partitions)
            )
        labeled_df = df.withColumn(PARTITION_COLUMN, partition_value)
        input_bytes = estimate_input_bytes(df)
        within_limits = (
            num_partitions <= MAX_UNSHUFFLED_PARTITIONS
            and input_bytes <= MAX_UNSHUFFLED_BYTES
        )
        if evenly_distributed and within_limits and input_bytes > ONE_TASK_BYTES:
            # Scan even and odd hashes separately, so that a task sorts only half of what it reads.
            parity_dfs = (
                labeled_df.filter(partition_id % 2 == parity) for parity in (0, 1)
            )
            clustered_df = union_all(parity_dfs) if self.hashed else labeled_df
        elif input_bytes <= ONE_TASK_BYTES:
            # Rebalancing would leave a single task to write all of these small files sequentially.
            clustered_df = labeled_df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, PARTITION_COLUMN
            )
        else:
            clustered_df = labeled_df.hint("rebalance", PARTITION_COLUMN)
        return clustered_df.sortWithinPartitions(PARTITION_COLUMN, self.column)


def partition_by_key(column: str) -> PartitionLayout:
    return PartitionLayout(
        column, f"pmod(xxhash64({column}), {MAX_HASH_PARTITIONS})", hashed=True
    )


def partition_by_time(column: str, seconds: int) -> PartitionLayout:
    return PartitionLayout(
        column, f"unix_micros({column}) div {seconds * MICROS_PER_SECOND}"
    )


def partition_by_day(column: str) -> PartitionLayout:
    return PartitionLayout(column, f"unix_date({column})")


MONTHLY_LAYOUT = PartitionLayout("date_key", "date_key div 100")

TABLE_LAYOUTS = {
    "patients": partition_by_key("pseudonym"),
    "analysis_reports": partition_by_key("id"),
    "biomarker_results": partition_by_key("report_id"),
    "dim_patient": partition_by_key("patient_uuid"),
    "fact_analysis": MONTHLY_LAYOUT,
    "fact_biomarker_measurement": MONTHLY_LAYOUT,
}


def part_of(folder: str) -> tuple[int, int] | None:
    """Parse a folder's partition ID and hash partition count (0 for a time partition), if any."""
    match = _PARTITION_DIR_PATTERN.search(folder)
    return match and (int(match[1]), int(match[2] or 0))


def get_write_root(folder: str) -> str:
    """Return a write's output folder: the parent of a partition folder, else the folder itself."""
    parent, _, name = folder.rpartition("/")
    return parent if name.startswith(f"{PARTITION_COLUMN}=") else folder


def prune_folders(folders: Iterable[str], partition_ids: Collection[int]) -> list[str]:
    """Return the folders that may contain rows from any of the given partitions."""
    spec_by_folder = {folder: part_of(folder) for folder in folders}
    hash_counts = {spec[1] for spec in spec_by_folder.values() if spec}
    target_specs = {
        (part_id % n if n else part_id, n)
        for n in hash_counts
        for part_id in partition_ids
    }
    return [
        folder
        for folder, spec in spec_by_folder.items()
        if spec is None or spec in target_specs
    ]


def choose_hash_partition_count(df: DataFrame, replaced_folders: Iterable[str]) -> int:
    """Choose a hash partition count from the input size, at least that of the replaced folders."""
    required_count = 2 ** math.ceil(
        math.log2(max(estimate_input_bytes(df, unknown=0) / TARGET_PARTITION_BYTES, 1))
    )
    previous_counts = (spec[1] for spec in map(part_of, replaced_folders) if spec)
    return max([min(required_count, MAX_HASH_PARTITIONS), *previous_counts])
