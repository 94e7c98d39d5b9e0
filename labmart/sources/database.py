"""Operational tables in a relational database, read and written over JDBC."""

from dataclasses import dataclass, field
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def uuid_range_predicates(num_partitions: int) -> list[str]:
    """Return predicates that split the UUID key space into equal ranges for index range scans."""
    if num_partitions == 1:
        return ["1 = 1"]
    bounds = [
        f"'{UUID(int=2**128 * n // num_partitions)}'" for n in range(1, num_partitions)
    ]
    inner_ranges = [
        f"id >= {low} AND id < {high}" for low, high in zip(bounds, bounds[1:])
    ]
    return [f"id < {bounds[0]} OR id IS NULL", *inner_ranges, f"id >= {bounds[-1]}"]


@dataclass
class Database:
    """A database schema. ``properties``, including credentials, are passed to Spark's JDBC source.

    Each partition uses its own connection and transaction, so read from a replica or a snapshot
    when the tables must be consistent with each other.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "oltp"
    partitions: int = 16
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: str) -> DataFrame:
        """Read an operational table in parallel, with predicate pushdown and column pruning."""
        df = self.spark.read.jdbc(
            self.url,
            f"{self.schema}.{table}",
            predicates=uuid_range_predicates(self.partitions),
            properties={"fetchsize": "10000", **self.properties},
        )
        return df.select([_cast_to_declared_type(column) for column in df.schema])

    def stored_schema(self, table: str) -> StructType:
        return self.read(table).schema

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows over at most ``partitions`` connections, creating the table if needed."""
        properties = {"numPartitions": str(self.partitions), **self.properties}
        df.write.jdbc(self.url, f"{self.schema}.{table}", "append", properties)


def _cast_to_declared_type(column: StructField) -> Column:
    """Lowercase the name and restore SMALLINT, as some JDBC dialects uppercase and widen them."""
    value = F.col(f"`{column.name}`")
    if column.metadata.get("jdbcClientType") == "SMALLINT":
        value = value.cast("smallint")
    return value.alias(column.name.lower())
