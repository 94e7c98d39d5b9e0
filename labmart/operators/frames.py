"""DataFrame helpers for unions, deduplication, upserts, column defaults and row counts."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmart.functions.constraints import default_value
from labmart.operators.joins import prefilter_by_keys
from labmart.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    schema, rows = StructType.fromDDL(ddl), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order.

    Uses an aggregate rather than a window, so each task shuffles one row per key even for hot keys.
    """
    value_columns = [column for column in df.columns if column not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def rows_to_insert(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key that is not already in ``existing_df``."""
    candidate_matches = prefilter_by_keys(existing_df, incoming_df.select(key))
    return first_per_key(incoming_df, [key], order_by).join(
        candidate_matches, key, "left_anti"
    )


def upsert_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` by ``keys``. Key matching is null-safe."""
    combined_df = union_all(
        [
            incoming_df.withColumn("_age", F.lit(0)),
            existing_df.withColumn("_age", F.lit(1)),
        ]
    )
    return first_per_key(combined_df, keys, ["_age"]).select(incoming_df.columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(*(f"CAST(`{f.name}` AS {f.spark_type})" for f in table.fields))


def with_defaults(
    df: DataFrame, table: Table, row_id: Column, insert_time: Column
) -> DataFrame:
    """Add defaults for missing columns and conform to the table schema. Existing nulls are kept."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    defaults = {
        field.name: default_value(field, row_id, insert_time)
        for field in missing_fields
    }
    return conform_to_schema(df.withColumns(defaults), table)


def count_rows_by_table(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each DataFrame, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column in UTC, or the epoch if there are no rows.

    The value is collected rather than joined, so filters on it can be pushed down to the file scan.
    """
    (micros,) = df.agg(F.unix_micros(F.max(column))).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)
