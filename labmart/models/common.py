"""Shared model utilities: sparse features, the holdout date and model persistence."""

import uuid
from datetime import date

from pyspark.ml import Model
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from labmart.sources import Transaction

# Reports on or after this date form the holdout set: they are scored but never used for training.
HOLDOUT_START_DATE = date(2025, 10, 1)

# Floating-point sums across partitions vary slightly between runs. Round for reproducible output.
DECIMAL_PLACES = 6


def build_feature_index(
    thresholds: DataFrame, column: str, first: int = 0
) -> DataFrame:
    """Assign an ``index`` to each distinct non-null value of a catalogue column, in sort order."""
    index = F.row_number().over(Window.orderBy(column)) + (first - 1)
    return thresholds.select(column).dropna().distinct().withColumn("index", index)


def stage_features(
    tx: Transaction, df: DataFrame, entries: Column, size: int
) -> DataFrame:
    """Stage ``df`` with sparse ``features`` built from sorted (``index``, ``value``) ``entries``.

    Spark SQL has no sparse vector constructor, so the fields are written as a struct matching the
    ``VectorUDT`` storage layout and read back as a vector.
    """
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    read_schema = StructType([*df.schema, StructField("features", VectorUDT())])
    return tx.stage(df.withColumn("features", vector_struct), read_as=read_schema)


def collect_sparse_entries() -> Column:
    """Collect a group's (``index``, ``value``) pairs into a sorted array."""
    return F.sort_array(F.collect_list(F.struct("index", "value"))).alias("cells")


def save_model(tx: Transaction, name: str, model: Model) -> str:
    """Save a fitted model to the store and return its path, to be published with its metrics."""
    path = f"{tx.root}/models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    return path
