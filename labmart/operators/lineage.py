"""Truncate DataFrame lineage by materializing to Parquet."""

from pyspark.sql import DataFrame

from labmart.session import new_scratch_path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result survives executor loss, supports column pruning, and has accurate size statistics
    that Spark can use to choose a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
