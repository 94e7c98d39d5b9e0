"""Gapless surrogate keys without a global sort. Keys are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 16
MAX_BUCKETS = 8_192

# Reduces one row per bucket to an array of offsets: the total size of all preceding buckets.
_BUCKET_OFFSETS_SQL = """
    aggregate(
        sort_array(collect_list(struct(_bucket, size))),
        array(0L),
        (offsets, bucket) -> array_append(offsets, element_at(offsets, -1) + bucket.size)
    )
"""


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    after: int = 0,
    size: str = "1",
) -> DataFrame:
    """Add a surrogate key column ``name``, numbered from ``after + 1``.

    Rows are hashed by their unique ``natural_key`` into evenly sized buckets and numbered from each
    bucket's offset. This scans ``df`` twice and shuffles it once, but is lazy, so Spark prunes the
    work if the key is unused. Given a ``size`` column, each row reserves that many keys and is
    assigned the last one.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * BUCKETS_PER_PARTITION, MAX_BUCKETS)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash(*natural_key), F.lit(num_buckets))
    )
    offsets = (
        bucketed_df.selectExpr("_bucket", f"{size} AS size")
        .union(spark.range(num_buckets, numPartitions=1).selectExpr("int(id)", "0"))
        .groupBy("_bucket")
        .agg(F.sum("size").alias("size"))
        .selectExpr(_BUCKET_OFFSETS_SQL)
        .scalar()
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(*natural_key)
    position_in_bucket = F.sum(F.expr(size)).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    surrogate_key = offsets[F.col("_bucket")] + F.col(name) + after
    return (
        bucketed_df.withColumn(name, position_in_bucket)
        .withColumn(name, surrogate_key)
        .drop("_bucket")
    )
