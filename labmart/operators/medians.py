"""Exact medians that, unlike Spark's ``median``, never hold a group's values in memory.

Both median functions return each group's keys, ``size`` and ``median``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import magnitude_bucket
from labmart.operators.joins import broadcast_if_small
from labmart.operators.lineage import materialize


def histogram_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group medians from a low-cardinality histogram of ``value`` and ``count``."""
    median_rows = with_median_side(counts, keys).filter(F.col("side") == 0)
    return median_rows.groupBy(*keys).agg(
        F.max("size").alias("size"),
        ((F.min("value") + F.max("value")) / 2).alias("median"),
    )


def exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group medians of a non-null ``value`` in two scans that mostly shuffle counts.

    The first scan counts values per magnitude bucket to locate the buckets containing the median.
    The second counts individual values in those buckets only.
    """
    df = df.withColumn("block", magnitude_bucket(F.col("value")))
    bucket_counts = df.groupBy(*keys, "block").agg(
        F.min("value").alias("value"), F.count("*").alias("count")
    )
    # Collapse the buckets on each side of the median into one row: minimum value and total count.
    bucket_summary = materialize(
        with_median_side(bucket_counts, keys)
        .groupBy(
            *keys, "side", F.when(F.col("side") == 0, F.col("block")).alias("block")
        )
        .agg(F.min("value").alias("value"), F.sum("count").alias("count")),
        "median-blocks",
    )
    median_buckets = bucket_summary.filter(F.col("side") == 0)
    join_condition = [
        df[column].eqNullSafe(median_buckets[column]) for column in ("block", *keys)
    ]
    median_candidates = df.join(
        broadcast_if_small(median_buckets), join_condition, "left_semi"
    )
    tail_counts = bucket_summary.filter(F.col("side") != 0).select(
        *keys, "value", "count"
    )
    return histogram_medians(
        median_candidates.groupBy(*keys, "value").count().union(tail_counts), keys
    )


def with_median_side(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group ``size`` and each row's ``side``: -1 below the median, 0 at it, 1 above it."""
    group_window = Window.partitionBy(*keys)
    size = F.sum("count").over(group_window)
    cumulative_count = F.sum("count").over(group_window.orderBy("value"))
    preceding_count = cumulative_count - F.col("count")
    side = (
        F.when(2 * cumulative_count < size, -1)
        .when(2 * preceding_count > size, 1)
        .otherwise(0)
    )
    return counts.withColumns({"size": size, "side": side})
