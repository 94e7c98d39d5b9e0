"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmart.files import estimate_input_bytes
from labmart.operators.joins import SMALL_BYTES, broadcast_if_small
from labmart.operators.lineage import materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000


def document_key() -> Column:
    """Return the composite key that identifies a document by its ``doc_id`` and ``text`` hash.

    The key is a struct, so it is never null, gives null-safe joins, and sorts by ``doc_id``.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast."""
    return estimate_input_bytes(table) <= SMALL_BYTES


def skew_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that is unique on ``key``, handling key skew.

    A small table is broadcast. Otherwise, its ``occurrences`` column (the row count per key in
    ``df``) identifies the hot keys, which are salted across tasks with their lookup row replicated
    to each. Without that column, skew handling is left to adaptive query execution.
    """
    if "occurrences" not in lookup.columns or is_broadcastable(lookup):
        return df.join(broadcast_if_small(lookup.drop("occurrences")), key, how)
    return _salted_join(df, lookup.drop("occurrences"), lookup, key, how)


def skew_join_many(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to a materialized table that may repeat ``key``, handling key skew.

    A small table is broadcast. Otherwise, ``df`` is materialized and counted to salt its hot keys.
    """
    if is_broadcastable(table):
        return df.join(F.broadcast(table), key)
    df = materialize(df, "to-match")
    key_counts = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    return _salted_join(df, table, key_counts, key, "inner")


def _salted_join(
    df: DataFrame, table: DataFrame, key_counts: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on all keys, salting up to ``MAX_HOT_KEYS`` of those with the most ``occurrences``."""
    salt_col = get_unused_column_name(df, "salt")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        F.ceil(F.col("occurrences") / ROWS_PER_SALT), F.lit(num_partitions)
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col("occurrences") > ROWS_PER_SALT)
        .orderBy(F.desc("occurrences"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, num_salts.alias(salt_col))
    )
    salt_factor = F.coalesce(salt_col, F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        salt_col, F.spark_partition_id() % salt_factor
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def enrich_rows(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich ``df`` from a materialized lookup table whose first column holds unique ``key`` values.

    Lookup columns overwrite columns with the same name. All other columns of ``df`` are preserved,
    regardless of their names.
    """
    lookup_key, *value_cols = lookup.columns
    join_col = get_unused_column_name(df, "attached_by")
    overwritten_cols = [column for column in value_cols if column != "occurrences"]
    keyed = df.withColumn(join_col, key).drop(*overwritten_cols)
    return skew_join_lookup(
        keyed, lookup.withColumnRenamed(lookup_key, join_col), join_col, how
    ).drop(join_col)


def stratified_sample(
    df: DataFrame, limit: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``limit`` rows from a narrow, deduplicated DataFrame, with equal stratum quotas.

    The sample depends only on the row values. A stratum that fits its quota is included in full.
    """
    if strata:
        quota = limit / F.count("*").over(Window.partitionBy())
        rates = (
            df.groupBy(F.struct(*strata).alias("stratum"))
            .agg(F.count("*").alias("occurrences"))
            .withColumn("rate", quota / F.col("occurrences"))
        )
        with_rates = enrich_rows(df, F.struct(*strata), materialize(rates, "rates"))
    else:
        with_rates = df.withColumn("rate", F.lit(limit / max(df.count(), 1)))
    sample_key = deterministic_uniform(*df.columns)
    sampled = (
        with_rates.filter(sample_key < F.col("rate")).orderBy(sample_key).limit(limit)
    )
    return materialize(sampled.drop("rate"), "sample")


def sum_by_index(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by the index column ``place`` into a dense array of length ``size``."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size).astype(
        float
    )


def merge_intervals(intervals: DataFrame, key: str, *min_cols: str) -> DataFrame:
    """Merge the half-open intervals ``[start, end)`` of each ``key`` into sorted ``spans``.

    Overlapping and adjacent intervals are merged. ``covered`` is the total length of the spans, and
    each column in ``min_cols`` is aggregated to its minimum.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    min_aggs = [F.min(column).alias(column) for column in min_cols]
    return (
        intervals.select(key, "start", "end", *min_cols)
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(key, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *min_aggs)
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("covered"),
            *min_aggs,
        )
    )
