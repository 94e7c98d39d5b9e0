"""Empirical reference intervals derived from stored values, used to validate the bands."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.analytics import trimming
from labmart.functions.numbers import magnitude_bucket
from labmart.operators.frames import union_all
from labmart.operators.joins import broadcast_if_small
from labmart.operators.lineage import materialize
from labmart.schemas import AMOUNT
from labmart.sources import open_tables
from labmart.warehouse.population import get_results_with_thresholds

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trimming)

# Amounts have four decimal places, so scaling by this factor makes them integers.
FIXED_POINT_SCALE = 10_000

_STATE_SCHEMA = (
    "biomarker string, total_values bigint, kept_values bigint, rounds int,"
    " mean double, stddev double, low bigint, high bigint, settled boolean"
)


def compute_trimmed_intervals(
    values: DataFrame, num_stddevs: int = 3, cells: int = 262_144
) -> DataFrame:
    """Sigma-clip each biomarker's values at ``num_stddevs`` from the mean until convergence.

    Convergence can take dozens of iterations, and scanning the values for each would be slow.
    Instead, a pass aggregates the remaining values into a fixed number of bins (``cells``), and a
    task runs every iteration whose cutoffs fall between bins. When a cutoff falls inside a bin, the
    next pass re-bins the narrower range. The result is identical to trimming the raw values.
    """
    units = F.col("units")
    low = F.col("low")
    high = F.col("high")
    histogram = materialize(
        values.filter(F.col("value").isNotNull())
        .groupBy(
            "biomarker",
            (F.col("value") * FIXED_POINT_SCALE).cast("bigint").alias("units"),
        )
        .count(),
        "value-counts",
    )
    untrimmed = histogram.withColumns({"total_values": F.lit(0), "rounds": F.lit(0)})
    states = [
        _trim_histogram(
            untrimmed, magnitude_bucket(units / FIXED_POINT_SCALE), num_stddevs
        )
    ]
    while not (unconverged := states[-1].filter(~F.col("settled"))).isEmpty():
        remaining = histogram.join(broadcast_if_small(unconverged), "biomarker")
        bin_id = F.floor((units - low) / (high - low + 1) * cells)
        states.append(
            _trim_histogram(
                remaining.filter(units.between(low, high)), bin_id, num_stddevs
            )
        )

    return union_all(state.filter("settled") for state in states).select(
        "biomarker",
        "total_values",
        "kept_values",
        "rounds",
        (F.col("mean") / FIXED_POINT_SCALE).alias("kept_mean"),
        (F.col("stddev") / FIXED_POINT_SCALE).alias("kept_stddev"),
        (low.cast("decimal(12,0)") / FIXED_POINT_SCALE)
        .cast(AMOUNT)
        .alias("interval_low"),
        (high.cast("decimal(12,0)") / FIXED_POINT_SCALE)
        .cast(AMOUNT)
        .alias("interval_high"),
    )


def trimmed_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each biomarker's value range excluding outliers, for comparison with its band."""
    return compute_trimmed_intervals(
        get_results_with_thresholds(open_tables(spark, data_dir))
    )


def _trim_histogram(
    histogram: DataFrame, bin_id: Column, num_stddevs: int
) -> DataFrame:
    units = F.col("units").cast("decimal(12,0)")
    count = F.col("count").cast("decimal(13,0)")
    bins = histogram.groupBy(
        "biomarker", "total_values", "rounds", bin_id.alias("cell")
    ).agg(
        F.sum("count").alias("count"),
        F.sum(units * count).alias("sum"),
        F.sum((units * units).cast("decimal(24,0)") * count).alias("squares"),
        F.min("units").alias("least"),
        F.max("units").alias("greatest"),
    )
    trimmed = bins.groupBy("biomarker").applyInPandas(
        lambda pdf: trimming.trim_histogram_bins(pdf, num_stddevs), _STATE_SCHEMA
    )
    return materialize(trimmed, "trimmed-intervals")
