"""Historical analysis of scraped series: outages, colour bands, availability and hourly totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_period,
    period_start,
)
from labmart.functions.numbers import floor_div
from labmart.functions.scoring import red_flag_colour
from labmart.monitoring.samples import filter_unlabelled_samples
from labmart.operators.sequences import find_consecutive_runs
from labmart.sources import open_tables

# Samples are partitioned into time blocks of this length to avoid skew from long-lived instances.
# Must divide an hour evenly.
BLOCK_SECONDS = 10 * SECONDS_PER_MINUTE


def find_outages(samples: DataFrame, probe: str = "pg_up") -> DataFrame:
    """Return each run of consecutive failed probes per instance, with its recovery time, if any."""
    probe_samples = _get_probe_samples(samples, probe).withColumn(
        "down", F.col("value") == 0
    )
    duration_seconds = (
        F.unix_micros("following") - F.unix_micros("first")
    ) / MICROS_PER_SECOND
    return (
        find_consecutive_runs(
            probe_samples,
            ["instance"],
            "down",
            "ts",
            floor_period(F.col("ts"), BLOCK_SECONDS),
        )
        .filter("down")
        .select(
            "instance",
            F.col("first").alias("started_at"),
            F.col("following").alias("recovered_at"),
            F.col("length").alias("down_samples"),
            duration_seconds.alias("seconds"),
        )
    )


def hourly_availability(samples: DataFrame) -> DataFrame:
    """Compute the availability and latest ``status`` per instance, probe and UTC hour."""
    is_up = F.col("value") == 1
    hour = period_start(
        floor_period(F.col("ts"), SECONDS_PER_HOUR), SECONDS_PER_HOUR
    ).alias("hour_start")
    return (
        _get_probe_samples(samples, "up", "pg_up")
        .groupBy("instance", F.col("metric").alias("probe"), hour)
        .agg(
            F.count("*").alias("probes"),
            F.count_if(~is_up).alias("failures"),
            F.avg("value").alias("availability"),
            F.when(F.max_by(is_up, "ts"), "UP").otherwise("DOWN").alias("status"),
        )
    )


def find_colour_periods(samples: DataFrame) -> DataFrame:
    """Return each run of consecutive red-flag rate samples in one colour band, per instance."""
    rate_samples = filter_unlabelled_samples(samples, "redflag_rate").distinct()
    banded_samples = rate_samples.withColumn("band", red_flag_colour(F.col("value")))
    return find_consecutive_runs(
        banded_samples,
        ["instance"],
        "band",
        "ts",
        floor_period(F.col("ts"), BLOCK_SECONDS),
    ).select(
        "instance",
        F.col("first").alias("started_at"),
        F.col("last").alias("last_seen_at"),
        "band",
        F.col("length").alias("samples"),
        "peak",
    )


def hourly_increases(samples: DataFrame, *metrics: str) -> DataFrame:
    """Compute each counter's increase per UTC hour across all instances, without extrapolation.

    Each sample contributes its delta from the previous one, and a decrease is treated as a counter
    reset to zero. Deltas are summed within time blocks first, then added across block boundaries.
    """
    series_key = ["metric", "instance"]
    value = F.col("value")
    previous_value = F.lag(value).over(
        Window.partitionBy(*series_key, "block").orderBy("ts")
    )
    previous_block_value = F.lag("closing").over(
        Window.partitionBy(*series_key).orderBy("block")
    )
    is_reset = value < F.col("previous")
    delta = F.when(is_reset, value).otherwise(value - F.col("previous"))

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    hour = period_start(
        floor_div(F.col("block"), SECONDS_PER_HOUR // BLOCK_SECONDS), SECONDS_PER_HOUR
    ).alias("hour_start")
    return (
        filter_unlabelled_samples(samples, *metrics)
        .distinct()
        .withColumn("block", floor_period(F.col("ts"), BLOCK_SECONDS))
        .withColumn("previous", previous_value)
        .groupBy(*series_key, "block")
        .agg(
            F.sum(delta).alias("inner_increase"),
            F.count_if(is_reset).alias("inner_resets"),
            F.min_by(value, "ts").alias("value"),
            F.max_by(value, "ts").alias("closing"),
        )
        .withColumn("previous", previous_block_value)
        .filter(F.coalesce("inner_increase", delta).isNotNull())
        .groupBy("metric", hour)
        .agg(
            (sum_or_zero(F.col("inner_increase")) + sum_or_zero(delta)).alias(
                "increase"
            ),
            (F.sum("inner_resets") + F.count_if(is_reset)).alias("resets"),
            F.count_distinct("instance").alias("instances"),
        )
    )


def database_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time and duration of each database outage."""
    return find_outages(open_tables(spark, data_dir).read("metric_samples"))


def scrape_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly availability of each scrape target and database."""
    return hourly_availability(open_tables(spark, data_dir).read("metric_samples"))


def red_flag_band_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each instance's red-flag gauge stayed in one colour band."""
    return find_colour_periods(open_tables(spark, data_dir).read("metric_samples"))


def counter_totals_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion and red-flag totals across instances, adjusted for counter resets."""
    samples = open_tables(spark, data_dir).read("metric_samples")
    return hourly_increases(samples, "ingestions_total", "red_flags_total")


def _get_probe_samples(samples: DataFrame, *probes: str) -> DataFrame:
    return (
        filter_unlabelled_samples(samples, *probes)
        .filter(F.col("value").isin(0, 1))
        .distinct()
    )
