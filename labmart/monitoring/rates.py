"""Per-second rates and latency quantiles from scraped counters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.dates import (
    MICROS_PER_SECOND,
    floor_period,
    ceil_period,
    period_start,
)
from labmart.functions.numbers import floor_div, is_finite, is_true
from labmart.functions.requests import INF_BUCKET_LABEL, interpolate
from labmart.monitoring.samples import (
    LATENCY_QUANTILE,
    LATENCY_WINDOW_SECONDS,
    RATE_WINDOW_SECONDS,
    SERIES_KEY,
    TICK_SECONDS,
)
from labmart.sources import open_tables

REQUESTS_METRIC = "http_requests_total"
LATENCY_BUCKET_METRIC = "http_request_duration_seconds_bucket"
COUNTER_METRICS = (REQUESTS_METRIC, "ingestions_total", "red_flags_total")

# Each series is partitioned into blocks this many windows long, so one sample in ten is replicated
# into a second block.
WINDOWS_PER_BLOCK = 10

# Mathematically equal sums of rates can differ because of floating-point rounding.
RANK_TOLERANCE = 1e-9

_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sliding_rates(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each counter's ``rate`` over the trailing ``window_seconds`` at every tick ``ts``.

    A window needs at least two samples, and a decrease is treated as a counter reset to zero. Only
    a window's first and last samples and the resets between them affect the rate, so only those
    are aggregated: about two rows per tick, regardless of window length. Each series is
    partitioned into time blocks to limit skew.
    """
    if window_seconds % TICK_SECONDS:
        raise ValueError(f"The range must be a multiple of {TICK_SECONDS} seconds.")
    window_ticks = window_seconds // TICK_SECONDS
    block_ticks = window_ticks * WINDOWS_PER_BLOCK
    ts = F.col("ts")
    value = F.col("value")
    block = F.col("block")
    tick = F.col("tick")
    first_tick = ceil_period(ts, TICK_SECONDS)
    last_tick = floor_period(ts, TICK_SECONDS) + window_ticks
    blocks = F.sequence(
        floor_div(first_tick, block_ticks), floor_div(last_tick, block_ticks)
    )
    ticks_in_block = F.sequence(
        F.greatest(first_tick, block * block_ticks),
        F.least(last_tick, (block + 1) * block_ticks - 1),
    )
    series_window = Window.partitionBy("block", *SERIES_KEY).orderBy("ts")
    # Duplicate samples share a rank. Only the first duplicate can start a window, and only the last
    # can end one.
    window_columns = {
        "place": F.dense_rank().over(series_window),
        "previous_value": F.lag(value).over(series_window),
        "previous_until": F.lag(last_tick).over(series_window),
        "next_from": F.lead(first_tick).over(series_window),
    }
    is_first = ~is_true(F.col("previous_until") >= tick)
    is_last = ~is_true(F.col("next_from") <= tick)
    is_decrease = value < F.col("previous_value")
    is_reset = ~is_first & is_decrease
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_reset_last_tick = F.max(F.when(is_decrease, F.col("previous_until"))).over(
        preceding_window
    )
    has_prior_reset = is_true(F.col("restarted_until") >= tick)
    window_stats = (
        samples.filter((value >= 0) & is_finite(value))
        .withColumn("block", F.explode(blocks))
        .withColumns(window_columns)
        .withColumn("restarted_until", prior_reset_last_tick)
        .withColumn("tick", F.explode(ticks_in_block))
        .filter(is_first | is_last | is_reset)
        .groupBy(*SERIES_KEY, "block", "tick")
        .agg(
            (F.max("place") - F.min("place")).alias("gaps"),
            F.unix_micros(F.min(ts)).alias("first_at"),
            F.unix_micros(F.max(ts)).alias("last_at"),
            F.max(F.when(is_first, value)).alias("first_value"),
            F.max(F.when(is_last, value)).alias("last_value"),
            F.max(F.when(is_reset & ~has_prior_reset, F.col("previous_value"))).alias(
                "first_peak"
            ),
            F.sum(
                F.when(is_reset & has_prior_reset, F.col("previous_value")).otherwise(0)
            ).alias("peaks"),
        )
    )
    return window_stats.filter(F.col("gaps") > 0).select(
        *SERIES_KEY,
        period_start(tick, TICK_SECONDS).alias("ts"),
        _extrapolated_rate(window_seconds).alias("rate"),
    )


def rate_by_path(samples: DataFrame) -> DataFrame:
    """Compute requests per second by path.

    Rates are computed per series before summing, because each counter resets independently.
    """
    return (
        sliding_rates(
            samples.filter(F.col("metric") == REQUESTS_METRIC), RATE_WINDOW_SECONDS
        )
        .groupBy("path", "ts")
        .agg(F.sum("rate").alias("rate"), F.count("*").alias("series"))
    )


def latency_quantile(
    samples: DataFrame, quantile: float = LATENCY_QUANTILE
) -> DataFrame:
    """Estimate a latency quantile per path by interpolating within its histogram bucket.

    The estimate is the highest finite bound if the quantile falls in the +Inf bucket, and null if
    there were no requests.
    """
    le = F.col("le")
    bound = F.when(le == INF_BUCKET_LABEL, float("inf")).when(
        le.rlike(_NUMBER_PATTERN), le.try_cast("double")
    )
    buckets = samples.filter(
        (F.col("metric") == LATENCY_BUCKET_METRIC) & bound.isNotNull()
    )
    bucket_window = Window.partitionBy("path", "ts").orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = quantile * F.col("total")
    lower_point = F.coalesce("low", F.lit(0.0)), F.coalesce("low_rate", F.lit(0.0))
    interpolated = interpolate(rank, lower_point, (F.col("bound"), F.col("rate")))
    estimate = F.when(is_finite(F.col("bound")), interpolated).otherwise(F.col("low"))
    return (
        sliding_rates(buckets, LATENCY_WINDOW_SECONDS)
        .repartition("path", "ts")
        .groupBy("path", "ts", bound.alias("bound"))
        .agg(F.sum("rate").alias("rate"))
        # Enforce monotonicity: missed scrapes can leave a bucket's rate below a lower bucket's.
        .withColumn("rate", F.max("rate").over(bucket_window))
        .withColumns(
            {
                "low": F.lag("bound").over(bucket_window),
                "low_rate": F.lag("rate").over(bucket_window),
                "total": F.max("rate").over(full_window),
                "top": F.max("bound").over(full_window),
            }
        )
        .filter(
            ~is_finite(F.col("top")) & (F.col("rate") >= rank * (1 - RANK_TOLERANCE))
        )
        .groupBy("path", "ts")
        .agg(F.min_by(F.when(rank > 0, estimate), "bound").alias("seconds"))
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second request, ingestion and red-flag rates over the minute before each tick."""
    samples = open_tables(spark, data_dir).read("metric_samples")
    return sliding_rates(
        samples.filter(F.col("metric").isin(*COUNTER_METRICS)), RATE_WINDOW_SECONDS
    )


def request_rate_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic panel: requests per second by path, summed across all API instances."""
    return rate_by_path(open_tables(spark, data_dir).read("metric_samples"))


def latency_p95_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latency panel: p95 request latency by path over a sliding window."""
    return latency_quantile(open_tables(spark, data_dir).read("metric_samples"))


def _extrapolated_rate(window_seconds: int) -> Column:
    """Compute a per-second rate, extrapolating the sampled increase to the window boundaries.

    If a boundary is at least 1.1 average sample intervals from the nearest sample, the series is
    assumed to start or end there and is extrapolated by only half an interval. The start is never
    extrapolated past the point where the counter would have been zero.
    """
    first_value = F.col("first_value")
    last_value = F.col("last_value")
    # Add each segment between resets separately, so small values are not lost to floating-point
    # rounding against a very large one.
    increase = F.coalesce(
        F.col("first_peak") - first_value + F.col("peaks") + last_value,
        last_value - first_value,
    )
    sampled_duration = F.col("last_at") - F.col("first_at")
    num_intervals = F.col("gaps")
    window_end = F.col("tick") * TICK_SECONDS * MICROS_PER_SECOND

    def limit_extrapolation(distance: Column) -> Column:
        return F.when(
            10 * distance * num_intervals >= 11 * sampled_duration,
            sampled_duration / num_intervals / 2,
        ).otherwise(distance)

    duration_to_zero = F.try_divide(sampled_duration * first_value, increase)
    duration_to_start = F.least(
        limit_extrapolation(
            F.col("first_at") - (window_end - window_seconds * MICROS_PER_SECOND)
        ),
        duration_to_zero,
    )
    duration_to_end = limit_extrapolation(window_end - F.col("last_at"))
    return (
        increase
        * (sampled_duration + duration_to_start + duration_to_end)
        / sampled_duration
        / window_seconds
    )
