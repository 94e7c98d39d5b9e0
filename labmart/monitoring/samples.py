"""Shared constants and filters for scraped metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.functions.dates import SECONDS_PER_MINUTE
from labmart.functions.numbers import is_finite

LABEL_COLUMNS = ("method", "path", "status", "le")
SERIES_KEY = ("metric", "instance", *LABEL_COLUMNS)

# Evaluation interval. Series are evaluated at ticks: multiples of this interval since the epoch.
TICK_SECONDS = 10

# Lookback windows for the dashboard's request rate and latency, in seconds.
RATE_WINDOW_SECONDS = SECONDS_PER_MINUTE
LATENCY_WINDOW_SECONDS = 5 * SECONDS_PER_MINUTE
LATENCY_QUANTILE = 0.95


def filter_unlabelled_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the finite, unlabelled samples of ``metrics`` without deduplicating them.

    Intended for metrics that have one series per instance.
    """
    return samples.filter(
        F.col("metric").isin(*metrics)
        & F.coalesce(*LABEL_COLUMNS).isNull()
        & is_finite(F.col("value"))
    ).drop(*LABEL_COLUMNS)


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest finite sample per series, ignoring later nulls. Supports streaming."""
    series_key = [column for column in samples.columns if column in SERIES_KEY]
    return (
        samples.filter(is_finite(F.col("value")))
        .groupBy(*series_key)
        .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
    )
