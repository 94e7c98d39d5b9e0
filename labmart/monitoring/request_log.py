"""Counters, histograms and dashboard panels from the raw request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.dates import ceil_period, period_start
from labmart.functions.requests import (
    BUCKET_COLUMNS,
    BUCKET_LABELS,
    bucket_counts,
    bucket_quantile,
    is_valid_duration,
    normalize_route,
)
from labmart.monitoring.samples import (
    LATENCY_QUANTILE,
    LATENCY_WINDOW_SECONDS,
    RATE_WINDOW_SECONDS,
    TICK_SECONDS,
)
from labmart.operators.frames import get_max_timestamp
from labmart.operators.sequences import build_cumulative_grid
from labmart.sources import Transaction, open_tables, trial_store

COUNTER_SAMPLES_TABLE = "request_counter_samples"
ROUTE_SAMPLES_TABLE = "route_histogram_samples"
REQUEST_PANELS_TABLE = "request_panels"


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``request_id`` and ``columns``, which may include ``route``."""
    requests_with_route = requests.withColumn("route", normalize_route(F.col("path")))
    return requests_with_route.select("request_id", *columns).distinct()


def count_requests(requests: DataFrame) -> DataFrame:
    labels = ["method", "path", "status"]
    return (
        deduplicate_requests(requests, *labels)
        .groupBy(*labels)
        .agg(F.count("*").alias("requests"))
    )


def histogram_by_path(requests: DataFrame) -> DataFrame:
    """Compute cumulative bucket counts per raw path and upper bound ``le``, with path totals."""
    buckets = [
        F.struct(F.lit(label).alias("le"), F.col(column).alias("bucket_count"))
        for label, column in zip(BUCKET_LABELS, BUCKET_COLUMNS)
    ]
    duration = F.col("duration_s")
    return (
        deduplicate_requests(
            requests.filter(is_valid_duration(duration)), "path", "duration_s"
        )
        .groupBy("path")
        .agg(
            *bucket_counts(duration),
            F.count("*").alias("total_count"),
            F.sum(duration).alias("total_seconds"),
        )
        .select("path", F.inline(F.array(*buckets)), "total_count", "total_seconds")
    )


def simulate_counter_scrapes(
    events: DataFrame,
    labels: Sequence[str],
    counters: Sequence[Column],
    last_tick: Column,
) -> DataFrame:
    """Simulate a scrape at every tick by accumulating the ``counters`` aggregates over events."""
    tick = ceil_period(F.col("ts"), TICK_SECONDS).alias("tick")
    increments = events.groupBy(*labels, tick).agg(*counters)
    counter_names = increments.columns[len(labels) + 1 :]
    return build_cumulative_grid(increments, labels, counter_names, last_tick).select(
        *labels, period_start(F.col("tick"), TICK_SECONDS).alias("ts"), *counter_names
    )


def build_counter_samples(requests: DataFrame) -> DataFrame:
    """Build cumulative request counts by method, route and status per tick until the log ends."""
    labels = ["method", "route", "status"]
    events = deduplicate_requests(requests, *labels, "ts")
    return simulate_counter_scrapes(
        events, labels, [F.count("*").alias("value")], _last_tick(requests)
    )


def build_route_samples(requests: DataFrame) -> DataFrame:
    """Build cumulative request and latency bucket counts per route and tick.

    Samples extend one latency window past the last request, so that it ages out of the panels.
    """
    counters = [F.count("*").alias("requests"), *bucket_counts(F.col("duration_s"))]
    events = deduplicate_requests(requests, "route", "ts", "duration_s")
    last_tick = _last_tick(requests) + LATENCY_WINDOW_SECONDS // TICK_SECONDS
    return simulate_counter_scrapes(events, ["route"], counters, last_tick)


def build_request_panels(samples: DataFrame) -> DataFrame:
    """Compute each route's rate and p95 latency at ticks with a request in the latency window.

    These counters never reset or miss a scrape, so an increase is the difference of two samples.
    Each sample is added at its own tick and subtracted at the two ticks whose rate or latency
    window starts at that sample.
    """
    age, requests = F.col("age"), F.col("requests")
    rate_sign, latency_sign = (
        F.when(age == 0, 1).when(age == seconds, -1)
        for seconds in (RATE_WINDOW_SECONDS, LATENCY_WINDOW_SECONDS)
    )
    return (
        samples.withColumn(
            "age", F.explode(F.lit([0, RATE_WINDOW_SECONDS, LATENCY_WINDOW_SECONDS]))
        )
        .groupBy("route", F.timestamp_seconds(F.unix_seconds("ts") + age).alias("ts"))
        .agg(
            F.sum(latency_sign * requests).alias("recent_requests"),
            (F.sum(rate_sign * requests) / RATE_WINDOW_SECONDS).alias("rate"),
            *(F.sum(latency_sign * F.col(name)).alias(name) for name in BUCKET_COLUMNS),
        )
        .filter(F.col("recent_requests") > 0)
        .withColumn(
            "p95_seconds", bucket_quantile(F.array(*BUCKET_COLUMNS), LATENCY_QUANTILE)
        )
        .select("route", "ts", "rate", "p95_seconds")
    )


def publish_request_panels(tx: Transaction, requests: DataFrame) -> None:
    tx.replace(ROUTE_SAMPLES_TABLE, build_route_samples(requests))
    tx.replace(REQUEST_PANELS_TABLE, build_request_panels(tx.read(ROUTE_SAMPLES_TABLE)))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by method, path and status. Unrecognized paths are kept unchanged."""
    return count_requests(open_tables(spark, data_dir).read("http_requests"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative latency histogram for each raw path."""
    return histogram_by_path(open_tables(spark, data_dir).read("http_requests"))


def sample_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return request counter samples, simulating a ten-second scrape interval."""
    with trial_store(spark, data_dir).transaction() as tx:
        tx.replace(
            COUNTER_SAMPLES_TABLE, build_counter_samples(tx.read("http_requests"))
        )
    return tx.read(COUNTER_SAMPLES_TABLE)


def request_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-route rate and latency panels from the request log, without scraped metrics."""
    with trial_store(spark, data_dir).transaction() as tx:
        publish_request_panels(tx, tx.read("http_requests"))
    return tx.read(REQUEST_PANELS_TABLE)


def _last_tick(requests: DataFrame) -> Column:
    return ceil_period(F.lit(get_max_timestamp(requests, "ts")), TICK_SECONDS)
