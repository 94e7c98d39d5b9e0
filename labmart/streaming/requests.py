"""Streaming request counts, rates and latency histograms. Late requests update their windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.functions.dates import SECONDS_PER_HOUR
from labmart.functions.numbers import is_true
from labmart.functions.requests import (
    LATENCY_BUCKET_BOUNDS,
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
from labmart.sources import Store
from labmart.sources.feeds import read_feed
from labmart.sources.layout import partition_by_time
from labmart.streaming.replay import replay_on_trial_store
from labmart.streaming.tallies import aggregate_exactly_once

REQUEST_COUNTS_TABLE = "live_request_counts"
REQUEST_RATES_TABLE = "live_request_rates"
LATENCY_HISTOGRAMS_TABLE = "live_latency_histograms"

_HOURLY_LAYOUT = partition_by_time("ts", SECONDS_PER_HOUR)
_WINDOW_LAYOUT = partition_by_time("window_start", SECONDS_PER_HOUR)


def live_request_counts(store: Store, inbox: str) -> DataStreamWriter:
    """Maintain ``live_request_counts``: count and time range per method, route and status."""
    labels = ["method", "route", "status"]

    def to_partials(requests: DataFrame) -> DataFrame:
        return requests.selectExpr(
            *labels, "1 AS requests", "ts AS first_ts", "ts AS last_ts"
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*labels).agg(
            F.sum("requests").alias("requests"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    stream = _read_request_stream(store, inbox, "method", "status")
    return aggregate_exactly_once(
        store,
        REQUEST_COUNTS_TABLE,
        stream,
        "request_id",
        to_partials,
        merge_partials,
        _HOURLY_LAYOUT,
    )


def live_request_rates(store: Store, inbox: str) -> DataStreamWriter:
    """Maintain ``live_request_rates``: requests and 5xx errors per route and sliding window."""

    def to_partials(requests: DataFrame) -> DataFrame:
        return requests.select(
            "route",
            F.window(
                "ts", f"{RATE_WINDOW_SECONDS} seconds", f"{TICK_SECONDS} seconds"
            ).start.alias("window_start"),
            F.lit(1).alias("requests"),
            is_true(F.col("status").between(500, 599))
            .cast("int")
            .alias("server_errors"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("route", "window_start").agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") / RATE_WINDOW_SECONDS).alias("rate"),
            F.sum("server_errors").alias("server_errors"),
        )

    stream = _read_request_stream(store, inbox, "status")
    return aggregate_exactly_once(
        store,
        REQUEST_RATES_TABLE,
        stream,
        "request_id",
        to_partials,
        merge_partials,
        _HOURLY_LAYOUT,
        _WINDOW_LAYOUT,
    )


def live_latency(store: Store, inbox: str) -> DataStreamWriter:
    """Maintain ``live_latency_histograms``: a histogram and p95 per route and 5-minute window."""
    bounds = (*LATENCY_BUCKET_BOUNDS, float("inf"))
    duration = F.col("duration_s")
    bucket_counts = F.col("bucket_counts")
    bucket_indicators = F.array(*(duration <= bound for bound in bounds)).cast(
        "array<bigint>"
    )
    bucket_sums = F.array(
        *(F.sum(bucket_counts[index]) for index in range(len(bounds)))
    )
    quantile = bucket_quantile(bucket_counts, LATENCY_QUANTILE)

    def to_partials(requests: DataFrame) -> DataFrame:
        return requests.select(
            "route",
            F.window("ts", f"{LATENCY_WINDOW_SECONDS} seconds").start.alias(
                "window_start"
            ),
            bucket_indicators.alias("bucket_counts"),
            F.lit(1).alias("requests"),
            duration.alias("total_seconds"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        histograms = partials.groupBy("route", "window_start").agg(
            bucket_sums.alias("bucket_counts"),
            F.sum("requests").alias("requests"),
            F.sum("total_seconds").alias("total_seconds"),
        )
        return histograms.withColumn("p95_seconds", quantile)

    stream = _read_request_stream(store, inbox, "duration_s").filter(
        is_valid_duration(duration)
    )
    return aggregate_exactly_once(
        store,
        LATENCY_HISTOGRAMS_TABLE,
        stream,
        "request_id",
        to_partials,
        merge_partials,
        _HOURLY_LAYOUT,
        _WINDOW_LAYOUT,
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log as a stream and return the final request counts."""
    return replay_on_trial_store(
        spark, data_dir, live_request_counts, "http_requests"
    ).read(REQUEST_COUNTS_TABLE)


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return traffic and errors per route and 1-minute sliding window."""
    return replay_on_trial_store(
        spark, data_dir, live_request_rates, "http_requests"
    ).read(REQUEST_RATES_TABLE)


def stream_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return a histogram and p95 per route and 5-minute window."""
    return replay_on_trial_store(spark, data_dir, live_latency, "http_requests").read(
        LATENCY_HISTOGRAMS_TABLE
    )


def _read_request_stream(store: Store, inbox: str, *columns: str) -> DataFrame:
    stream = read_feed(store.spark, inbox, "http_requests")
    return stream.select(
        "request_id", "ts", normalize_route(F.col("path")).alias("route"), *columns
    )
