"""Streaming totals of committed reports and the latest value of each metric series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.functions.scoring import red_flag_colour
from labmart.monitoring.samples import SERIES_KEY, get_latest_values
from labmart.sources import Store, Tables, Transaction
from labmart.sources.feeds import commit_batches, read_feed, upsert_batches
from labmart.streaming.replay import replay_on_trial_store

INGEST_TOTALS_TABLE = "ingest_total_samples"
LATEST_VALUES_TABLE = "live_metric_values"


def compute_ingest_totals(reports: DataFrame) -> DataFrame:
    """Aggregate reports into a single row of totals.

    ``red_flags`` counts flagged biomarkers, while ``redflag_rate`` is the share of flagged reports.
    """
    red_flag_rate = F.coalesce(
        F.try_divide("flagged_analyses", "ingestions"), F.lit(0.0)
    )
    return reports.agg(
        F.count("*").alias("ingestions"),
        F.coalesce(F.sum("red_flag_count"), F.lit(0)).alias("red_flags"),
        F.count_if("has_red_flags").alias("flagged_analyses"),
    ).withColumns(
        {"redflag_rate": red_flag_rate, "band": red_flag_colour(red_flag_rate)}
    )


def live_ingest_totals(store: Store, inbox: str) -> DataStreamWriter:
    """Append the running totals to ``ingest_total_samples`` after each micro-batch of reports."""

    def append_sample(tx: Transaction, totals: DataFrame) -> None:
        tx.append(INGEST_TOTALS_TABLE, totals.withColumn("ts", F.current_timestamp()))

    reports = read_feed(store.spark, inbox, "analysis_reports")
    return commit_batches(
        store, INGEST_TOTALS_TABLE, compute_ingest_totals(reports), append_sample
    )


def get_current_totals(tables: Tables) -> DataFrame:
    """Return the latest sample (the one with the most ingestions), or zeros if none exists yet."""
    if not tables.has(INGEST_TOTALS_TABLE):
        return compute_ingest_totals(tables.read("analysis_reports").limit(0))
    samples = tables.read(INGEST_TOTALS_TABLE).drop("ts")
    return samples.agg(F.max_by(F.struct("*"), "ingestions").alias("newest")).select(
        "newest.*"
    )


def live_metric_values(store: Store, inbox: str) -> DataStreamWriter:
    """Upsert into ``live_metric_values``. A late-arriving sample never overwrites a newer one."""
    samples = read_feed(store.spark, inbox, "metric_samples")
    return upsert_batches(
        store, LATEST_VALUES_TABLE, get_latest_values(samples), SERIES_KEY
    )


def stream_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return the final ingestion and red-flag totals."""
    return get_current_totals(
        replay_on_trial_store(spark, data_dir, live_ingest_totals, "analysis_reports")
    )


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the samples as a stream and return the latest finite value of each series."""
    return replay_on_trial_store(
        spark, data_dir, live_metric_values, "metric_samples"
    ).read(LATEST_VALUES_TABLE)
