"""Streaming ingestion and aggregation of submissions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.functions.dates import SECONDS_PER_DAY, utc_date
from labmart.functions.numbers import is_true, rounded_percent
from labmart.ingest.analyses import ingest, require_scoring_rules, score_entries
from labmart.monitoring.volumes import record_gauges_incrementally
from labmart.rules.lookup import get_scoring_rules
from labmart.schemas import BELOW_OPTIMAL
from labmart.sources import Store, Transaction, open_tables
from labmart.sources.feeds import commit_batches, read_feed
from labmart.sources.layout import partition_by_day, partition_by_time
from labmart.streaming.replay import replay_on_trial_store
from labmart.streaming.tallies import aggregate_exactly_once

DEFICIENCY_FREQUENCY_TABLE = "live_deficiency_frequency"


def live_ingest(store: Store, inbox: str) -> DataStreamWriter:
    """Ingest each micro-batch with the current rules and update gauges in the same transaction.

    Submissions are deduplicated against the stored reports, so the job needs no streaming state.
    """
    require_scoring_rules(store.snapshot())

    def ingest_batch(tx: Transaction, submissions: DataFrame) -> None:
        ingest(tx, submissions)
        if tx.changed_tables():
            record_gauges_incrementally(tx, datetime.now(UTC))

    submissions = read_feed(store.spark, inbox, "submissions")
    return commit_batches(store, "ingest", submissions, ingest_batch)


def live_deficiency_frequency(store: Store, inbox: str) -> DataStreamWriter:
    """Maintain ``live_deficiency_frequency`` per biomarker and day, reloading rules each batch."""

    def to_partials(submissions: DataFrame) -> DataFrame:
        return score_entries(submissions, get_scoring_rules(store.snapshot())).select(
            F.col("biomarker_name").alias("biomarker"),
            utc_date(F.col("received_at")).alias("received_date"),
            F.lit(1).alias("measurements"),
            is_true(F.col("optimality_status") == BELOW_OPTIMAL)
            .cast("int")
            .alias("below_optimal"),
            F.col("is_red_flag").cast("int").alias("red_flags"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        measurement_count = F.sum("measurements")
        below_optimal_count = F.sum("below_optimal")
        return partials.groupBy("biomarker", "received_date").agg(
            measurement_count.alias("measurements"),
            below_optimal_count.alias("below_optimal"),
            rounded_percent(below_optimal_count, measurement_count).alias(
                "pct_below_optimal"
            ),
            F.sum("red_flags").alias("red_flags"),
        )

    stream = read_feed(store.spark, inbox, "submissions")
    stream = stream.select("submission_id", "received_at", "results")
    layouts = partition_by_time("received_at", SECONDS_PER_DAY), partition_by_day(
        "received_date"
    )
    return aggregate_exactly_once(
        store,
        DEFICIENCY_FREQUENCY_TABLE,
        stream,
        "submission_id",
        to_partials,
        merge_partials,
        *layouts
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submissions as a stream and return the newly ingested reports."""
    before = open_tables(spark, data_dir)
    after = replay_on_trial_store(spark, data_dir, live_ingest, "submissions")
    pseudonyms = after.read("patients").select(
        F.col("id").alias("patient_id"), "pseudonym"
    )
    summary_columns = [
        "total_biomarkers",
        "optimality_score",
        "red_flag_count",
        "has_red_flags",
    ]
    return (
        after.since(before)
        .read("analysis_reports")
        .join(pseudonyms, "patient_id", "left")
        .select("id", "pseudonym", "report_date", *summary_columns)
    )


def stream_deficiency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submissions and return below-optimal counts per biomarker and received date."""
    return replay_on_trial_store(
        spark, data_dir, live_deficiency_frequency, "submissions"
    ).read(DEFICIENCY_FREQUENCY_TABLE)
