"""Data minimisation: retain raw submissions, uploads and rejected lines for one day only."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.dates import SECONDS_PER_DAY
from labmart.ingest.landing import write_to_landing
from labmart.operators.frames import get_max_timestamp
from labmart.schemas import LANDED_SUBMISSIONS, RAW_INPUT_TABLES, UNREADABLE_LINES
from labmart.session import map_concurrently
from labmart.sources import Transaction, trial_store

RETENTION = timedelta(hours=24)


def expire_rows(
    tx: Transaction,
    now: datetime,
    table: str = LANDED_SUBMISSIONS,
    retention: timedelta = RETENTION,
) -> None:
    """Delete rows received at least ``retention`` before ``now``, or with a null received time.

    Only partitions with expired rows are rewritten. ``Store.purge`` deletes the old files.
    """
    received_at = _received_at(table)
    is_expired = (received_at <= now.astimezone(UTC) - retention) | received_at.isNull()
    tx.rewrite(
        table, tx.located(table).filter(is_expired), lambda df: df.filter(~is_expired)
    )


def expire_raw_input(tx: Transaction, now: datetime) -> None:
    """Apply the retention policy to every existing raw input table, including quarantine tables."""
    map_concurrently(
        tx.spark,
        lambda table: expire_rows(tx, now, table),
        filter(tx.has, RAW_INPUT_TABLES),
    )


def expire_raw_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed submissions that are under a day old as of the latest submission."""
    store = trial_store(spark, data_dir)
    with store.transaction() as tx:
        write_to_landing(tx, tx.read("submissions"))
    with store.transaction() as tx:
        expire_rows(
            tx, now=get_max_timestamp(tx.read(LANDED_SUBMISSIONS), "received_at")
        )
    store.purge()
    entry_count = F.array_size("results").alias("entries")
    return (
        store.read(LANDED_SUBMISSIONS)
        .groupBy("submission_id", "received_at", "patient_ref", entry_count)
        .agg(F.count("*").alias("copies"))
    )


def _received_at(table: str) -> Column:
    """Return the received time. Unreadable lines only have a partition date, so use end of day."""
    if table == UNREADABLE_LINES:
        return F.timestamp_seconds(
            (F.unix_date("landing_date").cast("long") + 1) * SECONDS_PER_DAY
        )
    return F.col("received_at")
