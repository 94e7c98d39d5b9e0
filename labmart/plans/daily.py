"""Daily batch pipeline, from submission ingestion to warehouse refresh."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.ingest.analyses import ingest
from labmart.ingest.landing import write_to_landing
from labmart.maintenance.deletions import THRESHOLD_CASCADE, cascade_delete, erase_rows
from labmart.maintenance.retention import expire_raw_input
from labmart.maintenance.updates import UPDATABLE_COLUMNS, apply_updates
from labmart.operators.frames import get_max_timestamp, count_rows_by_table
from labmart.schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES
from labmart.sources import Store, Transaction, trial_store
from labmart.warehouse.refresh import refresh

log = logging.getLogger(__name__)

APPLIED_CHANGE_REQUESTS = "applied_change_requests"


def run_daily_pipeline(
    store: Store, submissions: DataFrame, change_requests: DataFrame, now: datetime
) -> None:
    """Run the ingest, update, delete, expire and refresh stages in order, as of the cutoff ``now``.

    Each stage commits atomically with a completion marker for ``now``. After a failure, rerunning
    with the same ``now`` resumes at the first incomplete stage.

    A missed day can be backfilled. Updates from later days are recorded in
    ``applied_change_requests`` and take precedence over the backfilled ones.
    """

    def run_ingest(tx: Transaction) -> None:
        write_to_landing(tx, submissions)
        ingest(tx, submissions)

    def run_updates(tx: Transaction) -> None:
        updates = change_requests.filter(F.col("op") == "update").withColumn(
            "cut_off", F.lit(now)
        )
        tx.create(APPLIED_CHANGE_REQUESTS, like=updates)
        newer_updates = (
            tx.read(APPLIED_CHANGE_REQUESTS)
            .filter(F.col("cut_off") > now)
            .join(updates, "row_id", "left_semi")
        )
        for table in UPDATABLE_COLUMNS:
            apply_updates(tx, updates.unionByName(newer_updates).drop("cut_off"), table)
        tx.append(APPLIED_CHANGE_REQUESTS, updates)

    def run_deletes(tx: Transaction) -> None:
        erase_rows(tx, change_requests)
        cascade_delete(tx, change_requests, THRESHOLD_CASCADE)

    stages: dict[str, Callable[[Transaction], object]] = {
        "ingest": run_ingest,
        "update": run_updates,
        "delete": run_deletes,
        "expire": lambda tx: expire_raw_input(tx, now),
        "refresh": refresh,
    }

    def run_stage_if_pending(
        tx: Transaction, stage_index: int, stage_name: str
    ) -> None:
        if tx.claim(f"daily/{now.astimezone(UTC).isoformat()}", stage_index):
            stages[stage_name](tx)
        else:
            log.info("Stage %s is already done as of %s.", stage_name, now)

    for stage_index, stage_name in enumerate(stages):
        store.run(
            partial(
                run_stage_if_pending, stage_index=stage_index, stage_name=stage_name
            )
        )
    store.purge()


def daily_store_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on one day's feeds and return row counts for all twelve tables.

    The cutoff is the latest submission's ``received_at`` timestamp.
    """
    store = trial_store(spark, data_dir)
    submissions = store.read("submissions")
    now = get_max_timestamp(submissions, "received_at")
    run_daily_pipeline(store, submissions, store.read("change_requests"), now)
    snapshot = store.snapshot()
    return count_rows_by_table(
        {
            t.name: snapshot.read(t.name)
            for t in (*OPERATIONAL_TABLES, *WAREHOUSE_TABLES)
        }
    )
