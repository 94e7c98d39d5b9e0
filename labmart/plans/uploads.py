"""Pipeline for uploaded lab reports: landing, extraction, warehouse refresh and raw data expiry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import collect_reasons
from labmart.ingest.analyses import ingest, build_receipts, require_scoring_rules
from labmart.ingest.documents import extract_reports, derive_submission_id
from labmart.ingest.screening import build_rejection_conditions
from labmart.maintenance.retention import expire_raw_input
from labmart.operators.frames import get_max_timestamp, union_all
from labmart.schemas import (
    EXTRACTED_SUBMISSIONS,
    REJECTED_DOCUMENTS,
    SUBMISSIONS,
    LANDED_DOCUMENTS,
)
from labmart.sources import Store, Tables, Transaction, trial_store
from labmart.warehouse.refresh import refresh

OUTCOMES_TABLE = "document_outcomes"
OUTCOME_STORED = "stored"


def process_uploads(store: Store, uploads: DataFrame, now: datetime) -> None:
    """Land, extract and ingest uploads, refresh the warehouse, and expire day-old raw data.

    ``document_outcomes`` is committed atomically with the reports and is retained after the raw
    data expires. It is therefore safe to rerun after a failure or to replay old uploads.
    """

    def land_new_documents(tx: Transaction) -> None:
        new_documents = tx.unseen(
            LANDED_DOCUMENTS,
            tx.unseen(OUTCOMES_TABLE, uploads, "document_id"),
            "document_id",
        )
        tx.append(LANDED_DOCUMENTS, new_documents)

    require_scoring_rules(store.snapshot())
    for stage in (
        land_new_documents,
        _ingest_landed_documents,
        refresh,
        lambda tx: expire_raw_input(tx, now),
    ):
        store.run(stage)
    store.purge()


def summarize_document_status(tables: Tables) -> DataFrame:
    """Return each document's outcome, its report totals if any, and whether raw data is retained."""
    raw_tables = (LANDED_DOCUMENTS, EXTRACTED_SUBMISSIONS, REJECTED_DOCUMENTS)
    retained_ids = union_all(
        tables.read(table).select("document_id") for table in raw_tables
    )
    total_cols = ["biomarkers", "red_flags", "optimality_score"]
    return (
        tables.read(OUTCOMES_TABLE)
        .withColumn("analysis_id", derive_submission_id(F.col("document_id")))
        .join(build_receipts(tables), "analysis_id", "left")
        .join(
            retained_ids.distinct().withColumn("raw", F.lit(True)),
            "document_id",
            "left",
        )
        .select(
            "document_id",
            "outcome",
            *total_cols,
            F.col("raw").isNotNull().alias("raw_kept")
        )
    )


def ingest_uploaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process uploaded reports as of the latest upload time and return each document's status."""
    store = trial_store(spark, data_dir)
    uploads = store.read("report_documents")
    process_uploads(store, uploads, get_max_timestamp(uploads, "received_at"))
    return summarize_document_status(store.snapshot())


def _ingest_landed_documents(tx: Transaction) -> None:
    pending_df = tx.unseen(OUTCOMES_TABLE, tx.read(LANDED_DOCUMENTS), "document_id")
    extracted_df = extract_reports(pending_df, tx.read("biomarker_thresholds"))
    tx.append(
        EXTRACTED_SUBMISSIONS, extracted_df.withColumn("outcome", _document_outcome())
    )
    classified_df = tx.added(EXTRACTED_SUBMISSIONS)
    is_stored = F.col("outcome") == OUTCOME_STORED
    outcomes = classified_df.select("document_id", "outcome")
    tx.write(
        append={
            OUTCOMES_TABLE: outcomes,
            REJECTED_DOCUMENTS: classified_df.filter(~is_stored),
        }
    )
    ingest(tx, classified_df.filter(is_stored).select(SUBMISSIONS.columns))


def _document_outcome() -> Column:
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.size("results") == 0, "no_entries")
        .when(collect_reasons(build_rejection_conditions()).isNotNull(), "invalid")
        .otherwise(OUTCOME_STORED)
    )
