"""Validate submissions against the store's constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import is_disallowed_value, collect_reasons, too_long
from labmart.schemas import (
    ACCEPTED_SUBMISSIONS,
    PATIENTS,
    REJECTED_SUBMISSIONS,
    REPORTS,
    SUBMISSIONS,
)
from labmart.sources import Tables, Transaction, trial_store


def build_rejection_conditions() -> dict[str, Column]:
    """Map each row-level rejection reason to the condition that triggers it."""
    return {
        "missing_report_date": F.col("report_date").isNull(),
        "age_range": is_disallowed_value(PATIENTS["age"], F.col("age")),
        "sex_value": is_disallowed_value(PATIENTS["sex"], F.col("sex")),
        "patient_ref_length": too_long(PATIENTS["pseudonym"], F.col("patient_ref")),
        "segment_length": too_long(PATIENTS["segment"], F.col("segment")),
        "lab_name_length": too_long(REPORTS["lab_name"], F.col("lab_name")),
    }


def validate_submissions(submissions: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate submissions, adding a ``deliveries`` count and all rejection reasons.

    ``reasons`` is null for a valid submission. ``stored_at`` is the creation time of the stored
    report with the same id, if there is one.
    """
    existing_reports = tables.lookup(
        REPORTS.name, submissions.selectExpr("submission_id AS id")
    ).selectExpr("id AS submission_id", "created_at AS stored_at", "true AS stored")
    rejection_conditions = {
        "already_stored": F.col("stored").isNotNull(),
        **build_rejection_conditions(),
    }
    # Duplicates are identical, so any row works. Grouping by id alone lets the join reuse the shuffle.
    first_values = [F.first(column).alias(column) for column in SUBMISSIONS.columns[1:]]
    return (
        submissions.groupBy("submission_id")
        .agg(*first_values, F.count("*").alias("deliveries"))
        .join(existing_reports, "submission_id", "left")
        .withColumn("reasons", collect_reasons(rejection_conditions))
        .drop("stored")
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reasons").isNull()).select(SUBMISSIONS.columns)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reasons").isNotNull()).drop("stored_at")


def route_submissions(tx: Transaction, submissions: DataFrame) -> None:
    """Write each submission once to the accepted or rejected table.

    The full record is kept so that senders can correct it.
    """
    for table in (ACCEPTED_SUBMISSIONS, REJECTED_SUBMISSIONS):
        submissions = tx.unseen(table, submissions, "submission_id")
    validated_df = tx.stage(validate_submissions(submissions, tx))
    tx.write(
        append={
            ACCEPTED_SUBMISSIONS: filter_accepted(validated_df),
            REJECTED_SUBMISSIONS: filter_rejected(validated_df),
        }
    )


def quarantine_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected submission and rejection reason, for the sender to fix."""
    store = trial_store(spark, data_dir)
    with store.transaction() as tx:
        route_submissions(tx, tx.read("submissions"))
    return store.read(REJECTED_SUBMISSIONS).select(
        "submission_id",
        F.explode("reasons").alias("reason"),
        "received_at",
        "deliveries",
    )
