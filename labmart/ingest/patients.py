"""Resolve submissions to patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.identifiers import derive_uuid
from labmart.ingest.screening import filter_accepted, validate_submissions
from labmart.operators.frames import first_per_key, union_all, with_defaults
from labmart.schemas import PATIENTS
from labmart.sources import Transaction, trial_store


def register_senders(tx: Transaction, submissions: DataFrame) -> DataFrame:
    """Insert a patient for each new ``patient_ref`` and return every sender's ``patient_id``.

    A new patient's attributes come from their earliest submission. Their id is derived from that
    submission, so a patient who is deleted and later returns gets a new id.
    """
    order_columns = ["received_at", "submission_id"]
    candidates = submissions.filter(F.col("patient_ref").isNotNull()).select(
        F.col("patient_ref").alias("pseudonym"), "age", "sex", "segment", *order_columns
    )
    existing_patients = tx.lookup("patients", candidates.select("pseudonym")).select(
        "pseudonym", "id"
    )
    id_columns = {
        "is_new": F.col("id").isNull(),
        "id": F.coalesce("id", derive_uuid(PATIENTS.name, F.col("submission_id"))),
    }
    senders = first_per_key(candidates, ["pseudonym"], order_columns).join(
        existing_patients, "pseudonym", "left"
    )
    senders = tx.stage(senders.withColumns(id_columns))
    new_patients = senders.filter("is_new")
    tx.append(
        "patients",
        with_defaults(new_patients, PATIENTS, F.col("id"), F.col("received_at")),
    )
    return senders.selectExpr("pseudonym AS patient_ref", "id AS patient_id")


def register_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register senders and return all patients with an ``is_new`` flag and a submission count."""
    with trial_store(spark, data_dir).transaction() as tx:
        submissions = filter_accepted(validate_submissions(tx.read("submissions"), tx))
        register_senders(tx, submissions)
    submission_counts = submissions.groupBy(
        F.col("patient_ref").alias("pseudonym")
    ).agg(F.count("*").alias("submissions"))
    all_patients = union_all(
        [
            tx.before.read("patients").withColumn("is_new", F.lit(False)),
            tx.added("patients").withColumn("is_new", F.lit(True)),
        ]
    )
    return (
        all_patients.join(submission_counts, "pseudonym", "left")
        .select("pseudonym", "id", "age", "sex", "segment", "is_new", "submissions")
        .fillna(0, ["submissions"])
    )
