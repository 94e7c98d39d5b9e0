"""Score submissions and store them as analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.identifiers import derive_uuid
from labmart.functions.scoring import report_totals
from labmart.ingest.patients import register_senders
from labmart.ingest.screening import (
    filter_accepted,
    filter_rejected,
    validate_submissions,
)
from labmart.operators.frames import with_defaults
from labmart.rules.lookup import score_values, get_scoring_rules
from labmart.schemas import (
    DELETED_ROWS,
    OPTIMAL,
    REJECTED_SUBMISSIONS,
    REPORTS,
    RESULTS,
)
from labmart.session import run_concurrently
from labmart.sources import Tables, Transaction, open_tables, trial_store

OVERSIZED_REPORTS_TABLE = "oversized_report_totals"


class NoThresholdsError(RuntimeError):
    """Raised when no scoring thresholds exist, since every analysis would be stored empty."""


def require_scoring_rules(tables: Tables, active_only: bool = True) -> DataFrame:
    """Return the scoring rules, raising ``NoThresholdsError`` if there are none."""
    rules = get_scoring_rules(tables, active_only)
    if rules.isEmpty():
        raise NoThresholdsError(
            "No threshold is in force. Load a rule catalogue before ingesting."
        )
    return rules


def score_entries(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode ``results`` and score each entry that has a rule, adding a 1-based ``position``."""
    other_columns = [column for column in submissions.columns if column != "results"]
    entries = submissions.select(
        *other_columns, F.posexplode("results").alias("index", "entry")
    )
    return score_values(
        entries.select(
            *other_columns, (F.col("index") + 1).alias("position"), "entry.*"
        ),
        rules,
    )


def with_totals(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Add a ``totals`` struct with each report's four totals, aggregated from its results."""
    counts = results.groupBy(F.col("report_id").alias("id")).agg(
        F.count("*").alias("_results"),
        F.count_if(F.col("optimality_status") == OPTIMAL).alias("_optimal"),
        F.count_if("is_red_flag").alias("_flagged"),
    )
    totals = report_totals(F.col("_results"), F.col("_optimal"), F.col("_flagged"))
    return reports.join(counts, "id", "left").select(
        *reports.columns,
        F.struct(*(v.alias(name) for name, v in totals.items())).alias("totals"),
    )


def populate_report_totals(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Populate each report's total columns from its results.

    A count that overflows its column type is set to null, so that one oversized report cannot fail
    the batch. ``record_oversized_reports`` then records the actual count.
    """
    totals_df = with_totals(reports, results)
    total_names = totals_df.select("totals.*").columns
    cast_totals = {
        name: F.col("totals")[name].try_cast(REPORTS[name].spark_type)
        for name in total_names
    }
    return totals_df.withColumns(cast_totals).drop("totals")


def record_oversized_reports(tx: Transaction, reports: DataFrame) -> None:
    """Upsert the actual counts for reports whose newly computed result count overflowed."""
    oversized_df = reports.filter(F.col("total_biomarkers").isNull()).select("id")
    if not oversized_df.isEmpty():
        report_ids = oversized_df.toDF("report_id")
        counts = with_totals(
            oversized_df, tx.lookup(RESULTS.name, report_ids)
        ).selectExpr(
            "id AS report_id",
            "totals.total_biomarkers AS results",
            "totals.red_flag_count AS flags",
        )
        tx.create(OVERSIZED_REPORTS_TABLE, like=counts)
        tx.delete_matching(OVERSIZED_REPORTS_TABLE, report_ids)
        tx.append(OVERSIZED_REPORTS_TABLE, counts)


def ingest(tx: Transaction, submissions: DataFrame, active_only: bool = True) -> None:
    """Score a batch, append its patients, reports and results, and quarantine rejected rows.

    A report inherits its submission's id and received timestamp. This lets redeliveries be detected
    and skipped, while a different submission with the same id is quarantined. A late duplicate does
    not restore a deleted report. Each stored table is looked up once, and a batch with no new
    submissions writes nothing.
    """
    rules = require_scoring_rules(tx, active_only)
    validated_df = tx.stage(_filter_unprocessed(tx, submissions))
    if validated_df.isEmpty():
        return
    accepted_df = filter_accepted(validated_df)

    scored_df = score_entries(
        accepted_df.select("submission_id", "received_at", "results"), rules
    )
    results = with_defaults(
        scored_df.withColumnRenamed("submission_id", "report_id"),
        RESULTS,
        row_id=derive_uuid(RESULTS.name, F.col("position"), F.col("report_id")),
        insert_time=F.col("received_at"),
    )
    patient_ids, *_ = run_concurrently(
        tx.spark,
        lambda: register_senders(tx, accepted_df),
        lambda: tx.append(RESULTS.name, results),
        lambda: tx.append(REJECTED_SUBMISSIONS, filter_rejected(validated_df)),
    )

    reports = accepted_df.join(patient_ids, "patient_ref", "left").withColumnsRenamed(
        {"submission_id": "id", "received_at": "created_at"}
    )
    tx.append(REPORTS.name, populate_report_totals(reports, tx.added(RESULTS.name)))
    record_oversized_reports(tx, tx.added(REPORTS.name))


def build_receipts(tables: Tables) -> DataFrame:
    """Build the receipt returned to the sender of each stored report."""
    reports = tables.read(REPORTS.name)
    count_sources = {
        "red_flags": ["red_flag_count"],
        "biomarkers": ["total_biomarkers"],
    }
    if tables.has(OVERSIZED_REPORTS_TABLE):
        reports = reports.join(
            tables.read(OVERSIZED_REPORTS_TABLE),
            F.col("id") == F.col("report_id"),
            "left",
        )
        count_sources["red_flags"].append("flags")
        count_sources["biomarkers"].append("results")
    return reports.select(
        F.col("id").alias("analysis_id"),
        F.col("lab_name").alias("lab"),
        "optimality_score",
        "biological_age",
        *(
            F.coalesce(*sources).cast("int").alias(name)
            for name, sources in count_sources.items()
        ),
    )


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest submissions and return a receipt for each accepted one, built from stored reports."""
    with trial_store(spark, data_dir).transaction() as tx:
        ingest(tx, tx.read("submissions"))
    return build_receipts(tx.since(tx.before))


def score_submitted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted value's status and red flag under current rules, without writing."""
    tables = open_tables(spark, data_dir)
    submissions = (
        tables.read("submissions").select("submission_id", "results").distinct()
    )
    return score_entries(submissions, get_scoring_rules(tables))


def _filter_unprocessed(tx: Transaction, submissions: DataFrame) -> DataFrame:
    """Validate submissions and exclude those already stored, quarantined or deleted."""
    submission_ids = submissions.select("submission_id")
    validated_df = validate_submissions(submissions, tx).filter(
        ~F.col("stored_at").eqNullSafe(F.col("received_at"))
    )
    if tx.has(DELETED_ROWS):
        deleted_df = tx.lookup(DELETED_ROWS, submission_ids.toDF("id")).filter(
            F.col("table_name") == REPORTS.name
        )
        validated_df = validated_df.join(
            deleted_df, F.col("submission_id") == deleted_df.id, "left_anti"
        )
    tx.create(REJECTED_SUBMISSIONS, like=filter_rejected(validated_df))
    return validated_df.join(
        tx.lookup(REJECTED_SUBMISSIONS, submission_ids).select("submission_id"),
        "submission_id",
        "anti",
    )
