"""Reconcile the fact tables with their sources and report rows that a refresh silently drops."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.frames import count_rows_by_table
from labmart.operators.joins import broadcast_if_small
from labmart.sources import Tables, Transaction, trial_store
from labmart.warehouse.refresh import refresh

RECONCILIATION_TABLE = "warehouse_reconciliation"
DROPPED_ROWS_TABLE = "rows_not_in_warehouse"

SOURCE_TO_FACT = {
    "analysis_reports": "fact_analysis",
    "biomarker_results": "fact_biomarker_measurement",
}


class ReconciliationError(RuntimeError):
    """Raised when fact row counts differ from those expected from the operational tables."""


def classify_load_outcomes(tables: Tables) -> DataFrame:
    """Label each report and result with its report ``month`` and its load ``outcome``."""
    patients = tables.read("patients").select(F.col("id").alias("patient"))
    reports = (
        tables.read("analysis_reports")
        .join(patients, F.col("patient_id") == F.col("patient"), "left")
        .select(
            "id",
            F.trunc("report_date", "month").alias("month"),
            F.when(F.col("patient").isNull(), "no_patient")
            .when(F.col("lab_name").isNull(), "loaded_without_lab")
            .otherwise("loaded")
            .alias("outcome"),
        )
    )
    known_biomarkers = broadcast_if_small(
        tables.read("biomarker_thresholds").select("name")
    )
    report_outcome = F.col("outcome")
    results = (
        tables.read("biomarker_results")
        .join(known_biomarkers, F.col("biomarker_name") == F.col("name"), "left")
        .select("id", "report_id", F.col("name").isNull().alias("unlisted"))
        .join(reports.withColumnRenamed("id", "report_id"), "report_id", "left")
        .select(
            "id",
            "month",
            F.when(report_outcome.isNull(), "no_report")
            .when(
                (report_outcome != "no_patient") & F.col("unlisted"),
                "unknown_biomarker",
            )
            .otherwise(report_outcome)
            .alias("outcome"),
        )
    )
    return reports.withColumn("source_table", F.lit("analysis_reports")).unionByName(
        results.withColumn("source_table", F.lit("biomarker_results"))
    )


def reconcile(tx: Transaction) -> None:
    """Count rows by month and outcome, record dropped rows, and validate the fact row counts."""
    is_loaded = F.col("outcome").startswith("loaded")
    group_columns = ["source_table", "month", "outcome"]
    # Compute both outputs in one pass: loaded rows are aggregated, dropped rows keep their id.
    outcome_counts = tx.stage(
        classify_load_outcomes(tx)
        .groupBy(*group_columns, F.when(~is_loaded, F.col("id")).alias("id"))
        .count()
    )
    tx.write(
        replace={
            RECONCILIATION_TABLE: outcome_counts.groupBy(*group_columns).agg(
                F.sum("count").alias("row_count")
            ),
            DROPPED_ROWS_TABLE: outcome_counts.filter(~is_loaded).drop("count"),
        }
    )
    loaded_counts = (
        tx.read(RECONCILIATION_TABLE)
        .filter(is_loaded)
        .groupBy("source_table")
        .sum("row_count")
    )
    fact_counts = count_rows_by_table(
        {source: tx.read(fact) for source, fact in SOURCE_TO_FACT.items()}
    )
    expected = dict(loaded_counts.collect())
    actual = dict(fact_counts.collect())
    if Counter(expected) != Counter(actual):
        raise ReconciliationError(
            f"The facts hold {actual}, but should hold {expected}."
        )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and return report and result counts by month and load outcome."""
    store = trial_store(spark, data_dir)
    for job in (refresh, reconcile):
        with store.transaction() as tx:
            job(tx)
    return store.read(RECONCILIATION_TABLE)
