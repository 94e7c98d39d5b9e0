"""Recompute stored result statuses using the current scoring rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.functions.scoring import is_red_flag, lab_status, optimality_status
from labmart.ingest.analyses import record_oversized_reports, populate_report_totals
from labmart.operators.joins import broadcast_keys_if_small, broadcast_if_small, without
from labmart.rules.lookup import get_scoring_rules
from labmart.sources import Transaction, trial_store

CORRECTIONS = "result_corrections"


def rescore(tx: Transaction) -> None:
    """Correct stale statuses and red flags, and recompute the totals of the affected reports.

    Results without an active threshold are left unchanged. The old and new values of each changed
    result are logged to ``result_corrections``.
    """
    rules = get_scoring_rules(tx).drop("unit").withColumn("has_rule", F.lit(True))
    value = F.col("value")
    is_unchanged = F.col("old_status").eqNullSafe(F.col("new_status")) & is_true(
        F.col("old_red_flag") == F.col("new_red_flag")
    )
    is_stale = is_true(F.col("has_rule")) & ~is_unchanged
    results = (
        tx.read("biomarker_results")
        .withColumnsRenamed(
            {"optimality_status": "old_status", "is_red_flag": "old_red_flag"}
        )
        .join(broadcast_if_small(rules), "biomarker_name", "left")
        .withColumns(
            {
                "new_status": optimality_status(
                    value, F.col("optimal_min"), F.col("optimal_max")
                ),
                "new_red_flag": is_red_flag(
                    value, F.col("red_flag_low"), F.col("red_flag_high")
                ),
            }
        )
    )
    status_cols = ["old_status", "new_status", "old_red_flag", "new_red_flag"]
    result_cols = [
        F.col("id").alias("result_id"),
        "report_id",
        "biomarker_name",
        "value",
    ]
    tx.append(CORRECTIONS, results.filter(is_stale).select(*result_cols, *status_cols))
    corrections = tx.added(CORRECTIONS)
    if corrections.isEmpty():
        return

    corrected_cols = {
        "optimality_status": F.when(is_stale, F.col("new_status")).otherwise(
            F.col("old_status")
        ),
        "is_red_flag": F.when(is_stale, F.col("new_red_flag")).otherwise(
            F.col("old_red_flag")
        ),
    }
    tx.replace("biomarker_results", results.withColumns(corrected_cols))

    affected_report_ids = corrections.select("report_id")
    ids = affected_report_ids.toDF("id")
    report_results = tx.read("biomarker_results").join(
        broadcast_keys_if_small(affected_report_ids), "report_id", "left_semi"
    )

    def recompute_totals(reports: DataFrame) -> DataFrame:
        stale_reports = reports.join(broadcast_keys_if_small(ids), "id", "left_semi")
        return without(reports, ids).unionByName(
            populate_report_totals(stale_reports, report_results)
        )

    tx.rewrite_matching("analysis_reports", ids, recompute_totals)
    record_oversized_reports(
        tx, tx.added("analysis_reports").join(ids, "id", "left_semi")
    )


def fill_lab_status(tx: Transaction) -> None:
    """Set each result's ``lab_status`` from its threshold's reference range, even if inactive."""
    ranges = tx.read("biomarker_thresholds").select(
        "name", "lab_ref_min", "lab_ref_max"
    )
    status = lab_status(F.col("value"), F.col("lab_ref_min"), F.col("lab_ref_max"))
    updated_status = F.when(F.col("name").isNotNull(), status).otherwise(
        F.col("lab_status")
    )
    tx.replace(
        "biomarker_results",
        tx.read("biomarker_results")
        .join(
            broadcast_if_small(ranges), F.col("biomarker_name") == F.col("name"), "left"
        )
        .withColumn("lab_status", updated_status),
    )


def rescore_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that score differently under the current rules, with old and new values."""
    with trial_store(spark, data_dir).transaction() as tx:
        rescore(tx)
    return tx.added(CORRECTIONS)


def lab_range_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate lab status and optimality per biomarker, since normal does not imply optimal.

    As a side effect, the results are rewritten with ``lab_status`` populated.
    """
    with trial_store(spark, data_dir).transaction() as tx:
        fill_lab_status(tx)
    known_biomarkers = tx.read("biomarker_thresholds").select(
        F.col("name").alias("biomarker_name")
    )
    total_results = F.sum("results").over(Window.partitionBy("biomarker_name"))
    return (
        tx.read("biomarker_results")
        .join(broadcast_if_small(known_biomarkers), "biomarker_name", "left_semi")
        .groupBy("biomarker_name", "lab_status", "optimality_status")
        .agg(F.count("*").alias("results"))
        .withColumn("share", F.col("results") / total_results)
    )
