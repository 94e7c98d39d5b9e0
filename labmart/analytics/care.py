"""Recommendations for out-of-band values and doctor referrals for red flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.joins import broadcast_if_small
from labmart.schemas import ABOVE_OPTIMAL, BELOW_OPTIMAL, EITHER_SIDE, URGENCIES
from labmart.sources import open_tables
from labmart.warehouse.population import get_analyses


def get_active_recommendations(
    recommendations: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return active recommendations joined with their biomarker's name and priority."""
    biomarkers = thresholds.select(
        F.col("id").alias("biomarker_id"), F.col("name").alias("biomarker"), "priority"
    )
    active = recommendations.filter("is_active").withColumnRenamed(
        "id", "recommendation_id"
    )
    return active.join(biomarkers, "biomarker_id")


def fitting_advice(
    reports: DataFrame, results: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the recommendations that match a result in each patient's latest report."""
    latest_reports = reports.groupBy("patient_id").agg(
        F.max(F.struct("report_date", "report_id"))["report_id"].alias("report_id")
    )
    status = F.col("optimality_status")
    join_condition = (F.col("biomarker_name") == F.col("biomarker")) & F.col(
        "condition"
    ).isin(status, F.lit(EITHER_SIDE))
    detail_cols = ["biomarker", "priority", "type", "product_name"]
    return (
        results.filter(status.isin(BELOW_OPTIMAL, ABOVE_OPTIMAL))
        .join(latest_reports, "report_id")
        .join(broadcast_if_small(recommendations), join_condition)
        .groupBy("patient_id", "recommendation_id", "report_id", *detail_cols)
        .agg(F.count("*").alias("matching_results"))
    )


def build_referrals(
    results: DataFrame, reports: DataFrame, patients: DataFrame, red_flags: DataFrame
) -> DataFrame:
    """Return each flagged report with its most urgent red flag, breaking ties by lowest id."""
    rules = broadcast_if_small(
        red_flags.select("biomarker_name", "urgency", "message", "validated_by")
    )
    # array_position returns 0 for an unlisted urgency, which must rank last.
    urgency = F.coalesce(
        F.array_position(F.lit(list(URGENCIES[::-1])), F.col("urgency")), F.lit(0)
    )
    most_urgent = F.min(F.struct(-urgency, "id", "biomarker_name", "value"))
    flagged = (
        results.filter("is_red_flag")
        .join(rules, "biomarker_name", "left")
        .groupBy("report_id")
        .agg(F.count("*").alias("red_flags"), most_urgent.alias("lead"))
        .select("report_id", "red_flags", "lead.biomarker_name", "lead.value")
    )
    report_details = reports.select(
        F.col("id").alias("report_id"), "report_date", "patient_id"
    )
    pseudonyms = patients.select(F.col("id").alias("patient_id"), "pseudonym")
    return (
        flagged.join(report_details, "report_id")
        .join(pseudonyms, "patient_id", "left")
        .join(rules, "biomarker_name", "left")
        .select(
            "report_id",
            "report_date",
            "pseudonym",
            *flagged.columns[1:],
            *rules.columns[1:]
        )
    )


def match_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match active recommendations to the out-of-band results in each patient's latest report."""
    tables = open_tables(spark, data_dir)
    recommendations = get_active_recommendations(
        tables.read("recommendations"), tables.read("biomarker_thresholds")
    )
    return fitting_advice(
        get_analyses(tables), tables.read("biomarker_results"), recommendations
    )


def referral_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that need a doctor's review, each with its most urgent finding."""
    read_table = open_tables(spark, data_dir).read
    return build_referrals(
        read_table("biomarker_results"),
        read_table("analysis_reports"),
        read_table("patients"),
        read_table("red_flag_thresholds"),
    )
