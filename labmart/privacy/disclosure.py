"""k-anonymity checks that identify groups requiring small-cell suppression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.sources import open_tables
from labmart.warehouse.population import COHORT_COLUMNS, get_patient_demographics


def find_small_cells(reports: DataFrame, patients: DataFrame, k: int) -> DataFrame:
    """Return the (cohort, lab) groups with fewer than ``k`` tested patients."""
    return (
        reports.groupBy("patient_id", "lab_name")
        .agg(
            F.count("*").alias("analyses"), F.bool_or("has_red_flags").alias("flagged")
        )
        .join(patients, "patient_id")
        .groupBy(*COHORT_COLUMNS, "lab_name")
        .agg(
            F.count("*").alias("patients"),
            F.sum("analyses").alias("analyses"),
            F.count_if("flagged").alias("flagged_patients"),
        )
        .filter(F.col("patients") < k)
    )


def small_cohort_audit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the (cohort, lab) groups to suppress because they have fewer than ``k`` patients."""
    tables = open_tables(spark, data_dir)
    return find_small_cells(
        tables.read("analysis_reports"), get_patient_demographics(tables), k
    )
