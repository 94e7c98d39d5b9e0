"""Source rows for the two fact tables, read directly from the operational tables.

Analytics use these views because they need result ids and exact ages, which the star schema does
not store, and should not depend on a refresh. Both views are intentionally wide, since Spark prunes
unused columns.

The large joins are plain equi-joins over table scans. This plan shape lets adaptive query execution
(AQE) split skewed partitions when one patient or report accounts for a large share of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.functions.scoring import age_band
from labmart.operators.joins import broadcast_if_small
from labmart.sources import Tables

COHORT_COLUMNS = ("age_band", "sex", "segment")


def get_patient_demographics(tables: Tables) -> DataFrame:
    """Return the age and cohort columns for each ``patient_id``."""
    return tables.read("patients").select(
        F.col("id").alias("patient_id"),
        "age",
        age_band(F.col("age")).alias("age_band"),
        "sex",
        "segment",
    )


def get_analyses(tables: Tables) -> DataFrame:
    """Return reports, keyed by ``report_id``, inner-joined to patient demographics."""
    reports = tables.read("analysis_reports").withColumnRenamed("id", "report_id")
    return reports.join(get_patient_demographics(tables), "patient_id")


def get_results_with_thresholds(tables: Tables) -> DataFrame:
    """Inner-join results to their biomarker's optimal range, including inactive thresholds."""
    thresholds = tables.read("biomarker_thresholds").select(
        F.col("name").alias("biomarker"),
        "category",
        "priority",
        "optimal_min",
        "optimal_max",
    )
    results = tables.read("biomarker_results").select(
        F.col("id").alias("result_id"),
        "report_id",
        F.col("biomarker_name").alias("biomarker"),
        "value",
        F.col("optimality_status").alias("status"),
        "is_red_flag",
    )
    return results.join(broadcast_if_small(thresholds), "biomarker")


def get_measurements(tables: Tables) -> DataFrame:
    """Return results inner-joined to their report, patient and threshold.

    Reports are joined to patients first, so the largest table is shuffled only once.
    """
    return get_results_with_thresholds(tables).join(get_analyses(tables), "report_id")
