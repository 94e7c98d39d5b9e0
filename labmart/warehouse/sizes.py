"""Compute the fact table row counts a refresh would produce, without building the tables.

Each function returns a ``size`` per known patient. Child rows are aggregated before being joined
to their parent table, so every join is one-to-one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.sources import Tables
from labmart.warehouse.population import (
    get_results_with_thresholds,
    get_patient_demographics,
)


def analyses_per_patient(tables: Tables) -> DataFrame:
    counts = (
        tables.read("analysis_reports")
        .groupBy("patient_id")
        .agg(F.count("*").alias("size"))
    )
    return counts.join(get_patient_demographics(tables), "patient_id", "left_semi")


def measurements_per_patient(tables: Tables) -> DataFrame:
    return (
        get_results_with_thresholds(tables)
        .groupBy(F.col("report_id").alias("id"))
        .count()
        .join(tables.read("analysis_reports"), "id")
        .groupBy("patient_id")
        .agg(F.sum("count").alias("size"))
        .join(get_patient_demographics(tables), "patient_id", "left_semi")
    )


FACT_SIZE_FUNCTIONS = {
    "fact_analysis": analyses_per_patient,
    "fact_biomarker_measurement": measurements_per_patient,
}
