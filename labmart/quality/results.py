"""Detect results whose unit or biomarker name does not match the rule catalog."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.frames import first_per_key
from labmart.operators.joins import broadcast_if_small
from labmart.operators.spelling import join_by_edit_distance
from labmart.sources import open_tables


def find_unit_mismatches(
    results: DataFrame, thresholds: DataFrame, reports: DataFrame
) -> DataFrame:
    """Aggregate results whose unit is null or differs from the threshold's, by biomarker, lab and unit."""
    expected_units = thresholds.filter(F.col("unit").isNotNull()).select(
        F.col("name").alias("biomarker_name"), F.col("unit").alias("expected_unit")
    )
    report_labs = reports.select(F.col("id").alias("report_id"), "lab_name")
    return (
        results.join(broadcast_if_small(expected_units), "biomarker_name")
        .filter(~F.col("unit").eqNullSafe(F.col("expected_unit")))
        .join(report_labs, "report_id", "left")
        .groupBy("biomarker_name", "lab_name", "unit", "expected_unit")
        .agg(
            F.count("*").alias("results"),
            F.count_if("is_red_flag").alias("red_flags"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def suggest_names(
    results: DataFrame, thresholds: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unknown biomarker name with its closest catalog name within ``max_edits``, if any.

    Matching ignores leading and trailing spaces and ASCII case. Ties go to the name that sorts first.
    """

    def normalize_name(col_name: str) -> Column:
        return F.translate(F.trim(col_name), ascii_uppercase, ascii_lowercase)

    unknown_names = (
        results.groupBy("biomarker_name")
        .agg(F.count("*").alias("results"))
        .join(thresholds, F.col("biomarker_name") == F.col("name"), "left_anti")
    )
    matches = join_by_edit_distance(
        unknown_names.withColumn("text", normalize_name("biomarker_name")),
        thresholds.select(
            F.col("name").alias("suggestion"), normalize_name("name").alias("word")
        ),
        max_edits,
    ).drop("text", "word")
    candidates = matches.unionByName(
        unknown_names, allowMissingColumns=True
    ).withColumn("unmatched", F.col("distance").isNull())
    best_matches = first_per_key(
        candidates, ["biomarker_name"], ["unmatched", "distance", "suggestion"]
    )
    return best_matches.drop("unmatched")


def audit_result_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit mismatches by lab. Values are scored without conversion, so scores may be wrong."""
    read = open_tables(spark, data_dir).read
    return find_unit_mismatches(
        read("biomarker_results"),
        read("biomarker_thresholds"),
        read("analysis_reports"),
    )


def match_unknown_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for the unknown biomarker names that the warehouse drops."""
    tables = open_tables(spark, data_dir)
    return suggest_names(
        tables.read("biomarker_results"), tables.read("biomarker_thresholds")
    )
