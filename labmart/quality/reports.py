"""Detect duplicate reports and report totals that do not reconcile with their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.ingest.analyses import with_totals
from labmart.operators.lineage import materialize
from labmart.sources import open_tables


def find_stale_totals(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Return recomputed totals for stale reports, listing mismatched columns in ``differing``."""
    recomputed_df = with_totals(reports, results)
    mismatch_exprs = [
        F.when(~F.col(col_name).eqNullSafe(F.col("totals")[col_name]), col_name)
        for col_name in sorted(recomputed_df.select("totals.*").columns)
    ]
    return recomputed_df.select(
        F.col("id").alias("report_id"),
        "totals.*",
        F.concat_ws(",", *mismatch_exprs).alias("differing"),
    ).filter(F.col("differing") != "")


def duplicate_reports(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Map each duplicate report to the earliest one with the same patient, date, lab and results.

    Results are fingerprinted by summing two independent 64-bit hashes of each name and value. The
    sums are order-independent, account for repeated rows, and avoid collecting a large report's
    results on one executor. The collision probability is about 2 ** -128.
    """
    hashes = [F.xxhash64(F.lit(seed), "biomarker_name", "value") for seed in (1, 2)]
    hash_sums = [
        F.sum(hash_col.cast("decimal(20,0)")).alias(f"sum_{i}")
        for i, hash_col in enumerate(hashes)
    ]
    fingerprints = results.groupBy(F.col("report_id").alias("id")).agg(
        F.count("*").alias("results"), *hash_sums
    )
    # Struct comparison is null-safe per field, so reports with a null lab match each other.
    dedup_key = F.struct(
        "patient_id", "report_date", "lab_name", *fingerprints.columns[1:]
    )
    keyed_reports = materialize(
        reports.filter(F.col("patient_id").isNotNull())
        .join(fingerprints, "id")
        .select("id", "created_at", dedup_key.alias("likeness")),
        "report-contents",
    )
    creation_order = F.struct(F.col("created_at").isNull(), "created_at", "id")
    # Materialize because Spark only splits a skewed join key if neither side comes directly from
    # an aggregation.
    duplicate_groups = materialize(
        keyed_reports.groupBy("likeness")
        .agg(
            F.min_by("id", creation_order).alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1),
        "duplicate-sets",
    )
    return (
        keyed_reports.join(duplicate_groups, "likeness")
        .filter(F.col("id") != F.col("original_id"))
        .select(F.col("id").alias("report_id"), "original_id", "group_size")
    )


def audit_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correct totals for reports whose stored totals do not match their results."""
    tables = open_tables(spark, data_dir)
    return find_stale_totals(
        tables.read("analysis_reports"), tables.read("biomarker_results")
    )


def find_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that duplicate an earlier one under a new ID and are therefore double-counted."""
    tables = open_tables(spark, data_dir)
    return duplicate_reports(
        tables.read("analysis_reports"), tables.read("biomarker_results")
    )
