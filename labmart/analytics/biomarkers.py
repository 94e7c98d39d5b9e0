"""Population-level biomarker trends, quantiles, patient counts and impact of band changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.scoring import optimality_status
from labmart.operators.frames import first_per_key
from labmart.operators.joins import broadcast_if_small
from labmart.schemas import BELOW_OPTIMAL, STATUSES
from labmart.sources import open_tables
from labmart.warehouse.population import get_measurements

QUANTILES = {"p025": 0.025, "p50": 0.5, "p975": 0.975}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# HLL sketches with 2 ** 14 registers count distinct patients with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def compute_monthly_trend(measurements: DataFrame) -> DataFrame:
    """Compute status counts and current and lagged optimal shares per category and month."""
    window = Window.partitionBy("category").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def lag_share(months_back: int) -> Column:
        return F.max("optimal_share").over(
            window.rangeBetween(-months_back, -months_back)
        )

    return (
        measurements.groupBy("category", F.trunc("report_date", "month").alias("month"))
        .agg(
            F.count("*").alias("measurements"),
            *(
                F.count_if(F.col("status") == status).alias(status.lower())
                for status in STATUSES
            ),
        )
        .withColumn("optimal_share", F.col("optimal") / F.col("measurements"))
        .withColumn("previous_month_share", lag_share(1))
        .withColumn("previous_year_share", lag_share(12))
    )


def compute_reclassification(measurements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare current statuses with those under the band in each biomarker's first catalog row."""
    bands = catalog.select(
        F.col("name").alias("biomarker"),
        "line_no",
        F.col("optimal_min").alias("proposed_min"),
        F.col("optimal_max").alias("proposed_max"),
    )
    value = F.col("value")
    current = optimality_status(value, F.col("optimal_min"), F.col("optimal_max"))
    proposed = optimality_status(value, F.col("proposed_min"), F.col("proposed_max"))
    return (
        measurements.filter(value.isNotNull())
        .join(
            broadcast_if_small(first_per_key(bands, ["biomarker"], ["line_no"])),
            "biomarker",
        )
        .groupBy(
            "biomarker",
            current.alias("current_status"),
            proposed.alias("proposed_status"),
        )
        .agg(
            F.count("*").alias("measurements"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def compute_value_quantiles(measurements: DataFrame) -> DataFrame:
    """Estimate the median and central 95% range per biomarker and sex from mergeable sketches."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        measurements.filter(F.col("value").isNotNull())
        .groupBy("biomarker", "sex")
        .agg(
            F.count("*").alias("measurements"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_patients(measurements: DataFrame) -> DataFrame:
    """Estimate distinct patients per biomarker and month, plus all-time rows with a null month.

    The all-time rows merge the monthly HLL sketches, so the measurements are scanned only once.
    """
    patient_id = F.col("patient_id")
    id_cols = {
        "tested_patients": patient_id,
        "deficient_patients": F.when(F.col("status") == BELOW_OPTIMAL, patient_id),
    }
    return (
        measurements.groupBy(
            "biomarker", F.trunc("report_date", "month").alias("month")
        )
        .agg(
            F.count("*").alias("measurements"),
            *(
                F.hll_sketch_agg(col, HLL_LG_CONFIG_K).alias(name)
                for name, col in id_cols.items()
            ),
        )
        .groupingSets([["biomarker", "month"], ["biomarker"]], "biomarker", "month")
        .agg(
            F.sum("measurements").alias("measurements"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def monthly_optimality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly optimal share with one month and one year earlier."""
    return compute_monthly_trend(get_measurements(open_tables(spark, data_dir)))


def band_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and patients whose status would change under the catalog's bands."""
    tables = open_tables(spark, data_dir)
    return compute_reclassification(
        get_measurements(tables), tables.read("rule_catalog")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2.5th, 50th and 97.5th percentiles per biomarker and sex."""
    return compute_value_quantiles(get_measurements(open_tables(spark, data_dir)))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tested and deficient patients per biomarker, monthly and all-time."""
    return estimate_distinct_patients(get_measurements(open_tables(spark, data_dir)))
