"""Cohort comparisons, where a cohort is defined by age band, sex and segment."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import magnitude_bucket, rounded_percent
from labmart.operators.lineage import materialize
from labmart.operators.sequences import with_running_sums
from labmart.schemas import BELOW_OPTIMAL, THRESHOLDS
from labmart.sources import open_tables
from labmart.warehouse.population import (
    COHORT_COLUMNS,
    get_measurements,
    get_patient_demographics,
)


def compute_deficiency_by_cohort(measurements: DataFrame) -> DataFrame:
    """Compute the deficiency rate per biomarker and cohort, and its ratio to the overall rate."""
    biomarker_window = Window.partitionBy("biomarker")
    below = F.col("below_optimal")
    total = F.col("measurements")
    overall_rate = F.sum(below).over(biomarker_window) / F.sum(total).over(
        biomarker_window
    )
    return (
        measurements.groupBy("biomarker", *COHORT_COLUMNS)
        .agg(
            F.count("*").alias("measurements"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(F.col("status") == BELOW_OPTIMAL).alias("below_optimal"),
            F.count_if("is_red_flag").alias("red_flags"),
        )
        .withColumn("pct_below_optimal", rounded_percent(below, total))
        .withColumn("relative_rate", F.try_divide(below / total, overall_rate))
    )


def build_score_cube(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute mean scores for every combination of age band, sex and segment, with subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 if age band is rolled up, 2 for sex and 1 for
    segment. Each patient belongs to exactly one cohort, so patient counts are additive and the
    cube only needs to run on the pre-aggregated cohort totals.
    """
    patient_aggs = {
        "analyses": F.count("*"),
        "flagged": F.count_if("has_red_flags"),
        "score_sum": F.sum("optimality_score"),
        "scores": F.count("optimality_score"),
        "age_sum": F.sum("biological_age"),
        "ages": F.count("biological_age"),
        "patients": F.lit(1),
    }
    sum_aggs = [F.sum(name).alias(name) for name in patient_aggs]
    return (
        reports.groupBy("patient_id")
        .agg(*(column.alias(name) for name, column in patient_aggs.items()))
        .join(patients, "patient_id")
        .groupBy(*COHORT_COLUMNS)
        .agg(*sum_aggs)
        .cube(*COHORT_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_aggs)
        .select(
            "rolled_up",
            *COHORT_COLUMNS,
            "analyses",
            "patients",
            F.try_divide(F.col("score_sum").cast("double"), "scores").alias(
                "avg_score"
            ),
            F.try_divide(F.col("age_sum").cast("double"), "ages").alias(
                "avg_biological_age"
            ),
            (F.col("flagged") / F.col("analyses")).alias("red_flag_rate"),
        )
    )


def compute_percentile_ranks(measurements: DataFrame) -> DataFrame:
    """Compute each value's percentile rank within its biomarker, age band and sex.

    The rank is the percentage of the group's values that are less than or equal to the value.
    Only distinct values are ranked, bucket by bucket, so no task has to sort a whole cohort.
    """
    cohort = F.struct("biomarker", "age_band", "sex").alias("cohort")
    values = materialize(
        measurements.filter(F.col("value").isNotNull()).select(
            "result_id", cohort, "value"
        ),
        "cohort-values",
    )
    counts = values.groupBy("cohort", "value").count()
    ranked = with_running_sums(
        counts, ["cohort"], "value", magnitude_bucket(F.col("value")), ["count"]
    )
    return values.join(ranked, ["value", "cohort"]).select(
        "result_id",
        "cohort.*",
        "value",
        F.col("count_in_all").alias("cohort_size"),
        (100 * F.col("count_so_far") / F.col("count_in_all")).alias("percentile"),
    )


def compute_risk_scores(measurements: DataFrame, prior_weight: int = 20) -> DataFrame:
    """Score the population and each cohort from 0 to 100 by weighted mean deficiency rate.

    Biomarkers are weighted by priority, from 5 for priority 1 down to 1 for priority 5. Every
    cohort is scored on the population's full list of biomarkers, so its test mix does not bias the
    score. Cohort rates are smoothed with ``prior_weight`` pseudo-observations at the population
    rate, so a biomarker that a cohort never measured falls back to that rate.

    ``excess_risk`` is the score minus the population's, and ``leading_biomarker`` is the measured
    biomarker that contributes the most. ``rolled_up`` is as in ``build_score_cube``, so 7 is the
    whole population.
    """
    count_aggs = {
        "measurements": F.count("*"),
        "below_optimal": F.count_if(F.col("status") == BELOW_OPTIMAL),
    }
    sum_aggs = [F.sum(name).alias(name) for name in count_aggs]
    total = F.col("measurements")
    below = F.col("below_optimal")
    priority_spec = THRESHOLDS["priority"]
    weight = F.greatest(
        max(priority_spec.between)
        + 1
        - F.coalesce("priority", F.lit(priority_spec.default)),
        F.lit(1),
    )
    window = Window.partitionBy("biomarker")
    cohort_counts = materialize(
        measurements.groupBy("biomarker", weight.alias("weight"), *COHORT_COLUMNS)
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
        .withColumn("usual", F.sum(below).over(window) / F.sum(total).over(window)),
        "deficiency-cells",
    )
    baselines = cohort_counts.select("biomarker", "weight", "usual").distinct()
    total_weight = baselines.agg(F.sum("weight")).scalar()
    weighted_baseline = baselines.agg(F.sum(F.col("weight") * F.col("usual"))).scalar()

    smoothed_rate = (below + prior_weight * F.col("usual")) / (total + prior_weight)
    excess = F.sum(F.col("weight") * (smoothed_rate - F.col("usual")))
    top_biomarker = F.max_by(
        "biomarker", F.struct(F.col("weight") * smoothed_rate, "biomarker")
    )
    subsets = [
        subset
        for size in range(len(COHORT_COLUMNS) + 1)
        for subset in combinations(COHORT_COLUMNS, size)
    ]
    return (
        cohort_counts.groupingSets(
            [[*baselines.columns, *subset] for subset in subsets],
            *baselines.columns,
            *COHORT_COLUMNS,
        )
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_aggs)
        .groupBy("rolled_up", *COHORT_COLUMNS)
        .agg(
            *sum_aggs, excess.alias("excess"), top_biomarker.alias("leading_biomarker")
        )
        .withColumn(
            "risk_score", 100 * (weighted_baseline + F.col("excess")) / total_weight
        )
        .withColumn("excess_risk", 100 * F.col("excess") / total_weight)
        .drop("excess")
    )


def cohort_deficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's deficiency rate per biomarker with the population's."""
    return compute_deficiency_by_cohort(get_measurements(open_tables(spark, data_dir)))


def cohort_score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean score, biological age and red-flag rate, cubed by age band, sex and segment."""
    tables = open_tables(spark, data_dir)
    return build_score_cube(
        tables.read("analysis_reports"), get_patient_demographics(tables)
    )


def cohort_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's percentile among patients of the same ten-year age band and sex."""
    return compute_percentile_ranks(get_measurements(open_tables(spark, data_dir)))


def biological_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deficiency risk score for the population and for each cohort."""
    return compute_risk_scores(get_measurements(open_tables(spark, data_dir)))
