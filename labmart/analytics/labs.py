"""Lab comparisons. Lab names are not normalized, and reports without a lab form their own group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.dates import utc_date
from labmart.functions.scoring import distance_from_band, red_flag_colour
from labmart.operators.lineage import materialize
from labmart.operators.medians import exact_medians, with_median_side
from labmart.sources import open_tables
from labmart.warehouse.population import get_analyses, get_measurements

MEDIAN_TYPE = "decimal(14,5)"


def build_scorecard(reports: DataFrame) -> DataFrame:
    """Compute volume, mean scores, red-flag rate and median ingestion delay per lab and quarter."""
    day = F.col("report_date")
    group_key = F.struct(
        "lab_name", F.year(day).alias("year"), F.quarter(day).alias("quarter")
    )
    reports = reports.withColumns(
        {"group": group_key, "value": F.datediff(utc_date(F.col("created_at")), day)}
    )
    aggs = {
        "analyses": F.count("*"),
        "flagged": F.count_if("has_red_flags"),
        "scores": F.sum(F.col("optimality_score").cast("double")),
        "scored": F.count("optimality_score"),
        "confidences": F.sum(F.col("extraction_confidence").cast("double")),
        "rated": F.count("extraction_confidence"),
    }
    # One scan yields per-patient rows for the distinct count and per-delay rows for other metrics.
    grouping_sets = [("group", "patient_id"), ("group", "value")]
    per_delay = (
        reports.groupingSets(grouping_sets, "group", "patient_id", "value")
        .agg(
            F.grouping("patient_id").alias("of_delay"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .groupBy("group", "value")
        .agg(
            F.count("patient_id").alias("patients"),
            *(F.sum(F.col(name) * F.col("of_delay")).alias(name) for name in aggs),
        )
        .withColumn(
            "count", F.when(F.col("value").isNotNull(), F.col("analyses")).otherwise(0)
        )
    )
    middle_value = F.when(F.col("side") == 0, F.col("value"))
    metrics = (
        with_median_side(per_delay, ["group"])
        .groupBy("group")
        .agg(
            *(F.sum(name).alias(name) for name in ("patients", *aggs)),
            ((F.min(middle_value) + F.max(middle_value)) / 2).alias(
                "median_delay_days"
            ),
        )
    )
    quarter_total = F.sum("analyses").over(
        Window.partitionBy("group.year", "group.quarter")
    )
    return metrics.select(
        "group.*",
        "analyses",
        "patients",
        (F.col("analyses") / quarter_total).alias("volume_share"),
        F.try_divide("scores", "scored").alias("avg_score"),
        F.try_divide("confidences", "rated").alias("avg_confidence"),
        (F.col("flagged") / F.col("analyses")).alias("red_flag_rate"),
        "median_delay_days",
    )


def compute_value_bias(measurements: DataFrame) -> DataFrame:
    """Compare each lab's exact median with the overall median per biomarker.

    Also returns the lab's median distance from the optimal band.
    """
    value = F.col("value")
    lab = F.col("lab_name")
    null_lab = F.lit(None).cast("string")
    gap = distance_from_band(value, F.col("optimal_min"), F.col("optimal_max"))

    def make_measure(measure: str, lab_name: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            lab_name.alias("lab_name"),
            amount.alias("value"),
        )

    def get_measure(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    # Each value contributes to up to three medians, which are all computed together.
    measures = F.array(
        make_measure("lab", lab, value),
        make_measure("overall", null_lab, value),
        make_measure("gap", lab, gap),
    )
    projected = measurements.select(
        "biomarker", "lab_name", "value", "optimal_min", "optimal_max"
    )
    values = (
        materialize(projected, "lab-values")
        .select("biomarker", F.inline(measures))
        .filter(value.isNotNull())
    )
    return (
        exact_medians(values, ["biomarker", "measure", "lab_name"])
        .withColumn("median", F.col("median").cast(MEDIAN_TYPE))
        .withColumn(
            "overall",
            get_measure("overall", "median").over(Window.partitionBy("biomarker")),
        )
        .filter(F.col("measure") != "overall")
        .groupBy("biomarker", "lab_name")
        .agg(
            get_measure("lab", "size").alias("measurements"),
            get_measure("lab", "median").alias("lab_median"),
            F.max("overall").alias("overall_median"),
            (get_measure("lab", "median") - F.max("overall"))
            .cast(MEDIAN_TYPE)
            .alias("bias"),
            F.coalesce(get_measure("gap", "size"), F.lit(0)).alias("outside_band"),
            get_measure("gap", "median").alias("median_gap"),
        )
    )


def compute_rolling_red_flag_rate(reports: DataFrame, days: int = 30) -> DataFrame:
    """Compute the red-flag rate per lab and report date over the trailing ``days`` days.

    The window includes the report date itself.
    """
    window = (
        Window.partitionBy("lab_name")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        reports.groupBy("lab_name", "report_date")
        .agg(
            F.count("*").alias("analyses"), F.count_if("has_red_flags").alias("flagged")
        )
        .withColumns(
            {name: F.sum(name).over(window) for name in ("analyses", "flagged")}
        )
        .withColumn("red_flag_rate", F.col("flagged") / F.col("analyses"))
        .withColumn("band", red_flag_colour(F.col("red_flag_rate")))
    )


def lab_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab's quarterly volume share, result metrics and ingestion delay."""
    return build_scorecard(get_analyses(open_tables(spark, data_dir)))


def lab_value_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab's bias from a biomarker's overall median, a sign of poor calibration."""
    return compute_value_bias(get_measurements(open_tables(spark, data_dir)))


def rolling_red_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab's 30-day rolling red-flag rate and its dashboard colour."""
    return compute_rolling_red_flag_rate(
        open_tables(spark, data_dir).read("analysis_reports")
    )
