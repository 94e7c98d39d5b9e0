"""Time-series queries over each patient's biomarker history.

Each query first aggregates the measurements to one row per patient, biomarker and day. This bounds
window partitions by the number of days, even for a patient tested a million times a day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.schemas import BELOW_OPTIMAL, STATUSES
from labmart.sources import open_tables
from labmart.warehouse.population import get_measurements

SERIES_KEY = ("patient_id", "biomarker")
TEST_DAY_KEY = (*SERIES_KEY, "report_date")


def find_follow_ups(measurements: DataFrame) -> DataFrame:
    """Pair each red flag with the patient's next value of that biomarker on a later day, if any."""
    is_flagged = is_true(F.col("is_red_flag"))
    result = F.struct(
        F.col("value").isNull(),
        "result_id",
        "value",
        "report_date",
        is_flagged.alias("flagged"),
    )
    # Keep every red flag and each day's first unflagged result. Both uses below share this shuffle.
    candidates = (
        measurements.groupBy(*TEST_DAY_KEY, F.when(is_flagged, F.col("result_id")))
        .agg(F.min(result).alias("result"))
        .select(*TEST_DAY_KEY, "result")
    )
    later_days = _series_window(F.desc("report_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_tests = (
        candidates.groupBy(*TEST_DAY_KEY)
        .agg(
            F.min(F.when(F.col("result.value").isNotNull(), F.col("result"))).alias(
                "first_value"
            ),
            F.bool_or("result.flagged").alias("has_flag"),
        )
        .withColumn("next", F.last("first_value", ignorenulls=True).over(later_days))
        .filter("has_flag")
        .select(*TEST_DAY_KEY, "next")
    )
    return (
        candidates.filter("result.flagged")
        .join(next_tests, list(TEST_DAY_KEY), "left")
        .select(
            "result.result_id",
            *TEST_DAY_KEY,
            F.col("next.result_id").alias("next_result_id"),
            F.col("next.value").alias("next_value"),
            F.datediff("next.report_date", "report_date").alias("days_to_retest"),
            F.col("next.flagged").alias("still_flagged"),
        )
    )


def get_latest_panel(measurements: DataFrame) -> DataFrame:
    """Return the values from the latest and previous test days per patient and biomarker."""
    window = _series_window(F.asc("report_date"))
    previous_value = F.lag("value").over(window)
    return (
        _deduplicate_by_day(
            measurements.filter(F.col("value").isNotNull()), "value", "status"
        )
        .select(
            *SERIES_KEY,
            F.row_number().over(window).cast("bigint").alias("test_days"),
            F.col("report_date").alias("latest_date"),
            F.col("value").alias("latest_value"),
            F.col("status").alias("latest_status"),
            F.lag("report_date").over(window).alias("previous_date"),
            previous_value.alias("previous_value"),
            (F.col("value") - previous_value).alias("value_change"),
            F.lead("report_date").over(window).alias("next_date"),
        )
        .filter(F.col("next_date").isNull())
        .drop("next_date")
    )


def compute_status_transitions(measurements: DataFrame) -> DataFrame:
    """Count status transitions between test days per biomarker, with their mean gap in days."""
    window = _series_window(F.asc("report_date"))
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("biomarker", "from_status")
    )
    return (
        _deduplicate_by_day(
            measurements.filter(F.col("status").isin(*STATUSES)), "status"
        )
        .select(
            *SERIES_KEY,
            F.lag("status").over(window).alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff("report_date", F.lag("report_date").over(window)).alias("days"),
        )
        .filter(F.col("from_status").isNotNull())
        .groupBy("biomarker", "from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg("days").alias("days"),
        )
        .withColumns(
            {"share": F.col("transitions") / outgoing_total, "avg_days": F.col("days")}
        )
        .drop("days")
    )


def find_low_episodes(measurements: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive test days on which every value of a patient's biomarker was low."""
    window = _series_window(F.asc("report_date"))
    episode_id = F.count_if(~F.col("deficient")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        measurements.filter(F.col("status").isin(*STATUSES))
        .groupBy(*TEST_DAY_KEY)
        .agg(F.bool_and(F.col("status") == BELOW_OPTIMAL).alias("deficient"))
        .withColumns(
            {"episode": episode_id, "next_date": F.lead("report_date").over(window)}
        )
        .filter("deficient")
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("test_days"),
            F.max_by("next_date", "report_date").alias("ended_on"),
        )
        .filter(F.col("test_days") >= min_days)
        .drop("episode")
    )


def red_flag_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each red flag's retest, if any, the days until it and whether it was still flagged."""
    return find_follow_ups(get_measurements(open_tables(spark, data_dir)))


def patient_latest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest value per biomarker and its change since the previous test."""
    return get_latest_panel(get_measurements(open_tables(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each biomarker's status transition probabilities from one test to the next."""
    return compute_status_transitions(get_measurements(open_tables(spark, data_dir)))


def deficiency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deficiencies lasting two or more consecutive test days, and when they ended."""
    return find_low_episodes(get_measurements(open_tables(spark, data_dir)))


def _series_window(order: Column) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(order)


def _deduplicate_by_day(measurements: DataFrame, *columns: str) -> DataFrame:
    """Keep the measurement with the highest result id per patient, biomarker and day."""
    last_result = F.max(F.struct("result_id", *columns)).alias("last")
    return (
        measurements.groupBy(*TEST_DAY_KEY)
        .agg(last_result)
        .select(*TEST_DAY_KEY, "last.*")
    )
