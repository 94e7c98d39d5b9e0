"""Look up biomarker rules and score measured values against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.functions.scoring import is_red_flag, optimality_status
from labmart.operators.joins import broadcast_if_small
from labmart.sources import Tables


def get_scoring_rules(tables: Tables, active_only: bool = True) -> DataFrame:
    """Return one row per biomarker with its unit, optimal range and red-flag bounds.

    For patient safety, red-flag bounds apply even when their rule is marked inactive.
    """
    thresholds = tables.read("biomarker_thresholds")
    if active_only:
        thresholds = thresholds.filter("is_active")
    optimal_ranges = thresholds.select(
        F.col("name").alias("biomarker_name"), "unit", "optimal_min", "optimal_max"
    )
    red_flag_bounds = tables.read("red_flag_thresholds").select(
        "biomarker_name", "red_flag_low", "red_flag_high"
    )
    return optimal_ranges.join(red_flag_bounds, "biomarker_name", "left")


def score_values(measurements: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``unit``, ``optimality_status`` and ``is_red_flag``, dropping rows with no matching rule."""
    value = F.col("value")
    status = optimality_status(value, F.col("optimal_min"), F.col("optimal_max"))
    is_flagged = is_red_flag(value, F.col("red_flag_low"), F.col("red_flag_high"))
    return measurements.join(broadcast_if_small(rules), "biomarker_name").select(
        *measurements.columns,
        "unit",
        status.alias("optimality_status"),
        is_flagged.alias("is_red_flag")
    )
