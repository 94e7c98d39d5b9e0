"""Expressions for scoring biomarker values and computing report totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions.numbers import floor_div, is_true, percent
from labmart.schemas import ABOVE_OPTIMAL, BELOW_OPTIMAL, OPTIMAL

# Dashboard colour thresholds, as fractions of analyses with a red flag.
ORANGE_THRESHOLD = 0.3
RED_THRESHOLD = 0.6


def effective_band(optimal_min: Column, optimal_max: Column) -> tuple[Column, Column]:
    """Return the scoring bounds. A null minimum defaults to 0 and a null maximum to minimum + 1."""
    lower_bound = F.coalesce(optimal_min, F.lit(0))
    return lower_bound, F.coalesce(optimal_max, lower_bound + 1)


def optimality_status(
    value: Column, optimal_min: Column, optimal_max: Column
) -> Column:
    """Classify a value against its optimal band, with inclusive bounds.

    ``BELOW_OPTIMAL`` takes precedence if the bounds are inverted. A null value has a null status.
    """
    lower_bound, upper_bound = effective_band(optimal_min, optimal_max)
    return (
        F.when(value < lower_bound, BELOW_OPTIMAL)
        .when(value > upper_bound, ABOVE_OPTIMAL)
        .when(value.isNotNull(), OPTIMAL)
    )


def is_red_flag(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Check whether the value is strictly outside either non-null bound. Never returns null."""
    return is_true((value < lower_bound) | (value > upper_bound))


def lab_status(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Classify a value as LOW, NORMAL or HIGH against the lab range. One bound may be null."""
    return (
        F.when(value < lower_bound, "LOW")
        .when(value > upper_bound, "HIGH")
        .when(
            value.isNotNull() & F.coalesce(lower_bound, upper_bound).isNotNull(),
            "NORMAL",
        )
    )


def distance_from_band(
    value: Column, optimal_min: Column, optimal_max: Column
) -> Column:
    """Return how far a value is outside the band's non-null bounds, or null if it is within them."""
    return F.when(value < optimal_min, optimal_min - value).when(
        value > optimal_max, value - optimal_max
    )


def report_totals(
    result_count: Column, optimal_count: Column, red_flag_count: Column
) -> dict[str, Column]:
    """Build a report's four summary columns. The input counts are null if it has no results.

    The score is the percentage of optimal results, rounded half to even to two decimal places.
    """
    score = F.bround(percent(optimal_count, result_count), 2)
    return {
        "total_biomarkers": F.coalesce(result_count, F.lit(0)),
        "optimality_score": F.coalesce(score, F.lit(0)).cast("decimal(5,2)"),
        "red_flag_count": F.coalesce(red_flag_count, F.lit(0)),
        "has_red_flags": is_true(red_flag_count > 0),
    }


def age_band(age: Column) -> Column:
    """Bucket an age by decade, e.g. ``30-39``, or return ``unknown`` if it is null."""
    decade = floor_div(age.cast("bigint"), 10) * 10
    return F.coalesce(F.concat(decade, F.lit("-"), decade + 9), F.lit("unknown"))


def red_flag_colour(red_flag_rate: Column) -> Column:
    return (
        F.when(red_flag_rate >= RED_THRESHOLD, "red")
        .when(red_flag_rate >= ORANGE_THRESHOLD, "orange")
        .otherwise("green")
    )
