"""Exact arithmetic and null-safe predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division that is exact over the full bigint range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percent(count: Column, total: Column) -> Column:
    """Compute a percentage in decimal arithmetic, so floating-point error cannot affect ties."""
    return F.try_divide(count.cast("decimal(18,0)") * 100, total.cast("decimal(18,0)"))


def rounded_percent(count: Column, total: Column) -> Column:
    """Compute a percentage rounded half up to one decimal place, e.g. 1 of 16 is 6.3."""
    return F.round(percent(count, total), 1).cast("decimal(4,1)")


def magnitude_bucket(value: Column) -> Column:
    """Assign an order-preserving bucket. Buckets are narrower near zero, where values cluster."""
    double_value = value.cast("double")
    return F.floor(F.signum(double_value) * F.sqrt(F.abs(double_value)) * 10)
