"""Route normalization and latency histograms for API requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions.numbers import is_finite

# The paths that the API serves.
ROUTES = ("/", "/health", "/metrics", "/ingest", "/stats")

# Upper bounds of the latency buckets in seconds. A final +Inf bucket counts all valid durations.
LATENCY_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
INF_BUCKET_LABEL = "+Inf"
BUCKET_LABELS = (*map(str, LATENCY_BUCKET_BOUNDS), INF_BUCKET_LABEL)
BUCKET_COLUMNS = tuple(f"bucket_{index}" for index in range(len(BUCKET_LABELS)))


def normalize_route(path: Column) -> Column:
    """Map unknown paths to ``other`` to limit metric label cardinality."""
    return F.when(path.isin(*ROUTES), path).otherwise("other")


def is_valid_duration(duration: Column) -> Column:
    return (duration >= 0) & is_finite(duration)


def bucket_counts(duration: Column) -> list[Column]:
    """Build cumulative histogram aggregates of valid durations, aliased as ``BUCKET_COLUMNS``."""
    valid_duration = F.when(is_valid_duration(duration), duration)
    counts = [
        *(F.count_if(valid_duration <= bound) for bound in LATENCY_BUCKET_BOUNDS),
        F.count(valid_duration),
    ]
    return [count.alias(name) for count, name in zip(counts, BUCKET_COLUMNS)]


def interpolate(
    rank: Column, lower: tuple[Column, Column], upper: tuple[Column, Column]
) -> Column:
    """Linearly interpolate the value at ``rank`` between two (bound, cumulative count) points."""
    (lower_bound, lower_count), (upper_bound, upper_count) = lower, upper
    return lower_bound + (upper_bound - lower_bound) * F.try_divide(
        rank - lower_count, upper_count - lower_count
    )


def bucket_quantile(counts: Column, quantile: float) -> Column:
    """Estimate a latency quantile from an array of cumulative bucket counts; null if all are 0.

    A quantile in the +Inf bucket is reported as the highest finite bound.
    """
    rank = F.element_at(counts, -1) * quantile
    bucket_index = F.size(F.filter(counts, lambda count: count < rank))
    edges = F.lit([0.0, *LATENCY_BUCKET_BOUNDS, LATENCY_BUCKET_BOUNDS[-1]])
    lower = edges[bucket_index], F.array_prepend(counts, 0)[bucket_index]
    return interpolate(rank, lower, (edges[bucket_index + 1], counts[bucket_index]))
