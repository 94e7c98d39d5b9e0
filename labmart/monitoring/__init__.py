"""Platform monitoring metrics: data volumes, request rates, latency and availability."""

from labmart.monitoring.dashboard import overview_dashboard, volume_over_time
from labmart.monitoring.history import (
    counter_totals_across_restarts,
    database_outages,
    red_flag_band_periods,
    scrape_availability,
)
from labmart.monitoring.rates import (
    counter_rates,
    latency_p95_by_path,
    request_rate_by_path,
)
from labmart.monitoring.request_log import (
    latency_histogram,
    request_counts,
    request_log_dashboard,
    sample_request_counters,
)
from labmart.monitoring.volumes import (
    ingest_running_totals,
    platform_stats,
    scrape_store_gauges,
)

__all__ = [
    "counter_rates",
    "counter_totals_across_restarts",
    "database_outages",
    "ingest_running_totals",
    "latency_histogram",
    "latency_p95_by_path",
    "overview_dashboard",
    "platform_stats",
    "red_flag_band_periods",
    "request_counts",
    "request_log_dashboard",
    "request_rate_by_path",
    "sample_request_counters",
    "scrape_availability",
    "scrape_store_gauges",
    "volume_over_time",
]
