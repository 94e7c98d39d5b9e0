"""Streaming jobs over file feeds. All keep late data and resume with exactly-once semantics."""

from labmart.streaming.alerts import stream_red_flag_alerts
from labmart.streaming.metrics import stream_ingest_totals, stream_latest_metrics
from labmart.streaming.patients import stream_patient_changes
from labmart.streaming.requests import (
    stream_latency_histogram,
    stream_request_counts,
    stream_request_rate,
)
from labmart.streaming.submissions import stream_deficiency_frequency, stream_ingest

__all__ = [
    "stream_deficiency_frequency",
    "stream_ingest",
    "stream_ingest_totals",
    "stream_latency_histogram",
    "stream_latest_metrics",
    "stream_patient_changes",
    "stream_red_flag_alerts",
    "stream_request_counts",
    "stream_request_rate",
]
