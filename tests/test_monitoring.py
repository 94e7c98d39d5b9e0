"""Test rates and panels against hand-calculated values, and gauges when the store is unavailable."""

import pytest

from labmart.monitoring.rates import LATENCY_BUCKET_METRIC, sliding_rates
from labmart.queries import QUERIES
from tests.support import timestamp_at, collect_sorted_rows


@pytest.mark.parametrize(
    ("samples", "rates"),
    [
        ({5: 100, 15: 110, 25: 120, 35: 130, 45: 140, 55: 150}, [1.0]),
        ({5: 100, 15: 110, 25: 120, 35: 5, 45: 15, 55: 25}, [0.9]),
        ({45: 2, 55: 12}, [17 / 60]),
        ({11: 100, 21: 110}, [20 / 60]),
        ({-1: 1e300, 0: 7, 60: 13, 61: 0}, [0.1]),
        ({10: 4, 50: 4}, [0.0]),
        ({-5: 1, 55: 2}, []),
        ({0: 1e17, 30: 2, 60: 5}, [5 / 60]),
        ({-9: 2e17, 0: 1e17, 10: 2, 20: 4, 30: 3, 40: 1, 60: 5}, [12 / 60]),
    ],
    ids="steady restart new short-lived range-ends flat one-sample huge many-restarts".split(),
)
def test_sliding_rate_for_first_minute(tables_of, samples, rates):
    sample_rows = [
        dict(metric="m", instance="i", ts=timestamp_at(s), value=v)
        for s, v in samples.items()
    ]
    rates_df = sliding_rates(
        tables_of(metric_samples=sample_rows * 2).read("metric_samples"), 60
    )
    actual = [
        rate
        for ts, rate in collect_sorted_rows(rates_df, "ts", "rate")
        if ts == timestamp_at(60)
    ]
    assert actual == pytest.approx(rates)


def make_metric_samples(
    metric: str, values: dict[float, float | None], instance: str = "i", **labels
):
    series = dict(metric=metric, instance=instance, **labels)
    return [
        dict(series, ts=timestamp_at(seconds), value=value)
        for seconds, value in values.items()
    ]


def test_latency_panel_interpolates_within_p95_bucket(spark, folder_of):
    histograms = {
        "/within": {"0.1": 90, "0.5": 100, "+Inf": 100},
        "/lowest": {"2": 100, "10": 100, "+Inf": 100},
        "/beyond": {"1": 10, "+Inf": 100},
        "/sagging": {"1": 90, "2": 50, "3": 100, "+Inf": 100},
        "/idle": {"1": 0, "+Inf": 0},
        "/no-total": {"1": 100},
    }
    sample_rows = [
        sample
        for path, buckets in histograms.items()
        for le, count in buckets.items()
        for sample in make_metric_samples(
            LATENCY_BUCKET_METRIC, {0: 0, 300: count}, path=path, le=le
        )
    ]
    panel_rows = collect_sorted_rows(
        QUERIES["latency_p95_by_path"](spark, folder_of(metric_samples=sample_rows))
    )
    assert {ts for _, ts, _ in panel_rows} == {timestamp_at(300)}
    assert {path: seconds for path, _, seconds in panel_rows} == pytest.approx(
        {"/within": 0.3, "/lowest": 1.9, "/beyond": 1, "/sagging": 2.5, "/idle": None}
    )


def test_request_panel_windows_exclude_start_and_include_end(spark, folder_of):
    request_specs = [(0, "/", 0.1), (0, "/", 0.1), (1, "/", None), (2, "/Health", 11.0)]
    requests = [
        dict(request_id=n, ts=timestamp_at(0), path=path, duration_s=duration)
        for n, path, duration in request_specs
    ]
    panel_rows = collect_sorted_rows(
        QUERIES["request_log_dashboard"](spark, folder_of(http_requests=requests))
    )
    assert panel_rows == [
        (
            route,
            timestamp_at(tick),
            pytest.approx((tick < 60) * count / 60),
            pytest.approx(p95),
        )
        for route, count, p95 in (("/", 2, 0.075 + 0.95 * 0.025), ("other", 1, 10))
        for tick in range(0, 300, 10)
    ]


def test_hourly_totals_handle_counter_resets(spark, folder_of):
    values_with_reset = {0: 10, 3_599: 14, 3_600: 3, 3_601: float("nan"), 3_602: 5}
    sample_rows = make_metric_samples("ingestions_total", values_with_reset) * 2
    sample_rows += make_metric_samples(
        "ingestions_total", {0: 7, 3_700: 7}, instance="j"
    )
    sample_rows += make_metric_samples("ingestions_total", {0: 0, 9: 99}, path="/")
    sample_rows += make_metric_samples("red_flags_total", {0: 1})
    totals_df = QUERIES["counter_totals_across_restarts"](
        spark, folder_of(metric_samples=sample_rows)
    )
    assert collect_sorted_rows(totals_df) == [
        ("ingestions_total", timestamp_at(0), 4, 0, 1),
        ("ingestions_total", timestamp_at(3_600), 5, 1, 2),
    ]


def test_dashboard_covers_exactly_last_30_minutes(spark, folder_of):
    data_dir = folder_of(
        metric_samples=make_metric_samples("unrelated", {1_800: None})
        + make_metric_samples(
            "oltp_analyses_total", {-0.001: 1, 0: 2, 9: 3, 10: float("nan")}
        )
        + make_metric_samples("oltp_biomarker_results_total", {9: 30, 10: 40})
        + make_metric_samples("ingestions_total", {-0.001: 5})
        + make_metric_samples("redflag_rate", {0: 0.3, 5: None})
        + make_metric_samples("redflag_rate", {0: 0.6}, instance="j")
        + make_metric_samples("pg_up", {-1: 1, 0: 1, 5: 1, 6: 1, 7: 0, 8: None}) * 2
    )
    assert collect_sorted_rows(QUERIES["overview_dashboard"](spark, data_dir)) == [
        ("oltp_analyses_total", "i", timestamp_at(9), 3, None),
        ("pg_up", "i", timestamp_at(7), 0, "DOWN"),
        ("redflag_rate", "i", timestamp_at(0), 0.3, "orange"),
        ("redflag_rate", "j", timestamp_at(0), 0.6, "red"),
    ]
    assert collect_sorted_rows(QUERIES["volume_over_time"](spark, data_dir)) == [
        ("i", timestamp_at(0), 2, None),
        ("i", timestamp_at(9), 3, 30),
        ("i", timestamp_at(10), None, 40),
    ]
    assert collect_sorted_rows(QUERIES["scrape_availability"](spark, data_dir)) == [
        ("i", "pg_up", timestamp_at(-3_600), 1, 0, 1, "UP"),
        ("i", "pg_up", timestamp_at(0), 4, 1, 0.75, "DOWN"),
    ]
