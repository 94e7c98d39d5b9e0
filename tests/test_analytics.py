"""Test approximate aggregates against exact results, and trimming against a Python reference."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import mean, variance

import pytest

from labmart.analytics import approx_distinct_patients, approx_value_quantiles
from labmart.analytics.cohorts import compute_risk_scores
from labmart.analytics.intervals import compute_trimmed_intervals
from labmart.definitions import expand_includes
from labmart.operators.frames import create_small_df
from tests.support import get_data_dir, collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def data(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_dir(request.param)


def query_measurements(data_dir: str, select_sql: str) -> list[tuple]:
    table = run_sql(
        data_dir, expand_includes(f"WITH\n-- include measurements\n{select_sql}")
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = query_measurements(
        data,
        "SELECT biomarker, sex, list(value ORDER BY value) FROM measurements"
        " WHERE value IS NOT NULL GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_value_quantiles(spark, data))
    }
    assert len(estimates) == len(groups)
    for biomarker, sex, values in groups:
        count, *quantiles = estimates[biomarker, sex]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.025, 0.5, 0.975), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = count / 1_000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_patient_counts_are_within_tolerance(spark, data):
    exact_rows = query_measurements(
        data,
        "SELECT biomarker, date_trunc('month', report_date)::DATE AS month, count(*),"
        " count(DISTINCT patient_id), count(DISTINCT patient_id) FILTER (status = 'BELOW_OPTIMAL')"
        " FROM measurements GROUP BY biomarker, ROLLUP (month)",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_distinct_patients(spark, data))
    }
    assert len(estimates) == len(exact_rows)
    for biomarker, month, measurement_count, *patient_counts in exact_rows:
        assert estimates[biomarker, month][0] == measurement_count
        for estimate, exact in zip(estimates[biomarker, month][1:], patient_counts):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def trim_outliers_iteratively(values: list[Decimal]) -> tuple:
    retained, iterations = [Fraction(value) for value in values], 0
    while len(retained) > 1:
        sample_mean, max_squared_deviation = mean(retained), 9 * variance(retained)
        inliers = [
            value
            for value in retained
            if (value - sample_mean) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return len(values), len(retained), iterations, min(retained), max(retained)


@pytest.mark.parametrize("cells", [3, 65_536])
def test_outlier_trimming_is_exact_regardless_of_cell_count(spark, cells):
    rng = Random(5)
    samples = {
        "heavy tails": [
            rng.choice([-1, 1]) * rng.paretovariate(1.5) for _ in range(400)
        ],
        "exactly on the limit": [0.1, 0.3, *[0.2] * 17],
        "just past the limit": [0.1, 0.3, *[0.2] * 18],
        "extremes": [-99_999_999.9999, 99_999_999.9999, *range(40)],
        "alone": [7],
    }
    samples = {
        name: [Decimal(f"{v:.4f}") for v in values] for name, values in samples.items()
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = create_small_df(spark, rows, "biomarker string, value decimal(12,4)")
    trimmed_df = compute_trimmed_intervals(df, cells=cells).drop(
        "kept_mean", "kept_stddev"
    )
    assert collect_sorted_rows(trimmed_df) == sorted(
        (name, *trim_outliers_iteratively(values)) for name, values in samples.items()
    )


def test_cohort_risk_scores_adjust_for_biomarker_mix(spark):
    def make_rows(
        segment: str, biomarker: str, priority: int, below_optimal: int, total: int
    ) -> list[tuple]:
        statuses = ["BELOW_OPTIMAL"] * below_optimal + ["OPTIMAL"] * (
            total - below_optimal
        )
        return [
            (biomarker, priority, "30-39", "F", segment, status) for status in statuses
        ]

    rows = [
        *make_rows("only takes A", "A", 1, below_optimal=60, total=100),
        *make_rows("low in B", "B", 5, below_optimal=20, total=20),
        *make_rows("fine in B", "B", 5, below_optimal=0, total=60),
    ]
    columns = (
        "biomarker string, priority int, age_band string, sex string, segment string"
    )
    scores_df = compute_risk_scores(
        create_small_df(spark, rows, f"{columns}, status string")
    )
    assert dict(
        collect_sorted_rows(scores_df.filter("rolled_up >= 6"), "segment", "risk_score")
    ) == pytest.approx(
        {
            None: (5 * 60 + 25) / 6,
            "only takes A": (5 * 60 + 25) / 6,
            "low in B": (5 * 60 + 62.5) / 6,
            "fine in B": (5 * 60 + 6.25) / 6,
        }
    )
