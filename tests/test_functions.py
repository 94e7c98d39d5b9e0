"""Test column expressions against hand-calculated expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from uuid import UUID

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions import dates, scoring
from labmart.functions.identifiers import derive_uuid
from labmart.functions.numbers import rounded_percent
from labmart.functions.requests import bucket_quantile
from labmart.functions.text_forms import cast_error, cast_to_field_type
from labmart.schemas import AMOUNT, Field
from tests.support import collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    return lambda *columns: collect_sorted_rows(
        spark.range(1, numPartitions=1).select(*columns)
    )[0]


def make_amount_literals(*numbers) -> list[Column]:
    return [F.lit(number).cast(AMOUNT) for number in numbers]


@pytest.mark.parametrize(
    ("band", "bounds", "value", "status", "flagged", "gap"),
    [
        ((70, 90), (50, 126), "70", "OPTIMAL", False, None),
        ((70, 90), (50, 126), "90", "OPTIMAL", False, None),
        ((70, 90), (50, 126), "50", "BELOW_OPTIMAL", False, "20"),
        ((70, 90), (50, 126), "49.999", "BELOW_OPTIMAL", True, "20.001"),
        ((70, 90), (50, 126), "126", "ABOVE_OPTIMAL", False, "36"),
        ((70, 90), (None, 126), "126.001", "ABOVE_OPTIMAL", True, "36.001"),
        ((0, 1), (None, 10), "-0.4", "BELOW_OPTIMAL", False, "0.4"),
        ((5, None), (None, None), "6", "OPTIMAL", False, None),
        ((5, None), (None, None), "7", "ABOVE_OPTIMAL", False, None),
        ((None, 3), (None, None), "-1", "BELOW_OPTIMAL", False, None),
        ((10, 5), (None, None), "7", "BELOW_OPTIMAL", False, "3"),
        ((70, 90), (50, 126), None, None, False, None),
    ],
)
def test_scoring_uses_optimal_band_and_red_flag_bounds(
    evaluate, band, bounds, value, status, flagged, gap
):
    assert evaluate(
        scoring.optimality_status(*make_amount_literals(value, *band)),
        scoring.is_red_flag(*make_amount_literals(value, *bounds)),
        scoring.distance_from_band(*make_amount_literals(value, *band)),
    ) == (status, flagged, gap and Decimal(gap))


def test_scores_round_half_even_and_percentages_round_half_up(spark):
    numerator = F.col("part")
    denominator = F.col("id")
    counts_df = spark.range(1, 321).withColumn(
        "part", F.explode(F.sequence(F.lit(0), denominator))
    )
    score_column = scoring.report_totals(denominator, numerator, F.lit(0))[
        "optimality_score"
    ]
    rounded_df = counts_df.select(
        numerator, denominator, score_column, rounded_percent(numerator, denominator)
    )
    for k, n, score, percent in rounded_df.collect():
        assert score == round(Fraction(100 * k, n), 2)
        assert percent == Fraction((2000 * k + n) // (2 * n), 10)


def test_ages_are_bucketed_by_decade(evaluate):
    ages = (None, 0, 39, 40, 120)
    bands = evaluate(*(scoring.age_band(F.lit(age).cast("smallint")) for age in ages))
    assert bands == ("unknown", "0-9", "30-39", "40-49", "120-129")


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (date(2021, 1, 3), (20210103, 2021, 1, 1, "January", 53, 3, True)),
        (date(2024, 12, 30), (20241230, 2024, 4, 12, "December", 1, 30, False)),
    ],
)
def test_date_attributes_use_iso_week_and_calendar_year(evaluate, day, expected):
    attributes = dates.calendar_attributes(F.lit(day)).values()
    assert evaluate(dates.date_key(F.lit(day)), *attributes) == expected


@pytest.mark.parametrize(
    ("micros", "expected"),
    [
        (0, (0, 0)),
        (1, (0, 1)),
        (10_000_000, (1, 1)),
        (-1, (-1, 0)),
        (-10_000_001, (-2, -1)),
    ],
)
def test_period_rounding_is_consistent_before_and_after_epoch(
    evaluate, micros, expected
):
    ts = F.timestamp_micros(F.lit(micros))
    assert evaluate(dates.floor_period(ts, 10), dates.ceil_period(ts, 10)) == expected


def test_derived_ids_are_valid_uuids_that_depend_on_table_and_key(evaluate):
    keys = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "1")]
    ids = evaluate(*(derive_uuid(table, F.lit(key)) for table, key in keys))
    assert ids[0] == ids[1] and len(set(ids)) == 3
    assert all(
        str(UUID(derived_id)) == derived_id and UUID(derived_id).version == 8
        for derived_id in ids
    )


@pytest.mark.parametrize(
    ("kind", "text", "value", "fault"),
    [
        (AMOUNT, "2.00025", Decimal("2.0003"), None),
        (AMOUNT, "-2.00025", Decimal("-2.0003"), None),
        (AMOUNT, "1.0000" + "4" + "9" * 60, Decimal(1), None),
        (AMOUNT, "99999999.99995", None, "overflow"),
        (AMOUNT, "9" * 60, None, "overflow"),
        (AMOUNT, "1e3", None, "malformed"),
        (AMOUNT, "1\n", None, "malformed"),
        ("smallint", "+0032767", 32767, None),
        ("smallint", "32768", None, "overflow"),
        ("smallint", "3.0", None, "malformed"),
        ("boolean", "True", None, "malformed"),
        ("date", "2024-02-29", date(2024, 2, 29), None),
        ("date", "2025-02-29", None, "malformed"),
        ("timestamp", "2025-06-01T00:00:00Z", datetime(2025, 6, 1, tzinfo=UTC), None),
        ("timestamp", "2025-06-01T00:00:00", None, "malformed"),
        ("string", "🩸🩸", "🩸🩸", None),
        ("string", "ab ", None, "too_long"),
        ("uuid", None, None, None),
    ],
)
def test_string_casts_require_exact_format(evaluate, kind, text, value, fault):
    field = Field("column", kind, max_length=2)
    raw_column = F.lit(text).cast("string")
    assert evaluate(
        cast_to_field_type(field, raw_column), cast_error(field, raw_column)
    ) == (value, fault)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([0] * 5 + [50, 90] + [100] * 8, 0.375),
        ([20] * 15, 0.00475),
        ([19] * 14 + [20], 0.005),
        ([0] * 13 + [90, 100], 10),
        ([0] * 15, None),
    ],
)
def test_quantile_is_interpolated_within_bucket(evaluate, counts, expected):
    assert evaluate(bucket_quantile(F.lit(counts), 0.95)) == (pytest.approx(expected),)
