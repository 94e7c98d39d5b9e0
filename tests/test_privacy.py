"""Test pseudonymization and random sampling."""

import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labmart.operators.frames import create_small_df
from labmart.privacy import pseudonymize_patients
from labmart.privacy.pseudonyms import (
    SECRET_CONF_KEY,
    PseudonymCollisionError,
    min_unique_prefix_length,
)
from labmart.privacy.sampling import sample_without_replacement
from tests.support import collect_sorted_rows, settings

# Dummy secret, for tests only.
SECRET = "correct horse battery staple"


def test_pseudonyms_are_deterministic_per_secret(spark, awkward):
    rows = pseudonymize_patients(spark, awkward, SECRET).collect()
    for row in rows:
        digest = hmac.digest(SECRET.encode(), row.patient_ref.encode(), "sha256").hex()
        assert row.pseudonym == f"anon_{digest[:10]}"
    with settings(spark, {SECRET_CONF_KEY: SECRET}):
        assert set(pseudonymize_patients(spark, awkward).collect()) == set(rows)
    other_secret_rows = pseudonymize_patients(spark, awkward, SECRET + "!").collect()
    for column in ("pseudonym", "patient_id"):
        assert len({row[column] for row in rows + other_secret_rows}) == 2 * len(rows)


def test_pseudonymization_requires_secret(spark, awkward):
    with settings(spark, {SECRET_CONF_KEY: ""}), pytest.raises(
        ValueError, match="need a secret"
    ):
        pseudonymize_patients(spark, awkward)


@pytest.mark.parametrize(
    ("shared", "digits"), [(9, 10), (10, 11), (17, 18), (34, 35), (35, None)]
)
def test_pseudonyms_use_shortest_unique_prefix(spark, shared, digits):
    digests = ["a" * 64, ("a" * shared).ljust(64, "b"), ("a" * 9).ljust(64, "c")]
    df = create_small_df(spark, zip(digests), "digest string")
    if digits:
        assert min_unique_prefix_length(df) == digits
    else:
        with pytest.raises(PseudonymCollisionError):
            min_unique_prefix_length(df)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(10_000)
    sample = collect_sorted_rows(sample_without_replacement(df, "id", 1_000, seed=1))
    assert [rank for rank, _ in sample] == list(range(1, 1_001))
    assert (
        collect_sorted_rows(
            sample_without_replacement(
                df.orderBy(F.desc("id")).repartition(7), "id", 1_000, seed=1
            )
        )
        == sample
    )
    assert all(
        65 < count < 135
        for count in Counter(row_id // 1_000 for _, row_id in sample).values()
    )
    other_sample = collect_sorted_rows(
        sample_without_replacement(df, "id", 1_000, seed=2)
    )
    assert (
        65
        < len({row_id for _, row_id in sample} & {row_id for _, row_id in other_sample})
        < 135
    )
