"""Replace source patient references with HMAC pseudonyms that cannot be linked without the secret."""

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.identifiers import uuid_from_hex
from labmart.sources import Transaction, trial_store

DEIDENTIFIED_SUBMISSIONS = "deidentified_submissions"

PSEUDONYM_PREFIX = "anon_"
MIN_DIGITS = 10
MAX_DIGITS = 35

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.labmart.pseudonym.secret"


class PseudonymCollisionError(RuntimeError):
    """Raised when two patient references map to the same pseudonym or ID."""


def hmac_sha256(col: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column.

    This deliberately uses a pandas UDF. With built-in SQL functions, the secret would appear as a
    literal in the query plan, which Spark writes to its event log.
    """
    if not secret:
        raise ValueError(
            f"Pseudonyms need a secret. Pass one, or set {SECRET_CONF_KEY}."
        )
    key = secret.encode()

    @F.pandas_udf("string")
    def hmac_udf(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: hmac.digest(key, value.encode(), "sha256").hex(), "ignore"
        )

    return hmac_udf(col)


def derive_identity_columns(digest: Column, prefix_length: int) -> dict[str, Column]:
    """Derive ``pseudonym`` from the digest's prefix and ``patient_id`` from its suffix."""
    return {
        "pseudonym": F.concat(F.lit(PSEUDONYM_PREFIX), digest.substr(1, prefix_length)),
        "patient_id": uuid_from_hex(digest.substr(-30, 30)),
    }


def min_unique_prefix_length(digests: DataFrame) -> int:
    """Return the shortest prefix length, at least ``MIN_DIGITS``, that keeps ``digest`` unique.

    Ten-digit prefixes start to collide at about a million patients. Only digests that share those
    ten digits can need more, and the longest common prefix is always between adjacent rows in
    sorted order.
    """
    digest = F.col("digest")
    prefix_window = Window.partitionBy(digest.substr(1, MIN_DIGITS)).orderBy(digest)
    colliding_lengths = F.filter(
        F.sequence(F.lit(MIN_DIGITS), F.lit(MAX_DIGITS)),
        lambda length: F.left(digest, length) == F.left(F.col("previous"), length),
    )
    (max_colliding_length,) = (
        digests.withColumn("previous", F.lag(digest).over(prefix_window))
        .filter(F.col("previous").isNotNull())
        .agg(F.max(F.array_max(colliding_lengths)))
        .first()
    )
    if max_colliding_length == MAX_DIGITS:
        raise PseudonymCollisionError(
            "Two patient references share a pseudonym at its full length."
        )
    return MIN_DIGITS if max_colliding_length is None else max_colliding_length + 1


def deidentify(
    tx: Transaction, submissions: DataFrame, secret: str, min_digits: int = MIN_DIGITS
) -> DataFrame:
    """Write pseudonymized submissions and return the pseudonym mapping, which is not persisted.

    Pseudonyms are extended beyond ``min_digits`` only to avoid collisions. IDs are stable, so join
    batches on ``patient_id``, or size ``min_digits`` for the expected final population.
    """
    digest = hmac_sha256(F.col("patient_ref"), secret)
    patients = (
        submissions.filter(F.col("patient_ref").isNotNull())
        .groupBy("patient_ref")
        .agg(F.count_distinct("submission_id").alias("submissions"))
        .withColumn("digest", digest)
    )
    digests = tx.stage(patients.select("digest"))
    identity_cols = derive_identity_columns(
        F.col("digest"), max(min_digits, min_unique_prefix_length(digests))
    )
    if (
        not digests.groupBy(identity_cols["patient_id"])
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise PseudonymCollisionError("Two patient references share an id.")
    tx.replace(
        DEIDENTIFIED_SUBMISSIONS,
        submissions.withColumn("digest", digest)
        .withColumns(
            {
                "patient_ref": identity_cols["pseudonym"],
                "patient_id": identity_cols["patient_id"],
            }
        )
        .drop("digest"),
    )
    return patients.withColumns(identity_cols).select(
        "patient_ref", *identity_cols, "submissions"
    )


def pseudonymize_patients(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Pseudonymize the submissions and return the pseudonym and ID for each patient reference.

    ``secret`` falls back to the ``spark.labmart.pseudonym.secret`` config value. Raises
    ``ValueError`` if neither is set.
    """
    secret = secret or spark.conf.get(SECRET_CONF_KEY, "")
    with trial_store(spark, data_dir).transaction() as tx:
        return deidentify(tx, tx.read("submissions"), secret)
