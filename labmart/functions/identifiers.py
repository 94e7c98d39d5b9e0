"""Deterministic row IDs that are stable across task and job retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_hex(digest: Column) -> Column:
    """Format the first 30 digits of a hex digest as a version 8 (custom) UUID."""
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-8"),
        digest.substr(13, 3),
        F.lit("-8"),
        digest.substr(16, 3),
        F.lit("-"),
        digest.substr(19, 12),
    )


def derive_uuid(namespace: str, *key_parts: Column) -> Column:
    """Derive a UUID from a natural key. Parts must be non-null; only the last may be free text."""
    return uuid_from_hex(F.md5(F.concat_ws("/", F.lit(namespace), *key_parts)))
