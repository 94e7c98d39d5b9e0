"""Join helpers that broadcast small inputs and fall back to a shuffle join for large ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.files import estimate_input_bytes

SMALL_BYTES = 8 * 1024**2
MAX_BROADCAST_KEY_BYTES = 64 * 1024**2
ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    Spark estimates a join's size as the product of its inputs, so without the hint it would shuffle
    a large table to join it with two already joined rule tables. ``lookup_df`` must not have more
    rows than its input files.
    """
    return (
        F.broadcast(lookup_df)
        if estimate_input_bytes(lookup_df) <= SMALL_BYTES
        else lookup_df
    )


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` and add a broadcast hint if they are small enough."""
    return (
        F.broadcast(keys.distinct()) if _can_broadcast_keys(keys) else keys.distinct()
    )


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``keys``, preserving column order."""
    return rows.join(broadcast_keys_if_small(keys), keys.columns, "left_anti").select(
        rows.columns
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table by ``keys`` before a join. Non-matching rows may still be returned.

    Spark cannot broadcast the preserved side of an outer or anti join, so looking up a small batch
    would shuffle the whole table. If the keys are small enough, a broadcast semi join filters the
    table during the scan instead.
    """
    if estimate_input_bytes(df) <= SMALL_BYTES or not _can_broadcast_keys(keys):
        return df
    broadcast_keys = F.broadcast(keys.distinct())
    return df.join(broadcast_keys, keys.columns, "left_semi").select(df.columns)


def _can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether ``keys`` is small enough to broadcast.

    Keys from small files always qualify. Otherwise a Spark job measures their size, so they should
    be cheap to read.
    """
    if estimate_input_bytes(keys) <= SMALL_BYTES:
        return True
    row_bytes = F.octet_length(F.concat_ws("", *keys.columns)) + ROW_OVERHEAD_BYTES
    return (keys.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_KEY_BYTES
