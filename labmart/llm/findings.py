"""Join operator findings back to documents while shuffling as little text as possible.

Most documents have no findings, so when the findings are too large to broadcast, the documents are
pre-filtered with a blocked Bloom filter (Putze, Sanders and Singler, 2007). The filter is a
bounded-size table of 64-bit blocks (cells) in which each ``doc_id`` sets a few bits of one block.
Only documents that pass the filter are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.llm.frames import (
    enrich_rows,
    document_key,
    is_broadcastable,
    get_unused_column_name,
)

MAX_CELLS = 2**20
BLOOM_BITS_PER_ID = 4
# Beyond this load, the false positive rate would exceed 20%.
MAX_IDS_PER_BLOOM_BLOCK = 16


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich documents from a materialized table whose first column is a ``document_key``.

    With ``how="inner"``, only documents with findings are returned. The table's size determines
    whether a broadcast, Bloom-filtered or full shuffle join is used; all produce the same rows.
    """
    if (
        is_broadcastable(findings)
        or (count := findings.count()) > MAX_CELLS * MAX_IDS_PER_BLOOM_BLOCK
    ):
        return enrich_rows(documents, document_key(), findings, how)
    ids = findings.select(findings[0]["doc_id"].alias("doc_id"))
    candidates, unmatched = split_by_bloom_filter(
        documents, ids, cells=min(count // 2 + 1, MAX_CELLS)
    )
    enriched = enrich_rows(candidates, document_key(), findings, how)
    if how == "inner":
        return enriched
    _, *value_fields = findings.drop("occurrences").schema
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in value_fields
    }
    return enriched.union(unmatched.drop(*null_columns).withColumns(null_columns))


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame, cells: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and definite non-matches."""
    cell_col = get_unused_column_name(documents, "cell")
    flags_col = get_unused_column_name(documents, "flags")
    cell_index = F.pmod(F.xxhash64("doc_id"), F.lit(cells))
    bitmask = _bloom_bitmask("doc_id")
    bloom_filter = ids.groupBy(cell_index.alias(cell_col)).agg(
        F.bit_or(bitmask).alias(flags_col)
    )
    probed = documents.withColumn(cell_col, cell_index).join(
        F.broadcast(bloom_filter), cell_col, "left"
    )
    may_match = is_true(F.bitwise_not(flags_col).bitwiseAND(bitmask) == 0)
    return probed.filter(may_match).drop(cell_col, flags_col), probed.filter(
        ~may_match
    ).drop(cell_col, flags_col)


def _bloom_bitmask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit(1), key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_ID)
    )
    return reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
