"""Corpus-wide deduplication of repeated multi-line passages.

A sliding window of three consecutive lines is hashed to 128 bits at each position. The first
occurrence of each hash is found across all documents, and the lines covered by later occurrences
are merged into spans and removed. Only hashes and positions are shuffled to find the duplicates.
Hot keys, such as a window shared by a third of the corpus, are handled by map-side aggregation and
a salted join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.llm.findings import join_findings
from labmart.llm.frames import (
    document_key,
    skew_join_lookup,
    merge_intervals,
    get_unused_column_name,
)
from labmart.operators.lineage import materialize

WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from each ``text`` the lines covered by a window that occurred earlier in the corpus.

    Lines are split on line feeds and compared exactly. Blank lines do not count towards a window,
    but are removed if they lie inside a removed window. Occurrences are ordered by ``doc_id``
    (nulls first), then by line number, so duplicates within a document are removed too. A line is
    removed if any later occurrence covers it, even if it also belongs to a first occurrence.

    Returns every row with the deduplicated ``text``, the original ``n_lines``, ``removed_lines``
    and ``removed_spans`` (zero-based line numbers, end exclusive), overwriting existing columns of
    those names. A null text stays null and has no lines, and a text with every line removed becomes
    empty. Different texts with the same id are ordered by their hash. Rows with the same id and
    text are treated as one document and get the same result. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1.")
    windows = materialize(_hash_line_windows(documents, window_size), "windows")
    position = F.struct("document", "start")
    repeated = materialize(
        windows.groupBy("lines")
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1),
        "repeated-windows",
    )
    duplicates = skew_join_lookup(windows, repeated, "lines").filter(
        position != F.col("first")
    )
    removals = merge_intervals(duplicates, "document").toDF(
        "document", "removed_spans", "removed_lines"
    )
    return _remove_marked_lines(
        join_findings(documents, materialize(removals, "removals"))
    )


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window: its ``document``, ``start``, ``end`` and ``lines`` hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("low"), F.xxhash64(F.lit(1), line).alias("high")
        is_blank = F.btrim(line, F.lit(WHITE_SPACE)) == ""
        return F.when(~is_blank, F.struct(line_number.alias("number"), *hashes))

    def build_window(first_line: Column, index: Column) -> Column:
        lines = [F.col("filled")[index + offset] for offset in range(window_size)]
        hashes = [
            F.xxhash64(*(line[half] for line in lines)).alias(half)
            for half in ("low", "high")
        ]
        return F.struct(
            first_line["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("end"),
            F.struct(*hashes).alias("lines"),
        )

    non_blank_lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    start_lines = F.slice(
        "filled", 1, F.greatest(F.size("filled") - (window_size - 1), F.lit(0))
    )
    return documents.select(
        document_key().alias("document"), non_blank_lines.alias("filled")
    ).select("document", F.inline(F.transform(start_lines, build_window)))


def _remove_marked_lines(documents: DataFrame) -> DataFrame:
    lines_col = get_unused_column_name(documents, "lines")
    lines = F.col(lines_col)
    spans = F.col("removed_spans")
    removed = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduplicated_text = F.array_join(
        F.transform(remaining, lambda index: lines[index]), "\n"
    )
    output_columns = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "removed_lines": F.coalesce("removed_lines", F.lit(0)),
        "removed_spans": F.coalesce(spans, F.array()),
    }
    return (
        documents.withColumn(lines_col, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )
