"""Tests for deduplicating three-line windows, using hand-written cases and the reference SQL."""

import duckdb

from labmart.definitions import load_sql_definition
from labmart.llm.queries import deduplicated_lines
from labmart.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, get_data_dir, collect_sorted_rows


def join_lines(chars: str) -> str:
    return "\n".join(chars)


def test_sample_corpus_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table("documents"))
        expected = connection.sql(
            load_sql_definition("deduplicated_lines")
        ).to_arrow_table()
    assert sum(expected["removed_lines"].to_pylist()) > 100
    assert_tables_equal(
        deduplicated_lines(spark, get_data_dir("sf0.01")).toArrow(), expected
    )


def test_merges_and_removes_duplicate_windows_after_first_occurrence(
    spark, nothing_is_small
):
    cases = [
        ("abcde", "abcde"),
        ("xabcdyabc", "xy"),
        ("abxde", "abxde"),
        ("cde", ""),
        ("qb c\td r", "q r"),
        ("stustu", "stu"),
        ("zzzzz", "z"),
        ("      ", "      "),
        ("ABC", "ABC"),
    ]
    rows = [(n, join_lines(original)) for n, (original, _) in enumerate(cases)]
    deduplicated_df = remove_repeated_lines(create_documents_df(spark, rows[::-1]))
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_spans.start", "removed_spans.end"
    )
    assert [row[1] for row in actual] == [join_lines(expected) for _, expected in cases]
    assert actual[1][2:] == ([1, 6], [5, 9])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        *[(3, join_lines("abc"))] * 2,
        (4, long_text),
        (None, long_text),
    ]
    deduplicated_df = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows), "removed_lines")
    )
    assert keeps_clashing_columns(deduplicated_df)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (1, None, 0, 0),
        (2, "", 1, 0),
        *[(3, join_lines("abc"), 3, 0)] * 2,
        (4, "", 30_000, 30_000),
        (None, long_text, 30_000, 0),
    ]


def test_handles_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
