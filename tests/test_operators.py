"""Test block-wise operators against pure Python reference implementations."""

from collections import Counter
from functools import cache
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from labmart.operators.frames import create_small_df, upsert_rows
from labmart.operators.lineage import materialize
from labmart.operators.medians import exact_medians, histogram_medians
from labmart.operators.numbering import assign_surrogate_keys
from labmart.operators.sequences import (
    build_cumulative_grid,
    with_running_sums,
    find_consecutive_runs,
)
from labmart.operators.spelling import join_by_edit_distance
from tests.support import collect_sorted_rows

GROUP_KEYS = ["hot", "hot", "hot", "cold", None]


def group_rows_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    return {key: sorted(row[1:] for row in rows if row[0] == key) for key in GROUP_KEYS}


def generate_series(seed: int, values: range) -> list[tuple]:
    """Generate (group key, position, value) rows with unique positions in each group."""
    rng = Random(seed)
    return [
        (rng.choice(GROUP_KEYS), position, rng.choice(values))
        for position in rng.sample([*range(-40, 60), *range(200, 260)], 120)
    ]


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    keyed_rows = collect_sorted_rows(assign_surrogate_keys(df, ["id"], "key", after=7))
    assert sorted(key for _, key in keyed_rows) == list(range(8, 5_008))
    assert (
        collect_sorted_rows(
            assign_surrogate_keys(df.repartition(11), ["id"], "key", after=7)
        )
        == keyed_rows
    )


def test_rows_can_reserve_key_ranges(spark):
    df = spark.range(500).withColumn("wanted", F.col("id") % 7 + 1)
    key_ranges = collect_sorted_rows(
        assign_surrogate_keys(df, ["id"], "last", after=2, size="wanted")
    )
    keys = [
        last_key - offset for _, size, last_key in key_ranges for offset in range(size)
    ]
    assert sorted(keys) == list(range(3, len(keys) + 3))


def test_surrogate_key_assignment_handles_empty_input(spark):
    empty_df = materialize(spark.range(0), "test")
    assert assign_surrogate_keys(empty_df, ["id"], "key").collect() == []


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_running_sums_carry_across_blocks(spark, block_size):
    rows = generate_series(1, range(-3, 9))
    df = create_small_df(spark, rows, "key string, place int, n bigint")
    sums_df = with_running_sums(
        df, ["key"], "place", F.floor(F.col("place") / block_size), ["n"]
    )
    assert Counter(
        collect_sorted_rows(sums_df, "key", "place", "n_so_far", "n_in_all")
    ) == Counter(
        (
            key,
            position,
            sum(n for p, n in group if p <= position),
            sum(n for _, n in group),
        )
        for key, group in group_rows_by_key(rows).items()
        for position, _ in group
    )


@pytest.mark.parametrize("spread", [3, 40, 10_000])
def test_medians_are_exact(spark, spread):
    rng = Random(spread)
    keys = [*GROUP_KEYS * 40, *map(str, range(20))]
    rows = [(rng.choice(keys), 900 + rng.randint(-spread, spread)) for _ in range(500)]
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}
    expected = {(key, len(values), median(values)) for key, values in groups.items()}
    df = create_small_df(spark, rows, "key string, value int")
    assert set(collect_sorted_rows(exact_medians(df, ["key"]))) == expected
    counts_df = df.groupBy("key", "value").count()
    assert set(collect_sorted_rows(histogram_medians(counts_df, ["key"]))) == expected


@pytest.mark.parametrize("block_size", [1, 5, 16, 1_000])
def test_consecutive_runs_are_merged_across_blocks(spark, block_size):
    rows = generate_series(2, range(10))
    df = create_small_df(spark, rows, "key string, place int, value int")
    df = df.withColumn("high", F.col("value") > 1)
    expected = []
    for key, group in group_rows_by_key(rows).items():
        runs = [
            (is_high, list(run))
            for is_high, run in groupby(group, lambda row: row[1] > 1)
        ]
        next_starts = [*(run[0][0] for _, run in runs[1:]), None]
        for (is_high, run), next_start in zip(runs, next_starts):
            peak = max(value for _, value in run)
            expected.append(
                (key, is_high, run[0][0], run[-1][0], len(run), peak, next_start)
            )
    runs_df = find_consecutive_runs(
        df, ["key"], "high", "place", F.floor(F.col("place") / block_size)
    )
    assert Counter(collect_sorted_rows(runs_df)) == Counter(expected)


@pytest.mark.parametrize("block_ticks", [1, 10, 1_000])
def test_cumulative_grid_forward_fills_empty_ticks_and_blocks(spark, block_ticks):
    rows = generate_series(3, range(1, 4))
    df = create_small_df(spark, rows, "key string, tick bigint, n bigint")
    grid_df = build_cumulative_grid(df, ["key"], ["n"], F.lit(300), block_ticks)
    assert Counter(collect_sorted_rows(grid_df)) == Counter(
        (key, tick, sum(n for event_tick, n in group if event_tick <= tick))
        for key, group in group_rows_by_key(rows).items()
        for tick in range(group[0][0], 301)
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    @cache
    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = Random(4)
    texts, words = (
        {"".join(rng.choices("aβ🩸", k=rng.randrange(10))) for _ in range(size)}
        for size in (150, 40)
    )
    matches_df = join_by_edit_distance(
        create_small_df(spark, zip(texts), "text string"),
        create_small_df(spark, zip(words), "word string"),
        max_edits,
    )
    assert set(collect_sorted_rows(matches_df)) == {
        (a, b, levenshtein(a, b))
        for a in texts
        for b in words
        if levenshtein(a, b) <= max_edits
    }


def test_upsert_matches_null_keys(spark):
    target_df = create_small_df(spark, [(None, 1), ("a", 1)], "key string, n int")
    updates_df = create_small_df(spark, [(None, 2), ("b", None)], "key string, n int")
    assert collect_sorted_rows(upsert_rows(target_df, updates_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]
