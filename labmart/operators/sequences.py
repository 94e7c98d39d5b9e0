"""Skew-resistant window calculations over groups too large for one task.

A window function processes each partition in a single task. These operators split each group into
ordered blocks, process the blocks in parallel, and exchange only one or two summary rows per block.
``block`` must be non-decreasing with respect to the ordering column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import floor_div, is_true


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a running sum ``<column>_so_far`` and group total ``<column>_in_all`` for each column.

    ``order_by`` must be non-null and unique within a group.
    """
    df = df.withColumn("_block", block)
    across_blocks_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = across_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = across_blocks_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        df.groupBy(*keys, "_block")
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select(
            *keys,
            "_block",
            *(F.sum(column).over(preceding_window).alias(column) for column in columns),
            *(
                F.sum(column).over(full_window).alias(f"{column}_in_all")
                for column in columns
            ),
        )
    )
    # Offset rows have a null ordering value, so they sort first and seed each block's running sums.
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(F.asc_nulls_first(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{column}_so_far": F.sum(column).over(running_window) for column in columns
    }
    group_totals = {
        f"{column}_in_all": F.first(f"{column}_in_all").over(running_window)
        for column in columns
    }
    return (
        df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(running_sums | group_totals)
        .filter(F.col(order_by).isNotNull())
        .drop("_block")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], state_column: str, order_by: str, block: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in the same state (gaps and islands).

    Each run has its ``first`` and ``last`` ``order_by`` values, its ``length``, the maximum
    ``value`` as ``peak``, and the next row's ``order_by`` value as ``following``, which is null at
    the end of the group.
    """
    within_block_window = Window.partitionBy("_block", *keys).orderBy(order_by)
    is_segment_start = ~F.col(state_column).eqNullSafe(
        F.lag(state_column).over(within_block_window)
    )
    segments = (
        df.withColumn("_block", block)
        .withColumns(
            {
                "_starts": is_segment_start,
                "following": F.lead(order_by).over(within_block_window),
            }
        )
        .withColumn("_piece", F.count_if("_starts").over(within_block_window))
        .groupBy(*keys, "_block", "_piece", state_column)
        .agg(
            F.min(order_by).alias("first"),
            F.max(order_by).alias("last"),
            F.count("*").alias("length"),
            F.max("value").alias("peak"),
            F.max_by("following", order_by).alias("following"),
        )
    )
    # Only a block's first and last segments can be part of a longer run. Each interior segment gets
    # its own window partition, so a flapping state cannot skew the task that merges the boundaries.
    is_first_segment = F.col("_piece") == 1
    interior_key = F.when(
        ~is_first_segment & F.col("following").isNotNull(), F.col("first")
    )
    merge_window = Window.partitionBy(*keys, "_inner").orderBy("first")
    continues_run = is_first_segment & is_true(
        F.col(state_column) == F.lag(state_column).over(merge_window)
    )
    following = F.coalesce("following", F.lead("first").over(merge_window))
    return (
        segments.withColumn("_inner", interior_key)
        .withColumns({"_starts": ~continues_run, "following": following})
        .withColumn("_run", F.count_if("_starts").over(merge_window))
        .groupBy(*keys, "_inner", "_run", state_column)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.max("peak").alias("peak"),
            F.max_by("following", "first").alias("following"),
        )
        .drop("_inner", "_run")
    )


def build_cumulative_grid(
    increments: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    last_tick: Column,
    block_ticks: int = 360,
) -> DataFrame:
    """Compute running totals of ``columns`` at every ``tick`` from group start to ``last_tick``.

    ``increments`` has one row per group and tick with activity. Missing ticks are forward-filled
    per block, so a long gap is distributed across many tasks.
    """
    tick, block = F.col("tick"), F.col("_block")
    increments = increments.withColumn("_block", floor_div(tick, block_ticks))
    across_blocks_window = Window.partitionBy(*keys).orderBy("_block")
    next_active_block = F.coalesce(
        F.lead(block).over(across_blocks_window), floor_div(last_tick, block_ticks)
    )
    block_offsets = (
        increments.groupBy(*keys, "_block")
        .agg(*(F.sum(column).alias(column) for column in columns))
        .withColumns(
            {"_until": next_active_block}
            | {c: F.sum(c).over(across_blocks_window) for c in columns}
        )
        .filter(F.col("_until") > block)
        .withColumn("_block", F.explode(F.sequence(block + 1, "_until")))
        .withColumn("tick", block * block_ticks)
        .drop("_until")
    )
    # An offset row can share its tick with an increment. The range frame sums both, and only the
    # second row has any ticks to fill.
    within_block_window = Window.partitionBy("_block", *keys).orderBy("tick")
    next_change_tick = F.coalesce(
        F.lead(tick).over(within_block_window), (block + 1) * block_ticks
    )
    fill_until = F.least(next_change_tick - 1, last_tick)
    return (
        increments.unionByName(block_offsets)
        .withColumns(
            {"_until": fill_until}
            | {c: F.sum(c).over(within_block_window) for c in columns}
        )
        .filter(F.col("_until") >= tick)
        .select(*keys, F.explode(F.sequence(tick, "_until")).alias("tick"), *columns)
    )
