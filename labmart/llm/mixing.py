"""Resample data sources to target weights using Pareto order sampling (Rosén, 1997).

Each source reaches its target in two steps. First, every document is repeated once for each full
copy of the source that fits in the target. The remainder is then sampled with unequal inclusion
probabilities: documents are ranked by the odds of a uniform draw divided by their inclusion odds,
and selected in rank order until the sample reaches a fixed size. That size is either the remainder
in words or a document count equal to the sum of the inclusion probabilities.

The sampling plan has one row per source, which is enough to compute each document's copy count.
Text is therefore never shuffled, and running sums over a source's ranking are computed in blocks
rather than in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmart.llm.frames import (
    enrich_rows,
    skew_join_lookup,
    get_unused_column_name,
    deterministic_uniform,
)
from labmart.operators.lineage import materialize
from labmart.operators.sequences import with_running_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel rank for documents with inclusion probability 1, lower than any random draw can produce.
ALWAYS_INCLUDED_RANK = -1_000.0


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted or null sources."""
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*map_args), "source"), F.lit(float(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return F.lit([float(weight) for weight in weights])[(row_number - 1) % len(weights)]


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    size_power: float = 0.5,
    fixed_count: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total budget of ``share`` times the corpus size is allocated to sources in proportion to
    ``weight``, an expression over ``source``. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources by weight. ``size`` defaults
    to the word count of ``text``. Inclusion probabilities are proportional to
    ``size ** size_power``, capped at 1.

    Returns every row with ``size``, ``source_size``, ``target``, ``inclusion``, ``copies`` and
    ``taken`` (size times copies), overwriting existing columns with those names. A source's total
    deviates from its target by at most half the size of the document at the cutoff. With
    ``fixed_count``, the document count is exact instead and the target is met only in expectation.

    A null source is treated as a regular source. Null or empty text has size 0 and no copies. Rows
    with the same ``doc_id`` (including null) and size share a random draw, so they are selected or
    skipped together. Empty input returns an empty result. The output is deterministic for a given
    ``seed`` and input rows.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1."
        )
    size = (
        word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    )
    sized_df = documents.withColumn("size", size)
    stratum = F.struct("source")
    draw = deterministic_uniform(F.lit(seed), "doc_id", "size")
    draws = materialize(
        sized_df.select(stratum.alias("stratum"), "size", draw.alias("draw")), "draws"
    )
    quotas = _compute_quotas(draws, weight, share, max_copies, size_power)
    plan = _with_rank_cutoffs(quotas, draws, size_power, fixed_count)

    quota_col = get_unused_column_name(sized_df, "quota")
    quota = F.col(quota_col)
    inclusion = _inclusion_probability(quota["scale"], size_power)
    extra_copy = F.when(_pareto_rank(draw, inclusion) <= quota["cut"], 1).otherwise(0)
    copies = (
        F.when(F.col("size") > 0, quota["whole_copies"] + extra_copy)
        .otherwise(0)
        .cast("int")
    )
    output_columns = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "inclusion": inclusion,
        "copies": copies,
        "taken": F.col("size") * copies,
    }
    enriched_df = enrich_rows(
        sized_df, stratum, plan.withColumnRenamed("quota", quota_col)
    )
    return enriched_df.withColumns(output_columns).drop(quota_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to produce the final mix."""
    copy_col = get_unused_column_name(mixed_df, "copy")
    return mixed_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)


def _compute_quotas(
    draws: DataFrame, weight: Column, share: float, max_copies: int, size_power: float
) -> DataFrame:
    """Compute each source's target, whole copies, remainder and inclusion probability ``scale``."""
    size_classes = draws.groupBy("stratum", "size").agg(
        F.sum("size").alias("cap"), F.count("*").alias("occurrences")
    )
    sources = (
        size_classes.groupBy("stratum")
        .agg(
            F.sum("cap").alias("source_size"), F.sum("occurrences").alias("occurrences")
        )
        .withColumn("source", F.col("stratum.source"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * max_copies)
        .withColumn(
            "total", F.sum("source_size").over(Window.partitionBy()) * float(share)
        )
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(
        _with_water_filling_level(sources, [], "stratum")
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "remainder", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
        .select(
            "stratum",
            "occurrences",
            "source_size",
            "target",
            "whole_copies",
            "remainder",
        ),
        "targets",
    )
    # The expected sample size, summed over size classes, must equal the remainder.
    weighted_classes = (
        size_classes.join(
            targets.select("stratum", F.col("remainder").alias("total")), "stratum"
        )
        .filter(F.col("size") > 0)
        .withColumn("weight", F.col("cap") * F.pow("size", size_power))
    )
    scales = (
        _with_water_filling_level(weighted_classes, ["stratum"], "size")
        .groupBy("stratum")
        .agg(F.max("level").alias("scale"))
    )
    return materialize(targets.join(scales, "stratum", "left"), "quotas")


def _with_water_filling_level(
    df: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add the ``level`` at which ``least(cap, level * weight)`` sums to each group's ``total``.

    Rows reach their caps in ascending order of ``cap / weight``. Each row gives a lower bound on
    the level by assuming that exactly the preceding rows are capped. The level is the maximum of
    these bounds.
    """
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), tiebreaker
    )
    preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_total = F.col("total") - F.coalesce(
        F.sum("cap").over(preceding), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(group_window) - F.coalesce(
        F.sum("weight").over(preceding), F.lit(0)
    )
    lower_bound = F.when(
        F.col("weight") > 0, F.try_divide(remaining_total, remaining_weight)
    ).otherwise(0.0)
    return df.withColumn("level", lower_bound).withColumn(
        "level", F.max("level").over(group_window)
    )


def _with_rank_cutoffs(
    quotas: DataFrame, draws: DataFrame, size_power: float, fixed_count: bool
) -> DataFrame:
    """Build each source's ``quota``, with the rank cutoff that best matches its sample size."""
    inclusion = _inclusion_probability(F.col("scale"), size_power)
    rank = _pareto_rank(F.col("draw"), inclusion)
    amount = F.lit(1) if fixed_count else F.col("size")
    # Ranks are roughly logistic regardless of the inclusion probabilities. With this block width, a
    # source of n documents has O(sqrt(n)) blocks, and the largest holds O(sqrt(n)) documents.
    block = F.floor(rank * F.sqrt("documents") / 8)
    ranked_df = (
        skew_join_lookup(
            draws, quotas.withColumn("documents", F.col("occurrences")), "stratum"
        )
        .filter((F.col("size") > 0) & (F.col("remainder") > 0))
        .groupBy("stratum", "remainder", block.alias("block"), rank.alias("rank"))
        .agg(F.sum(amount).alias("amount"), F.sum(inclusion).alias("inclusion"))
    )
    target_amount = F.round("inclusion_in_all") if fixed_count else F.col("remainder")
    cutoffs = (
        with_running_sums(
            ranked_df, ["stratum"], "rank", F.col("block"), ["amount", "inclusion"]
        )
        .filter(F.col("amount_so_far") - F.col("amount") / 2 <= target_amount)
        .groupBy("stratum")
        .agg(F.max("rank").alias("cut"))
    )
    quota = F.struct("source_size", "target", "whole_copies", "scale", "cut").alias(
        "quota"
    )
    plan = quotas.join(cutoffs, "stratum", "left").select(
        "stratum", "occurrences", quota
    )
    return materialize(plan, "mix-plan")


def _inclusion_probability(scale: Column, size_power: float) -> Column:
    probability = F.least(scale * F.pow("size", size_power), F.lit(1.0))
    return F.when(F.col("size") > 0, probability).otherwise(0.0)


def _pareto_rank(draw: Column, inclusion: Column) -> Column:
    """Return the log odds ratio of ``draw`` to ``inclusion``, or null if ``inclusion`` is 0."""
    log_odds_ratio = F.log(draw / (1 - draw)) - F.log(inclusion / (1 - inclusion))
    return F.when(inclusion < 1, log_odds_ratio).otherwise(ALWAYS_INCLUDED_RANK)
