"""Near-duplicate detection using a Chosen Path set similarity join over MinHash tokens.

1. A single scan computes each document's shingle set fingerprint and its nodes a few levels down
   each tree. Documents with the same fingerprint collapse into one set, so exact duplicates add no
   further cost.
2. Sets that share no node with another set are pruned. Text is fetched only for the remaining
   candidates.
3. Small nodes are compared exhaustively. Large nodes are split into blocks that are each compared
   with the node's pivot, which connects a near-duplicate cluster of any size in linear time.
4. If a large node still spans several components, it is compared across components when few sets
   lie outside the largest one, and split into child nodes otherwise. At the last level, all
   remaining candidates are compared in tiles.

No node is truncated or skipped. Every comparison is bounded in size and emits one edge per set
rather than all matching pairs.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.llm.chosen_path import ChosenPathConfig
from labmart.llm.components import connected_components
from labmart.llm.findings import join_findings
from labmart.llm.frames import (
    enrich_rows,
    document_key,
    skew_join_lookup,
    get_unused_column_name,
)
from labmart.llm.texts import text_udf
from labmart.operators.frames import union_all
from labmart.operators.lineage import materialize

SHORT_DOCUMENT_THRESHOLD = 256


def find_near_duplicates(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Matches are verified against the full sets of 64-bit shingle hashes. A
    component's ID is its smallest ``doc_id``, and rows with that ID are marked as kept.

    Null or blank text has no shingles and matches nothing. Duplicate rows are all returned, and
    sharing an ID does not link two texts. A null ID is used as the component ID only if the
    component has no other ID. Other columns are ignored, and empty input returns an empty result.
    """
    component_id = F.col("keeper.doc_id")
    return _assign_representatives(documents, config).select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("document.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component found by ``find_near_duplicates``."""
    is_representative_col = get_unused_column_name(documents, "stays_once")
    duplicates = materialize(
        _assign_representatives(documents, config)
        .groupBy(
            "document",
            (F.col("document") == F.col("keeper")).alias(is_representative_col),
        )
        .count()
        .filter(~F.col(is_representative_col) | (F.col("count") > 1))
        .withColumnRenamed("count", "occurrences"),
        "surplus",
    )
    # Repeated representatives are far rarer than duplicates, so a separate table of them is
    # usually small enough to broadcast.
    repeated_keys = materialize(
        duplicates.filter(F.col(is_representative_col)), "repeats"
    )
    repeated_rows = join_findings(documents, repeated_keys, "inner").drop(
        is_representative_col
    )
    deduplicated_rows = (
        repeated_rows.select(
            document_key().alias("document"), F.struct("*").alias("row")
        )
        .groupBy("document")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return (
        join_findings(documents, duplicates)
        .filter(F.col(is_representative_col).isNull())
        .drop(is_representative_col)
        .union(deduplicated_rows)
    )


def _assign_representatives(
    documents: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and component representative (``keeper``)."""
    sketches = materialize(_compute_sketches(documents, config), "sketches")
    nulls_last_key = F.struct(F.col("document.doc_id").isNull(), "document")
    min_document = F.min(nulls_last_key)["document"]
    sets = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            min_document.alias("document"),
            F.count("*").alias("rows"),
            F.first("nodes").alias("nodes"),
        )
        .withColumn("set_id", F.monotonically_increasing_id()),
        "sets",
    )
    labels = _find_components(documents, sets, config).toDF("set_id", "component")
    duplicate_sets = (
        skew_join_lookup(sets, labels, "set_id", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    representatives = duplicate_sets.groupBy("component").agg(
        min_document.alias("keeper"), F.count("*").alias("occurrences")
    )
    representative_lookup = skew_join_lookup(
        duplicate_sets, materialize(representatives, "heads"), "component"
    ).select("fingerprint", "keeper", F.col("rows").alias("occurrences"))
    # Blank documents match nothing but share a fingerprint. Use per-document keys to avoid skew.
    fallback_key = F.col("document").cast("string").cast("binary")
    join_key = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        fallback_key
    )
    return enrich_rows(
        sketches, join_key, materialize(representative_lookup, "keepers")
    ).select("document", "n_shingles", F.coalesce("keeper", "document").alias("keeper"))


def _compute_sketches(documents: DataFrame, config: ChosenPathConfig) -> DataFrame:
    num_trees = config.trees
    roots = config.random_numbers(num_trees, purpose=0)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = list(config.shingle_sets(texts))
        fields = {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "nodes": config.descend(
                sets, np.tile(roots, len(sets)), np.full(len(sets), num_trees)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    sketch = text_udf(
        sketch_batch, "n_shingles long, fingerprint binary, nodes array<long>"
    )("text")
    sketches = documents.select(
        document_key().alias("document"), sketch.alias("sketch")
    )
    return sketches.select("document", "sketch.*")


def _find_components(
    documents: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the connected component of each set that has at least one edge."""
    load = F.least(
        F.ceil(F.col("n_shingles") / SHORT_DOCUMENT_THRESHOLD),
        F.lit(config.capacity // 4 + 1),
    )
    entries = sets.select(
        F.explode("nodes").alias("node"), "set_id", load.alias("load")
    )
    candidates = _get_initial_candidates(entries, config)
    texts = _get_candidate_texts(candidates, sets, documents)
    labels = connected_components(_find_similar_pairs(candidates, texts, config))

    entries = candidates.filter(~F.col("settled"))
    settled_dfs = []
    for descent in range(1, config.descents + 1):
        if entries.isEmpty():
            break
        if descent > 1:
            entries = _descend_to_child_nodes(entries, texts, config)
        candidates = _get_cross_component_candidates(
            entries, labels, config, last=descent == config.descents
        )
        settled_dfs.append(candidates.filter("settled"))
        entries = candidates.filter(~F.col("settled"))
    if not settled_dfs or union_all(settled_dfs).isEmpty():
        return labels
    return connected_components(
        labels.union(_find_similar_pairs(union_all(settled_dfs), texts, config))
    )


def _get_initial_candidates(entries: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Prepare entries of nodes with multiple sets for ``_find_similar_pairs``.

    Only the pivot is flagged ``is_guest``, so it is replicated to every block of its node.
    """
    nodes = (
        entries.groupBy("node")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("set_id").alias("pivot"),
            _num_blocks(F.sum("load"), config).alias("blocks"),
        )
        .filter(F.col("occurrences") > 1)
    )
    tiling_columns = {
        "is_guest": F.col("set_id") == F.col("pivot"),
        "guest_blocks": F.lit(1),
        "settled": F.col("blocks") == 1,
    }
    candidates = skew_join_lookup(
        entries, materialize(nodes, "nodes"), "node"
    ).withColumns(tiling_columns)
    return materialize(candidates, "members")


def _get_cross_component_candidates(
    entries: DataFrame, labels: DataFrame, config: ChosenPathConfig, last: bool
) -> DataFrame:
    """Return entries of multi-component nodes, flagging sets outside the largest as ``is_guest``."""
    labelled_entries = enrich_rows(
        entries.select("node", "set_id", "load"), F.col("set_id"), labels
    )
    entries = labelled_entries.withColumn(
        "component", F.coalesce("component", "set_id")
    )
    nodes = (
        entries.groupBy("node", "component")
        .agg(
            F.count("*").alias("sets"),
            F.min("set_id").alias("first"),
            F.sum("load").alias("load"),
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("components"),
            F.sum("sets").alias("occurrences"),
            F.min("first").alias("pivot"),
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            _num_blocks(F.sum("load"), config).alias("blocks"),
            _num_blocks(F.sum("load") - F.max("load"), config).alias("guest_blocks"),
        )
        .filter(F.col("components") > 1)
    )
    tiling_columns = {
        "is_guest": F.col("component") != F.col("largest"),
        "settled": (F.col("guest_blocks") == 1) | last,
    }
    candidates = skew_join_lookup(
        entries, materialize(nodes, "nodes"), "node"
    ).withColumns(tiling_columns)
    return materialize(candidates, "members")


def _num_blocks(load: Column, config: ChosenPathConfig) -> Column:
    """Return the block count for ``load``, rounded up to a power of two so similar nodes align."""
    return F.pow(
        2.0, F.ceil(F.log2(F.greatest(load / config.capacity, F.lit(1.0))))
    ).cast("int")


def _get_candidate_texts(
    candidates: DataFrame, sets: DataFrame, documents: DataFrame
) -> DataFrame:
    """Fetch one text for each set that shares a node with another set."""
    candidate_keys = sets.join(candidates.select("set_id").distinct(), "set_id").select(
        "document", "set_id"
    )
    texts = documents.select("doc_id", "text")
    matched_df = join_findings(texts, materialize(candidate_keys, "wanted"), "inner")
    return materialize(matched_df.select("set_id", "text").distinct(), "texts")


def _descend_to_child_nodes(
    entries: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    def descend(texts: pa.Array, nodes: pa.Array) -> pa.Array:
        flat_nodes = nodes.flatten().to_numpy()
        counts = nodes.value_lengths().to_numpy()
        return config.descend(
            list(config.shingle_sets(texts)), flat_nodes.view(np.uint64), counts
        )

    child_node = F.explode(text_udf(descend, "array<long>")("text", "nodes"))
    nodes_by_set = entries.groupBy("set_id", "load").agg(
        F.collect_list("node").alias("nodes")
    )
    return nodes_by_set.join(texts, "set_id").select(
        child_node.alias("node"), "set_id", "load"
    )


def _find_similar_pairs(
    candidates: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare sets within tiles, each pairing a block of a node with a block of its ``is_guest`` sets.

    Tiles are keyed by the node's pivot rather than the node ID. A near-duplicate cluster usually
    has the same pivot across trees, so its tiles merge and its texts are shuffled only once.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        set_ids = tile["set_id"].to_numpy()
        representative_indices = config.classes(
            list(config.shingle_sets(tile["text"].combine_chunks()))
        )
        return pa.table({"set_id": set_ids, "first": set_ids[representative_indices]})

    def tile_id(block: Column, guest_block: Column) -> Column:
        return F.xxhash64("pivot", "blocks", "guest_blocks", block, guest_block)

    def block_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), count_col).cast("int")

    def all_block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    member_tiles = F.transform(
        all_block_ids("guest_blocks"),
        lambda guest_block: tile_id(block_id("blocks"), guest_block),
    )
    guest_tiles = F.transform(
        all_block_ids("blocks"), lambda block: tile_id(block, block_id("guest_blocks"))
    )
    tiles = F.when(
        F.col("is_guest"), F.array_union(member_tiles, guest_tiles)
    ).otherwise(member_tiles)
    return (
        candidates.select(F.explode(tiles).alias("tile"), "set_id")
        .distinct()
        .join(texts, "set_id")
        .groupBy("tile")
        .applyInArrow(compare_tile, "set_id long, first long")
    )
