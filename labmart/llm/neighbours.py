"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Vectors are hash-partitioned into bounded-size shards, and each shard's graph is stored as one row
of flat arrays. Queries are hash-partitioned into bounded-size blocks. Each task searches one shard
for one query block, and the results are merged per query. Identical vectors are deduplicated into
a single node, so duplicates cannot skew a shard or trap the graph traversal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import is_finite, is_true
from labmart.llm.frames import skew_join_lookup
from labmart.llm.small_world import Graph
from labmart.llm.texts import ship_package_to_workers
from labmart.operators.lineage import materialize

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192
PARTITION_BYTES = 64 * 1024**2
BYTES_PER_COMPONENT = 8
SEARCH_BEAM_WIDTH = 200
QUERY_BATCH_SIZE = 256
MAX_SCALE_RATIO = 1e12

_GRAPH_SCHEMA = (
    "length int, shard int, degree int, names binary, vectors binary, neighbours binary"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "node": pa.binary(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index: ``graphs`` has one row per shard, ``members`` maps ``vec_id`` to ``node``."""

    graphs: DataFrame
    members: DataFrame

    @staticmethod
    def read(spark: SparkSession, path: str) -> "VectorIndex":
        read_parquet = spark.read.parquet
        return VectorIndex(
            read_parquet(f"{path}/graphs"), read_parquet(f"{path}/members")
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = SEARCH_BEAM_WIDTH,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` must have ``vec_id`` and ``embedding``. A query never matches its own ID. The
        score is the inner product of the original vectors, summed sequentially in double
        precision. Ties are broken by the smaller ID. A wider ``beam`` improves recall but takes
        longer, and ``None`` runs an exact brute-force search.

        Queries that ``build_index`` would reject as invalid return no rows. A query is compared
        only with vectors of the same dimension. Rows that share an ID, in either the queries or
        the index, are deduplicated by keeping the highest score.
        """
        nearest_nodes = self._nearest_nodes(
            _filter_valid_embeddings(queries).distinct(), k + 1, beam, block_queries
        )
        # Among IDs that share a vector, only the k + 1 smallest can win the tie-break.
        rank_in_node = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        eligible_members = self.members.withColumn("place", rank_in_node).filter(
            F.col("place") <= k + 1
        )
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(score_window)
        return (
            skew_join_lookup(
                nearest_nodes,
                materialize(eligible_members.drop("place"), "eligible"),
                "node",
            )
            .filter(F.col("vec_id") != F.col("query_id"))
            .repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k)
        )

    def recall(
        self, queries: DataFrame, k: int, beam: int = SEARCH_BEAM_WIDTH
    ) -> float | None:
        """Return recall@k against exact search, or None if there are no true neighbours."""
        exact, approximate = (self.search(queries, k, width) for width in (None, beam))
        hits = exact.drop("rank").join(approximate, ["query_id", "vec_id"], "left")
        return hits.agg(F.avg(F.col("rank").isNotNull().cast("int"))).first()[0]

    def _nearest_nodes(
        self, queries: DataFrame, top_k: int, beam: int | None, block_queries: int
    ) -> DataFrame:
        def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
            if not shard_table.num_rows:
                return _SEARCH_RESULT_SCHEMA.empty_table()
            (shard,) = shard_table.to_pylist()
            result_batches = _search_shard(
                shard, query_block, top_k, beam and max(beam, 2 * top_k)
            )
            return pa.Table.from_batches(result_batches, _SEARCH_RESULT_SCHEMA)

        shards = self.graphs.groupBy("length").agg(F.max("shard").alias("last_shard"))
        grid = materialize(
            _compute_partition_counts(queries, block_queries).join(shards, "length"),
            "grid",
        )
        graphs = skew_join_lookup(
            self.graphs, grid.select("length", "parts"), "length"
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        query_blocks = skew_join_lookup(queries, grid, "length").select(
            "length",
            F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard"),
            _hash_partition_id("vec_id", "embedding").alias("block"),
            "vec_id",
            "embedding",
        )
        group_keys = "length", "shard", "block"
        ship_package_to_workers()
        return (
            graphs.groupBy(*group_keys)
            .cogroup(query_blocks.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id long, node binary, score double")
        )


def build_index(
    embeddings: DataFrame,
    path: str,
    degree: int = 16,
    beam: int = 64,
    shard_vectors: int = VECTORS_PER_SHARD,
    shard_bytes: int = PARTITION_BYTES,
) -> VectorIndex:
    """Index the valid rows of ``embeddings`` (``vec_id``, ``embedding``) and write to a new ``path``.

    Each shard holds about ``shard_vectors`` vectors, or fewer if they would exceed ``shard_bytes``.

    A row is skipped if its ID is null, or if its vector is null, empty, all zeros, or has a null
    or non-finite component. Duplicate rows are indexed once. Vectors of different dimensions go
    into separate graphs. Other columns are ignored, and empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2.")

    def build_shard(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes, nodes["length"][0].as_py())
        graph = Graph.build(_rescale_to_float32(vectors), degree, beam)
        arrays = {
            "degree": pa.array([degree], pa.int32()),
            "names": [b"".join(nodes["node"].to_pylist())],
            "vectors": [vectors.tobytes()],
            "neighbours": [graph.neighbours.tobytes()],
        }
        return pa.table(
            {"length": nodes["length"][:1], "shard": nodes["shard"][:1], **arrays}
        )

    ship_package_to_workers()
    fingerprinted_df = _filter_valid_embeddings(embeddings).withColumn(
        "node", _fingerprint("embedding")
    )
    fingerprinted_df.select("node", "vec_id").distinct().write.parquet(
        f"{path}/members"
    )
    shard_counts = materialize(
        _compute_partition_counts(fingerprinted_df, shard_vectors, shard_bytes),
        "shard-counts",
    )
    graphs = (
        skew_join_lookup(
            fingerprinted_df.drop("vec_id").distinct(), shard_counts, "length"
        )
        .withColumn("shard", _hash_partition_id("node"))
        .groupBy("length", "shard")
        .applyInArrow(build_shard, _GRAPH_SCHEMA)
    )
    graphs.write.option("maxRecordsPerFile", 1).parquet(f"{path}/graphs")
    return VectorIndex.read(embeddings.sparkSession, path)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    return embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda component: is_true(is_finite(component)))
        & F.exists(vector, lambda component: component != 0)
    ).select(F.col("vec_id").cast("long"), "embedding", F.size(vector).alias("length"))


def _fingerprint(vector_col: str) -> Column:
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector_col)), 16, "0") for salt in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def _compute_partition_counts(
    vectors: DataFrame, max_vectors: int, max_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Compute the partition count (``parts``) per vector length to stay roughly within the limits."""
    vectors_per_partition = F.least(
        F.lit(max_vectors), F.ceil(max_bytes / BYTES_PER_COMPONENT / F.col("length"))
    )
    counts = vectors.groupBy("length").agg(F.count("*").alias("occurrences"))
    return counts.withColumn(
        "parts", F.ceil(F.col("occurrences") / vectors_per_partition).cast("int")
    )


def _hash_partition_id(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), "parts").cast("int")


def _search_shard(
    shard: dict, query_block: pa.Table, top_k: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``top_k`` nearest nodes in a shard by exact score, including ties."""
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["length"])
    neighbours = np.frombuffer(shard["neighbours"], np.int32)
    graph = Graph(_rescale_to_float32(vectors), neighbours, shard["degree"])
    node_ids = pa.Array.from_buffers(
        pa.binary(16), len(vectors), [None, pa.py_buffer(shard["names"])]
    )
    components = vectors.T.copy()
    for batch in (
        query_block.combine_chunks().to_batches(QUERY_BATCH_SIZE)
        if query_block.num_rows
        else ()
    ):
        queries = _to_matrix(pa.table(batch), shard["length"])
        if beam:
            candidates, approx_scores = graph.search(_rescale_to_float32(queries), beam)
        else:
            candidates = np.arange(len(vectors))[None]
            approx_scores = np.zeros((len(queries), len(vectors)))
        scores = np.where(approx_scores > -np.inf, 0.0, -np.inf)
        for query_component, node_component in zip(queries.T, components):
            scores += query_component[:, None] * node_component[candidates]
        kth_score = np.sort(scores)[:, -min(top_k, scores.shape[1]), None]
        query_idx, candidate_idx = np.nonzero(
            (scores >= kth_score) & (approx_scores > -np.inf)
        )
        nodes = node_ids.take(
            np.broadcast_to(candidates, scores.shape)[query_idx, candidate_idx]
        )
        yield pa.record_batch(
            [batch["vec_id"].take(query_idx), nodes, scores[query_idx, candidate_idx]],
            _SEARCH_RESULT_SCHEMA,
        )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(-1, dim)


def _rescale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors by the median magnitude so graph search products stay in float32 range.

    Outliers keep their direction but have their magnitude clipped.
    """
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    relative_scale = np.clip(
        magnitudes / np.median(magnitudes), 1 / MAX_SCALE_RATIO, MAX_SCALE_RATIO
    )
    return (vectors / magnitudes * relative_scale).astype(np.float32)
