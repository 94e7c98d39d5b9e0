"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A document's address is a 63-bit hash of its id. All documents start in one bucket, and any bucket
over the byte limit is split on the next address bit until every bucket fits. Each final bucket is a
shard. A directory indexed by the leading bits maps an address to its shard, and a shard with a
shorter prefix occupies several slots. When the corpus grows, only shards that overflow are renamed.

Splits are computed from byte totals per prefix, many bits per pass. Text is shuffled only on write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.llm.frames import enrich_rows, get_unused_column_name
from labmart.operators.frames import union_all
from labmart.operators.joins import broadcast_if_small
from labmart.operators.lineage import materialize

ADDRESS_BITS = 63
BITS_PER_PASS = 12
ID_BYTES = 8
SHARD_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each ``slot`` (the leading ``depth`` address bits) to its ``buckets``, usually just one.

    The global depth is that of the deepest bucket, capped at four slots per bucket. Deeper buckets
    are chained within their slot, so a few long shared prefixes cannot inflate the directory.
    """

    slots: DataFrame
    depth: int

    def locate(self, df: DataFrame, address: Column) -> DataFrame:
        """Add ``shard`` and ``local_depth`` columns, both null if the address's bucket is empty."""
        chain_col = get_unused_column_name(df, "chain")
        slots = self.slots.select("slot", F.col("buckets").alias(chain_col))
        bucket = F.get(
            F.filter(
                chain_col, lambda b: _address_prefix(address, b["depth"]) == b["prefix"]
            ),
            0,
        )
        shard_name = F.concat(
            F.lit("h"), F.lpad(F.bin(bucket["prefix"]), bucket["depth"], "0")
        )
        return (
            enrich_rows(df, _address_prefix(address, F.lit(self.depth)), slots)
            .withColumns({"shard": shard_name, "local_depth": bucket["depth"]})
            .drop(chain_col)
        )


@dataclass(frozen=True)
class ShardingResult:
    """Documents with shard assignments, the directory, and the salted addresses it omits."""

    documents: DataFrame
    directory: ShardDirectory
    scattered: DataFrame

    def write(self, folder: str) -> None:
        """Write one Parquet file per shard, plus metadata for ``find_document``, to a new folder."""
        writer = self.documents.repartition("shard").write.partitionBy("shard")
        writer.parquet(f"{folder}/shards", compression="zstd")
        self.documents.limit(0).write.parquet(f"{folder}/columns")
        self.scattered.write.parquet(f"{folder}/scattered")
        slots = self.directory.slots.withColumn("depth", F.lit(self.directory.depth))
        slots.write.parquet(f"{folder}/directory")


def shard_documents(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardingResult:
    """Assign every row to a shard of at most ``max_bytes`` bytes.

    A row's size is the UTF-8 length of its text (0 if null) plus eight bytes for its id. Adds
    ``n_bytes``, ``shard`` (``h`` followed by the prefix bits) and ``local_depth``, overwriting
    existing columns of those names. Empty input produces no shards.

    Rows with the same ``doc_id``, including null, are colocated. If their combined size exceeds the
    limit, no address bit can separate them, so each row gets its own salted address. A single row
    over the limit is never split: it gets its own shard, ``overflow-<address>``, with a null depth.
    """
    if max_bytes < ID_BYTES:
        raise ValueError(f"limit must be at least {ID_BYTES} bytes.")
    address_col = get_unused_column_name(documents, "address")
    address = F.col(address_col)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES
    hashed = documents.withColumns(
        {"n_bytes": n_bytes, address_col: _hash_address(F.col("doc_id"))}
    )
    sizes = materialize(
        hashed.groupBy(address.alias("address")).agg(F.sum("n_bytes").alias("n_bytes")),
        "loads",
    )
    within_limit = F.col("n_bytes") <= max_bytes
    oversized = materialize(sizes.filter(~within_limit).select("address"), "scattered")
    if not oversized.isEmpty():
        hot_keys = broadcast_if_small(oversized.toDF(address_col))
        salted_address = _hash_address(address, F.monotonically_increasing_id())
        # Materialize so that a task retry cannot change a row's address after its size is counted.
        salted = materialize(
            hashed.join(hot_keys, address_col, "left_semi").withColumn(
                address_col, salted_address
            ),
            "moved",
        )
        hashed = hashed.join(hot_keys, address_col, "left_anti").union(salted)
        sizes = sizes.union(salted.select(address, "n_bytes"))

    directory = _build_directory(_split_buckets(sizes.filter(within_limit), max_bytes))
    overflow_shard = F.concat(F.lit("overflow-"), F.lower(F.hex(address)))
    sharded = directory.locate(hashed, address).withColumns(
        {
            "shard": F.when(within_limit, F.col("shard")).otherwise(overflow_shard),
            "local_depth": F.when(within_limit, F.col("local_depth")),
        }
    )
    return ShardingResult(sharded.drop(address_col), directory, oversized)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sharded documents. A filter on ``shard`` prunes the scan to that shard's file."""
    schema = spark.read.parquet(f"{folder}/columns").schema
    return spark.read.schema(schema).parquet(f"{folder}/shards")


def find_document(spark: SparkSession, folder: str, doc_id: int | None) -> DataFrame:
    """Look up the rows with ``doc_id``, reading only one shard unless its address was salted."""
    address = _hash_address(F.lit(doc_id))
    matches = read_shards(spark, folder).filter(F.col("doc_id").eqNullSafe(doc_id))
    if (
        not spark.read.parquet(f"{folder}/scattered")
        .filter(F.col("address") == address)
        .isEmpty()
    ):
        return matches
    slots = spark.read.parquet(f"{folder}/directory")
    directory = ShardDirectory(slots, slots.agg(F.max("depth")).first()[0] or 0)
    return matches.filter(
        F.col("shard") == directory.locate(spark.range(1), address).first().shard
    )


def _split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``depth`` and ``prefix`` of each bucket that fits while its parent does not."""
    depth, prefix = F.col("depth"), F.col("prefix")
    sibling_window = Window.partitionBy(depth, F.shiftright(prefix, 1))
    leaf_buckets = []
    for min_depth in range(0, ADDRESS_BITS + 1, BITS_PER_PASS):
        max_depth = F.lit(min(min_depth + BITS_PER_PASS - 1, ADDRESS_BITS))
        prefixed = sizes.withColumn(
            "prefix", _address_prefix(F.col("address"), max_depth)
        )
        buckets = materialize(
            prefixed.groupBy(prefix)
            .agg(F.sum("n_bytes").alias("n_bytes"))
            .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), max_depth)))
            .groupBy(
                depth,
                F.call_function("shiftright", prefix, max_depth - depth).alias(
                    "prefix"
                ),
            )
            .agg(F.sum("n_bytes").alias("n_bytes"))
            .withColumn("parent_bytes", F.sum("n_bytes").over(sibling_window))
            .filter((F.col("parent_bytes") > max_bytes) | (depth == 0)),
            "buckets",
        )
        leaf_buckets.append(
            buckets.filter(F.col("n_bytes") <= max_bytes).select(depth, prefix)
        )
        oversized = buckets.filter(
            (F.col("n_bytes") > max_bytes) & (depth == max_depth)
        ).select(prefix)
        if oversized.isEmpty():
            break
        sizes = prefixed.join(broadcast_if_small(oversized), "prefix", "left_semi")
    return union_all(leaf_buckets)


def _build_directory(buckets: DataFrame) -> ShardDirectory:
    num_buckets, max_depth = buckets.agg(F.count("*"), F.max("depth")).first()
    depth = min(max_depth or 0, num_buckets.bit_length() + 1)
    min_address = F.call_function(
        "shiftleft", F.col("prefix"), ADDRESS_BITS - F.col("depth")
    )
    max_address = min_address + _address_prefix(
        F.lit(2**ADDRESS_BITS - 1), ADDRESS_BITS - F.col("depth")
    )
    slot_range = F.sequence(
        _address_prefix(min_address, F.lit(depth)),
        _address_prefix(max_address, F.lit(depth)),
    )
    slots = (
        buckets.withColumn("slot", F.explode(slot_range))
        .groupBy("slot")
        .agg(F.collect_list(F.struct("depth", "prefix")).alias("buckets"))
    )
    return ShardDirectory(materialize(slots, "directory"), depth)


def _hash_address(*keys: Column) -> Column:
    hashed = F.xxhash64(*(key.cast("long") for key in keys))
    return F.shiftrightunsigned(hashed, 64 - ADDRESS_BITS)


def _address_prefix(address: Column, depth: Column) -> Column:
    return F.call_function("shiftright", address, ADDRESS_BITS - depth)
