"""Streaming file sources and exactly-once sinks that write to the store."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from labmart.operators.frames import upsert_rows
from labmart.schemas import TABLES
from labmart.session import apply_defaults
from labmart.sources.store import Store, Transaction

FILE_FEED_OPTIONS = {
    # Process a backlog in micro-batches of about this size, so a failure loses little work.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}

# Compact small appends at this interval to limit the number of files that readers open.
BATCHES_PER_COMPACTION = 25

# How long a superseded table version is retained for in-flight queries.
READER_GRACE_PERIOD = timedelta(hours=1)

# Late rows are never dropped, so aggregation state is never evicted. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that appear anywhere under ``input_dir/<table>``."""
    return (
        spark.readStream.schema(TABLES[table].ddl)
        .options(recursiveFileLookup=True, **FILE_FEED_OPTIONS)
        .parquet(f"{input_dir}/{table}")
    )


def commit_batches(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return an unstarted writer that runs ``write`` on each micro-batch in one transaction.

    The caller sets the trigger and starts the query. The batch ID is committed with the batch's
    rows, so a batch replayed after a crash is not written twice. The checkpoint is kept in the
    store because the two are only valid together.
    """
    apply_defaults(store.spark, STATE_STORE_SETTINGS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def process_batch(tx: Transaction) -> None:
            if tx.claim(f"streams/{name}", batch_id):
                write(tx, batch_df)
            else:
                # Spark commits a batch's state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in tx.changed_tables():
                    tx.compact(table)

        store.run(process_batch)
        store.purge(READER_GRACE_PERIOD)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .foreachBatch(commit_batch)
    )


def upsert_batches(
    store: Store, table: str, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting each batch's updated rows."""
    with store.transaction() as tx:
        tx.create(table, like=aggregate_df)

    def upsert_batch(tx: Transaction, updates_df: DataFrame) -> None:
        tx.replace(table, upsert_rows(tx.read(table), updates_df, keys))

    return commit_batches(store, table, aggregate_df, upsert_batch)
