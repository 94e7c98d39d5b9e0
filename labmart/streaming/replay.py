"""Replay stored tables through a streaming job, for backfills or dry runs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart import files
from labmart.session import map_concurrently, new_scratch_path
from labmart.sources import Store, Tables, trial_store

# A job takes the target store and the inbox path, and returns a writer that is ready to start.
StreamingJob = Callable[[Store, str], DataStreamWriter]


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamingJob,
    store: Store,
    feeds: Mapping[str, DataFrame],
    num_batches: int = 3,
    seed: int = 0,
) -> None:
    """Randomly split the rows of ``feeds`` into batches and restart the job for each batch.

    This simulates the worst case for a real feed: out-of-order rows, duplicates spread across
    batches, and a restart between batches.
    """
    scratch_dir = new_scratch_path(store.spark, "replay")
    inbox = f"{scratch_dir}/inbox"

    def split_into_batches(table: str) -> None:
        batched_df = feeds[table].withColumn(
            "delivery", F.floor(F.rand(seed) * num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/dealt/{table}")
        files.make_directory(store.spark, f"{inbox}/{table}")

    map_concurrently(store.spark, split_into_batches, feeds)
    writer = job(store, inbox)
    for batch_index in range(num_batches):
        for table in feeds:
            batch_path = f"{scratch_dir}/dealt/{table}/delivery={batch_index}"
            if files.exists(store.spark, batch_path):
                files.move(store.spark, batch_path, f"{inbox}/{table}/{batch_index}")
        run_available_now(writer)
        store.purge()
    files.remove(store.spark, scratch_dir)


def replay_on_trial_store(
    spark: SparkSession, data_dir: str, job: StreamingJob, *feeds: str
) -> Tables:
    """Replay the named tables through a job on a trial store and return a snapshot of the store."""
    store = trial_store(spark, data_dir)
    replay(job, store, {table: store.read(table) for table in feeds})
    return store.snapshot()
