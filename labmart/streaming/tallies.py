"""Exactly-once aggregation over a stream with duplicates and arbitrarily late data.

Spark's streaming ``dropDuplicates`` is unsuitable here. Without a watermark it keeps every id in
state indefinitely, and it shuffles all duplicates of a row to one task. Instead, each micro-batch
is deduplicated map-side and the seen ids are stored in a table. Duplicates share the original's
timestamp, and both the ids and the aggregates are partitioned by time, so a micro-batch reads only
the partitions in which it has rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.session import run_concurrently
from labmart.sources import Store, Transaction
from labmart.sources.feeds import commit_batches
from labmart.sources.layout import PartitionLayout

Transform = Callable[[DataFrame], DataFrame]


def aggregate_exactly_once(
    store: Store,
    table: str,
    stream: DataFrame,
    dedup_key: str,
    to_partials: Transform,
    merge_partials: Transform,
    input_layout: PartitionLayout,
    output_layout: PartitionLayout | None = None,
) -> DataStreamWriter:
    """Maintain ``table`` as an aggregate of ``stream``, deduplicated on ``dedup_key``.

    ``to_partials`` maps input rows to partial aggregates using the table's columns, and
    ``merge_partials`` combines them. ``input_layout`` gives the time partition of an input row,
    and ``output_layout`` that of an aggregate, if the table is partitioned.
    """
    seen_ids_table = f"{table}_seen_ids"
    seen_id_columns = [F.col(dedup_key).alias("seen_id"), input_layout.column]
    with store.transaction() as tx:
        tx.create(table, like=merge_partials(to_partials(stream)), layout=output_layout)
        tx.create(
            seen_ids_table, like=stream.select(seen_id_columns), layout=input_layout
        )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        seen_ids = tx.read(
            seen_ids_table, tx.folders_for(seen_ids_table, batch)
        ).select("seen_id")
        new_rows = tx.stage(
            batch.distinct().join(
                seen_ids, F.col(dedup_key) == F.col("seen_id"), "left_anti"
            )
        )

        def record_seen_ids() -> None:
            tx.append(seen_ids_table, new_rows.select(seen_id_columns))

        def update_aggregates() -> None:
            partials = to_partials(new_rows)
            affected_partitions = tx.folders_for(table, partials)
            existing_aggregates = tx.read(table, affected_partitions).select(
                partials.columns
            )
            tx.replace(
                table,
                merge_partials(partials.unionByName(existing_aggregates)),
                affected_partitions,
            )

        if not new_rows.isEmpty():
            run_concurrently(tx.spark, record_seen_ids, update_aggregates)

    return commit_batches(store, table, stream, process_batch)
