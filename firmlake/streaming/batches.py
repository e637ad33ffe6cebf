"""Shared streaming helpers for starting queries, deduplicating and maintaining running totals."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from firmlake.errors import JobStopped
from firmlake.session import scoped_settings
from firmlake.sources.tables import read_table, table_exists, write_replace

log = logging.getLogger(__name__)

BATCH = "batch"

# Streaming deduplication keeps every record ID in state, which is too large for the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch.

    `process_batch` must be idempotent, because the last batch may be replayed.
    `every` is a trigger interval such as '1 minute'.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    with scoped_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.trigger(**trigger).start()


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, dropping exact duplicates however late they arrive.

    There is no watermark, so the state holds every key; `start` stores it in RocksDB.
    Spark shuffles all duplicates of a key to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(batches):
        import pyarrow as pa

        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def merge_batch_totals(
    totals_df: DataFrame,
    batch_id: int,
    target: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge one micro-batch's totals into the table `target`, exactly once.

    The table stores the last applied batch ID and is overwritten in a single step, so a replayed
    batch can be detected.
    """
    spark = totals_df.sparkSession
    if table_exists(spark, target):
        existing_df = read_table(
            spark, target, f"{totals_df.schema.toDDL()}, {BATCH} BIGINT"
        )
        last_batch_id = max(
            (row[0] for row in existing_df.select(BATCH).take(1)), default=-1
        )
        if last_batch_id > batch_id:
            raise JobStopped(
                f"{target} is ahead of this checkpoint; they belong to different runs"
            )
        if last_batch_id == batch_id:
            log.info("batch %d is already in %s", batch_id, target)
            # The batch must still be executed, or its state store updates would not be committed.
            totals_df.write.format("noop").mode("append").save()
            return
        totals_df = aggregate_fn(totals_df.unionByName(existing_df.drop(BATCH)))
    write_replace(totals_df.withColumn(BATCH, lit(batch_id).cast("long")), target)
