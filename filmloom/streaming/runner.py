"""Helpers for running a streaming query until all available input is processed."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from filmloom.session import temporary_settings
from filmloom.sinks.tables import KeyedTable

# Use RocksDB so that state that grows with the data lives on executor disks, not on the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STOP_TIMEOUT_MS = 30_000


class StopStream(Exception):
    """Raised by a batch writer to stop its stream. The micro-batch is replayed on restart."""


def catch_up(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available input with `write_batch` in bounded micro-batches, then return.

    The next call with the same `checkpoint_dir` resumes where this one stopped or failed. The last
    micro-batch may be replayed, so `write_batch` must be idempotent. `settings` apply only to this
    query.
    """
    stop_requested = threading.Event()

    def write_or_stop(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df, batch_id)
        except StopStream:
            # Returning would commit the batch, so block until query.stop() interrupts this thread.
            stop_requested.set()
            stream_df.sparkSession._jvm.Thread.sleep(_STOP_TIMEOUT_MS)
            raise

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(write_or_stop)
    )
    with temporary_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    try:
        while not (stop_requested.is_set() or query.awaitTermination(0.05)):
            pass
    finally:
        query.stop()


def upsert_streaming_aggregate(
    table: KeyedTable, aggregate_df: DataFrame, settings: Mapping[str, str]
) -> None:
    """Run a streaming aggregation on available input, upserting each batch's updated groups."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, batch_id):
            # The batch is already written, but Spark only commits its state if it is evaluated.
            updates_df.write.format("noop").save(mode="append")

    catch_up(aggregate_df, f"{table.path}/_stream", upsert_batch, "update", settings)
