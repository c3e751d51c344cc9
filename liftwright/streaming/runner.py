"""Structured Streaming helpers for reading input tables and writing to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftwright.session import default_settings
from liftwright.sources.batched_tables import KeyedTable
from liftwright.sources.storage import is_directory, table_path

# Cap the micro-batch size so that a failure during a backlog causes little reprocessing.
MAX_BATCH_BYTES = 256 * 2**30

# State grows with the history, so keep it in RocksDB on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Return a streaming DataFrame that reads an input table's Parquet files as they arrive."""
    path = table_path(data_dir, table_name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file source requires a directory or a glob, and by default skips files a week older than the newest one.
    source = (
        path if is_directory(spark, path) else table_path(data_dir, f"{{{table_name}}}")
    )
    return reader.option("maxFileAge", "36500d").parquet(source)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
    mode: str = "update",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing to ``<output_dir>/checkpoint``.

    After a failure Spark replays the last batch with the same ID, so ``process_batch`` must be
    idempotent per batch ID.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STATE_SETTINGS):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_once(table: KeyedTable, changes: DataFrame, batch: int) -> None:
    """Idempotently upsert a micro-batch from a stateful stream.

    A batch that was already applied goes to the noop sink: it must still be evaluated to update Spark's state store.
    """
    if batch < table.next_batch():
        changes.write.format("noop").mode("append").save()
    else:
        table.upsert(changes, batch)
