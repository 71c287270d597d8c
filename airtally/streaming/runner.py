"""Shared source, checkpoint, trigger and state store setup for the streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airtally.sources.exports import file_stream_options

FILES_PER_BATCH = 1000

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_record_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw records from Parquet files as they arrive in a folder."""
    options = file_stream_options(files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    writer: DataStreamWriter, target: str, job_name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or processes available data and stops if unset.

    The checkpoint is stored inside the target folder, so a job's progress and its output are kept,
    moved or deleted together. Restarting the job on the same target resumes from the checkpoint.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{target}/checkpoints/{job_name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def large_state(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, so state can exceed the heap.

    A state store configured on the session takes precedence. `partitions` defaults to the session's
    shuffle partitions and cannot be changed after a query's first run.
    """
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_STORE_CONFIG.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
