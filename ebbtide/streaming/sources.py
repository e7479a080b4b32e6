"""Streaming Parquet sources and checkpointed stream writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ebbtide.sources.files import HadoopPath
from ebbtide.sources.run_log import LOG_SCHEMA

# Keep state off-heap in RocksDB on executor disks, with a bounded cache. Each checkpoint stores
# only its micro-batch's changes. These settings take effect when a query first starts.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Merge the sessions of a high-volume run within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def stream_files(
    source: HadoopPath, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, up to ``max_files`` files per trigger."""
    reader = source.spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent_dir, _, file_name = source.uri.rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.parquet(source.uri)


def stream_log(source: HadoopPath, max_files: int | None = None) -> DataFrame:
    """Read a run log as a stream of events."""
    return stream_files(source, LOG_SCHEMA, max_files)


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint: HadoopPath, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed stream writer with the given trigger interval, such as "10 seconds".

    Without an interval, the query processes all available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.uri)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
