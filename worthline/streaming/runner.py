"""Helpers for streaming from a landing folder and starting queries that maintain tables."""

import threading
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Late data is always accepted, so state is never evicted. RocksDB keeps it off the executor heap.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


class LiveTable(NamedTuple):
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting only the first occurrence of each row.

    Streaming deduplication shuffles all duplicates of a row to one task with no map-side combine.
    Each Arrow batch is deduplicated first so that a heavily duplicated record cannot stall the
    micro-batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint in ``folder``.

    ``trigger_interval`` is a processing-time interval, such as ``"5 minutes"``. Without one, the
    query processes all available data and stops. ``STATE_SETTINGS`` provides defaults for state
    store settings that the session has not configured.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
